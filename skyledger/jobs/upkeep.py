"""Maintenance jobs that repair, compact or archive the stored fact history.

Each job is idempotent. It finds the affected rows in a pass that shuffles only keys, and then
rewrites only the affected forecast dates.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.audit import build_log_rows
from skyledger.jobs.pipeline import PUBLISH_STAGES, run_pending_stages
from skyledger.jobs.run import Run
from skyledger.operators.joins import broadcast_if_small
from skyledger.plans import facts, provinces
from skyledger.rules import Rules
from skyledger.schemas import FACTS_SCHEMA
from skyledger.session import materialize, run_concurrently
from skyledger.sources.history import HistoryTable
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def repair_expiry(warehouse: Warehouse) -> DataFrame:
    """Expire every superseded version and return the facts with `newly_expired`."""
    history = warehouse.facts
    slots_df = materialize(facts.summarise_slots(history.read()))
    conflicts_df, expire = facts.prepare_expiry(slots_df)
    sizes = history.sizes_of(slots_df, "rows")
    return _rewrite_partitions(
        history, expire, conflicts_df, sizes, newly_expired="false"
    )


def expire_staged_hours(warehouse: Warehouse) -> DataFrame:
    """Expire all forecasts for the hours in staging and return the facts with `newly_expired`."""
    history = warehouse.facts
    staged = facts.staged_hours(warehouse.staging.read(), warehouse.input("date_dim"))
    by_hour = history.read().groupBy(*staged.columns)
    stats = materialize(
        by_hour.agg(F.expr("count(*) AS rows"), F.expr("every(is_expired) AS gone"))
    )
    hours_df = broadcast_if_small(
        staged.join(stats.where("NOT gone"), staged.columns, "semi")
    )
    return _rewrite_partitions(
        history,
        lambda df: facts.expire_matching(df, hours_df),
        hours_df,
        history.sizes_of(stats, "rows"),
        newly_expired="false",
    )


def archived_facts_table(warehouse: Warehouse) -> Table:
    """Return the table of facts removed by compaction or retraction."""
    return warehouse.table("archived_records", FACTS_SCHEMA)


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Archive duplicate loads of a capture and return the remaining facts with `copies`."""
    history = warehouse.facts
    counted_df = facts.count_duplicates(history.read())
    copy_counts, removed_df = run_concurrently(
        warehouse.spark,
        lambda: broadcast_if_small(counted_df.select("id", "copies")),
        lambda: archived_facts_table(warehouse).append(
            counted_df.where("copies = 0"), f"facts-{history.version()}"
        ),
    )
    return _rewrite_partitions(
        history,
        lambda df: facts.deduplicate_facts(df, copy_counts),
        removed_df,
        {},
        copies="1L",
    )


def archived_versions(warehouse: Warehouse) -> Table:
    """Return the archive of superseded versions, which with the facts forms the full history."""
    return warehouse.table("archived_versions", FACTS_SCHEMA)


def archive_old_versions(warehouse: Warehouse, before: date) -> None:
    """Move superseded versions with a forecast date earlier than `before` to the archive.

    Every slot keeps its highest id and unexpired rows, so later loads and snapshots are unaffected.
    The archive batch is written first and then recorded in the fact table's metadata. Until it is
    recorded, a retry overwrites that batch, even if other jobs have run in between.
    """
    history = warehouse.facts
    last_run = warehouse.facts.note("archiving", {"number": 0})

    def log_archive_run(number: int, before: str, moved: int) -> None:
        description = f"Archive versions before {before}"
        _log_success(
            warehouse, "ARCHIVE", description, {"moved": moved}, f"archiving-{number}"
        )

    if (
        last_run["number"]
        and f"archiving-{last_run['number']}" not in warehouse.log.manifest().folders
    ):
        log_archive_run(**last_run)
    calendar = warehouse.input("date_dim").where(F.col("full_date") < F.lit(before))
    past_dates = calendar.selectExpr("date_key AS date_forecast")
    run_id = last_run["number"] + 1
    facts_df = history.read(
        history.partitions_of(past_dates) if history.version() else None
    )
    retained_df = broadcast_if_small(facts.expired_last_versions(facts_df))

    def add_flag(df: DataFrame) -> DataFrame:
        return facts.mark_superseded(df, past_dates, retained_df)

    superseded_df = add_flag(facts_df).where("is_superseded")
    archived_df = archived_versions(warehouse).append(
        superseded_df, f"archiving-{run_id}"
    )
    run_info = {"number": run_id, "before": str(before), "moved": archived_df.count()}
    table = replace(history, sizes=history.sizes_of(facts_df))
    table.update(
        lambda df: add_flag(df).where("NOT is_superseded"),
        archived_df,
        archiving=run_info,
    )
    log_archive_run(**run_info)


def province_survivors(warehouse: Warehouse) -> Table:
    """Return the table mapping each province to its canonical id as of the last merge."""
    schema = {"province_id": "bigint", "surviving_id": "bigint"}
    return warehouse.table("province_survivors", schema)


def merge_duplicate_provinces(warehouse: Warehouse) -> DataFrame:
    """Remap facts of provinces that share names to a canonical id and return a merge summary.

    Each slot of a merged province keeps one current version. All other facts are unchanged.
    """
    history = warehouse.facts
    mapping = province_survivors(warehouse)
    _, slots_df = run_concurrently(
        warehouse.spark,
        lambda: mapping.replace(
            provinces.resolve_canonical_ids(warehouse.input("province_dim"))
        ),
        lambda: materialize(facts.summarise_slots(history.read())),
    )
    merged = broadcast_if_small(provinces.merged_members(mapping.read()))
    remapped = provinces.remap_to_canonical_ids(
        slots_df.join(merged, "province_id", "semi"), merged
    )
    conflicts_df, expire = facts.prepare_expiry(facts.merge_slot_summaries(remapped))
    _rewrite_partitions(
        history,
        lambda df: expire(provinces.remap_to_canonical_ids(df, merged)),
        remapped.where("is_moved").unionByName(conflicts_df, allowMissingColumns=True),
        history.sizes_of(slots_df, "rows"),
    )
    return provinces.merge_summary(slots_df, mapping.read())


def restored_facts_table(warehouse: Warehouse) -> Table:
    """Return the table of restored versions and the capture date whose retraction restored each."""
    return warehouse.table("restored_records", {"id": "bigint", "retracted": "date"})


def retract_captures(warehouse: Warehouse, day: date | None, rules: Rules) -> None:
    """Remove one day's captures from the facts and both marts, then republish.

    Removed facts are archived. If a slot loses all its current versions, its highest remaining id
    becomes current again. If `day` is None, nothing is removed.
    """
    history = warehouse.facts
    batch = f"facts-{warehouse.facts.version()}"
    capture_date = F.lit(day).cast("date")
    date_rows = (
        warehouse.input("date_dim").where(F.col("full_date") == capture_date).collect()
    )
    is_retracted = F.col("date_record").isin([row.date_key for row in date_rows])
    slots_df = materialize(facts.summarise_slot_removals(history.read(), is_retracted))
    counts = slots_df.selectExpr(
        "coalesce(sum(removed), 0) removed", "count(heir) restored"
    ).first()
    if counts.removed:
        to_restore = slots_df.select(
            F.col("heir").alias("id"), capture_date.alias("retracted")
        ).dropna()
        _, restored_df = run_concurrently(
            warehouse.spark,
            lambda: archived_facts_table(warehouse).append(
                history.read().where(is_retracted), batch
            ),
            lambda: restored_facts_table(warehouse).append(to_restore, batch),
        )
        restored_df = broadcast_if_small(restored_df.select("id"))
        # The highest id may be among those removed, so the next load has to look it up.
        replace(history, sizes=history.sizes_of(slots_df, "rows")).update(
            lambda df: facts.restore_versions(
                df.where(~is_retracted.eqNullSafe(True)), restored_df
            ),
            slots_df.where("removed > 0"),
            last_id=None,
        )
    _log_success(warehouse, "RETRACT", f"Retract captures of {day}", counts.asDict())

    def purge(mart: Table) -> None:
        matches_date = F.col("date_record") == capture_date
        affected_df = mart.read().where(matches_date)
        mart.update(lambda df: df.where(~matches_date.eqNullSafe(True)), affected_df)

    hourly = warehouse.hourly_mart
    daily = warehouse.daily_mart
    run_concurrently(warehouse.spark, lambda: purge(hourly), lambda: purge(daily))
    run_pending_stages(
        Run.open(warehouse, replace(rules, loaded_dates_only=False)), PUBLISH_STAGES
    )


def _log_success(
    warehouse: Warehouse,
    activity: str,
    description: str,
    counts: Mapping[str, int],
    batch: str | None = None,
) -> None:
    outcome = {"status": "SUCCESS", "error_detail": "", "description": description}
    one_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.log.append(
        build_log_rows(one_row, counts, activity_type=activity, **outcome), batch
    )


def _rewrite_partitions(
    history: HistoryTable,
    transform: Callable[[DataFrame], DataFrame],
    affected_df: DataFrame,
    sizes: Mapping[str, int],
    **marks: str,
) -> DataFrame:
    """Apply `transform` to the partitions containing `affected_df` and return all stored facts.

    The extra columns named in `marks` are written with the data to avoid recomputing the result.
    In unchanged partitions they default to the given SQL values.
    """
    changed = history.partitions_of(affected_df) if history.version() else None
    df = transform(history.read(changed))
    extra_schema = {name: dtype for name, dtype in df.dtypes if name in marks}
    extended_table = replace(
        history, schema={**history.schema, **extra_schema}, sizes=sizes
    )
    extended_table.replace(df, changed)
    if changed is None:
        return extended_table.read()
    unchanged_df = history.read(history.partitions() - changed)
    return extended_table.read(changed).unionByName(
        unchanged_df.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in marks.items())
        )
    )
