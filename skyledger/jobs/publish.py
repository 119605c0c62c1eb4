"""Stages that build the snapshot and the hourly and daily marts from the fact table."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.conform import is_loaded
from skyledger.jobs.run import StageOutcome, Run
from skyledger.jobs.snapshot import description_counts, refresh_snapshot
from skyledger.operators.joins import broadcast_if_small
from skyledger.plans import documents, facts, marts
from skyledger.plans.dimensions import max_id
from skyledger.rules import Rules
from skyledger.schemas import DAY_KEY, MART_CHANGES_SCHEMA
from skyledger.session import (
    copy_session,
    materialize,
    rebind_to_session,
    run_concurrently,
)
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.exports import JsonExport
from skyledger.sources.journal import Journal
from skyledger.sources.published import CatalogMart
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# Use small splits: publishing sorts each task's input, which expands snapshot rows to many times
# their size on disk.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "32k",
}
_LARGE_SNAPSHOT_ROWS = 1_000_000


class _MartDelta(NamedTuple):
    """Snapshot rows to publish, the mart's next receipt, and its unmodified published dates."""

    rows: DataFrame
    receipt: dict
    intact: Collection[str] = ()


def build_snapshot(run: Run) -> StageOutcome:
    """Refresh the snapshot with the current forecasts."""
    refresh_snapshot(run.warehouse, run.rules, made_from=_get_source_versions(run))
    return StageOutcome({"rows": run.warehouse.snapshot.note("rows")})


def is_snapshot_stale(run: Run) -> bool:
    """Return whether the snapshot was built by another run or its source tables have changed."""
    return run.warehouse.snapshot.note("made_from") != _get_source_versions(run)


def publish_hourly(run: Run) -> StageOutcome:
    """Upsert the snapshot into the hourly mart."""
    delta = _get_unpublished_delta(run, "hourly_mart")
    day_buckets = (
        None if run.mart_database else _mart(run, "hourly_mart").coarse_buckets()
    )
    hourly_rows = marts.get_latest_hourly_rows(
        delta.rows, day_buckets.align if day_buckets else None
    )
    _publish_mart(run, "hourly_mart", hourly_rows, marts.upsert_hourly, delta)
    run.stored("hourly_mart")
    return StageOutcome()


def publish_daily(run: Run) -> StageOutcome:
    """Upsert the snapshot's summary per province and day into the daily mart.

    By default every day uses the snapshot's most frequent description, derived from stored counts.
    All days are republished only when that description changes.
    """
    per_day_description = run.rules.own_daily_description
    if per_day_description or is_snapshot_stale(run):
        delta = _get_unpublished_delta(run, "daily_mart")
        daily_rows = marts.daily_summary(delta.rows, per_day_description)
    else:
        (top_description,) = marts.most_frequent_value(
            description_counts(run.warehouse)
        ).first() or [None]
        delta = _get_unpublished_delta(run, "daily_mart", [top_description])
        daily_rows = marts.daily_summary(delta.rows, True).withColumn(
            "description", F.lit(top_description)
        )
    _publish_mart(run, "daily_mart", daily_rows, marts.upsert_daily, delta)
    return StageOutcome(ends_run=True)


def refresh_affected_days(warehouse: Warehouse, rules: Rules) -> None:
    """Recompute the full daily summary for only the days affected by the cleaned batch.

    The summaries reflect the facts after the batch's load, whether or not it has been committed.
    Only the affected date partitions are read, and only those are rewritten in the daily mart.
    """
    dims = warehouse.dimensions()
    fact_table = warehouse.facts
    mart = warehouse.daily_mart
    cleaned_rows = warehouse.cleaned.read()
    # Until a load has checked the whole history, an expired row may supersede an unexpired one.
    read_facts = (
        fact_table.read
        if fact_table.note("last_id") is None
        else fact_table.read_current
    )
    affected_days, versions = run_concurrently(
        warehouse.spark,
        lambda: broadcast_if_small(
            marts.get_affected_days(cleaned_rows, dims, rules.english_fallback)
        ),
        lambda: read_facts(fact_table.partitions_of(cleaned_rows)),
    )
    if not is_loaded(warehouse):
        new_versions = facts.build_new_versions(cleaned_rows, max_id(versions))
        versions = facts.expire_superseded(versions.unionByName(new_versions.rows))
    current_forecasts = marts.denormalize(
        facts.current_rows(versions), dims, rules.english_fallback
    )
    hourly_rows = marts.to_mart_columns(current_forecasts).join(
        affected_days, list(DAY_KEY), "semi"
    )
    daily_rows = materialize(marts.summarise_days(hourly_rows))
    mart.merge(
        lambda target: marts.upsert_daily(target, mart.aligned(daily_rows)),
        mart.partitions_of(daily_rows),
    )


def export_documents(warehouse: Warehouse, folder: str) -> JsonExport:
    """Overwrite the JSON export in `folder` with the marts' available rows, and return it."""
    export = JsonExport(warehouse.spark, folder, documents.DOCUMENTS)
    hourly_rows = warehouse.hourly_mart.read()
    daily_rows = warehouse.daily_mart.read()
    export.replace(documents.build_forecast_documents(hourly_rows, daily_rows))
    return export


def hourly_changes_table(warehouse: Warehouse) -> Table:
    """Return the table of new or changed rows found by the last dry run."""
    return warehouse.table("hourly_mart_changes", MART_CHANGES_SCHEMA)


def record_hourly_changes(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Dry-run the hourly publish: record and return the changes without applying them."""
    changes_table = hourly_changes_table(warehouse)
    current_forecasts = _get_current_forecasts(warehouse, rules)
    changes_table.replace(
        marts.hourly_changes(warehouse.hourly_mart.read(), current_forecasts)
    )
    return changes_table.read()


def _get_current_forecasts(warehouse: Warehouse, rules: Rules) -> DataFrame:
    fact_table = warehouse.facts
    dates = (
        fact_table.partitions_of(warehouse.cleaned.read())
        if rules.loaded_dates_only
        else None
    )
    return marts.snapshot(fact_table.read_current(dates), warehouse.dimensions(), rules)


def _get_source_versions(run: Run) -> list[int]:
    return [
        run.number,
        run.warehouse.facts.version(),
        run.warehouse.descriptions.version(),
    ]


def _get_unpublished_delta(
    run: Run, mart_name: str, shared_values: Sequence = ()
) -> _MartDelta:
    """Return the snapshot rows for dates not yet published to a mart, and its next *receipt*.

    A receipt lists the snapshot folders already merged into the mart. It is valid as long as no
    other job has written to the mart and the `shared_values` common to all rows are unchanged.
    Catalog tables may have external writers, so their receipts are valid per date, as long as that
    date's files are unchanged. If the snapshot is stale, every date is published directly from the
    facts.
    """
    if is_snapshot_stale(run):
        return _MartDelta(_get_current_forecasts(run.warehouse, run.rules), {})
    snapshot = run.warehouse.snapshot
    mart = _mart(run, mart_name)
    receipt = {"folders": snapshot.manifest().folders}
    if run.mart_database:
        journal = _get_receipt_journal(run, mart)
        state = [*shared_values]
        fingerprints = mart.stamps()
        last_receipt = json.loads(journal.read(len(journal))) if journal else {}
        unmodified_dates = dict(
            fingerprints.items() & last_receipt.get("stamps", {}).items()
        )
        receipt |= {"state": state, "stamps": fingerprints}
    else:
        last_receipt = mart.note("receipt", {})
        state = [mart.version(), *shared_values]
        unmodified_dates = (
            last_receipt["folders"] if last_receipt.get("state") == state else {}
        )
        receipt["state"] = [mart.version() + 1, *shared_values]
    published_folders = (
        last_receipt["folders"] if last_receipt.get("state") == state else {}
    )
    published_dates = {
        day
        for day in unmodified_dates
        if published_folders.get(day) == receipt["folders"].get(day)
    }
    return _MartDelta(
        _read_with_small_splits(snapshot, receipt["folders"].keys() - published_dates),
        receipt,
        unmodified_dates,
    )


def _read_with_small_splits(snapshot: Table, dates: Collection[str]) -> DataFrame:
    if snapshot.note("rows", 0) <= _LARGE_SNAPSHOT_ROWS:
        return snapshot.read(dates)
    small_split_snapshot = replace(
        snapshot, spark=copy_session(snapshot.spark, _SMALL_SPLIT_CONF)
    )
    return rebind_to_session(snapshot.spark, small_split_snapshot.read(dates))


def _publish_mart(
    run: Run,
    mart_name: str,
    source: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    delta: _MartDelta,
) -> None:
    """Merge `source` into the named mart, and mark every row as available.

    Once all rows are available, only the dates in `delta` need to be rewritten. A catalog mart's
    receipt is written after its rows, so a lost receipt only makes the next run republish them.
    """
    mart = _mart(run, mart_name)
    affected_rows = marts.to_mart_columns(delta.rows)
    aligned_source = mart.aligned(source)

    def apply_upsert(target: DataFrame) -> DataFrame:
        return marts.mark_available(merge_fn(target, aligned_source))

    if run.mart_database:
        new_fingerprints = mart.publish(
            apply_upsert, affected_rows, run.warehouse.input(mart_name), delta.intact
        )
        if delta.receipt:
            fingerprints = delta.receipt["stamps"] | new_fingerprints
            _get_receipt_journal(run, mart).append(
                json.dumps(delta.receipt | {"stamps": fingerprints})
            )
    else:
        dates = (
            mart.partitions_of(affected_rows) if mart.note("all_available") else None
        )
        mart.merge(apply_upsert, dates, all_available=True, receipt=delta.receipt)


def _mart(run: Run, mart_name: str) -> BucketedTable | CatalogMart:
    if run.mart_database:
        return CatalogMart(run.warehouse.spark, run.mart_database, mart_name)
    mart = getattr(run.warehouse, mart_name)
    # Size the hourly mart for the incoming snapshot rows, even if it is currently small.
    expected_row_count = (
        run.warehouse.snapshot.note("rows", 0) if mart_name == "hourly_mart" else 0
    )
    # A day's hourly rows are similar, so spreading them over more buckets hurts compression.
    key_prefix_length = (
        len(DAY_KEY) if expected_row_count > _LARGE_SNAPSHOT_ROWS else None
    )
    return replace(
        mart,
        buckets=replace(
            mart.buckets.holding(expected_row_count), leading=key_prefix_length
        ),
    )


def _get_receipt_journal(run: Run, mart: CatalogMart) -> Journal:
    return Journal(mart.spark, f"{run.warehouse.root}/receipts/{mart.name}")
