"""Maintain the fact history, where versions are appended and expired but never deleted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import bitsets
from skyledger.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    lookup,
    prepare_broadcast,
    same,
)
from skyledger.operators.ordered import NumberedRows, Store, assign_row_ids
from skyledger.plans.cleaning import drop_missing
from skyledger.plans.dimensions import with_date_keys
from skyledger.schemas import FACTS_SCHEMA, SLOT_KEY
from skyledger.session import materialize, run_concurrently

HAS_SLOT = " AND ".join(f"{name} IS NOT NULL" for name in SLOT_KEY)
_CONTENT_COLUMNS = tuple(
    name for name in FACTS_SCHEMA if name not in ("id", "is_expired")
)


def current_rows(facts: DataFrame) -> DataFrame:
    """Return the unexpired fact versions."""
    return facts.where("NOT is_expired")


def build_new_versions(
    cleaned: DataFrame,
    last_id: int,
    order_by: Sequence[str] = ("id",),
    store: Store = materialize,
) -> NumberedRows:
    """Convert cleaned rows to unexpired facts, assigning ids after `last_id` in the given order."""
    return assign_row_ids(
        cleaned.withColumn("is_expired", F.lit(False)), order_by, last_id + 1, store
    )


def expire_superseded(facts: DataFrame) -> DataFrame:
    """Expire all but the latest version of each slot, flagging changed rows as `newly_expired`."""
    return expire_conflicting_versions(
        facts, find_conflicting_slots(summarise_slots(facts))
    )


def summarise_slots(facts: DataFrame) -> DataFrame:
    """Return each slot's row count (`rows`), max `id` and min unexpired id (`first_current`).

    Partial aggregation reduces slots with many versions before the shuffle.
    """
    current_id = "if(is_expired, NULL, id) AS first_current"
    return merge_slot_summaries(
        facts.selectExpr(*SLOT_KEY, "1L AS rows", "id", current_id)
    )


def merge_slot_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial `summarise_slots` results into one row per slot."""
    return summaries.groupBy(*SLOT_KEY).agg(
        F.expr("sum(rows) AS rows"),
        F.expr("max(id) AS id"),
        F.expr("min(first_current) AS first_current"),
    )


def find_conflicting_slots(summaries: DataFrame) -> DataFrame:
    """Find slots in a `summarise_slots` result with an unexpired id below the max id, `winner`."""
    return summaries.where(f"{HAS_SLOT} AND first_current < id").selectExpr(
        *SLOT_KEY, "id AS winner"
    )


def expire_conflicting_versions(facts: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Expire older versions of the slots from `find_conflicting_slots` and set `newly_expired`."""
    return _expire_older_versions(lookup(facts, conflicts, same(*SLOT_KEY)))


def prepare_expiry(
    summaries: DataFrame,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the materialized conflicting slots and a function that expires their older versions.

    `summaries` comes from `summarise_slots`. If the conflicts are too large to broadcast, a bitset
    filter of their keys is broadcast instead, and only unexpired versions that pass it are shuffled
    for the join. The remaining rows cannot change and are read in a separate scan.
    """
    conflicts, is_broadcast = prepare_broadcast(
        find_conflicting_slots(summaries), BROADCAST_BYTES
    )
    if is_broadcast:
        return conflicts, lambda facts: expire_conflicting_versions(facts, conflicts)
    flag_candidates = bitsets.sieve(conflicts.select(*SLOT_KEY))

    def expire(facts: DataFrame) -> DataFrame:
        flagged = flag_candidates(facts, "caught")
        may_expire = "caught AND is_expired IS NOT TRUE"
        candidates = lookup(
            flagged.where(may_expire).drop("caught"), conflicts, same(*SLOT_KEY)
        )
        unchanged = flagged.where(f"NOT ({may_expire})").drop("caught")
        return _expire_older_versions(
            candidates.unionByName(unchanged, allowMissingColumns=True)
        )

    return conflicts, expire


def summarise_slots_with_batch(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Summarise slots like `summarise_slots`, adding a batch's `rows` and its max id as `last_new`.

    Batch ids are aggregated separately, so they do not need to be offset past the fact ids yet.
    """
    existing = facts.selectExpr(*SLOT_KEY, "id", "is_expired")
    combined = existing.unionByName(
        batch.selectExpr(*SLOT_KEY, "id AS new_id"), allowMissingColumns=True
    )
    return combined.groupBy(*SLOT_KEY).agg(
        F.expr("count(*) AS rows"),
        F.expr("max(id) AS id"),
        F.expr("min(if(is_expired, NULL, id)) AS first_current"),
        F.expr("max(new_id) AS last_new"),
    )


def append_versions(
    facts: DataFrame, batch: DataFrame, summaries: DataFrame, last_id: int
) -> DataFrame:
    """Append a batch with its ids offset by `last_id`, and expire superseded versions.

    `batch` comes from `build_new_versions`, and `summaries` is the materialized result of
    `summarise_slots_with_batch`. Batch ids are consecutive, so a bitset can track which rows stay
    current, which avoids shuffling the batch by slot key.
    """
    max_batch_id = F.col("last_new") + last_id
    id_col = F.col("id")
    summaries = summaries.withColumn("id", F.greatest(id_col, max_batch_id))
    (_, expire), latest_ids = run_concurrently(
        facts.sparkSession,
        lambda: prepare_expiry(summaries),
        lambda: broadcast_if_small(
            bitsets.build_bitset(summaries.where(id_col == max_batch_id), id_col)
        ),
    )
    new_facts = bitsets.flag_members(
        batch.withColumn("id", id_col + last_id), id_col, latest_ids, "wins"
    )
    flags = dict.fromkeys(
        ["is_expired", "newly_expired"], F.expr(f"{HAS_SLOT} AND NOT wins")
    )
    return expire(facts).unionByName(new_facts.withColumns(flags).drop("wins"))


def expired_last_versions(facts: DataFrame) -> DataFrame:
    """Return the `id` of each slot's latest version if it is expired. Such slots are rare."""
    slots = facts.where(HAS_SLOT).groupBy(*SLOT_KEY)
    latest = slots.agg(
        F.expr("max(id) AS id"), F.expr("max_by(is_expired, id) AS is_expired")
    )
    return latest.where("is_expired").select("id")


def mark_superseded(
    facts: DataFrame, dates: DataFrame, last_versions: DataFrame
) -> DataFrame:
    """Add `is_superseded`, true for expired rows on `dates` that are not the latest in their slot.

    `dates` holds distinct `date_forecast` values. `last_versions` is from `expired_last_versions`.
    """
    date_flagged = lookup(
        facts, dates.withColumn("is_listed", F.lit(True)), same("date_forecast")
    )
    flagged = lookup(
        date_flagged, last_versions.withColumn("is_last", F.lit(True)), same("id")
    )
    superseded = F.expr(
        f"is_expired AND {HAS_SLOT} AND is_listed IS NOT NULL AND is_last IS NULL"
    )
    return flagged.withColumn("is_superseded", superseded).drop("is_listed", "is_last")


def summarise_slot_removals(facts: DataFrame, is_removed: Column) -> DataFrame:
    """Return each slot's total `rows`, `removed` count and the version id to restore (`heir`).

    `heir` is the highest remaining id, set only if the slot had unexpired rows and all are removed.
    """
    needs_restore = (
        f"{HAS_SLOT} AND any(gone AND NOT is_expired) AND every(gone OR is_expired)"
    )
    slots = facts.withColumn("gone", is_removed.eqNullSafe(True)).groupBy(*SLOT_KEY)
    return slots.agg(
        F.expr("count(*) AS rows"),
        F.expr("count_if(gone) AS removed"),
        F.expr(f"if({needs_restore}, max(id) FILTER (WHERE NOT gone), NULL) AS heir"),
    )


def restore_versions(facts: DataFrame, version_ids: DataFrame) -> DataFrame:
    """Clear `is_expired` on the facts listed in `version_ids`, which must be distinct."""
    flagged = lookup(facts, version_ids.selectExpr("id", "true AS is_heir"), same("id"))
    return flagged.withColumn(
        "is_expired", F.expr("is_expired AND is_heir IS NULL")
    ).drop("is_heir")


def staged_hours(staging: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the distinct pairs of forecast date key and time in a staging batch."""
    keyed = with_date_keys(drop_missing(staging), dates, forecast_key="date_forecast")
    return (
        keyed.selectExpr("forecast_key AS date_forecast", "time_forecast")
        .dropna()
        .distinct()
    )


def expire_matching(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Expire facts that match `keys` on all of its columns. Rows in `keys` must be distinct."""
    flagged = lookup(
        facts, keys.withColumn("is_listed", F.lit(True)), same(*keys.columns)
    )
    return (
        flagged.withColumn(
            "newly_expired", F.expr("NOT is_expired AND is_listed IS NOT NULL")
        )
        .withColumn("is_expired", F.expr("is_expired OR newly_expired"))
        .drop("is_listed")
    )


def duplicate_slots(facts: DataFrame) -> DataFrame:
    """Return slots with multiple versions, with their max id and count of current versions."""
    slots = facts.where(HAS_SLOT).groupBy(*SLOT_KEY)
    return slots.agg(
        F.expr("count(*) AS versions"),
        F.expr("max(id) AS max_id"),
        F.expr("count_if(NOT is_expired) AS current_versions"),
    ).where("versions > 1")


def count_duplicates(facts: DataFrame) -> DataFrame:
    """Return candidate duplicate rows with their counts, ignoring `id` and `is_expired`.

    `copies` is the group size on the row with the highest id, and 0 on the others. A content hash
    filters out the many unique rows first, so only candidates are shuffled at full width and
    compared exactly.
    """
    fingerprint = F.xxhash64(*_CONTENT_COLUMNS)
    dup_hashes = (
        facts.groupBy(fingerprint.alias("fingerprint")).count().where("count > 1")
    )
    join_keys = {"fingerprint": fingerprint}
    candidates = materialize(
        lookup(facts, broadcast_if_small(dup_hashes.drop("count")), join_keys, "inner")
    )
    groups = candidates.groupBy(*_CONTENT_COLUMNS).agg(
        F.expr("max(id) AS id"), F.expr("count(*) AS copies")
    )
    return candidates.join(groups.select("id", "copies"), "id", "left").fillna(
        0, "copies"
    )


def deduplicate_facts(facts: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Drop duplicate facts and add `copies`, using `id, copies` from `count_duplicates`."""
    return (
        lookup(facts, duplicate_counts, same("id"))
        .fillna(1, "copies")
        .where("copies > 0")
    )


def _expire_older_versions(facts: DataFrame) -> DataFrame:
    should_expire = F.expr("NOT is_expired AND id <> coalesce(winner, id)")
    flags = {
        "newly_expired": should_expire,
        "is_expired": F.col("is_expired") | should_expire,
    }
    return facts.withColumns(flags).drop("winner")
