"""Incrementally refresh the snapshot, producing the same result as a full rebuild.

The snapshot stores its source state in the `basis` note: the folders of current facts it was built
from, and a digest of the dimensions. A date is rebuilt if any job has changed its fact folder, or
if a late-arriving description referenced by one of its facts has been added. Any other dimension
change can affect every row and triggers a full rebuild.
"""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans import marts
from skyledger.plans.dimensions import broadcast_provinces_if_small
from skyledger.rules import Rules
from skyledger.sources.inputs import Dimensions
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


class _SnapshotState(NamedTuple):
    """`awaited` maps each fact partition to its lowest description id above `last_description`."""

    folders: dict[str, str]
    digest: str
    last_description: int
    awaited: dict[str, int]


class _RefreshScope(NamedTuple):
    """The dates to rebuild and the fact partitions to read for them. None means all."""

    dates: set[str] | None = None
    partitions: set[str] | None = None


def refresh_snapshot(warehouse: Warehouse, rules: Rules, **notes) -> None:
    """Refresh the snapshot and its description counts, storing `notes` as snapshot metadata."""
    history = warehouse.facts
    dims = warehouse.dimensions()
    # Stored facts are already grouped by date, so no shuffle is needed to limit the file count.
    snapshot = replace(warehouse.snapshot, shuffles=not history.version())
    (dates, partitions), state = _plan_refresh(warehouse, dims, rules)
    current_df = history.read_current(partitions)
    if snapshot.shuffles:
        snapshot = replace(snapshot, sizes=history.sizes_of(current_df))
    df = marts.snapshot(current_df, broadcast_provinces_if_small(dims), rules)
    if dates is None:
        snapshot.replace(df, rows=F.count("*"), basis=state, **notes)
        counts = _counted(snapshot.read())
    else:
        old_counts = description_counts(warehouse)
        old_df = snapshot.read(dates)
        total_rows = F.count("*") + (snapshot.note("rows") - old_df.count())
        df = df.where(F.col("date_forecast").cast("string").isin(*dates))
        snapshot.replace(df, dates, rows=total_rows, basis=state, **notes)
        counts = marts.adjust_counts(
            old_counts, _counted(snapshot.read(dates)), _counted(old_df)
        )
    if state:
        _description_counts_table(warehouse).replace(
            counts, snapshot=snapshot.version()
        )


def description_counts(warehouse: Warehouse) -> DataFrame:
    """Return the `count` of each `description_name` in the stored snapshot.

    Counts are recomputed only if a job failed between writing the snapshot and writing its counts.
    """
    counts_table = _description_counts_table(warehouse)
    snapshot = warehouse.snapshot
    if counts_table.note("snapshot") == snapshot.version():
        return counts_table.read()
    return _counted(snapshot.read())


def _description_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "description_counts", {"description_name": "string", "count": "bigint"}
    )


def _counted(df: DataFrame) -> DataFrame:
    return marts.value_counts(df, "description_name")


def _plan_refresh(
    warehouse: Warehouse, dims: Dimensions, rules: Rules
) -> tuple[_RefreshScope, _SnapshotState | None]:
    """Return the refresh scope and new state. Changes to unversioned facts cannot be tracked."""
    history, scope, still_pending = warehouse.facts, _RefreshScope(), {}
    if rules.loaded_dates_only:
        return (
            _RefreshScope(partitions=history.partitions_of(warehouse.cleaned.read())),
            None,
        )
    if not history.version():
        return scope, None
    old = _SnapshotState(*warehouse.snapshot.note("basis") or ({}, "", 0, {}))
    folders = history.current_folders()
    known_digest, digest, max_id = _compute_dimension_digests(
        dims, rules, old.last_description
    )
    if known_digest == old.digest:
        changed = {name for name, _ in folders.items() ^ old.folders.items()}
        changed |= {
            name for name, pending_id in old.awaited.items() if pending_id <= max_id
        }
        scope = _expand_scope_to_full_dates(warehouse, changed)
        still_pending = {
            name: old.awaited[name] for name in old.awaited.keys() - scope.partitions
        }
    unmatched_df = history.read_current(scope.partitions).where(
        f"description_id > {max_id}"
    )
    pending_ids = still_pending | history.lowest(unmatched_df, "description_id")
    return scope, _SnapshotState(folders, digest, max_id, pending_ids)


def _compute_dimension_digests(
    dims: Dimensions, rules: Rules, max_known_id: int
) -> tuple[str, str, int]:
    """Return the digest up to description `max_known_id`, the full digest, and the new max id."""

    def hash_rows(dim_name: str, dim_df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(F.lit(dim_name), F.to_json(F.struct("*"))).cast(
            "decimal(28, 0)"
        )
        description_id = F.expr("id" if dim_name == "descriptions" else "0L")
        return dim_df.select(row_hash.alias("hash"), description_id.alias("id"))

    hashes_df = reduce(DataFrame.union, map(hash_rows, dims._fields, dims))
    aggs = (
        f"sum(hash) FILTER (WHERE id <= {max_known_id})",
        "sum(hash)",
        "greatest(max(id), 0)",
    )
    known_sum, full_sum, max_id = hashes_df.selectExpr(*aggs).first()
    return (
        f"{known_sum} {rules.english_fallback}",
        f"{full_sum} {rules.english_fallback}",
        max_id,
    )


def _expand_scope_to_full_dates(
    warehouse: Warehouse, changed: set[str]
) -> _RefreshScope:
    """Return the dates covered by the changed partitions and all partitions covering them."""
    calendar = warehouse.input("date_dim").selectExpr(
        "date_key AS date_forecast", "full_date"
    )
    mapping_df = calendar.selectExpr(
        f"string({warehouse.facts.partition})", "string(full_date)"
    )
    pairs = mapping_df.distinct().collect()
    dates = {day for partition, day in pairs if partition in changed}
    return _RefreshScope(
        dates, changed | {partition for partition, day in pairs if day in dates}
    )
