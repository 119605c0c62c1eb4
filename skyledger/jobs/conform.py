"""Transform and load stages that turn staged rows into facts.

The fact table records every loaded batch in its metadata, so these stages are idempotent: reruns
never duplicate a fact, and a new batch is never mistaken for one that is already loaded.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.run import StageOutcome, Run
from skyledger.operators.ordered import NumberedRows
from skyledger.plans import cleaning, dimensions, facts
from skyledger.rules import Rules
from skyledger.schemas import conform_to_schema
from skyledger.session import materialize, materialize_compactly, run_concurrently
from skyledger.sources.history import HistoryTable
from skyledger.sources.inputs import Dimensions
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def transform(run: Run) -> StageOutcome:
    """Update the description dimension, then write the cleaned and rejected rows."""
    warehouse = run.warehouse
    staging = run.warehouse.staging
    batch_id, updated_dim = run_concurrently(
        warehouse.spark,
        lambda: get_staged_batch_id(warehouse),
        lambda: _extend_descriptions(warehouse.descriptions.read(), staging.read()),
    )
    # Skip the write on retry, which finds no new descriptions and would reset the added count to 0.
    if warehouse.descriptions.note("grown_for") != [run.number, batch_id]:
        warehouse.descriptions.replace(
            updated_dim.rows, added=updated_dim.count, grown_for=[run.number, batch_id]
        )
    run.stored("descriptions")
    dims = dimensions.broadcast_provinces_if_small(warehouse.dimensions())

    def write_cleaned_rows() -> None:
        cleaned_df = cleaning.clean(staging.read(), dims, run.rules)
        warehouse.cleaned.replace(cleaned_df, batch=batch_id, rows=F.count("*"))

    run_concurrently(
        warehouse.spark,
        write_cleaned_rows,
        lambda: quarantine_rows(warehouse, run.rules, batch_id, dims),
    )
    added_count = warehouse.descriptions.note("added")
    return StageOutcome(
        {"descriptions_added": added_count, "rows": warehouse.cleaned.note("rows")}
    )


def load(run: Run) -> StageOutcome:
    """Append the cleaned rows to the fact history and expire the versions that they supersede."""
    cleaned_table = run.warehouse.cleaned
    history = run.warehouse.facts
    batch_id = cleaned_table.note("batch")
    loaded_by = history.note("loaded_by", {})
    if batch_id is None:
        raise RuntimeError(
            "there are no cleaned rows yet; run the transform stage first"
        )
    if batch_id not in loaded_by:
        loaded_by[batch_id] = run.number
        append_facts(history, cleaned_table.read(), loaded_by=loaded_by)
    run.stored("facts")
    loaded_by_this_run = loaded_by[batch_id] == run.number
    return StageOutcome(
        {
            metric: history.note(metric) * loaded_by_this_run
            for metric in ("appended", "expired")
        }
    )


def is_loaded(warehouse: Warehouse) -> bool:
    """Check whether the cleaned batch has already been loaded into the fact table."""
    return warehouse.cleaned.note("batch") in warehouse.facts.note("loaded_by", {})


def get_staged_batch_id(warehouse: Warehouse) -> str:
    """Derive a batch ID from the staging version, or from a checksum of externally staged rows."""
    if version := warehouse.staging.version():
        return f"staging-{version}"
    staged_df = warehouse.staging.read()
    row_hash = F.xxhash64(*staged_df.columns, *map(F.isnull, staged_df.columns))
    # Sum the hashes, since duplicate rows would cancel out under XOR.
    row_count, checksum = staged_df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    ).first()
    return f"given-{row_count}-{checksum}"


def update_description_dimension(warehouse: Warehouse) -> None:
    """Add new descriptions from staging to the description dimension."""
    add_descriptions(warehouse.descriptions, warehouse.staging.read())


def quarantine_rows(
    warehouse: Warehouse,
    rules: Rules,
    batch_id: str | None = None,
    dims: Dimensions | None = None,
) -> DataFrame:
    """Quarantine and return the staged rows that fail validation."""
    dims = dims or warehouse.dimensions()
    rejected_df = cleaning.rejected_rows(warehouse.staging.read(), dims, rules)
    return warehouse.rejected_rows.append(
        rejected_df, batch_id or get_staged_batch_id(warehouse)
    )


def add_descriptions(table: Table, staged_df: DataFrame) -> None:
    """Insert the staged descriptions that are not yet in the dimension table."""
    updated_dim = _extend_descriptions(table.read(), staged_df)
    table.replace(updated_dim.rows, added=updated_dim.count)


def append_facts(
    history: HistoryTable,
    cleaned_df: DataFrame,
    order_by: Sequence[str] = ("id",),
    **metadata,
) -> None:
    """Append a batch, expire superseded versions and record `metadata` in a single commit.

    New IDs are assigned in `order_by` order, and the highest ID in a slot is its current version.
    The initial load scans the full history, which may hold superseded rows not yet expired. Later
    loads read and rewrite only the current rows for the batch's forecast dates. Those are scanned
    twice: keys only, to find the slots with versions to expire, then full rows for the rewrite.
    """
    saved_last_id = history.note("last_id")
    read_fn, write_fn, materialize_fn = (
        HistoryTable.read_current,
        HistoryTable.replace_current,
        materialize,
    )
    if saved_last_id is None:
        read_fn, write_fn, materialize_fn = (
            HistoryTable.read,
            HistoryTable.replace,
            materialize_compactly,
        )

    # Number the batch from 1 and offset the IDs later, so that a single shuffle of the keys finds
    # both the highest existing ID and the latest version of each slot.
    partitions, new_versions = run_concurrently(
        history.spark,
        lambda: None if saved_last_id is None else history.partitions_of(cleaned_df),
        lambda: facts.build_new_versions(cleaned_df, 0, order_by, materialize_fn),
    )
    existing_df = read_fn(history, partitions)
    batch_df = conform_to_schema(new_versions.rows, history.schema)
    slot_summary_df = materialize_fn(
        facts.summarise_slots_with_batch(existing_df, batch_df)
    )
    last_id = (
        dimensions.max_id(slot_summary_df) if saved_last_id is None else saved_last_id
    )
    merged_df, partition_sizes = run_concurrently(
        history.spark,
        lambda: facts.append_versions(existing_df, batch_df, slot_summary_df, last_id),
        lambda: history.sizes_of(slot_summary_df, "rows"),
    )
    write_fn(
        replace(history, sizes=partition_sizes),
        merged_df,
        partitions,
        last_id=last_id + new_versions.count,
        appended=new_versions.count,
        expired=F.count_if("newly_expired"),
        **metadata,
    )


def _extend_descriptions(existing_df: DataFrame, staged_df: DataFrame) -> NumberedRows:
    new_members = dimensions.new_descriptions(
        cleaning.drop_missing(staged_df), existing_df
    )
    return dimensions.extend_dimension(existing_df, new_members)
