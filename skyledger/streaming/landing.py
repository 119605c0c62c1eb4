"""Tables maintained from a stream of landing files or of markers that reference them."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.keyed import last_per_key
from skyledger.plans import cleaning, dimensions, facts, lines, marts
from skyledger.rules import Rules
from skyledger.schemas import (
    CLEANED_SCHEMA,
    DAILY_MART_SCHEMA,
    FACTS_SCHEMA,
    HOUR_KEY,
    HOURLY_MART_SCHEMA,
    LOADED_LINES_SCHEMA,
    SLOT_KEY,
)
from skyledger.session import run_concurrently
from skyledger.sources.inputs import Dimensions
from skyledger.sources.tables import Table
from skyledger.sources.upserts import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.arrivals import for_each_arrival
from skyledger.streaming.batches import get_batch_time

# Stored with every row so that the latest arrival takes precedence regardless of delivery order.
_ARRIVAL_SCHEMA = {
    "arrived_at": "timestamp_ntz",
    "file_path": "string",
    "line_no": "int",
}
_DAY_KEY = ("date_forecast", "province")


def staged_lines(warehouse: Warehouse) -> Table:
    """Return the table of all successfully loaded lines, stored as text."""
    return warehouse.table("staged_lines", LOADED_LINES_SCHEMA)


def keep_staged_lines(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the valid lines of each file to `staged_lines` and quarantine the invalid ones."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        parsed_df = lines.parse_lines(batch_df)
        batch_name = f"staged_lines-{batch}"
        run_concurrently(
            warehouse.spark,
            lambda: staged_lines(warehouse).append(
                lines.loaded_lines(parsed_df), batch_name
            ),
            lambda: warehouse.rejected_lines.append(
                lines.rejected_lines(parsed_df), batch_name
            ),
        )

    return for_each_arrival(files, warehouse, "staged_lines", process_batch)


class LiveFacts(NamedTuple):
    """A fact history in which each batch writes only its own rows to `versions` and `winners`.

    `winners` tracks each slot's current version. A version expires when a later arrival supersedes it.
    """

    versions: Table
    winners: UpsertTable

    def read(self) -> DataFrame:
        """Return all versions with their `is_expired` flag."""
        current_df = self.winners.read().selectExpr("id", "false AS is_expired")
        flagged_df = (
            self.versions.read()
            .join(current_df, "id", "left")
            .fillna(True, "is_expired")
        )
        return flagged_df.select(*FACTS_SCHEMA, *_ARRIVAL_SCHEMA)

    def append(self, cleaned_df: DataFrame, batch: int) -> None:
        """Append a batch, continuing the ID sequence in arrival order. A replay keeps its IDs."""
        batch_name = f"batch-{batch}"
        order_cols = list(_ARRIVAL_SCHEMA)
        if self.versions.note("batch", -1) < batch:
            last_id = self.versions.note("last_id", 0)
            new_versions = facts.build_new_versions(cleaned_df, last_id, order_cols)
            self.versions.append(
                new_versions.rows,
                batch_name,
                batch=batch,
                last_id=last_id + new_versions.count,
            )
        candidates_df = self.versions.read([batch_name]).select(
            *SLOT_KEY, "id", *order_cols
        )
        self.winners.upsert(last_per_key(candidates_df, SLOT_KEY, order_cols), batch)


def get_live_facts(warehouse: Warehouse) -> LiveFacts:
    """Return the fact history built from the streamed files."""
    keys = ("date_forecast", "province_id", "time_forecast")
    current_schema = {
        name: FACTS_SCHEMA[name] for name in (*keys, "id")
    } | _ARRIVAL_SCHEMA
    return LiveFacts(
        warehouse.table("live_versions", CLEANED_SCHEMA | _ARRIVAL_SCHEMA),
        warehouse.upsert_table(
            "live_winners", current_schema, keys, order=list(_ARRIVAL_SCHEMA)
        ),
    )


def live_hourly_mart(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each hour's latest publishable forecast from the streamed files.

    Rows are ranked by arrival rather than by batch, so writing a batch requires no state.
    """
    schema = HOURLY_MART_SCHEMA | _ARRIVAL_SCHEMA
    keys = (*_DAY_KEY, "time_forecast")
    return warehouse.upsert_table(
        "live_hourly_mart", schema, keys, order=list(_ARRIVAL_SCHEMA)
    )


def live_daily_mart(warehouse: Warehouse) -> UpsertTable:
    """Return the table that aggregates `live_hourly_mart` by province and day."""
    return warehouse.upsert_table("live_daily_mart", DAILY_MART_SCHEMA, _DAY_KEY)


def keep_marts(
    files: DataFrame,
    warehouse: Warehouse,
    rules: Rules,
    clock: Callable[[], datetime] | None = None,
) -> DataStreamWriter:
    """Maintain the live facts and both live marts.

    Each file is cleaned as a separate staging table, so the marts do not depend on how files are
    grouped into batches. If `clock` is given, each batch uses its time instead of `rules.now`.
    """
    per_file_rules = replace(rules, fill_scope=("file_path", *rules.fill_scope))
    live_facts = get_live_facts(warehouse)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        batch_name = f"marts-{batch}"
        batch_rules = (
            replace(per_file_rules, now=get_batch_time(warehouse, batch_name, clock))
            if clock
            else per_file_rules
        )
        staging_df, rejected_lines_df = lines.stage_with_rejects(batch_df)
        run_concurrently(
            warehouse.spark,
            lambda: _extend_description_dim(warehouse, staging_df),
            lambda: warehouse.rejected_lines.append(rejected_lines_df, batch_name),
        )
        dims = warehouse.dimensions()
        cleaned_df, rejected_rows_df = cleaning.clean_with_rejects(
            staging_df, dims, batch_rules, list(_ARRIVAL_SCHEMA)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_rows.append(rejected_rows_df, batch_name),
            lambda: live_facts.append(cleaned_df, batch),
            lambda: _publish_marts(warehouse, cleaned_df, dims, batch_rules, batch),
        )

    return for_each_arrival(files, warehouse, "marts", process_batch)


def _extend_description_dim(warehouse: Warehouse, staging_df: DataFrame) -> None:
    """Add descriptions missing from the original dimension, unless an earlier batch added them.

    Matching patterns against added members too would make the result depend on delivery order.
    """
    current_dim_df = warehouse.descriptions.read()
    original_dim_df = warehouse.input("description_dim")
    unmatched_df = dimensions.new_descriptions(
        cleaning.drop_missing(staging_df), original_dim_df
    )
    existing_names_df = current_dim_df.selectExpr("lower(name_en) AS added")
    new_members_df = unmatched_df.join(
        existing_names_df, F.expr("lower(name_en) = added"), "anti"
    )
    extended_dim = dimensions.extend_dimension(current_dim_df, new_members_df)
    if extended_dim.count:
        warehouse.descriptions.replace(extended_dim.rows)


def _publish_marts(
    warehouse: Warehouse,
    cleaned_df: DataFrame,
    dims: Dimensions,
    rules: Rules,
    batch: int,
) -> None:
    hourly_table = live_hourly_mart(warehouse)
    order_cols = list(_ARRIVAL_SCHEMA)
    mart_df = marts.to_mart_columns(
        marts.denormalize(cleaned_df, dims, rules.english_fallback, order_cols)
    )
    changes_df = hourly_table.upsert(
        last_per_key(marts.mark_available(mart_df), HOUR_KEY, order_cols), batch
    )
    hourly_df = hourly_table.read_among(changes_df.select(*_DAY_KEY).distinct())
    live_daily_mart(warehouse).upsert(
        marts.summarise_days(hourly_df, order_cols), batch
    )
