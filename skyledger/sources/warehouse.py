"""The warehouse: a collection of tables stored under one root directory."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.schemas import Schema
from skyledger.session import new_scratch_path
from skyledger.sources.buckets import BucketedTable, Buckets
from skyledger.sources.history import HistoryTable
from skyledger.sources.inbox import part_period_sql
from skyledger.sources.inputs import Dimensions, read_input
from skyledger.sources.ledger import ProcessedKeyLedger
from skyledger.sources.tables import Table
from skyledger.sources.upserts import UpsertTable

# One partition per forecast date. Date keys are not validated on load, so they wrap around after
# about eleven years of dates, which bounds the partition count for any input.
_DATE_KEY_BUCKETS = 4096
DATE_PARTITION_SQL = f"pmod(date_forecast, {_DATE_KEY_BUCKETS})"

_Kind = TypeVar("_Kind", bound=Table)


class Warehouse:
    """The tables under `root`, which defaults to a new directory in the cluster's shared storage.

    A table that also exists in `data_dir` is seeded with those rows. `data_dir` is never modified.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or new_scratch_path(spark)

        self.feeds = self._seeded("feed_config", schemas.FEEDS)
        self.links = self._seeded("data_link", schemas.LINKS)
        self.staging = self._seeded(
            "records_staging", schemas.STAGING_WITH_LINEAGE_SCHEMA
        )
        self.descriptions = self._seeded(
            "description_dim", schemas.NAME_DIMENSION_SCHEMA
        )
        layout = {
            "partition": DATE_PARTITION_SQL,
            "cut_by": "id",
            "pushdown": _date_partition_filter,
        }
        self.facts = self._seeded(
            "forecast_records", schemas.FACTS_SCHEMA, HistoryTable, **layout
        )
        self.hourly_mart = self._mart(
            "hourly_mart", schemas.HOURLY_MART_SCHEMA, schemas.HOUR_KEY, 2
        )
        self.daily_mart = self._mart(
            "daily_mart", schemas.DAILY_MART_SCHEMA, schemas.DAY_KEY, 16
        )

        self.consumed_files = self.ledger(
            "consumed_files",
            schemas.CONSUMED_FILES,
            part_period_sql(),
            ("config_id", "address"),
        )
        self.unreadable_files = self.table("unreadable_files", schemas.UNREADABLE_FILES)
        self.cleaned = self.table("cleaned_staging", schemas.CLEANED_SCHEMA)
        self.snapshot = self.table("snapshot", schemas.SNAPSHOT, "date_forecast")
        self.rejected_cards = self.table(
            "rejected_cards", schemas.REJECTED_CARDS_SCHEMA
        )
        self.rejected_lines = self.table(
            "rejected_lines", schemas.REJECTED_LINES_SCHEMA
        )
        self.rejected_rows = self.table("rejected_rows", schemas.REJECTED_ROWS_SCHEMA)
        self.alerts = self.table("alerts", schemas.ALERTS_SCHEMA)
        self.log = self.table("log", schemas.LOG_SCHEMA)

    def input(self, name: str) -> DataFrame:
        """Read an input table from `data_dir`."""
        return read_input(self.spark, self.data_dir, name)

    def dimensions(self) -> Dimensions:
        """Return the dimension tables, including descriptions added by previous loads."""
        return Dimensions(
            provinces=self.input("province_dim"),
            dates=self.input("date_dim"),
            descriptions=self.descriptions.read(),
            winds=self.input("wind_direction_dim"),
        )

    def table(
        self, name: str, schema: Schema, partition: str | None = None, **options
    ) -> Table:
        """Return the named table, for jobs that maintain their own."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition, **options)

    def ledger(
        self, name: str, schema: Schema, period_sql: str, keys: Sequence[str] = ()
    ) -> ProcessedKeyLedger:
        """Return the named ledger of processed keys. `keys` defaults to all columns in `schema`."""
        ledger_table = self.table(name, {**schema, "period": "bigint"})
        return ProcessedKeyLedger(ledger_table, keys or list(schema), period_sql)

    def upsert_table(
        self, name: str, schema: Schema, keys: Sequence[str], **options
    ) -> UpsertTable:
        """Return the named table as a target for streaming upserts."""
        return UpsertTable(
            self.table(name, {**schema, "batch": "bigint"}), keys, **options
        )

    def _seeded(
        self, name: str, schema: Schema, kind: type[_Kind] = Table, **options
    ) -> _Kind:
        read_seed = partial(self.input, name)
        return kind(
            self.spark, f"{self.root}/{name}", schema, seed=read_seed, **options
        )

    def _mart(
        self, name: str, schema: Schema, bucket_keys: Sequence[str], cores: int
    ) -> BucketedTable:
        buckets = Buckets.for_cluster(self.spark, bucket_keys, cores)
        return self._seeded(
            name, schema, BucketedTable, partition="date_forecast", buckets=buckets
        )


def _date_partition_filter(partitions: Collection[str]) -> Column:
    date_key = F.col("date_forecast")
    in_partitions = date_key.isin([int(name) for name in partitions if name.isdigit()])
    return (
        in_partitions
        | date_key.isNull()
        | (date_key < 0)
        | (date_key >= _DATE_KEY_BUCKETS)
    )
