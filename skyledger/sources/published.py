"""Publish marts as Spark catalog tables, which external tools can read and write by name."""

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import get_shuffle_partitions, with_settings
from skyledger.sources.buckets import Buckets, to_sql_literal
from skyledger.sources.files import Folder, literal_path
from skyledger.sources.writers import UNSORTED_WRITE_SETTINGS, has_few_large_partitions

_PARTITION_COLUMN = "date_forecast"
_ROWS_PER_TASK = 400_000


def create_database(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Create a catalog database if it does not exist, in `folder` or at the default location."""
    location = f"LOCATION {to_sql_literal(folder)}" if folder else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({to_sql_literal(name)}) {location}"
    )


@dataclass(frozen=True)
class CatalogMart:
    """A Parquet catalog table, either partitioned by forecast date or unpartitioned.

    New rows are written to a new directory, and the catalog locations are then updated one
    partition at a time. A failed write therefore loses no data, and nothing is deleted.

    Existing bucketing is preserved. Tables created here are not bucketed, since a single file from
    a tool that does not support Spark's bucketing would make them unreadable.
    """

    spark: SparkSession
    database: str
    table: str

    def __post_init__(self):
        if not re.fullmatch(r"\w+(\.\w+)+", self.name):
            raise ValueError(f"{self.name!r} is no plain table name")

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    def aligned(self, source_df: DataFrame) -> DataFrame:
        """Align `source_df` with the table's buckets, if any, so a join won't shuffle the table."""
        create_database(self.spark, self.database)
        buckets = (
            self._layout()[1] if self.spark.catalog.tableExists(self.name) else None
        )
        return buckets.align(source_df) if buckets else source_df

    def stamps(self) -> dict[str, int]:
        """Fingerprint each date partition's files to detect writes by any tool. Reads no rows.

        Returns an empty dict unless every partition has its own directory, named after it.
        """
        create_database(self.spark, self.database)
        if not self.spark.catalog.tableExists(self.name) or not self._layout()[0]:
            return {}
        self.spark.catalog.refreshTable(self.name)
        files = self.spark.table(self.name).inputFiles()
        folders = {unquote(file.rpartition("/")[0]) for file in files}
        names = {folder.rpartition("/")[2] for folder in folders}
        has_standard_layout = len(names) == len(folders) and names <= self._partitions()
        return (
            _fingerprint_partitions(self.spark, folders)
            if folders and has_standard_layout
            else {}
        )

    def publish(
        self,
        transform: Callable[[DataFrame], DataFrame],
        source_df: DataFrame,
        seed_df: DataFrame,
        available_dates: Collection[str] = (),
    ) -> dict[str, int]:
        """Apply `transform` to the date partitions in `source_df` and those with unavailable rows.

        `available_dates` are not checked for unavailable rows. A missing table is initialized from
        `seed_df`. Returns the fingerprints (see `stamps`) of the written partitions, computed
        before they become visible to other tools.
        """
        spark = self.spark
        create_database(spark, self.database)
        database_uri = spark.catalog.getDatabase(self.database).locationUri
        folder = f"{database_uri}/{self.table}-versions/{uuid.uuid4().hex}"
        if not spark.catalog.tableExists(self.name):
            return self._create(
                transform(seed_df),
                folder,
                _count_rows_by_date(source_df, seed_df).values(),
            )

        spark.catalog.refreshTable(self.name)
        target_df, (is_partitioned, buckets), fingerprints = (
            spark.table(self.name),
            self._layout(),
            {},
        )
        if not is_partitioned:
            _write(transform(target_df), folder, None, buckets)
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(folder)}")
        elif affected_dates := _get_affected_dates(
            target_df, source_df, available_dates
        ):
            date_filter = F.col(_PARTITION_COLUMN).isin(
                [F.date_from_unix_date(F.lit(day)) for day in affected_dates]
            )
            _write(
                transform(target_df.where(date_filter)),
                folder,
                _PARTITION_COLUMN,
                buckets,
                affected_dates.values(),
            )
            fingerprints = _fingerprint_partitions(spark, [folder])
            self._point_dates_at(folder)
        spark.catalog.refreshTable(self.name)
        return fingerprints

    def _partitions(self) -> set[str]:
        return {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _layout(self) -> tuple[bool, Buckets | None]:
        """Return whether the table is partitioned, and its bucket spec if it has one."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        table_info = {row.col_name: row.data_type for row in rows}
        provider = table_info.get("Provider", "")
        num_buckets = table_info.get("Num Buckets")
        partition_keys = [
            col.name
            for col in self.spark.catalog.listColumns(self.name)
            if col.isPartition
        ]
        if provider.lower() != "parquet" or partition_keys not in (
            [],
            [_PARTITION_COLUMN],
        ):
            raise ValueError(
                f"{self.name} must be Parquet, partitioned by {_PARTITION_COLUMN} or not at all"
            )
        bucket_keys = re.findall(r"\w+", table_info.get("Bucket Columns", ""))
        return bool(partition_keys), (
            Buckets(bucket_keys, int(num_buckets)) if num_buckets else None
        )

    def _create(
        self, df: DataFrame, folder: str, row_counts: Collection[int]
    ) -> dict[str, int]:
        """Create the table under a staging name and rename it once it is fully populated."""
        _write(df, folder, _PARTITION_COLUMN, None, row_counts)
        fingerprints = _fingerprint_partitions(self.spark, [folder])
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({', '.join(map(' '.join, df.dtypes))}) USING parquet "
            f"PARTITIONED BY ({_PARTITION_COLUMN}) LOCATION {to_sql_literal(folder)}"
        )
        self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
        return fingerprints

    def _point_dates_at(self, folder: str) -> None:
        existing_partitions = self._partitions()
        for name in Folder(self.spark, folder).names():
            partition = f"PARTITION ({_PARTITION_COLUMN} = '{name.partition('=')[2]}')"
            clause = (
                f"{partition} SET"
                if name in existing_partitions
                else f"ADD {partition}"
            )
            location = to_sql_literal(f"{folder}/{name}")
            self.spark.sql(f"ALTER TABLE {self.name} {clause} LOCATION {location}")


def _get_affected_dates(
    target_df: DataFrame, source_df: DataFrame, available_dates: Collection[str]
) -> dict[int, int]:
    unchecked_df = target_df.where(
        ~F.col(_PARTITION_COLUMN).cast("string").isin(*available_dates)
    )
    return _count_rows_by_date(
        source_df, unchecked_df.where("NOT is_available <=> true")
    )


def _count_rows_by_date(left_df: DataFrame, right_df: DataFrame) -> dict[int, int]:
    """Count rows per date across both DataFrames, keyed by days since the Unix epoch."""
    dates_df = left_df.select(_PARTITION_COLUMN).union(
        right_df.select(_PARTITION_COLUMN)
    )
    return dict(dates_df.groupBy(F.unix_date(_PARTITION_COLUMN)).count().collect())


def _fingerprint_partitions(
    spark: SparkSession, folders: Collection[str]
) -> dict[str, int]:
    files_df = spark.read.load(
        [*map(literal_path, folders)], "binaryFile", recursiveFileLookup=True
    )
    partition_date = F.regexp_extract("path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1)
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return dict(files_df.groupBy(partition_date).agg(fingerprint).collect())


def _write(
    df: DataFrame,
    folder: str,
    partition_by: str | None,
    buckets: Buckets | None,
    row_counts: Collection[int] = (),
) -> None:
    """Write Parquet. A few large partitions are written by the merge tasks, without a rebalance."""
    if buckets:
        buckets.write(df, folder, partition_by)
    elif has_few_large_partitions(df.sparkSession, row_counts):
        num_tasks = max(
            get_shuffle_partitions(df.sparkSession), sum(row_counts) // _ROWS_PER_TASK
        )
        settings = UNSORTED_WRITE_SETTINGS | {"spark.sql.shuffle.partitions": num_tasks}
        with_settings(df, settings).write.parquet(folder, partitionBy=partition_by)
    else:
        (df.hint("rebalance", partition_by) if partition_by else df).write.parquet(
            folder, partitionBy=partition_by
        )
