"""Marts bucketed by key, so that an upsert does not shuffle the existing data.

Spark only treats files as bucketed if the catalog declares them so. Folders are therefore written
and scanned through temporary external tables, which can be dropped without deleting any files.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import to_ddl
from skyledger.session import get_parquet_codec, get_shuffle_partitions, with_settings
from skyledger.sources.files import Folder
from skyledger.sources.tables import PARTITION_COLUMN, Table
from skyledger.sources.writers import UNSORTED_WRITE_SETTINGS

_MOST_BUCKETS = 4096
_REBUCKET_FACTOR = 4
# An upsert sorts each bucket in a single task, using about 1 KB per row.
_BUCKET_ROWS = 200_000


@dataclass(frozen=True)
class Buckets:
    """A bucket spec that hashes rows by `keys` into `count` buckets.

    *Coarse* buckets hash only the first `leading` keys, co-locating rows that share that prefix.
    """

    keys: Sequence[str]
    count: int
    leading: int | None = None

    @classmethod
    def for_cluster(
        cls, spark: SparkSession, keys: Sequence[str], cores_per_bucket: int
    ) -> "Buckets":
        """Derive the bucket count from the cluster's cores. An upsert runs one task per bucket."""
        count = spark.sparkContext.defaultParallelism // cores_per_bucket
        return cls(keys, min(max(count, 2), _MOST_BUCKETS))

    @property
    def hashed(self) -> Sequence[str]:
        """The key columns hashed to assign a row to a bucket."""
        return self.keys[: self.leading]

    def holding(self, rows: int) -> "Buckets":
        """Return a copy with the bucket count increased if the given row count requires it."""
        return replace(
            self, count=max(self.count, min(rows // _BUCKET_ROWS, _MOST_BUCKETS))
        )

    def clause(self) -> str:
        """Return the `CLUSTERED BY` clause for `CREATE TABLE`."""
        return f"CLUSTERED BY ({', '.join(self.hashed)}) INTO {self.count} BUCKETS"

    def align(self, rows: DataFrame) -> DataFrame:
        """Shuffle `rows` into one partition per bucket, co-partitioned with the stored data."""
        return rows.repartition(self.count, *self.hashed)

    def in_own_tasks(self, rows: DataFrame) -> DataFrame:
        """Configure `rows` so that shuffles on the keys match the buckets and writes do not sort."""
        settings = UNSORTED_WRITE_SETTINGS | {
            "spark.sql.shuffle.partitions": self.count
        }
        if self.leading:
            settings["spark.sql.requireAllClusterKeysForCoPartition"] = "false"
        return with_settings(rows, settings)

    def write(self, rows: DataFrame, folder: str, partition_by: str | None) -> None:
        """Write bucketed Parquet to a new folder. Each file name includes its bucket id."""
        spark = rows.sparkSession
        writer = rows.write.bucketBy(self.count, *self.hashed)
        writer = writer.option("compression", get_parquet_codec(spark))
        path = Folder(spark, folder).address()
        with _temporary_table(spark) as name:
            writer.saveAsTable(name, "parquet", partitionBy=partition_by, path=path)


@dataclass(frozen=True)
class BucketedTable(Table):
    """A partitioned and bucketed table.

    The stored bucket count is kept until `buckets`, or the row count of the largest write, requires
    four times as many. The next `merge` then rebuckets the whole table, so a table that started
    small or on a small cluster is not permanently limited to a few tasks.
    """

    buckets: Buckets | None = None

    def aligned(self, source_df: DataFrame) -> DataFrame:
        """Co-partition `source_df` for the key join in `merge`, unless rebucketing is due."""
        return (
            self._stored_buckets().align(source_df)
            if self._keeps_buckets()
            else source_df
        )

    def coarse_buckets(self) -> Buckets | None:
        """Return the bucket spec for the next `merge` if it is coarse, otherwise None.

        Grouping by the full key does not co-partition rows with coarse buckets.
        """
        if self._keeps_buckets():
            return self._stored_buckets() if self.note("leading_keys") else None
        return self._wanted_buckets() if self.buckets.leading else None

    def merge(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None,
        **metadata,
    ) -> None:
        """Rewrite the given partitions (all if None) by applying `transform` bucket by bucket.

        Stored rows are not shuffled if `transform` only joins them to `aligned` rows. It must leave
        rows of other partitions unchanged, since it receives the whole table when rebucketing.
        """
        if not self._keeps_buckets():
            self._merge_into_new_buckets(transform, metadata)
            return
        with self._scan(partitions) as existing_df:
            rows, buckets = transform(existing_df), self._stored_buckets()
            if (
                buckets.leading
                or self.note("most_rows", 0) > _REBUCKET_FACTOR * _BUCKET_ROWS
            ):
                rows = buckets.in_own_tasks(rows)
            replace(self, shuffles=False).replace(rows, partitions, **metadata)

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, /, **metadata
    ) -> None:
        self._replace_in(self._stored_buckets(), rows, partitions, metadata)

    def _merge_into_new_buckets(
        self, transform: Callable[[DataFrame], DataFrame], metadata: dict
    ) -> None:
        """Apply `transform` to the whole table and rebucket the result.

        With coarse buckets or at least one bucket per core, the write reuses the join's shuffle.
        """
        buckets = self._wanted_buckets()
        if (
            not buckets.leading
            and buckets.count < self.spark.sparkContext.defaultParallelism
        ):
            self._replace_in(buckets, transform(self.read()), None, metadata)
        else:
            rows = buckets.in_own_tasks(transform(buckets.align(self.read())))
            replace(self, shuffles=False)._replace_in(buckets, rows, None, metadata)

    def _replace_in(
        self,
        buckets: Buckets,
        rows: DataFrame,
        partitions: Collection[str] | None,
        metadata: dict,
    ) -> None:
        max_rows = F.greatest(F.count("*"), F.lit(self.note("most_rows", 0)))
        layout = {"buckets": buckets.count, "leading_keys": buckets.leading}
        metadata = metadata | layout | {"most_rows": max_rows}
        Table.replace(replace(self, buckets=buckets), rows, partitions, **metadata)

    @contextmanager
    def _scan(self, partitions: Collection[str] | None) -> Iterator[DataFrame]:
        folders = self.manifest().folders
        table_uri = Folder(self.spark, self.path).address()
        partition_specs = [
            f"PARTITION ({PARTITION_COLUMN} = {index}) LOCATION {to_sql_literal(f'{table_uri}/{folders[name]}')}"
            for index, name in enumerate(folders)
            if partitions is None or name in partitions
        ]
        with _temporary_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({to_ddl(self.schema)}, {PARTITION_COLUMN} int) USING parquet "
                f"PARTITIONED BY ({PARTITION_COLUMN}) {self._stored_buckets().clause()} LOCATION {to_sql_literal(table_uri)}"
            )
            if partition_specs:
                self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield self.spark.table(table).drop(PARTITION_COLUMN)

    def _keeps_buckets(self) -> bool:
        stored_count = self.note("buckets")
        return (
            bool(stored_count)
            and self._wanted_buckets().count < _REBUCKET_FACTOR * stored_count
        )

    def _wanted_buckets(self) -> Buckets:
        max_rows = self.note("most_rows")
        return self.buckets.holding(
            self.read().count() if max_rows is None else max_rows
        )

    def _stored_buckets(self) -> Buckets:
        stored_count = self.note("buckets")
        if not stored_count:
            return self._wanted_buckets()
        return replace(
            self.buckets, count=stored_count, leading=self.note("leading_keys")
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition to write one file per bucket per partition, using all cores."""
        if not self.shuffles:
            return rows
        bucket_id = F.pmod(F.hash(*self.buckets.hashed), F.lit(self.buckets.count))
        return rows.repartition(
            max(get_shuffle_partitions(self.spark), self.buckets.count),
            PARTITION_COLUMN,
            bucket_id,
        )

    def _save(self, rows: DataFrame, path: str, partition_by: str | None) -> None:
        self.buckets.write(rows, path, partition_by)


def to_sql_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.skyledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
