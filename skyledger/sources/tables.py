"""Parquet tables with atomic updates.

Overwriting Parquet in place loses rows if a job fails midway, and gives a retry no way to detect
completed work. Instead, each update writes to a new folder and then commits a small manifest that
records each partition's folder and the batch that produced the update. Nothing is deleted.
A table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    conform_with_missing_columns,
)
from skyledger.session import get_parquet_codec, get_shuffle_partitions, with_settings
from skyledger.sources.files import Folder, find_last_file_number
from skyledger.sources.writers import UNSORTED_WRITE_SETTINGS, has_few_large_partitions

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The column that writes are partitioned by.
PARTITION_COLUMN = "part"

_SINGLE_PARTITION = "all"


class Manifest(NamedTuple):
    """One table version: each partition's folder, and the commit metadata in `notes`."""

    version: int
    folders: dict[str, str]
    notes: dict


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table.

    `partition` is a SQL expression with bounded cardinality, such as a date. `seed` supplies the
    table's rows until the first write, which persists its own copy.
    `cut_by` names a column used to split a skewed partition into tasks with equal row counts.
    Without it, partitions are split by byte size, which underestimates near-identical rows.
    Finding the split points takes an extra pass, unless `sizes` gives the partition row counts.
    If those show a few large partitions, the rows are written without a shuffle or a sort.
    `pushdown` maps partition names to a looser predicate that can be pushed down to the seed scan.
    Disable `shuffles` if the rows are already grouped by partition.

    Every update accepts keyword `metadata`, which is committed atomically with the rows and kept
    until a later update overwrites it. A value given as an aggregate column is computed as an
    observed metric during the write.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition: str | None = None
    seed: Callable[[], DataFrame] | None = None
    cut_by: str | None = None
    sizes: Mapping[str, int] | None = None
    pushdown: Callable[[Collection[str]], Column] | None = None
    shuffles: bool = True

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty version 0 if the table was never written."""
        version = find_last_file_number(
            lambda number: self._manifests.holds(_manifest_name(number))
        )
        if not version:
            return Manifest(0, {}, {})
        return Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(version)))
        )

    def version(self) -> int:
        """Return the current version, which is the number of committed updates."""
        return self.manifest().version

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest committed metadata value for `key`."""
        return self.manifest().notes.get(key, default)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        version, folders, _ = self.manifest()
        if not version and self.seed:
            seed_df = conform_with_missing_columns(self.seed(), self.schema)
            if partitions is None:
                return seed_df
            seed_df = (
                seed_df.where(self.pushdown(partitions)) if self.pushdown else seed_df
            )
            return seed_df.where(self._part().isin(*partitions))
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        paths = [f"{self.path}/{folders[name]}" for name in sorted(selected)]
        if not paths:
            return conform_with_missing_columns(
                self.spark.range(0).select(), self.schema
            )
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def sizes_of(self, rows: DataFrame, weight: str = "1") -> Counter:
        """Count `rows` per partition, weighting each row by the SQL expression `weight`."""
        return Counter(
            dict(rows.groupBy(self._part()).agg(F.expr(f"sum({weight})")).collect())
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` belong to."""
        return {name for (name,) in rows.select(self._part()).distinct().collect()}

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, /, **metadata
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        base = self.manifest()
        retained = {}
        if partitions is not None:
            retained = {
                name: path
                for name, path in base.folders.items()
                if name not in partitions
            }
            if not base.version and self.seed:
                unchanged_df = self.read().where(~self._part().isin(*partitions))
                rows = rows.unionByName(unchanged_df, allowMissingColumns=True)
        new_folders, metadata = self._write(rows, metadata)
        if conflicts := retained.keys() & new_folders.keys():
            raise ValueError(
                f"rows for partitions that are not being replaced: {sorted(conflicts)}"
            )
        self._commit(base, retained | new_folders, metadata)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        affected_df: DataFrame,
        **metadata,
    ) -> None:
        """Apply `transform` to the stored rows, only in the partitions present in `affected_df`."""
        partitions = self.partitions_of(affected_df) if self.version() else None
        self.replace(transform(self.read(partitions)), partitions, **metadata)

    def append(
        self, rows: DataFrame, batch: str | None = None, /, **metadata
    ) -> DataFrame:
        """Append `rows` as the partition `batch` and return them as stored.

        Appending the same batch again replaces its rows, so retries are idempotent.
        """
        if self.partition or self.seed:
            raise ValueError(
                "only a table without a partition expression or seed is appended to"
            )
        base = self.manifest()
        batch = batch or f"append-{base.version + 1}"
        new_folders, metadata = self._write(rows, metadata)
        self._commit(
            base, base.folders | {batch: new_folders[_SINGLE_PARTITION]}, metadata
        )
        return self.read([batch])

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and failed writes, for retention cleanup."""
        referenced = {
            folder.split("/")[1] for folder in self.manifest().folders.values()
        }
        names = Folder(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    @cached_property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.path}/manifests")

    def _part(self) -> Column:
        return F.expr(f"coalesce(CAST({self.partition} AS STRING), '{NULL_PARTITION}')")

    def _write(self, rows: DataFrame, metadata: dict) -> tuple[dict[str, str], dict]:
        """Write to a new folder. Return each partition's folder and the evaluated metadata."""
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        schema = self.schema
        partition_by = None
        if self.partition:
            rows = self._laid_out(
                rows.withColumn(PARTITION_COLUMN, F.expr(self.partition))
            )
            schema = {**schema, PARTITION_COLUMN: dict(rows.dtypes)[PARTITION_COLUMN]}
            partition_by = PARTITION_COLUMN
        metrics = [
            value.alias(key)
            for key, value in metadata.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        rows = rows.observe(observation, *metrics) if metrics else rows
        self._save(conform_to_schema(rows, schema), path, partition_by)

        metadata = metadata | observation.get if metrics else metadata
        if not self.partition:
            return {_SINGLE_PARTITION: folder}, metadata
        names = Folder(self.spark, path).names()
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }, metadata

    def _save(self, rows: DataFrame, path: str, partition_by: str | None) -> None:
        rows.write.parquet(
            path, partitionBy=partition_by, compression=get_parquet_codec(self.spark)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition so that small partitions produce few files and large ones span many tasks."""
        if not self.shuffles or has_few_large_partitions(
            self.spark, (self.sizes or {}).values()
        ):
            return with_settings(rows, UNSORTED_WRITE_SETTINGS)
        if not self.cut_by:
            return rows.hint("rebalance", PARTITION_COLUMN)
        if self.sizes is None:
            return rows.repartitionByRange(PARTITION_COLUMN, self.cut_by)
        task_size = sum(self.sizes.values()) // get_shuffle_partitions(self.spark) + 1
        salt_buckets = F.lit(1)
        if skewed := {
            name: size for name, size in self.sizes.items() if size > task_size
        }:
            cases = (
                f"WHEN '{name}' THEN {2 * size // task_size}"
                for name, size in skewed.items()
            )
            partition_sql = f"coalesce(string({PARTITION_COLUMN}), '{NULL_PARTITION}')"
            salt_buckets = F.expr(f"CASE {partition_sql} {' '.join(cases)} ELSE 1 END")
        salted_df = rows.withColumn(
            "_cut", F.pmod(F.xxhash64(self.cut_by), salt_buckets)
        )
        return salted_df.hint("rebalance", PARTITION_COLUMN, "_cut")

    def _commit(self, base: Manifest, folders: dict[str, str], metadata: dict) -> None:
        manifest = Manifest(base.version + 1, folders, base.notes | metadata)
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(manifest._asdict())
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
