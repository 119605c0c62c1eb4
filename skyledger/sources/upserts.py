"""Keyed merge-on-read tables for streaming jobs. Each batch writes only its changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import last_per_key
from skyledger.sources.tables import Table

_BATCHES_BEFORE_COMPACTION = 32


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Changes are appended; reads return the latest row per key by `order`.

    `table` has an extra `batch` column that is hidden from readers and is the default ordering.
    A row that fails the SQL predicate `shown` acts as a tombstone for its key.

    The table is compacted once the changes outnumber the rows from the last compaction. The
    amortized cost is at most two rows written per change, regardless of table size.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str] = ("batch",)
    shown: str = "true"

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.table.note("batch", -1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.table.read()).drop("batch")

    def read_among(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df`, whose columns must be a prefix of `keys`.

        The first key must have low cardinality, such as a date. Files are sorted by it, so the
        scan skips the row groups of all other values.
        """
        first_key = self.keys[0]
        key_type = self.table.schema[first_key]
        values = keys_df.selectExpr(f"string({first_key})").distinct().collect()
        pruned_df = self.table.read().where(
            F.col(first_key).isin([F.lit(v).cast(key_type) for (v,) in values])
        )
        return self._current(pruned_df.join(keys_df, keys_df.columns, "semi")).drop(
            "batch"
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's changed rows. Rewriting the same batch replaces them."""
        _, folders, metadata = self.table.manifest()
        change_count = metadata.get("changes", 0)
        if len(folders) > _BATCHES_BEFORE_COMPACTION and change_count >= metadata.get(
            "compacted", 0
        ):
            self.compact()
            change_count = 0
        batch_df = changes_df.withColumn("batch", F.lit(batch_id)).sortWithinPartitions(
            self.keys[0]
        )
        progress = {"batch": batch_id, "changes": F.count("*") + change_count}
        return self.table.append(batch_df, f"batch-{batch_id}", **progress)

    def compact(self) -> None:
        """Keep only the current rows, which reduces merge work without changing read results."""
        current_df = self._current(self.table.read()).orderBy(*self.keys)
        self.table.replace(current_df, compacted=F.count("*"), changes=0)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_df = last_per_key(df, self.keys, self.order)
        return latest_df.where(self.shown).select(*self.table.schema)
