"""The fact history table, which stores expired versions separately from current ones."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import PARTITION_COLUMN, Table

_EXPIRED_SEPARATOR = "~expired-"


class HistoryTable(Table):
    """A fact table whose partitions are split by `is_expired`.

    Each partition has one folder of current rows, plus one folder for each update that expired
    rows. Most rows are expired, and loading and publishing both skip them. The `Table` methods
    operate on whole partitions and compact the expired folders when they rewrite one.
    """

    def partitions(self) -> set[str]:
        """Return the names of the stored partitions."""
        return set(map(_parse_partition, self.manifest().folders))

    def current_folders(self) -> dict[str, str]:
        """Map each partition to its folder of current rows. The path changes when the rows do."""
        folders = self.manifest().folders
        return {
            name: folders[name] for name in folders if _EXPIRED_SEPARATOR not in name
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return super().read(self._with_expired(partitions))

    def read_current(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the unexpired rows from the given partitions (all if None)."""
        if not self.version():
            return self.read(partitions).where("NOT is_expired")
        return super().read(
            self.current_folders() if partitions is None else partitions
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, /, **metadata
    ) -> None:
        super().replace(rows, self._with_expired(partitions), **metadata)

    def replace_current(
        self, rows: DataFrame, partitions: Collection[str], /, **metadata
    ) -> None:
        """Overwrite the current rows of `partitions`. Expired records in `rows` are appended."""
        if not self.version():
            raise ValueError("the first update must replace the whole history")
        super().replace(rows, partitions, **metadata)

    def lowest(self, rows: DataFrame, column: str) -> dict[str, int]:
        """Return the minimum value of `column` in `rows` for each table partition."""
        return dict(rows.groupBy(self._part()).agg(F.min(column)).collect())

    def _with_expired(self, partitions: Collection[str] | None) -> set[str] | None:
        if partitions is None:
            return None
        requested = set(partitions)
        return requested | {
            name
            for name in self.manifest().folders
            if _parse_partition(name) in requested
        }

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        suffix = F.when(
            F.col("is_expired"), f"{_EXPIRED_SEPARATOR}{uuid.uuid4().hex}"
        ).otherwise("")
        return (
            super()
            ._laid_out(rows)
            .withColumn(PARTITION_COLUMN, F.concat(self._part(), suffix))
        )


def _parse_partition(folder_name: str) -> str:
    return folder_name.partition(_EXPIRED_SEPARATOR)[0]
