"""Helpers for partitioned writes that avoid a shuffle."""

from collections.abc import Collection

from pyspark.sql import SparkSession

_FEW_PARTITIONS, _FILE_ROWS = 64, 5_000

# A task keeps one file writer open per output directory, and a partition may have two directories.
# By default, or once this limit is exceeded, Spark sorts the task's rows before writing.
UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 2 * _FEW_PARTITIONS + 1
}


def has_few_large_partitions(spark: SparkSession, row_counts: Collection[int]) -> bool:
    """Return whether partitions are few and large enough for every task to fill a file in each."""
    num_files = len(row_counts) * spark.sparkContext.defaultParallelism
    return (
        len(row_counts) <= _FEW_PARTITIONS and sum(row_counts) > num_files * _FILE_ROWS
    )
