"""File pruning: filter a scan on file metadata so Spark does not open the excluded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL for file scans: the source file's modification time, and a hash that changes with the file.
FILE_MTIME_COLUMN = "_metadata.file_modification_time"
FILE_FINGERPRINT_SQL = (
    f"xxhash64(_metadata.file_path, _metadata.file_size, {FILE_MTIME_COLUMN})"
)

# Minute buckets wrap around after about three months, which bounds their number for any file count.
_MINUTE_BUCKETS = 1 << 17


def prune_by_modification_time(
    scan_df: DataFrame, files_df: DataFrame, mtime_column: str
) -> DataFrame | None:
    """Prune the scan to the files in `files_df` by `mtime_column`. Return None if there are none.

    Other files remain only if they are no older than the oldest requested file and share a minute
    bucket with a requested file. One old file thus adds its own minute, not everything since.
    """
    by_minute = files_df.groupBy(F.expr(_minute_bucket_sql(mtime_column)))
    min_mtimes = dict(by_minute.agg(F.unix_micros(F.min(mtime_column))).collect())
    if not min_mtimes:
        return None
    recent_df = scan_df.where(
        f"{FILE_MTIME_COLUMN} >= timestamp_micros({min(min_mtimes.values())})"
    )
    return recent_df.where(
        f"{_minute_bucket_sql(FILE_MTIME_COLUMN)} IN ({', '.join(map(str, sorted(min_mtimes)))})"
    )


def _minute_bucket_sql(timestamp_sql: str) -> str:
    return f"pmod(unix_seconds({timestamp_sql}) div 60, {_MINUTE_BUCKETS})"
