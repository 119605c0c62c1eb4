"""Executor-side listing and reading of landing files on a mounted file system.

Spark's file sources first collect every file's status on the driver, which takes gigabytes for
millions of small files. Here the driver holds only the directory paths.
"""

import math
import os
import re
import sys
import zlib
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCAL_FILE_SCHEME = "file:"

_FILES_PER_TASK = 4_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime bigint, length bigint, content binary"
)
_HIDDEN_FILE_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")
_DATA_FILE_PATTERN = re.compile(r"(?s).*\.csv|part-.*\.txt")


def scan_mounted(
    spark: SparkSession,
    file_counts: Mapping[str, int],
    max_bytes: int,
    opened: str = "",
) -> DataFrame:
    """Scan landing files like `binaryFile`, given a mapping of URIs to approximate file counts.

    Only files whose path matches the `opened` regex are read. `content` is null for all other
    files, and for files that exceed `max_bytes` or cannot be read.
    """
    num_tasks = min(
        math.ceil(sum(file_counts.values()) / _FILES_PER_TASK), len(file_counts)
    )
    paths = [
        os.path.normpath(uri.removeprefix(LOCAL_FILE_SCHEME)) for uri in file_counts
    ]
    paths_rdd = spark.sparkContext.parallelize(paths, max(num_tasks, 1))
    files_rdd = paths_rdd.flatMap(
        partial(_files, max_bytes=max_bytes, opened=re.compile(opened))
    )
    files_df = spark.createDataFrame(files_rdd, _BINARY_FILE_SCHEMA, verifySchema=False)
    return files_df.withColumn(
        "modificationTime", F.timestamp_millis("modificationTime")
    )


def _files(path: str, max_bytes: int, opened: re.Pattern) -> Iterator[tuple]:
    """Recursively yield data files, skipping hidden, empty and missing ones as Spark does."""
    try:
        status = os.stat(path)
        names = os.listdir(path) if os.path.isdir(path) else None
    except (FileNotFoundError, NotADirectoryError):
        return
    if names is not None:
        for name in names:
            if not _HIDDEN_FILE_PATTERN.fullmatch(name):
                yield from _files(f"{path}/{name}", max_bytes, opened)
    elif status.st_size and _DATA_FILE_PATTERN.fullmatch(os.path.basename(path)):
        content = (
            _read_verified_content(path)
            if status.st_size <= max_bytes and opened.search(path)
            else None
        )
        yield LOCAL_FILE_SCHEME + path, status.st_mtime_ns // 1_000_000, status.st_size, content


def _read_verified_content(path: str) -> bytes | None:
    try:
        with open(path, "rb") as file:
            content = file.read()
        return content if _passes_checksum(path, content) else None
    except OSError:
        return None


def _passes_checksum(path: str, content: bytes) -> bool:
    """Check the content against the file's Hadoop `.crc` sidecar, if one exists."""
    folder, name = os.path.split(path)
    crc_path = f"{folder}/.{name}.crc"
    if not os.path.exists(crc_path):
        return True
    with open(crc_path, "rb") as file:
        magic = file.read(4)
        chunk_size = int.from_bytes(file.read(4))
        checksums = file.read()
    if magic != b"crc\0" or not chunk_size:
        return True
    chunks = (
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    )
    return checksums.startswith(
        b"".join(zlib.crc32(chunk).to_bytes(4) for chunk in chunks)
    )
