"""Backfill a streaming job from a stored table."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.files import Folder
from skyledger.sources.inputs import get_input_path
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import catch_up, run_single_batch

BATCH_BYTES = 64 << 30


def replay(
    warehouse: Warehouse,
    table_name: str,
    job: Callable[..., DataStreamWriter],
    columns: Sequence[str] = ("*",),
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
    **options,
) -> None:
    """Run a streaming job with `options` over the selected `columns` of an input table.

    Regardless of file layout or partitioning, each batch reads about 1/`min_batches` of the table,
    capped at `batch_bytes`. The job is stopped after its first batch and restarted from its
    checkpoint, so a job that cannot resume fails fast rather than days into a backfill.
    An interrupted replay resumes where it stopped.
    """
    spark = warehouse.spark
    input_df = warehouse.input(table_name)
    source_path = get_input_path(warehouse.data_dir, table_name)
    total_bytes, max_file_bytes = _get_file_sizes(spark, source_path)
    bytes_per_trigger = max(min(math.ceil(total_bytes / min_batches), batch_bytes), 1)
    if max_file_bytes > bytes_per_trigger:
        folder = Folder(spark, f"{warehouse.root}/replay/{job.__name__}")
        source_path = _split_into_smaller_files(
            input_df.select(*columns),
            folder,
            math.ceil(total_bytes / bytes_per_trigger),
        )
        bytes_per_trigger = min(
            math.ceil(_get_file_sizes(spark, source_path)[0] / min_batches), batch_bytes
        )

    reader = spark.readStream.schema(input_df.schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # By default, a restarted stream skips files more than a week older than the newest one.
    stream = reader.option("maxFileAge", "36500d").parquet(source_path).select(*columns)
    writer = job(stream, warehouse, **options)
    run_single_batch(writer)
    catch_up(writer)


def _get_file_sizes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a table's total size and the size of its largest file, in bytes."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
    ).first()


def _split_into_smaller_files(df: DataFrame, folder: Folder, min_files: int) -> str:
    """Copy `df` into at least `min_files` files and return the path, reusing any existing copy.

    This is needed because a stream cannot split a file across batches.
    """
    if "copy" not in folder.names():
        path = f"{folder.address()}/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files)).parquet(
            path
        )
        folder.publish_text("copy", path)
    return folder.read_text("copy")
