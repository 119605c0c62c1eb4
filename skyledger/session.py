"""Spark session setup, with helpers for shared scratch space and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONF = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 16
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Forecast text compresses 20x or more, so even small inputs are worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "256k",
    # By default, file listing runs one task per landing file or partition, up to 10,000.
    _LISTING_PARALLELISM_CONF: "16",
    # Runs and micro-batches repeat the same plans, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with AQE skew handling. Sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("skyledger")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for text-heavy data, unless already configured.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    The setting is read at execution time, so it must remain set. It does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to one task per core instead of per folder, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd, which compresses ids better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def require_shared_path(spark: SparkSession, uri: str) -> None:
    """Raise `ValueError` if a fully qualified URI points to node-local storage on a cluster.

    A local path is accepted only under the configured checkpoint or warehouse directory.
    """
    if uri.startswith("file:") and not _is_local_mode(spark):
        conf_keys = (SHARED_DIR_CONF, "spark.sql.warehouse.dir")
        shared_roots = [
            urlparse(spark.conf.get(key, None) or "none:") for key in conf_keys
        ]
        path = PurePosixPath(urlparse(uri).path)
        if not any(
            root.scheme in ("", "file") and path.is_relative_to(root.path)
            for root in shared_roots
        ):
            raise ValueError(
                f"{uri} is local to one machine; name a folder that all share"
            )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/skyledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, giving iterative jobs accurate size statistics.

    This is slower than `materialize`, but a checkpoint inherits its plan's size estimate, and
    repeated self-joins grow that estimate exponentially until query planning stalls.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Materialize as compressed Parquet, which is much smaller for many rows of short values."""
    return materialize_as_table(rows, get_parquet_codec(rows.sparkSession))


def with_settings(rows: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Rebind `rows` to an isolated session, so `settings` apply without affecting other jobs."""
    return rebind_to_session(copy_session(rows.sparkSession, settings), rows)


def copy_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with `settings` as overrides, sharing its cluster and catalog."""
    new_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in [*inherited_settings, *settings.items()]:
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to `spark` without triggering a job."""
    view = f"skyledger_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to scan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch scan with fewer partitions than cores; larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    skip_repartition = df.isStreaming or df.rdd.getNumPartitions() >= cores
    return df if skip_repartition else df.repartition(cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before an error is raised, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
