"""Readers for the tables in a corpus directory, and settings for the built-in jobs."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import materialize_as_table
from skyledger.sources.inputs import get_input_path

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"

# Spark redacts a config value from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.skyledger.surrogates.secret"
_PUBLIC_FALLBACK_KEY = "a public key for trial runs"

# The typical Parquet row group size, and the minimum on-disk size that justifies a separate task.
_ROW_GROUP_BYTES = 128 << 20
_PARTITION_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `conversations` table."""
    return spark.read.parquet(get_input_path(data_dir, name))


def read_documents(
    spark: SparkSession, data_dir: str, share_bytes: int = _PARTITION_BYTES
) -> DataFrame:
    """Read `documents`, repartitioning if needed to avoid processing every text in one task.

    Spark cannot split a row group, so a single-file table no larger than a typical row group is
    first rewritten as up to one file per core, each of about `share_bytes` or more. Other tables
    are read in place.
    """
    docs = read_table(spark, data_dir, "documents")
    path = get_input_path(data_dir, "documents")
    files = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .select("length")
        .take(2)
    )
    if len(files) != 1 or not 2 * share_bytes <= files[0].length <= _ROW_GROUP_BYTES:
        return docs
    num_partitions = min(
        spark.sparkContext.defaultParallelism, files[0].length // share_bytes
    )
    return materialize_as_table(docs.repartition(num_partitions))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout split used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for surrogates, or warn and fall back to a public key."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    warnings.warn(
        f"surrogates use a public key; set {SURROGATE_KEY_SETTING}", stacklevel=2
    )
    return _PUBLIC_FALLBACK_KEY
