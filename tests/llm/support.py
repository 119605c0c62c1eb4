"""Helpers and small tables for the corpus tests. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "1234 5678 !!!",
    "a",
    "One two",
    "\x00nul\x00 inside",
    "﻿marked   text with odd breaks\x85",
    "İstanbul STRAẞE ǅ ΟΔΟΣ",
    "漢字だけの文。😀👩‍👩‍👧",
    "back\\slash $1 `tick` 'quote' \"double\" %s <s></s> <|endoftext|>",
]


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, texts) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by `key`, with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key] or 0)
    )


def generate_prose(
    seed: int, num_words: int, syllables: str = "ta ke ri mo nu sel van dor pi lu"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return the sorted rows."""
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return sorted(connection.sql(query).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
