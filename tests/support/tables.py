"""Helpers for building input tables, running reference SQL and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from skyledger.queries.catalog import expected_sql
from skyledger.schemas import to_ddl
from skyledger.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(20,2)": pa.decimal128(20, 2),
    "array<int>": pa.list_(pa.int32()),
}


def arrow(rows, schema) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(dicts, pa.schema(fields))


def make_df(spark, rows, **schema) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), to_ddl(schema))


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(arrow(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class Database:
    """In-memory DuckDB database with its own copy of the input tables."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect(config={"threads": 2})
        for name in INPUT_SCHEMAS:
            self.put(name, pq.read_table(f"{data_dir}/{name}.parquet"))

    def put(self, name: str, table: pa.Table) -> None:
        self._connection.register("given", table.select(list(INPUT_SCHEMAS[name])))
        self._connection.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")

    def sql(self, query: str) -> pa.Table:
        return self._connection.sql(query).to_arrow_table()

    def expected(self, query_name: str) -> pa.Table:
        return self.sql(expected_sql(query_name))


def as_dicts(rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order. Only the columns of `actual` are compared."""
    actual = as_dicts(actual)
    expected = as_dicts(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []

    def sort_key(row):
        non_float_values = [
            repr(row[name]) for name in columns if not isinstance(row[name], float)
        ]
        return non_float_values, [
            row[name] for name in columns if isinstance(row[name], float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: expected_row[name]
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"{actual_row} should have {differences}"


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
