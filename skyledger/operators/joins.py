"""Join a large table to a smaller one that may still be too large to broadcast."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

BROADCAST_BYTES = 32 << 20


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to a lookup table with unique keys, and drop the lookup's key columns.

    `on` maps each join key of `lookup_df` to an expression over `df`. Spark broadcasts the lookup
    table if it is small enough. Otherwise, adaptive query execution splits skewed partitions, but
    only if both sides come directly from a shuffle, which a table just aggregated by its key does
    not. Null-safe equality forces a new shuffle, keeping the skew join optimization available.
    """
    left_keys = {f"_wanted_{name}": value for name, value in on.items()}
    right_keys = {name: f"_offered_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"_wanted_{name} <=> _offered_{name}" for name in on)
    )
    joined = df.withColumns(left_keys).join(
        lookup_df.withColumnsRenamed(right_keys), condition, how
    )
    return joined.drop(*left_keys, *right_keys.values())


def same(*names: str) -> dict[str, Column]:
    """Build the `on` mapping for a `lookup` whose join keys have the same names on both sides."""
    return {name: F.col(name) for name in names}


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize `df` and mark it for broadcast only if its measured size is within `max_bytes`.

    Spark overestimates the size of an aggregate of a large table, and would shuffle the other side
    of the join before learning the actual size. Columns must be scalars or numeric arrays.
    """
    return prepare_broadcast(df, max_bytes)[0]


def prepare_broadcast(df: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Return the result of `broadcast_if_small` and whether it will be broadcast."""
    df = materialize(df)
    row_size_sql = " + ".join(_width(name, dtype) for name, dtype in df.dtypes)
    size_bytes = df.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    return (
        (F.broadcast(df), True)
        if size_bytes <= max_bytes
        else (df.hint("merge"), False)
    )


def _width(name: str, dtype: str) -> str:
    """Return SQL that estimates the size of a column value in bytes."""
    if dtype == "string":
        return f"8 + coalesce(octet_length({name}), 0)"
    if dtype.startswith("array"):
        return f"16 + 8L * coalesce(array_size({name}), 0)"
    return "8"
