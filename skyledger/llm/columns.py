"""Small helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a top-level column, quoting its name so that special characters are literal."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(values: Column) -> Column:
    """Compute the prefix sums of a numeric array in O(n log n) with a Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def scan(numbers: Column) -> Column:
        last_step = F.floor(F.log2(F.size(numbers) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), numbers, add_shifted)

    return let(values, scan)


def interleave(gaps: Column, parts: Column) -> Column:
    """Concatenate `gaps` and `parts` alternately, starting with a gap, until both are exhausted."""
    return F.array_join(
        F.zip_with(gaps, parts, lambda gap, part: F.concat_ws("", gap, part)), ""
    )
