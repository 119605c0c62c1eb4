"""Bitsets of integers, compact enough to broadcast when the source rows are far too large."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

_BITS_PER_KEY, _MOST_BITS = 16, 1 << 27


def build_bitset(df: DataFrame, value: Column) -> DataFrame:
    """Pack the non-null values of a bigint column into a bitset, one row per non-zero 64-bit word."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_offset(value))
    words = df.where(value.isNotNull()).groupBy(F.shiftright(value, 6).alias("_word"))
    return words.agg(F.bit_or(bit).alias("_bits"))


def flag_members(
    df: DataFrame, value: Column, bitset: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `value` is in a bitset from `build_bitset`."""
    joined = df.join(bitset, F.shiftright(value, 6) == F.col("_word"), "left")
    is_member = F.getbit("_bits", _bit_offset(value)).eqNullSafe(1)
    return joined.withColumn(flag_col, is_member).drop("_word", "_bits")


def sieve(keys: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Build a single-hash Bloom filter on `keys` and return a function that flags possible matches.

    The function adds a named boolean column, with no false negatives and no shuffle. The broadcast
    bitset is capped in size, so the false positive rate exceeds 1/16 beyond eight million keys.
    """
    num_bits = min(_BITS_PER_KEY * (keys.count() + 1), _MOST_BITS)
    key_hash = F.pmod(
        F.xxhash64(*(F.col(name).cast(dtype) for name, dtype in keys.dtypes)), num_bits
    )
    bitset = F.broadcast(materialize(build_bitset(keys, key_hash)))
    return lambda df, flag_col: flag_members(df, key_hash, bitset, flag_col)


def _bit_offset(value: Column) -> Column:
    return value.bitwiseAND(63).cast("int")
