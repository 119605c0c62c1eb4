"""Deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordered import SMALL_GROUP_ROWS, hot_group_predicate


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`.

    Partial aggregation leaves one row per key per task before the shuffle, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _last"
    )
    return df.groupBy(*keys).agg(last).selectExpr(*keys, "_last.*")


def reduce_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate hot keys so that every key fits in one task, preserving `last_per_key` results."""
    is_hot = hot_group_predicate(df, keys, SMALL_GROUP_ROWS)
    if is_hot is None:
        return df
    return df.where(~is_hot).unionByName(last_per_key(df.where(is_hot), keys, order_by))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `source` into `target`: insert new keys, fully replace matched rows, keep the rest.

    Keys must be non-null and unique on each side. This is a single join, so no shuffle is needed
    if both sides have the same bucketing.
    """
    value_cols = [name for name in target.columns if name not in keys]
    joined = target.join(
        source.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    updates = {
        name: F.expr(f"if(_new IS NULL, {name}, _new.{name})") for name in value_cols
    }
    return joined.withColumns(updates).select(*target.columns)
