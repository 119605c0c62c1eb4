"""Top-N selection per group that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ordered import scan_groups
from skyledger.session import materialize

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame, group_by: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by ascending `order_by`, with a 1-based `rank`.

    For small limits, Spark's window group limit filters rows in each task before the shuffle. For
    larger limits, large groups are range-partitioned and ranked in parallel. Either way, no single
    task has to sort an entire large group.
    """
    if limit <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
        return df.withColumn("rank", rank).where(F.col("rank") <= limit)
    sort_keys = {f"_order_{index}": expr for index, expr in enumerate(order_by)}
    keyed_df = materialize(df.withColumns(sort_keys))
    ranked_df = scan_groups(
        keyed_df, [group_by], list(sort_keys), number="rank", small_group_rows=1
    )
    top_df = ranked_df.where(F.col("rank") <= limit).drop(*sort_keys)
    return top_df.withColumn("rank", F.col("rank").cast("int"))
