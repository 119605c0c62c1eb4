"""Training data preparation for Spark ML."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def aggregate_examples(
    df: DataFrame, group_exprs: Sequence[str], **means: str
) -> DataFrame:
    """Aggregate examples by `group_exprs` into a row count (`weight`) and the given `means`.

    With a finite set of groups, every example contributes while the training set size, and so the
    cost of an estimator's repeated passes, stays bounded as the history grows. `group_exprs` and
    `means` are SQL expressions.
    """
    averages = (F.expr(f"avg({value}) AS {name}") for name, value in means.items())
    grouped = df.groupBy(*map(F.expr, group_exprs))
    return materialize(grouped.agg(F.expr("count(*) AS weight"), *averages))


def with_features(df: DataFrame, *expressions: str) -> DataFrame:
    """Add a `features` vector column built from SQL expressions, which must be non-null."""
    values = ", ".join(f"double({expression})" for expression in expressions)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))
