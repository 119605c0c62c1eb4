"""A multiclass backoff classifier that predicts the most frequent label per cell of nested grids.

Each grid adds one feature to the previous one. A row gets the label of its finest cell with enough
training examples, so the model is a table and scoring takes only a few lookups.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup

# Pseudo-count used in feature selection to smooth a cell's counts towards the coarser grid.
_PRIOR_ROWS = 4
_MIN_GAIN = 0.005


def select_features(
    train_df: DataFrame, label_col: str, candidates: Sequence[str], max_rows: int
) -> list[str]:
    """Select the candidate SQL expressions that predict the label, most informative first.

    Runs greedy forward selection on at most `max_rows` examples, stopping when the gain in mean
    leave-one-out log-likelihood falls below `_MIN_GAIN`.
    """
    hashed = (
        F.xxhash64(F.expr(feature)).alias(str(i))
        for i, feature in enumerate(candidates)
    )
    sample = (
        train_df.orderBy(F.xxhash64("id"))
        .limit(max_rows)
        .select(label_col, *hashed)
        .toArrow()
    )
    labels, *values = (pd.factorize(column.to_numpy())[0] for column in sample.columns)
    cells, likelihood, selected = (
        np.zeros_like(labels),
        _sizes(labels) / max(len(labels), 1),
        [],
    )

    def refine(feature_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        finer_cells = _encode_pairs(cells, feature_codes)
        smoothed_counts = (
            _sizes(_encode_pairs(finer_cells, labels)) - 1 + _PRIOR_ROWS * likelihood
        )
        return finer_cells, smoothed_counts / (_sizes(finer_cells) - 1 + _PRIOR_ROWS)

    remaining = dict(zip(candidates, values)) if len(labels) else {}
    while remaining:
        gains = {
            name: np.log(refine(x)[1] / likelihood).mean()
            for name, x in remaining.items()
        }
        best = max(gains, key=gains.get)
        if gains[best] < _MIN_GAIN:
            break
        cells, likelihood = refine(remaining.pop(best))
        selected.append(best)
    return selected


def fit_backoff_model(
    train_df: DataFrame, label_col: str, features: Sequence[str], min_rows: int
) -> DataFrame:
    """Fit on all examples and return the most frequent `label` for each `depth` and `cell`.

    A cell with fewer than `min_rows` rows backs off to the coarser grid, unless it has at least two
    rows and they all share a label. Ties go to the lowest label.
    """
    cells = F.array(
        *(_hash_features(features[:depth]) for depth in range(len(features) + 1))
    )
    counts_df = train_df.groupBy(
        cells.alias("cells"), F.col(label_col).alias("label")
    ).count()
    return (
        counts_df.selectExpr("posexplode(cells) AS (depth, cell)", "label", "count")
        .groupBy("depth", "cell", "label")
        .agg(F.sum("count").alias("rows"))
        .groupBy("depth", "cell")
        .agg(
            F.expr("min(struct(-rows, label)).label AS label"),
            F.expr(f"sum(rows) >= if(count(*) = 1, 2, {min_rows}) AS is_sure"),
        )
        .where("is_sure OR depth = 0")
        .drop("is_sure")
    )


def predict(
    df: DataFrame, model: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the label of each row's finest matching cell in the model."""
    df = df.withColumn(output_col, model.where("depth = 0").select("label").scalar())
    for depth in range(1, len(features) + 1):
        grid_df = model.where(F.col("depth") == depth).drop("depth")
        joined_df = lookup(df, grid_df, {"cell": _hash_features(features[:depth])})
        df = joined_df.withColumn(output_col, F.coalesce("label", output_col)).drop(
            "label"
        )
    return df


def _hash_features(features: Sequence[str]) -> Column:
    """Hash the feature values along with their null flags, since `xxhash64` skips nulls."""
    values = [F.expr(feature) for feature in features]
    return F.xxhash64(F.lit(len(values)), *values, *map(F.isnull, values))


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair of input codes."""
    return pd.factorize(first * (second.max() + 1) + second)[0]


def _sizes(codes: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of rows with the same code."""
    return np.bincount(codes)[codes]
