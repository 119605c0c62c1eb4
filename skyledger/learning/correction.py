"""Models that correct an early forecast towards the final version for the same hour.

Each trains on the forecast dates before `cutoff` and returns predictions for the remaining
non-final versions.
"""

from datetime import date

from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.learning.examples import aggregate_examples, with_features
from skyledger.learning.registry import TrainingRun
from skyledger.plans import history
from skyledger.rules import VALID_TEMPERATURE_RANGE
from skyledger.session import materialize, run_concurrently
from skyledger.sources.warehouse import Warehouse

# Errors grow with lead time, at a rate that depends on the time of day.
_DRIFT_FEATURES = (
    "ahead",
    "ahead * sin(radians(15 * clock))",
    "ahead * cos(radians(15 * clock))",
)


def learn_temperature_correction(
    warehouse: Warehouse, cutoff: date, max_drift_hours: int = 48
) -> DataFrame:
    """Predict the final temperature by removing the learned drift from an earlier forecast.

    Lead time is capped at `max_drift_hours`, so that a mistyped date neither skews the fit nor
    gets a huge correction. Rows over the cap are kept.
    """

    def build_examples(versions_df: DataFrame) -> DataFrame:
        return (
            history.earlier_versions(versions_df, ["temperature"])
            .where(
                f"temperature {VALID_TEMPERATURE_RANGE} AND final.temperature {VALID_TEMPERATURE_RANGE}"
            )
            .selectExpr(
                "*",
                "final.temperature AS final_temperature",
                f"greatest(0, least(lead_hours, {max_drift_hours})) AS ahead",
                "pmod(hour, 24) AS clock",
            )
        )

    train_versions, test_versions = _train_test_split(warehouse, cutoff)
    # Count each lead time once per slot, so a frequently captured slot cannot skew the fit.
    errors = build_examples(train_versions).groupBy(
        "province_id", "hour", "ahead", "clock"
    )
    errors = errors.agg(F.expr("avg(final_temperature - temperature) AS error"))
    train_df, test_df = run_concurrently(
        warehouse.spark,
        lambda: aggregate_examples(errors, ["ahead", "clock"], label="error"),
        lambda: materialize(build_examples(test_versions)),
    )
    run = TrainingRun(warehouse, "temperature_correction")
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            solver="normal", weightCol="weight", regParam=1e-4
        )
        model = regression.fit(with_features(train_df, *_DRIFT_FEATURES))
        scored_df = run.store(model).transform(with_features(test_df, *_DRIFT_FEATURES))
    result_df = scored_df.selectExpr(
        "id",
        "temperature",
        "final_temperature",
        "temperature + prediction AS predicted",
    )
    run.report(
        result_df,
        "mean absolute error",
        score="abs(predicted - final_temperature)",
        baseline="abs(temperature - final_temperature)",
    )
    return result_df


def learn_rain_chance(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Calibrate the stated chance of rain by isotonic regression on how often it came true."""

    def build_examples(versions_df: DataFrame) -> DataFrame:
        return history.rain_outcomes(versions_df).selectExpr(
            "id", "precipitation", "rained", "precipitation / 100 AS stated"
        )

    train_versions, test_versions = _train_test_split(warehouse, cutoff)
    train_df, test_df = run_concurrently(
        warehouse.spark,
        lambda: aggregate_examples(
            build_examples(train_versions), ["stated"], label="int(rained)"
        ),
        lambda: materialize(build_examples(test_versions)),
    )
    run = TrainingRun(warehouse, "rain_chance")
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.col("stated"))
    else:
        model = IsotonicRegression(featuresCol="stated", weightCol="weight").fit(
            train_df
        )
        scored_df = run.store(model).transform(test_df)
    run.report(
        scored_df,
        "Brier score",
        score="power(prediction - int(rained), 2)",
        baseline="power(stated - int(rained), 2)",
    )
    return scored_df.selectExpr(
        "id", "precipitation", "rained", "prediction AS probability"
    )


def _train_test_split(
    warehouse: Warehouse, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into train (before `cutoff`) and test sets, keeping each hour's versions together."""
    versions_df = history.timed_versions(
        warehouse.facts.read(), warehouse.input("date_dim")
    )
    is_training = F.col("forecast_date") < cutoff
    return versions_df.where(is_training), versions_df.where(~is_training)
