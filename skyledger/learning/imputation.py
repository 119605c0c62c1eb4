"""Models that impute a fact's missing value from its other measurements.

Each trains on the forecast dates before `cutoff` and returns predictions for all other rows.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.learning import backoff
from skyledger.learning.examples import aggregate_examples, with_features
from skyledger.learning.registry import TrainingRun
from skyledger.plans.series import with_forecast_date
from skyledger.rules import VALID_TEMPERATURE_RANGE
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse

_FEEL_FEATURES = (
    "temperature",
    *(f"greatest(temperature - {knot}, 0)" for knot in (10, 20, 30)),
    "humidity",
    # Water vapour pressure in hPa (Magnus formula), the humidity term of apparent temperature.
    "humidity / 100 * 6.105d * exp(17.27d * temperature / (237.7d + temperature))",
    "greatest(temperature - 20, 0) * humidity",
    "is_real_wind",
    "wind",
    "greatest(wind - 10, 0)",
    "wind * temperature",
    "sun",
)

# Candidate features for predicting the description, each with the bin widths to try.
_SKY_BIN_WIDTHS = {
    "temperature": (10, 3, 1),
    "feel_like": (10, 3, 1),
    "wind_speed": (15, 5, 1),
    "humidity": (20, 5, 1),
    "uv_index": (3, 1),
    "cloud_cover": (20, 10, 5, 1),
    "precipitation": (20, 5, 1),
    "ceil(sqrt(3 * abs(accumulation)))": (1,),
    "accumulation * 100": (1,),
    "try_cast(substring_index(time_forecast, ':', 1) AS int)": (6, 1),
}


def learn_feel_like(
    warehouse: Warehouse,
    cutoff: date,
    max_wind_speed: int = 60,
    max_temp_diff: int = 30,
) -> DataFrame:
    """Predict apparent temperature as the temperature plus a regression on other measurements.

    A wind speed above `max_wind_speed` is usually missing a decimal point and is flagged as
    invalid. In training, apparent temperature is clipped to within `max_temp_diff` degrees of the
    air temperature, so that a corrupt value cannot skew the fit. Neither limit drops rows.
    """
    is_valid_wind = f"wind_speed BETWEEN 0 AND {max_wind_speed}"
    valid_df = _read_facts_with_date(warehouse).where(
        f"temperature {VALID_TEMPERATURE_RANGE} AND humidity BETWEEN 0 AND 100 AND wind_speed IS NOT NULL"
    )
    df = valid_df.selectExpr(
        "*",
        f"{is_valid_wind} AS is_real_wind",
        f"if({is_valid_wind}, wind_speed, 0) AS wind",
        "if(uv_index BETWEEN 0 AND 11, uv_index, 0) AS sun",
    )
    is_training = (F.col("forecast_date") < cutoff) & F.isnotnull("feel_like")
    train_df = aggregate_examples(
        df.where(is_training),
        ["temperature", "is_real_wind", "humidity div 5", "wind div 3", "sun div 3"],
        humidity="humidity",
        wind="wind",
        sun="sun",
        label=f"greatest(-{max_temp_diff}, least({max_temp_diff}, double(feel_like) - temperature))",
    )

    run = TrainingRun(warehouse, "feel_like")
    test_df = df.where(~is_training)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            solver="normal", weightCol="weight", regParam=1e-4
        )
        model = regression.fit(with_features(train_df, *_FEEL_FEATURES))
        scored_df = run.store(model).transform(with_features(test_df, *_FEEL_FEATURES))
    scored_df = materialize(
        scored_df.select("id", "temperature", "feel_like", "prediction")
    )
    run.report(
        scored_df,
        "mean absolute error",
        score="abs(temperature + prediction - feel_like)",
        baseline="abs(double(temperature) - feel_like)",
    )
    return scored_df.selectExpr(
        "id", "feel_like AS actual", "temperature + prediction AS predicted"
    )


def learn_description(
    warehouse: Warehouse, cutoff: date, max_rows: int = 50_000, min_cell_rows: int = 5
) -> DataFrame:
    """Predict the most frequent description for similar measurements.

    Only descriptions with a local name (`name_vi`) are used as labels. Feature selection uses at
    most `max_rows` labelled rows. Label counts per cell are then computed over all training rows,
    regardless of the number of descriptions.
    """
    labels = (
        warehouse.descriptions.read()
        .where("name_vi IS NOT NULL")
        .selectExpr("id AS actual_id")
    )
    df = _read_facts_with_date(warehouse).join(
        labels, F.expr("description_id = actual_id"), "left"
    )
    is_training = (F.col("forecast_date") < cutoff) & F.isnotnull("actual_id")
    train_df = df.where(is_training)
    test_df = df.where(~is_training)

    candidates = [
        f"floor({expr} / {width})"
        for expr, widths in _SKY_BIN_WIDTHS.items()
        for width in widths
    ]
    features = backoff.select_features(train_df, "actual_id", candidates, max_rows)
    run = TrainingRun(warehouse, "description")
    cells_df = backoff.fit_backoff_model(train_df, "actual_id", features, min_cell_rows)
    model = run.store_table(cells_df, readings=features)

    scored_df = backoff.predict(
        test_df, model.read(), model.note("readings"), "predicted_id"
    )
    result_df = materialize(scored_df.select("id", "actual_id", "predicted_id"))
    run.report(
        backoff.predict(result_df, model.read(), [], "usual_id"),
        "accuracy",
        score="int(actual_id = predicted_id)",
        baseline="int(actual_id = usual_id)",
    )
    return result_df


def _read_facts_with_date(warehouse: Warehouse) -> DataFrame:
    return with_forecast_date(warehouse.facts.read(), warehouse.input("date_dim"))
