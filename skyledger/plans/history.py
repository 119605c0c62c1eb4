"""Version history and accuracy metrics for hourly forecasts.

No observations are available, so each hour's *final* (last captured) version is the ground truth.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    SECONDS_PER_HOUR,
    timestamp_from_epoch_hours,
    timestamp_from_epoch_seconds,
    epoch_second,
    is_time_of_day,
)
from skyledger.operators.joins import lookup, same
from skyledger.operators.ordered import scan_groups
from skyledger.plans.series import with_forecast_date, with_forecast_hour

SCORED_MEASURES = ("temperature", "feel_like", "humidity", "wind_speed")

_HOUR_KEY = ("province_id", "hour")
_CAPTURE_ORDER = ("captured", "id")


def with_capture_time(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `captured` in epoch seconds, dropping facts without a valid capture date and time."""
    calendar = dates.selectExpr("date_key AS date_record", "full_date AS capture_date")
    valid_facts = facts.where(is_time_of_day("time_record")).join(
        calendar, "date_record"
    )
    return valid_facts.withColumn(
        "captured", epoch_second("capture_date", "time_record")
    )


def timed_versions(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return facts with both a forecast `hour` and a `captured` time, including expired facts."""
    return with_capture_time(with_forecast_hour(facts, dates), dates)


def validity_intervals(versions: DataFrame) -> DataFrame:
    """Return the interval during which each version was the latest capture for its hour."""
    ordered = scan_groups(
        versions.select(*_HOUR_KEY, *_CAPTURE_ORDER, "temperature", "accumulation"),
        _HOUR_KEY,
        _CAPTURE_ORDER,
        number="version_no",
        after={"replaced": "captured"},
    )
    return ordered.select(
        "id",
        "province_id",
        timestamp_from_epoch_hours("hour").alias("forecast_at"),
        F.expr("int(version_no) AS version_no"),
        timestamp_from_epoch_seconds("captured").alias("valid_from"),
        timestamp_from_epoch_seconds("replaced").alias("valid_to"),
        "temperature",
        "accumulation",
    )


def forecasts_at_lead_time(versions: DataFrame, lead_hours: int = 12) -> DataFrame:
    """Return each hour's forecast as of `lead_hours` earlier, or nulls if none existed yet."""
    as_of_version = F.expr(
        f"""max(struct(captured, id, temperature, precipitation, accumulation))
            FILTER (WHERE captured <= (hour - {lead_hours}) * {SECONDS_PER_HOUR}) AS known"""
    )
    hours = versions.groupBy(*_HOUR_KEY).agg(as_of_version)
    return hours.select(
        "province_id",
        timestamp_from_epoch_hours("hour").alias("forecast_at"),
        "known.id",
        timestamp_from_epoch_seconds("known.captured").alias("captured_at"),
        "known.temperature",
        "known.precipitation",
        "known.accumulation",
    )


def stale_overwrites(versions: DataFrame) -> DataFrame:
    """Find hours whose last loaded version is not the most recently captured one."""
    hours = versions.groupBy(*_HOUR_KEY).agg(
        F.expr("max(struct(id, captured, temperature)) AS winner"),
        F.expr("max(struct(captured, id, temperature)) AS freshest"),
    )
    return hours.where("winner.id <> freshest.id").select(
        "province_id",
        timestamp_from_epoch_hours("hour").alias("forecast_at"),
        F.expr("winner.id AS winner_id"),
        F.expr("freshest.id AS freshest_id"),
        F.expr("freshest.captured - winner.captured AS seconds_behind"),
        F.expr("bigint(winner.temperature) - freshest.temperature AS temperature_gap"),
    )


def revisions(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate the changes between consecutively loaded versions by province and day."""
    slot_key = ("province_id", "forecast_date", "time_forecast")
    versions = with_forecast_date(
        facts.where("province_id IS NOT NULL"), dates
    ).selectExpr(
        *slot_key,
        "id",
        "struct(temperature, description_id, accumulation > 0 AS rains) AS new",
    )
    pairs = scan_groups(versions, slot_key, ["id"], before={"old": "new"}).where(
        "old IS NOT NULL"
    )
    temperature_change = "abs(bigint(new.temperature) - old.temperature)"
    return pairs.groupBy("province_id", F.expr("forecast_date AS date_forecast")).agg(
        F.expr("count(*) AS revisions"),
        F.expr(f"avg({temperature_change}) AS mean_temperature_change"),
        F.expr(f"max({temperature_change}) AS max_temperature_change"),
        F.expr(
            "count_if(new.description_id <> old.description_id) AS description_changes"
        ),
        F.expr("count_if(new.rains <> old.rains) AS rain_flips"),
    )


def earlier_versions(
    versions: DataFrame, outcome_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return non-final versions, with the final version's `outcome_cols` in the `final` struct.

    Each row retains its own `outcome_cols` and `extra_cols`, and `lead_hours` is added.
    """
    rows = versions.select(*_HOUR_KEY, *_CAPTURE_ORDER, *outcome_cols, *extra_cols)
    final = F.max_by(F.struct("id", *outcome_cols), F.struct(*_CAPTURE_ORDER)).alias(
        "final"
    )
    return (
        lookup(rows, rows.groupBy(*_HOUR_KEY).agg(final), same(*_HOUR_KEY), "inner")
        .where("id <> final.id")
        .withColumn(
            "lead_hours", F.expr(f"hour - floor(captured / {SECONDS_PER_HOUR})")
        )
    )


def error_by_lead_time(
    versions: DataFrame, measures: Sequence[str] = SCORED_MEASURES
) -> DataFrame:
    """Compute the bias, MAE and RMSE of non-final versions by measure and lead time."""
    error_exprs = (f"double({name}) - final.{name} AS {name}" for name in measures)
    return (
        earlier_versions(versions, measures)
        .selectExpr("lead_hours", *error_exprs)
        .unpivot("lead_hours", None, "measure", "error")
        .where("error IS NOT NULL")
        .groupBy("measure", "lead_hours")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def rain_outcomes(versions: DataFrame) -> DataFrame:
    """The earlier versions with a valid chance of rain, and whether it `rained` in the end."""
    return (
        earlier_versions(versions, ["accumulation"], ["precipitation"])
        .where("precipitation BETWEEN 0 AND 100 AND final.accumulation IS NOT NULL")
        .withColumn("rained", F.expr("final.accumulation > 0"))
    )


def rain_calibration(versions: DataFrame) -> DataFrame:
    """Compare forecast rain probability with rain frequency, in 10-percentage-point bins."""
    bin_expr = F.expr("least(precipitation - precipitation % 10, 90) AS band")
    bins = rain_outcomes(versions).groupBy(bin_expr)
    return bins.agg(
        F.expr("count(*) AS forecasts"),
        F.expr("avg(precipitation) / 100 AS mean_chance"),
        F.expr("avg(int(rained)) AS rain_share"),
        F.expr("avg(power(precipitation - if(rained, 100, 0), 2)) / 10000 AS brier"),
    )
