"""Hourly time series transformations over each province's current forecast.

`current_hours` aggregates the facts to one row per province and hour. This bounds each series
by the size of the calendar, regardless of how many versions a province has, so the other
functions here can safely use windows partitioned by province.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    timestamp_from_epoch_hours,
    epoch_hour,
    is_whole_hour,
)
from skyledger.operators.keyed import last_per_key
from skyledger.operators.nearest import find_earlier_neighbours
from skyledger.plans.facts import current_rows
from skyledger.schemas import MEASURES
from skyledger.session import materialize

_READING_COLUMNS = (*MEASURES, "wind_speed", "accumulation", "description_id")


def with_forecast_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `forecast_date` from the date dimension, dropping unmatched facts."""
    date_lookup = dates.selectExpr(
        "date_key AS date_forecast", "full_date AS forecast_date"
    )
    return facts.join(date_lookup, "date_forecast")


def with_forecast_hour(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the epoch `hour`, keeping facts with a province, a known date and a valid whole hour."""
    valid_facts = facts.where("province_id IS NOT NULL").where(
        is_whole_hour("time_forecast")
    )
    hour = epoch_hour("forecast_date", "time_forecast")
    return with_forecast_date(valid_facts, dates).withColumn("hour", hour)


def current_hours(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the readings of the latest unexpired version per `province_id` and `hour`."""
    return (
        with_forecast_hour(current_rows(facts), dates)
        .groupBy("province_id", "forecast_date", "hour")
        .agg(*(F.expr(f"max_by({name}, id) AS {name}") for name in _READING_COLUMNS))
    )


def coverage_gaps(hourly_df: DataFrame) -> DataFrame:
    """Find the ranges of missing hours between consecutive rows of each province."""
    intervals = hourly_df.select(
        "province_id",
        "hour",
        F.lead("hour").over(_province_time_window()).alias("next_hour"),
    )
    return intervals.where("next_hour > hour + 1").select(
        "province_id",
        timestamp_from_epoch_hours(F.expr("hour + 1")).alias("gap_start"),
        timestamp_from_epoch_hours(F.expr("next_hour - 1")).alias("gap_end"),
        F.expr("next_hour - hour - 1 AS missing_hours"),
    )


def interpolate_temperature(
    hourly_df: DataFrame, max_interval_hours: int = 24
) -> DataFrame:
    """Linearly interpolate between known temperatures at most `max_interval_hours` apart."""
    known_temperatures = hourly_df.where("temperature IS NOT NULL").selectExpr(
        "province_id", "hour", "double(temperature) AS start"
    )
    intervals = known_temperatures.withColumns(
        {
            "step": F.lead("hour").over(_province_time_window()) - F.col("hour"),
            "end": F.lead("start").over(_province_time_window()),
        }
    )
    offsets = F.expr(
        f"explode(sequence(0, if(step <= {max_interval_hours}, step - 1, 0)))"
    )
    return intervals.withColumn("offset", offsets).select(
        "province_id",
        timestamp_from_epoch_hours(F.expr("hour + offset")).alias("forecast_at"),
        F.expr(
            "if(offset = 0, start, start + (end - start) * offset / step) AS temperature"
        ),
        F.expr("offset > 0 AS is_filled"),
    )


def rolling_rainfall(
    hourly_df: DataFrame, window_sizes: tuple[int, ...] = (6, 24, 72)
) -> DataFrame:
    """Compute rolling rainfall sums and non-null counts for each window size, given in hours.

    Each result is the difference of two running totals, so cost is independent of window size.
    """
    rainfall = hourly_df.selectExpr(
        "province_id", "hour", "bigint(accumulation * 100) AS hundredths"
    )

    def compute_rolling_total(agg_name: str, size: int) -> Column:
        agg_expr = F.expr(f"{agg_name}(hundredths)")
        running_total = agg_expr.over(
            _province_time_window().rangeBetween(Window.unboundedPreceding, 0)
        )
        total_before_window = agg_expr.over(
            _province_time_window().rangeBetween(Window.unboundedPreceding, -size)
        )
        return running_total - F.coalesce(total_before_window, F.lit(0))

    sums = {
        f"rain_{size}h": compute_rolling_total("sum", size) for size in window_sizes
    }
    counts = {
        f"hours_known_{size}h": compute_rolling_total("count", size)
        for size in window_sizes
    }
    amounts = (
        F.expr(
            f"CAST(if({count_col} > 0, {sum_col} * 0.01, NULL) AS decimal(20,2)) AS {sum_col}"
        )
        for sum_col, count_col in zip(sums, counts)
    )
    return rainfall.withColumns(sums | counts).select(
        "province_id",
        timestamp_from_epoch_hours("hour").alias("forecast_at"),
        *amounts,
        *counts,
    )


def heat_spells(
    hourly_df: DataFrame, threshold: int = 35, min_hours: int = 3
) -> DataFrame:
    """Find periods of at least `min_hours` consecutive hours with `feel_like >= threshold`."""
    hot_hours = hourly_df.where(f"feel_like >= {threshold}")
    spells = (
        hot_hours.withColumn(
            "spell", F.col("hour") - F.row_number().over(_province_time_window())
        )
        .groupBy("province_id", "spell")
        .agg(
            timestamp_from_epoch_hours(F.min("hour")).alias("spell_start"),
            timestamp_from_epoch_hours(F.max("hour")).alias("spell_end"),
            F.expr("count(*) AS hours"),
            F.expr("max(feel_like) AS peak_feel_like"),
            timestamp_from_epoch_hours(
                F.expr("max_by(hour, struct(feel_like, -hour))")
            ).alias("peak_at"),
        )
    )
    return spells.where(f"hours >= {min_hours}").drop("spell")


def daily_conditions(hourly_df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Aggregate min/max readings and the most frequent description per province and day."""
    description_lookup = descriptions.selectExpr(
        "id AS description_id", "coalesce(name_vi, name_en) AS name"
    )
    aggregations = {
        "min_temperature": (F.min, "temperature"),
        "max_temperature": (F.max, "temperature"),
        "max_wind_speed": (F.max, "wind_speed"),
        "max_uv_index": (F.max, "uv_index"),
    }
    description_stats = (
        hourly_df.join(description_lookup, "description_id", "left")
        .groupBy("province_id", "forecast_date", "name")
        .agg(
            F.expr("count(*) AS name_hours"),
            *(
                agg_func(source_col).alias(name)
                for name, (agg_func, source_col) in aggregations.items()
            ),
        )
    )
    non_null_filter = "FILTER (WHERE name IS NOT NULL)"
    return description_stats.groupBy(
        "province_id", F.expr("forecast_date AS date_forecast")
    ).agg(
        F.expr("sum(name_hours) AS hours"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()),
        F.expr(
            f"min_by(name, struct(-name_hours, name)) {non_null_filter} AS description"
        ),
        F.expr(f"coalesce(max(name_hours) {non_null_filter}, 0) AS description_hours"),
    )


def wettest_provinces(
    hourly_df: DataFrame, provinces: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` provinces by rainfall, excluding dry and unknown provinces."""
    daily_totals = hourly_df.groupBy(
        "province_id", F.expr("forecast_date AS date_forecast")
    ).agg(
        F.expr("sum(accumulation) AS total_accumulation"),
        F.expr("count_if(accumulation > 0) AS rain_hours"),
    )
    date_window = Window.partitionBy("date_forecast")
    rank_window = date_window.orderBy(F.desc("total_accumulation"), "province_id")
    return (
        daily_totals.where("total_accumulation > 0")
        .join(
            provinces.selectExpr("id AS province_id", "name_vi AS province_name"),
            "province_id",
        )
        .withColumn("place", F.row_number().over(rank_window))
        # Spark applies this limit in every task before the shuffle by date.
        .where(f"place <= {top_n}")
        .selectExpr(
            "date_forecast",
            "place",
            "province_id",
            "province_name",
            "total_accumulation",
            "rain_hours",
        )
    )


def day_profiles(readings: DataFrame, *keys: str) -> DataFrame:
    """Collect an hour-ordered temperature `profile` for each key with all 24 hourly values."""
    profile_expr = "array_sort(collect_list(struct(hour, temperature))).temperature"
    grouped = readings.where("temperature IS NOT NULL").groupBy(*keys)
    return grouped.agg(F.expr(f"{profile_expr} AS profile")).where(
        f"size(profile) = {HOURS_PER_DAY}"
    )


def similar_days(
    hourly_df: DataFrame,
    num_neighbours: int = 5,
    abs_tolerance: float = 1.0,
    approx_factor: float = 1.25,
) -> DataFrame:
    """Find approximate nearest neighbours of each province's latest complete day.

    Candidates are earlier days from any province, compared by temperature profile. Each match's
    distance is at most `abs_tolerance` plus `approx_factor` times the optimal distance at its rank.
    """
    profiles = materialize(
        day_profiles(hourly_df, "province_id", "forecast_date").selectExpr(
            "province_id AS owner",
            "unix_date(forecast_date) AS day",
            "profile AS vector",
        )
    )
    latest_profiles = last_per_key(profiles, ["owner"], ["day"])
    return find_earlier_neighbours(
        latest_profiles, profiles, num_neighbours, abs_tolerance, approx_factor
    ).selectExpr(
        "owner AS province_id",
        "place",
        "date_from_unix_date(day) AS date_forecast",
        "match_owner AS match_province_id",
        "date_from_unix_date(match_day) AS match_date",
        "distance",
    )


def _province_time_window() -> WindowSpec:
    return Window.partitionBy("province_id").orderBy("hour")
