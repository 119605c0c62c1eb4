"""Reports over the published marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup, same
from skyledger.schemas import DAY_KEY
from skyledger.session import materialize


def reconcile(
    hourly: DataFrame, daily: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare daily rows with aggregated hourly rows for every day in either mart."""
    hourly_aggregates = hourly.groupBy(*DAY_KEY).agg(
        F.expr("count(*) AS hours"),
        F.expr("avg(temperature) AS hourly_temperature"),
        F.expr("sum(accumulation) AS hourly_accumulation"),
    )
    daily_values = daily.selectExpr(
        *DAY_KEY,
        "true AS has_day",
        "temperature AS daily_temperature",
        "accumulation AS daily_accumulation",
        "nanvl(temperature, NULL) AS stated",
    )
    temperature_matches = f"coalesce(abs(hourly_temperature - stated) <= {tolerance}, hourly_temperature <=> stated)"
    accumulation_matches = "hourly_accumulation <=> daily_accumulation"
    return hourly_aggregates.join(daily_values, list(DAY_KEY), "full").selectExpr(
        *DAY_KEY,
        "coalesce(hours, 0) AS hours",
        "hourly_temperature",
        "daily_temperature",
        "hourly_accumulation",
        "daily_accumulation",
        f"""CASE WHEN hours IS NULL THEN 'no_hours'
                 WHEN has_day IS NULL THEN 'no_day'
                 WHEN {temperature_matches} AND {accumulation_matches} THEN 'agrees'
                 ELSE 'differs' END AS verdict""",
    )


def period_rollup(hourly: DataFrame) -> DataFrame:
    """Roll up each province's daily aggregates by week, month and overall in a single pass."""
    daily_aggregates = hourly.groupBy(*DAY_KEY).agg(
        F.expr("count(*) AS day_hours"),
        F.expr("sum(temperature) AS degrees"),
        F.expr("count(temperature) AS readings"),
        F.expr("min(temperature) AS low"),
        F.expr("max(temperature) AS high"),
        F.expr("sum(accumulation) AS rain"),
        F.expr("bool_or(accumulation > 0) AS rained"),
    )
    periods = """stack(3, 'week', trunc(date_forecast, 'week'),
                          'month', trunc(date_forecast, 'month'),
                          'all', NULL) AS (level, period)"""
    return (
        daily_aggregates.selectExpr("*", periods)
        .groupBy("province", "level", "period")
        .agg(
            F.expr("coalesce(period, min(date_forecast)) AS period_start"),
            F.expr("sum(day_hours) AS hours"),
            F.expr("count(*) AS days"),
            F.expr("try_divide(sum(degrees), sum(readings)) AS mean_temperature"),
            F.expr("min(low) AS min_temperature"),
            F.expr("max(high) AS max_temperature"),
            F.expr("CAST(sum(rain) AS decimal(20,2)) AS total_accumulation"),
            F.expr("count_if(rained) AS rain_days"),
        )
        .drop("period")
    )


def wind_rose(
    hourly: DataFrame, moderate_range: tuple[int, int] = (12, 28)
) -> DataFrame:
    """Count hours per province and direction below, within and above `moderate_range` (km/h)."""
    low, high = moderate_range
    direction_stats = materialize(
        hourly.where("wind_direction IS NOT NULL AND wind_speed >= 0")
        .groupBy("province", "wind_direction")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr(f"count_if(wind_speed < {low}) AS light_hours"),
            F.expr(f"count_if(wind_speed BETWEEN {low} AND {high}) AS moderate_hours"),
            F.expr(f"count_if(wind_speed > {high}) AS strong_hours"),
            F.expr("avg(wind_speed) AS mean_speed"),
        )
    )
    totals = direction_stats.groupBy("province").agg(F.expr("sum(hours) AS all_hours"))
    with_totals = lookup(direction_stats, totals, same("province"))
    return with_totals.withColumn("share", F.expr("hours / all_hours")).drop(
        "all_hours"
    )
