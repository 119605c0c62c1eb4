"""Time series queries over each province's current forecast."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import series
from skyledger.sources.inputs import read_input, read_inputs


def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most frequent description, temperature range, and peak wind and UV."""
    descriptions = read_input(spark, data_dir, "description_dim")
    return series.daily_conditions(_hours(spark, data_dir), descriptions)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of hours for which a province has no current forecast."""
    return series.coverage_gaps(_hours(spark, data_dir))


def interpolate_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures, linearly interpolating gaps shorter than a day."""
    return series.interpolate_temperature(_hours(spark, data_dir))


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall over the trailing 6, 24 and 72 hours for flood monitoring."""
    totals = series.rolling_rainfall(_hours(spark, data_dir))
    return totals.drop("hours_known_6h", "hours_known_72h")


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive hours with `feel_like` >= 35 degrees Celsius."""
    return series.heat_spells(_hours(spark, data_dir))


def wettest_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by forecast rainfall for each day."""
    provinces = read_input(spark, data_dir, "province_dim")
    return series.wettest_provinces(_hours(spark, data_dir), provinces)


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five earlier days with temperatures similar to each province's latest complete day."""
    return series.similar_days(_hours(spark, data_dir))


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.current_hours(
        *read_inputs(spark, data_dir, "forecast_records", "date_dim")
    )
