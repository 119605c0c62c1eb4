"""Queries for forecast revision history and the accuracy of early forecasts."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import history
from skyledger.sources.inputs import read_inputs


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval in which each version was the latest capture of its hour."""
    return history.validity_intervals(_read_versions(spark, data_dir))


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for each province and hour as of twelve hours earlier."""
    return history.forecasts_at_lead_time(_read_versions(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where a late-arriving older capture superseded a newer one."""
    return history.stale_overwrites(_read_versions(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise changes between consecutively loaded versions per province and day."""
    return history.revisions(
        *read_inputs(spark, data_dir, "forecast_records", "date_dim")
    )


def error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of earlier forecasts against the final version, by lead time."""
    return history.error_by_lead_time(_read_versions(spark, data_dir))


def rain_chance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast rain probabilities with the frequency of rain in the final forecasts."""
    return history.rain_calibration(_read_versions(spark, data_dir))


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.timed_versions(
        *read_inputs(spark, data_dir, "forecast_records", "date_dim")
    )
