"""Combine the hourly and daily marts into one nested document per province and day for the web."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import (
    DAILY_MART_SCHEMA,
    DAY_KEY,
    HOURLY_MART_SCHEMA,
    Schema,
    to_ddl,
)


def _values(schema: Schema) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in schema.items()
        if name not in (*DAY_KEY, "is_available")
    }


# `time_forecast` must be the first field so that the hour structs sort by time.
_HOUR_SCHEMA = {"time_forecast": "string", **_values(HOURLY_MART_SCHEMA)}
_SUMMARY_SCHEMA = _values(DAILY_MART_SCHEMA)
DOCUMENTS = {
    "province": "string",
    "date_forecast": "date",
    "summary": f"struct<{to_ddl(_SUMMARY_SCHEMA)}>",
    "hours": f"array<struct<{to_ddl(_HOUR_SCHEMA)}>>",
}


def build_forecast_documents(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Nest the available rows of each province and day as a nullable `summary` and sorted `hours`."""
    sorted_hours = F.sort_array(F.collect_list(F.struct(*_HOUR_SCHEMA)))
    hours = (
        hourly.where("is_available").groupBy(*DAY_KEY).agg(sorted_hours.alias("hours"))
    )
    days = daily.where("is_available").select(
        *DAY_KEY, F.struct(*_SUMMARY_SCHEMA).alias("summary")
    )
    joined = days.join(hours, list(DAY_KEY), "full")
    return joined.withColumn("hours", F.coalesce("hours", F.array()))


def explode_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per hour, with a 1-based `position` and the daily summary.

    A document with no hours produces a single row with position 0.
    """
    exploded = documents.select("*", F.posexplode_outer("hours").alias("index", "hour"))
    return exploded.selectExpr(
        *DAY_KEY,
        "coalesce(index + 1, 0) AS position",
        "hour.*",
        "summary IS NOT NULL AS has_summary",
        *(f"summary.{name} AS day_{name}" for name in _SUMMARY_SCHEMA),
    )
