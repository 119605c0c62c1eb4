"""Column names and types of the warehouse tables.

A *capture* is one scrape of one link. `*_record` columns hold the capture time and `*_forecast`
columns the hour being forecast. A *slot* is a province, forecast date and forecast time; every
capture adds a *version* of it. All times are local and timezone-naive.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

SLOT_KEY = ("province_id", "date_forecast", "time_forecast")
HOUR_KEY = ("province", "date_forecast", "time_forecast")
DAY_KEY = ("province", "date_forecast")

# Measures imputed during gap filling, and measures averaged in the daily summary.
MEASURES = (
    "temperature",
    "feel_like",
    "humidity",
    "uv_index",
    "cloud_cover",
    "precipitation",
)
DAILY_MEANS = ("temperature", "feel_like", "humidity", "cloud_cover", "precipitation")

# The fields of a landing line, in order.
LINE_FIELDS = (
    "province",
    "time_record",
    "date_record",
    "time_forecast",
    "date_forecast",
    "temperature",
    "feel_like",
    "description",
    "wind_direction",
    "wind_speed",
    "humidity",
    "uv_index",
    "cloud_cover",
    "precipitation",
    "accumulation",
)
_LINE_SCHEMA = dict.fromkeys(LINE_FIELDS, "string")

FEEDS = {
    "id": "bigint",
    "flag": "boolean",
    "status": "string",
    "download_path": "string",
    "error_to_email": "string",
}
LINKS = {"id": "bigint", "link": "string", "flag": "boolean"}
PAGES = {
    "fetch_id": "bigint",
    "link_id": "bigint",
    "page_day": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "html": "string",
}
LANDING_FILES = {
    "file_path": "string",
    "arrived_at": "timestamp_ntz",
    "content": "string",
}
_FEED_FILE = {"config_id": "bigint", "file_path": "string"}
CONSUMED_FILES = {**_FEED_FILE, "address": "string", "loaded_lines": "bigint"}
UNREADABLE_FILES = {**_FEED_FILE, "location": "string", "reason": "string"}

STAGING = {"id": "bigint", **_LINE_SCHEMA}
LOADED_LINES_SCHEMA = {"file_path": "string", "line_no": "int", **_LINE_SCHEMA}
STAGING_WITH_LINEAGE_SCHEMA = {"id": "bigint", **LOADED_LINES_SCHEMA}

NAME_DIMENSION_SCHEMA = {"id": "bigint", "name_vi": "string", "name_en": "string"}
DATE_DIMENSION_SCHEMA = {"date_key": "bigint", "full_date": "date"}

CLEANED_SCHEMA = {
    "id": "bigint",
    "province_id": "bigint",
    "time_record": "string",
    "date_record": "bigint",
    "time_forecast": "string",
    "date_forecast": "bigint",
    "temperature": "int",
    "feel_like": "int",
    "description_id": "bigint",
    "wind_direction_id": "bigint",
    "wind_speed": "int",
    "humidity": "int",
    "uv_index": "int",
    "cloud_cover": "int",
    "precipitation": "int",
    "accumulation": "decimal(10,2)",
}
FACTS_SCHEMA = {**CLEANED_SCHEMA, "is_expired": "boolean"}

HOURLY_FORECAST_SCHEMA = {
    "province": "string",
    "date_record": "date",
    "time_record": "string",
    "time_forecast": "string",
    "date_forecast": "date",
    "temperature": "int",
    "feel_like": "int",
    "description": "string",
    "wind_direction": "string",
    "wind_speed": "int",
    "humidity": "int",
    "uv_index": "int",
    "cloud_cover": "int",
    "precipitation": "int",
    "accumulation": "decimal(10,2)",
}
SNAPSHOT_COLUMN_NAMES = {
    name: f"{name}_name" for name in ("province", "description", "wind_direction")
}
SNAPSHOT = {
    "id": "bigint",
    **{
        SNAPSHOT_COLUMN_NAMES.get(name, name): dtype
        for name, dtype in HOURLY_FORECAST_SCHEMA.items()
    },
}
HOURLY_MART_SCHEMA = {**HOURLY_FORECAST_SCHEMA, "is_available": "boolean"}
DAILY_MART_SCHEMA = {
    "province": "string",
    "date_record": "date",
    "time_record": "string",
    "date_forecast": "date",
    "temperature": "double",
    "feel_like": "double",
    "description": "string",
    "humidity": "double",
    "cloud_cover": "double",
    "precipitation": "double",
    "accumulation": "decimal(20,2)",
    "is_available": "boolean",
}
MART_CHANGES_SCHEMA = {
    **HOURLY_MART_SCHEMA,
    "change_type": "string",
    "changed_columns": "string",
    "old_temperature": "int",
}

REJECTED_CARDS_SCHEMA = {
    "link_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "position": "int",
    "fetch_id": "bigint",
    "card_no": "int",
    "hour_text": "string",
    "wind_text": "string",
    "rain_text": "string",
    "reject_reason": "string",
}
REJECTED_LINES_SCHEMA = {
    "file_path": "string",
    "line_no": "int",
    "field_count": "int",
    "reason": "string",
    "line": "string",
}
REJECTED_ROWS_SCHEMA = {
    **STAGING_WITH_LINEAGE_SCHEMA,
    "reason": "string",
    "bad_value": "string",
}

ALERTS_SCHEMA = {
    "config_id": "bigint",
    "flag": "boolean",
    "status": "string",
    "recipient": "string",
    "reason": "string",
    "activity_type": "string",
    "error_detail": "string",
    "link_id": "bigint",
}
AUDIT_EVENTS_SCHEMA = {
    "activity_type": "string",
    "description": "string",
    "config_id": "bigint",
    "status": "string",
    "error_detail": "string",
    "link_id": "bigint",
    "fetched_at": "timestamp_ntz",
}
LOG_SCHEMA = {
    **AUDIT_EVENTS_SCHEMA,
    "run": "bigint",
    "feed_status": "string",
    "counts": "map<string,bigint>",
    "logged_at": "timestamp_ntz",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def conform_with_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any missing columns as nulls, then apply `conform_to_schema`."""
    existing_columns = set(df.columns)
    null_exprs = (f"NULL AS {name}" for name in schema if name not in existing_columns)
    return conform_to_schema(df.selectExpr("*", *null_exprs), schema)
