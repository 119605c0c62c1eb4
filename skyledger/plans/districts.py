"""Aggregate district forecasts into one forecast per province and hour.

The fact history is keyed by province rather than district, so in that table the most recently
loaded district represents the whole province.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import last_per_key
from skyledger.operators.ordered import number_sorted
from skyledger.plans import lines
from skyledger.schemas import CLEANED_SCHEMA, DAILY_MEANS, SLOT_KEY

DISTRICT_HOURS = {
    "district": "string",
    **CLEANED_SCHEMA,
    "date_record": "date",
    "date_forecast": "date",
}
BLENDED_HOURS = {
    **{name: DISTRICT_HOURS[name] for name in SLOT_KEY},
    "districts": "bigint",
    **dict.fromkeys([*DAILY_MEANS, "accumulation"], "double"),
    "min_temperature": "int",
    "max_temperature": "int",
    "max_accumulation": "decimal(10,2)",
}


def build_staging_rows(files: DataFrame) -> DataFrame:
    """Build the standard staging rows, with a `district` parsed from the start of each line."""
    district = F.regexp_replace(
        F.substring_index("line", ", ", 1), "^\N{BYTE ORDER MARK}", ""
    )
    parsed = lines.parse_lines(files.orderBy("file_path")).withColumn(
        "district", district
    )
    return number_sorted(lines.loaded_lines(parsed)).rows


def get_latest_captures(cleaned: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the latest capture per district and forecast hour, replacing date keys with dates."""
    for date_col in ("date_record", "date_forecast"):
        date_lookup = dates.selectExpr("date_key", f"full_date AS {date_col}")
        cleaned = cleaned.withColumnRenamed(date_col, "date_key").join(
            date_lookup, "date_key"
        )
        cleaned = cleaned.drop("date_key")
    return last_per_key(
        cleaned, ["district", *SLOT_KEY], ["date_record", "time_record", "id"]
    )


def blend(district_hours: DataFrame) -> DataFrame:
    """Compute mean, min and max readings per province and hour, weighting districts equally."""
    return district_hours.groupBy(*SLOT_KEY).agg(
        F.expr("count(*) AS districts"),
        *(F.expr(f"avg({name}) AS {name}") for name in DAILY_MEANS),
        # Avoid avg(), which would round this decimal column's mean to six places.
        F.expr(
            "try_divide(double(sum(accumulation)), count(accumulation)) AS accumulation"
        ),
        F.expr("min(temperature) AS min_temperature"),
        F.expr("max(temperature) AS max_temperature"),
        F.expr("max(accumulation) AS max_accumulation"),
    )
