"""Parse fetched pages into hourly forecast cards, extract readings and check parsing quality."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import readings
from skyledger.operators import markup
from skyledger.schemas import PAGES, to_ddl
from skyledger.session import limit_arrow_batch_size, spread

IS_GOOD_PAGE = "http_status <=> 200 AND html IS NOT NULL"

# Maps each numeric landing field to the prefix of its raw `*_text` card column.
_NUMERIC_TEXTS = {
    "temperature": "temperature",
    "feel_like": "feel_like",
    "humidity": "humidity",
    "uv_index": "uv",
    "cloud_cover": "cloud",
    "precipitation": "precipitation",
}
_REQUEST_SCHEMA = {
    name: PAGES[name] for name in ("fetch_id", "link_id", "page_day", "fetched_at")
}


def parse_pages(
    pages: DataFrame, filter_requests: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Replace the HTML of each successful response with its `heading` and an array of `cards`.

    Pages are parsed map-side, so later shuffles move only the extracted text. Duplicate rows are
    preserved. Only requests that pass `filter_requests` are parsed. Each task holds only a few
    megabytes of pages in memory at a time, regardless of its input size.
    """
    limit_arrow_batch_size(pages.sparkSession)
    cards_type = f"array<struct<{to_ddl(dict.fromkeys(markup.CARD_TEXTS, 'string'))}>>"
    valid = spread(pages.where(IS_GOOD_PAGE).selectExpr(*_REQUEST_SCHEMA, "html"))
    schema = {**_REQUEST_SCHEMA, "heading": "string", "cards": cards_type}
    return (
        filter_requests(valid)
        .select(*valid.columns)
        .mapInArrow(markup.scan_pages, to_ddl(schema))
    )


def explode_hour_cards(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return one row of raw text fields per card, numbered by `card_no`."""
    return (
        parse_pages(pages)
        .dropDuplicates(["fetch_id"])
        .selectExpr(*_REQUEST_SCHEMA, "heading", "posexplode(cards) AS (index, card)")
        .selectExpr(*_REQUEST_SCHEMA, "index + 1 AS card_no", "heading", "card.*")
    )


def with_readings(cards: DataFrame, keep_signs: bool = False) -> DataFrame:
    """Add the landing fields to each card, plus a `reject_reason` if it cannot be parsed.

    Missing fields default to an empty string and are filled later. Fields that pages omit when
    their value is zero default to zero instead.
    """

    def value_or_default(text_col: str, value: Column, default: str) -> Column:
        return F.when(F.isnull(text_col), default).otherwise(value)

    def parse_numeric(field: str, default: str) -> Column:
        text_col = f"{_NUMERIC_TEXTS[field]}_text"
        return value_or_default(
            text_col, readings.extract_digits(text_col, signed=keep_signs), default
        )

    wind_direction, wind_speed = readings.split_wind("wind_text")
    fields = {
        "time_forecast": value_or_default(
            "hour_text", readings.hour_to_24h("hour_text"), ""
        ),
        "temperature": parse_numeric("temperature", ""),
        "feel_like": parse_numeric("feel_like", ""),
        "description": F.coalesce("description_text", F.lit("")),
        "wind_direction": wind_direction,
        "wind_speed": wind_speed,
        "humidity": parse_numeric("humidity", "0"),
        "uv_index": parse_numeric("uv_index", "0"),
        "cloud_cover": parse_numeric("cloud_cover", "0"),
        "precipitation": parse_numeric("precipitation", "0"),
        "accumulation": value_or_default(
            "rain_text", readings.to_millimetres("rain_text"), "0"
        ),
    }
    reason = """CASE WHEN time_forecast IS NULL THEN 'hour'
                     WHEN wind_speed IS NULL THEN 'wind'
                     WHEN accumulation IS NULL THEN 'rain' END"""
    return cards.withColumns(fields).withColumn("reject_reason", F.expr(reason))


def layout_drift(pages: DataFrame) -> DataFrame:
    """Count, per fetch date and field, cards missing the field and pages where no card has it."""
    null_counts = [F.expr("if(heading IS NULL, size(cards), 0) AS heading")] + [
        F.expr(f"size(cards) - size(array_compact(cards.{field}))").alias(
            field.removesuffix("_text")
        )
        for field in markup.CARD_TEXTS
    ]
    page_cols = [
        "fetch_id",
        F.expr("date(fetched_at) AS fetch_date"),
        F.expr("size(cards) AS on_page"),
    ]
    counts = (
        parse_pages(pages)
        .where("size(cards) > 0")
        .select(*page_cols, *null_counts)
        .distinct()
    )
    per_page = counts.unpivot(
        ["fetch_id", "fetch_date", "on_page"], None, "field", "absent"
    )
    return per_page.groupBy("fetch_date", "field").agg(
        F.expr("sum(on_page) AS cards"),
        F.expr("sum(absent) AS absent_cards"),
        F.expr("sum(absent) / sum(on_page) AS absent_share"),
        F.expr("count_if(absent = on_page) AS blind_pages"),
    )


def find_lossy_digit_parses(cards: DataFrame) -> DataFrame:
    """Return numeric text fields whose value changes when only their digits are parsed."""
    text_cols = [f"{name}_text AS {name}" for name in _NUMERIC_TEXTS.values()]
    return (
        cards.selectExpr("fetch_id", "card_no", *text_cols)
        .unpivot(["fetch_id", "card_no"], None, "field", "raw_text")
        .withColumn("stored_value", readings.digits_to_number("raw_text"))
        .withColumn("signed_value", readings.signed_value("raw_text"))
        .where("stored_value <> signed_value")
    )
