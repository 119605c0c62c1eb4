"""Resolve staging values to dimension keys and extend the description dimension.

Name matching is case-insensitive but accent-sensitive. When several members match, the lowest id
is used, so lookups never fan out.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import date_format_variants
from skyledger.functions.text import as_key, normalize_name, or_default
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.operators.matching import join_on_substring, unmatched_patterns
from skyledger.operators.ordered import NumberedRows, assign_row_ids
from skyledger.schemas import NAME_DIMENSION_SCHEMA, conform_with_missing_columns
from skyledger.session import materialize
from skyledger.sources.inputs import Dimensions

# Maximum number of wind direction names to inline in a CASE expression; a compass has far fewer.
INLINE_WIND_NAMES = 128


def broadcast_provinces_if_small(dims: Dimensions) -> Dimensions:
    """Return the dimensions, with provinces marked for broadcast if their measured size allows.

    The province dimension grows with the data. Without a broadcast, each lookup shuffles all rows
    at full width.
    """
    return dims._replace(provinces=broadcast_if_small(dims.provinces))


def member_names(dimension: DataFrame) -> DataFrame:
    """Return an `id, name` row for each non-null `name_vi` and `name_en` in the dimension."""
    names = dimension.selectExpr("id", "explode(array(name_vi, name_en)) AS name")
    return names.where("name IS NOT NULL")


def with_province_id(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add `province_id` and its match type, `matched_by` ('name', 'key' or 'none')."""
    matched_by = "if(member_id IS NULL, if(province_id IS NULL, 'none', 'key'), 'name')"
    return (
        _with_member_id(df, "province", provinces, normalize_name)
        .withColumn("province_id", F.coalesce("member_id", as_key("province")))
        .withColumn("matched_by", F.expr(matched_by))
        .drop("member_id")
    )


def with_description_id(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add `description_id`. Unlike provinces, descriptions are not trimmed."""
    return (
        _with_member_id(df, "description", descriptions, F.lower)
        .withColumn("description_id", F.coalesce("member_id", as_key("description")))
        .drop("member_id")
    )


def with_capture_defaults(df: DataFrame, now: datetime) -> DataFrame:
    """Add `capture_time` and `capture_date` from the staged values, defaulting to `now`."""
    return df.withColumns(
        {
            "capture_time": or_default("time_record", f"{now:%H:%M:%S}"),
            "capture_date": or_default("date_record", f"{now:%d-%m-%Y}"),
        }
    )


def with_date_keys(df: DataFrame, dates: DataFrame, **column_map: str) -> DataFrame:
    """Add a date key for each `key_column="source_column"` pair; null for unknown dates.

    Joining on formatted variants of the date dimension is much cheaper than parsing every row.
    """
    variants = dates.select(
        "date_key", F.explode(date_format_variants("full_date")).alias("spelling")
    )
    date_lookup = variants.groupBy("spelling").agg(F.min("date_key").alias("date_key"))
    for key_col, source_col in column_map.items():
        df = lookup(df, date_lookup, {"spelling": F.col(source_col)})
        df = df.withColumn(key_col, F.coalesce("date_key", as_key(source_col))).drop(
            "date_key"
        )
    return df


def with_wind_direction_id(
    df: DataFrame,
    winds: DataFrame,
    longest_match: bool = False,
    inline_names: int = INLINE_WIND_NAMES,
) -> DataFrame:
    """Add `wind_direction_id` by matching member names as substrings of `wind_direction`.

    If several members match, use the lowest id, or the longest name if `longest_match` is set.
    """
    names = _wind_names(winds).limit(inline_names + 1).collect()
    if len(names) <= inline_names:
        names.sort(key=lambda row: (-row.length if longest_match else 0, row.id))
        wind_text = F.col("wind_text")
        member_id = F.when(F.lit(False), None)
        for row in names:
            member_id = member_id.when(wind_text.contains(row.needle), row.id)
        enriched = df.withColumn("wind_text", F.lower("wind_direction"))
    else:
        enriched = lookup(df, wind_matches(df, winds), same("wind_direction"))
        member_id = F.col("longest_id" if longest_match else "first_id")
    key = F.coalesce(as_key("wind_direction"), member_id)
    return enriched.withColumn("wind_direction_id", key).selectExpr(
        *df.columns, "wind_direction_id"
    )


def wind_matches(df: DataFrame, winds: DataFrame) -> DataFrame:
    """Return the row count, lowest-id match and longest match for each `wind_direction` value."""
    value_counts = df.groupBy("wind_direction").agg(F.count("*").alias("row_count"))
    value_counts = value_counts.where("wind_direction <> ''")
    lowercased = value_counts.withColumn("text", F.lower("wind_direction"))
    best_matches = (
        join_on_substring(lowercased, "text", _wind_names(winds), "needle")
        .groupBy("wind_direction", "row_count")
        .agg(
            F.expr("min(id) AS first_id"),
            F.expr("min_by(id, struct(-length, id)) AS longest_id"),
        )
    )
    matches = value_counts.join(best_matches, ["wind_direction", "row_count"], "left")
    return matches.withColumn("differs", F.expr("NOT first_id <=> longest_id"))


def new_descriptions(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the descriptions that are missing from the dimension, as `name_en`.

    A description already exists if, treated as a pattern, it matches a member's `name_en` or id.
    New descriptions are deduplicated case-insensitively.
    """
    candidates = materialize(
        df.where("description IS NOT NULL")
        .select("description")
        .distinct()
        .withColumn("pattern", F.lower("description"))
    )
    existing = descriptions.selectExpr(
        "explode(array(lower(name_en), string(id))) AS name"
    ).dropna()
    unmatched = unmatched_patterns(candidates, "pattern", existing)
    return (
        unmatched.groupBy("pattern")
        .agg(F.min("description").alias("name_en"))
        .drop("pattern")
    )


def extend_dimension(dimension: DataFrame, new_members: DataFrame) -> NumberedRows:
    """Append members with new ids in `name_en` order; return the dimension and the count added."""
    added = assign_row_ids(new_members, ["name_en"], start=max_id(dimension) + 1)
    return NumberedRows(
        dimension.unionByName(
            conform_with_missing_columns(added.rows, NAME_DIMENSION_SCHEMA)
        ),
        added.count,
    )


def max_id(table: DataFrame) -> int:
    """Return the table's highest id, or 0 if it is empty."""
    return table.selectExpr("coalesce(max(id), 0)").first()[0]


def _with_member_id(
    df: DataFrame,
    source_col: str,
    dimension: DataFrame,
    normalize: Callable[[str], Column],
) -> DataFrame:
    members = member_names(dimension).groupBy(normalize("name").alias("name"))
    return lookup(
        df, members.agg(F.min("id").alias("member_id")), {"name": normalize(source_col)}
    )


def _wind_names(winds: DataFrame) -> DataFrame:
    names = member_names(winds).where("name <> ''")
    return names.selectExpr("id", "lower(name) AS needle", "length(name) AS length")
