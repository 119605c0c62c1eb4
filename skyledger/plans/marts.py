"""Build the snapshot of current forecasts from the facts and publish it to the marts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import last_per_key, reduce_hot_keys, upsert
from skyledger.plans.facts import current_rows
from skyledger.rules import Rules
from skyledger.schemas import (
    DAILY_MART_SCHEMA,
    DAILY_MEANS,
    DAY_KEY,
    HOURLY_FORECAST_SCHEMA,
    HOUR_KEY,
    SNAPSHOT,
    SNAPSHOT_COLUMN_NAMES,
    conform_to_schema,
)
from skyledger.sources.inputs import Dimensions


def denormalize(
    facts: DataFrame,
    dims: Dimensions,
    english_fallback: bool = False,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Resolve dimension keys to local names and dates, dropping rows with null or unknown keys."""
    name_expr = _published_name(english_fallback)
    dims_by_role = {
        "province": dims.provinces,
        "description": dims.descriptions,
        "wind_direction": dims.winds,
    }
    for role, dimension in dims_by_role.items():
        members = dimension.selectExpr(
            f"id AS {role}_id", f"{name_expr} AS {role}_name"
        )
        facts = facts.join(members, f"{role}_id")
    for role in ("date_record", "date_forecast"):
        calendar = dims.dates.selectExpr(
            f"date_key AS {role}_key", f"full_date AS {role}"
        )
        facts = facts.withColumnRenamed(role, f"{role}_key").join(
            calendar, f"{role}_key"
        )
    return facts.selectExpr(*SNAPSHOT, *extra_cols)


def snapshot(facts: DataFrame, dims: Dimensions, rules: Rules) -> DataFrame:
    """Return a denormalized snapshot of the unexpired facts."""
    return denormalize(current_rows(facts), dims, rules.english_fallback)


def to_mart_columns(snapshot: DataFrame) -> DataFrame:
    """Apply the mart column names, dropping rows with no province name (part of the mart key)."""
    renames = {name: mart_name for mart_name, name in SNAPSHOT_COLUMN_NAMES.items()}
    return snapshot.where("province_name IS NOT NULL").withColumnsRenamed(renames)


def mark_available(mart: DataFrame, value: bool = True) -> DataFrame:
    """Set `is_available`, which tells consumers whether a mart row may be displayed."""
    return mart.withColumn("is_available", F.lit(value))


def get_latest_hourly_rows(
    snapshot: DataFrame, repartition: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Deduplicate the snapshot into hourly mart rows, keeping the highest id per key.

    `repartition` shuffles by a subset of the key columns, replacing the shuffle by the full key.
    """
    hours = to_mart_columns(snapshot)
    if repartition:
        hours = repartition(reduce_hot_keys(hours, HOUR_KEY, ["id"]))
    latest = last_per_key(hours, HOUR_KEY, ["id"])
    return mark_available(latest.selectExpr(*HOURLY_FORECAST_SCHEMA))


def upsert_hourly(mart: DataFrame, hours: DataFrame) -> DataFrame:
    """Upsert `hours` into the hourly mart. Incoming nulls overwrite existing values."""
    return upsert(mart, hours, HOUR_KEY)


def flag_published_from(
    mart: DataFrame, snapshot: DataFrame, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, marking hourly rows published from a snapshot row whose id is in `ids`."""
    latest_ids = (
        to_mart_columns(snapshot).groupBy(*HOUR_KEY).agg(F.max("id").alias("id"))
    )
    flagged = latest_ids.join(ids, "id", "semi").selectExpr(
        *HOUR_KEY, f"true AS {flag_col}"
    )
    joined = mart.join(flagged, list(HOUR_KEY), "left")
    return joined.select(*mart.columns, flag_col).fillna(False, flag_col)


def upsert_daily(mart: DataFrame, days: DataFrame) -> DataFrame:
    """Upsert `days` into the daily mart. Existing values are replaced, not accumulated."""
    return upsert(mart, days, DAY_KEY)


def summarise_days(hours: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Build one available mart row per province and date, with its most frequent description.

    The capture date and time come from the day's last row when sorted by `order`.
    """
    days = hours.groupBy(*DAY_KEY).agg(
        F.expr(
            f"max_by(struct(date_record, time_record), struct({', '.join(order)})) AS capture"
        ),
        F.expr("sum(accumulation) AS accumulation"),
        F.mode("description", deterministic=True).alias("description"),
        *(F.expr(f"avg({name}) AS {name}") for name in DAILY_MEANS),
    )
    return conform_to_schema(
        mark_available(days.select("*", "capture.*")), DAILY_MART_SCHEMA
    )


def daily_summary(snapshot: DataFrame, per_day_description: bool = False) -> DataFrame:
    """Aggregate the snapshot into daily mart rows.

    Unless `per_day_description` is set, every row uses the snapshot's most frequent description.
    """
    days = summarise_days(to_mart_columns(snapshot))
    if per_day_description:
        return days
    top_description = most_frequent_value(value_counts(snapshot, "description_name"))
    return days.withColumn("description", top_description.scalar())


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Return the `count` of each non-null value in a column."""
    return df.where(f"{col_name} IS NOT NULL").groupBy(col_name).count()


def adjust_counts(
    counts: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Update a `value_counts` result by adding the `added` counts and subtracting `retracted`."""
    changes = counts.union(added).union(retracted.withColumn("count", -F.col("count")))
    return (
        changes.groupBy(counts.columns[0])
        .agg(F.sum("count").alias("count"))
        .where("count > 0")
    )


def most_frequent_value(counts: DataFrame) -> DataFrame:
    """Return the mode of a `value_counts` result as at most one row, using the smallest on ties."""
    value_col = counts.columns[0]
    return counts.orderBy(F.desc("count"), value_col).limit(1).select(value_col)


def get_affected_days(
    batch: DataFrame, dims: Dimensions, english_fallback: bool = False
) -> DataFrame:
    """Return the distinct daily mart keys affected by a batch of facts."""
    name_expr = _published_name(english_fallback)
    provinces = dims.provinces.selectExpr(
        "id AS province_id", f"{name_expr} AS province"
    ).dropna()
    return (
        batch.selectExpr("province_id", "date_forecast AS date_key")
        .join(provinces, "province_id")
        .join(dims.dates, "date_key")
        .selectExpr("province", "full_date AS date_forecast")
        .distinct()
    )


def hourly_changes(mart: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the hourly rows that publishing would insert or update, with their changed columns."""
    value_cols = sorted(set(HOURLY_FORECAST_SCHEMA) - set(HOUR_KEY))
    incoming = last_per_key(to_mart_columns(snapshot), HOUR_KEY, ["id"])
    existing = mart.selectExpr(*HOUR_KEY, f"struct({', '.join(value_cols)}) AS old")
    diff_exprs = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in value_cols
    )
    compared = incoming.join(existing, list(HOUR_KEY), "left").selectExpr(
        *HOURLY_FORECAST_SCHEMA,
        "if(old IS NULL, 'insert', 'update') AS change_type",
        f"if(old IS NULL, '', concat_ws(',', {diff_exprs})) AS changed_columns",
        "old.temperature AS old_temperature",
    )
    return mark_available(
        compared.where("change_type = 'insert' OR changed_columns <> ''")
    )


def _published_name(english_fallback: bool) -> str:
    return "coalesce(name_vi, name_en)" if english_fallback else "name_vi"
