"""Data profiling and quality checks for staged and stored forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_HOUR, timestamp_from_epoch_seconds
from skyledger.functions.text import as_integer
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.plans.dimensions import member_names
from skyledger.plans.history import SCORED_MEASURES, with_capture_time
from skyledger.rules import HORIZON_HOURS
from skyledger.schemas import LINE_FIELDS, SLOT_KEY
from skyledger.session import materialize
from skyledger.sources.inputs import Dimensions

# HyperLogLog (HLL) sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def staging_profile(
    staging: DataFrame, columns: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Compute counts and min/max values per string column, evaluating each distinct value once."""
    unpivoted = staging.unpivot("id", list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.expr("count(*) AS n"), F.expr("max(id) AS id")
    )
    # Add a zero-count row per column so that it appears in the profile even if the table is empty.
    placeholders = staging.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("n")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("number", as_integer("value"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("max(id) AS max_id"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            F.expr("sum(if(value = '', n, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("sum(if(number IS NULL, 0, n)) AS integer_count"),
            F.expr("min(number) AS min_integer"),
            F.expr("max(number) AS max_integer"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def frequent_untranslated(
    staging: DataFrame, descriptions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find descriptions that account for at least `min_share` of the untranslated rows."""
    translated = member_names(descriptions.where("name_vi IS NOT NULL"))
    counts = materialize(
        staging.where("description <> ''")
        .groupBy(F.expr("lower(description) AS description"))
        .agg(F.expr("count(*) AS estimated_rows"))
        .join(
            translated.selectExpr("lower(name) AS description"), "description", "anti"
        )
    )
    total = counts.selectExpr("sum(estimated_rows)").scalar()
    is_frequent = f"estimated_rows >= total_rows * {min_share}"
    return counts.withColumn("total_rows", total).where(is_frequent)


def orphan_facts(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Return one row for each fact foreign key that is null or missing from its dimension."""
    foreign_keys = {
        "province_id": dims.provinces.select("id"),
        "date_record": dims.dates.select("date_key"),
        "date_forecast": dims.dates.select("date_key"),
        "description_id": dims.descriptions.select("id"),
        "wind_direction_id": dims.winds.select("id"),
    }
    for name, members in foreign_keys.items():
        facts = facts.join(
            members.toDF(f"known_{name}"), F.expr(f"{name} = known_{name}"), "left"
        )
    stack_args = ", ".join(f"'{name}', {name}, known_{name}" for name in foreign_keys)
    return (
        facts.where(" OR ".join(f"known_{name} IS NULL" for name in foreign_keys))
        .selectExpr(
            "*",
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, key_value, known)",
        )
        .where("known IS NULL")
        .withColumn("problem", F.expr("if(key_value IS NULL, 'null', 'unknown')"))
        .select("id", "column_name", "key_value", "problem", "is_expired")
    )


def province_freshness(
    facts: DataFrame, provinces: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return each province's last capture time and freshness state.

    A province is stale if it lags the latest capture overall by more than the forecast horizon.
    """
    captures = (
        with_capture_time(facts, dates)
        .groupBy("province_id")
        .agg(
            F.expr("count(DISTINCT captured) AS captures"),
            F.expr("max(captured) AS last"),
        )
    )
    province_ids = provinces.selectExpr("id AS province_id")
    stats = materialize(province_ids.join(captures, "province_id", "left"))
    state = f"""CASE WHEN last IS NULL THEN 'never'
                     WHEN newest - last > {HORIZON_HOURS * SECONDS_PER_HOUR} THEN 'stale'
                     ELSE 'fresh' END AS state"""
    return stats.withColumn("newest", stats.selectExpr("max(last)").scalar()).select(
        "province_id",
        F.expr("coalesce(captures, 0) AS captures"),
        timestamp_from_epoch_seconds("last").alias("last_captured_at"),
        F.expr("newest - last AS seconds_behind"),
        F.expr(state),
    )


def temperature_outliers(
    facts: DataFrame, mad_threshold: int = 6, min_rows: int = 5
) -> DataFrame:
    """Find temperature outliers per province and time of day by median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from its group's median. Temperatures are
    integers, so a group of any size reduces to a small histogram and both medians are exact.
    """
    group_cols = ("province_id", "time_forecast")
    readings = facts.select("id", *group_cols, "temperature").dropna()
    window = Window.partitionBy(*group_cols)
    outliers = (
        readings.groupBy(*group_cols, "temperature")
        .count()
        .withColumn("size", F.sum("count").over(window))
        .withColumn("usual", F.expr("percentile(temperature, 0.5, count)").over(window))
        .withColumn("distance", F.expr("abs(temperature - usual)"))
        .withColumn("spread", F.expr("percentile(distance, 0.5, count)").over(window))
        .where(
            f"size >= {min_rows} AND distance > {mad_threshold} * greatest(spread, 1)"
        )
        .drop("count", "size", "distance")
    )
    return lookup(
        readings,
        broadcast_if_small(outliers),
        same(*group_cols, "temperature"),
        "inner",
    )


def measure_quantiles(
    facts: DataFrame,
    measures: Sequence[str] = SCORED_MEASURES,
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Compute percentiles of each measure per province.

    For integer readings, a histogram is exact and smaller than a quantile sketch.
    """
    window = Window.partitionBy("province_id", "measure")
    histogram = (
        facts.unpivot("province_id", list(measures), "measure", "value")
        .dropna()
        .groupBy("province_id", "measure", "value")
        .count()
        .withColumn("value_count", F.sum("count").over(window))
        .withColumn("up_to", F.sum("count").over(window.orderBy("value")))
    )
    return histogram.groupBy("province_id", "measure", "value_count").agg(
        *(
            F.expr(
                f"min(value) FILTER (WHERE up_to * 100 >= value_count * {p}) AS p{p:02d}"
            )
            for p in percentiles
        )
    )


def distinct_slots(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimate distinct slots and provinces per capture day, month and overall from daily HLLs."""
    daily_sketches = (
        facts.where("province_id IS NOT NULL AND date_forecast IS NOT NULL")
        .join(dates.withColumnRenamed("date_key", "date_record"), "date_record")
        .groupBy("full_date")
        .agg(
            F.expr("count(*) AS n"),
            F.hll_sketch_agg(F.xxhash64(*SLOT_KEY), _SKETCH_BITS).alias("slots"),
            F.hll_sketch_agg("province_id", _SKETCH_BITS).alias("provinces"),
        )
    )
    periods = F.expr(
        "explode(array(string(full_date), left(string(full_date), 7), 'all'))"
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("slots", "provinces")
    )
    by_period = daily_sketches.withColumn("period", periods).groupBy("period")
    return by_period.agg(F.expr("sum(n) AS row_count"), *estimates)
