"""Load, maintenance and data quality queries for the fact history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import upkeep
from skyledger.plans import facts, quality
from skyledger.queries.defaults import warehouse_after_stages
from skyledger.sources.inputs import read_dimensions, read_input, read_inputs
from skyledger.sources.warehouse import Warehouse

_FLAG_COLUMNS = ("id", "is_expired", "newly_expired")


def load_fact_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append cleaned staging rows, expire superseded versions, and return all facts."""
    return warehouse_after_stages(
        spark, data_dir, warehouse_dir, "transform", "load"
    ).facts.read()


def expire_superseded(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep at most one version current per slot and return every fact's expiry flags."""
    return upkeep.repair_expiry(Warehouse(spark, data_dir, warehouse_dir)).select(
        *_FLAG_COLUMNS
    )


def withdraw_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Expire the staged hours across all provinces and return every fact's expiry flags."""
    return upkeep.expire_staged_hours(Warehouse(spark, data_dir, warehouse_dir)).select(
        *_FLAG_COLUMNS
    )


def compact_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive duplicates created by repeated loads and return the remaining facts."""
    return upkeep.compact_history(Warehouse(spark, data_dir, warehouse_dir))


def archive_old_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2024, 3, 2),
) -> DataFrame:
    """Archive superseded versions dated before `cutoff` and return all facts with `stored_in`."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    upkeep.archive_old_versions(warehouse, cutoff)
    archived = (
        upkeep.archived_versions(warehouse)
        .read()
        .selectExpr("*", "'archive' AS stored_in")
    )
    return archived.union(warehouse.facts.read().selectExpr("*", "'facts'"))


def merge_duplicate_provinces(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge provinces linked by shared names and report surviving records and reassigned facts."""
    return upkeep.merge_duplicate_provinces(Warehouse(spark, data_dir, warehouse_dir))


def duplicate_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with multiple versions; more than one current version means expiry is overdue."""
    return facts.duplicate_slots(_read_facts(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and unmatched foreign keys that exclude facts from the snapshot."""
    return quality.orphan_facts(
        _read_facts(spark, data_dir), read_dimensions(spark, data_dir)
    )


def province_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each province's latest capture and whether its forecasts are stale."""
    tables = read_inputs(
        spark, data_dir, "forecast_records", "province_dim", "date_dim"
    )
    return quality.province_freshness(*tables)


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers by province and time of day."""
    return quality.temperature_outliers(_read_facts(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of four measures per province."""
    return quality.measure_quantiles(_read_facts(spark, data_dir))


def approx_distinct_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct slot and province counts per capture day, per month and overall."""
    return quality.distinct_slots(
        *read_inputs(spark, data_dir, "forecast_records", "date_dim")
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "forecast_records")
