"""Publishing and reporting queries for the snapshot and the hourly and daily marts."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import publish, upkeep
from skyledger.jobs.pipeline import (
    STAGES_FROM_STAGING,
    PUBLISH_STAGES,
    run_pending_stages,
)
from skyledger.jobs.run import Run
from skyledger.plans import documents, marts, reports
from skyledger.queries.defaults import RULES, warehouse_after_stages
from skyledger.schemas import DAY_KEY, HOUR_KEY, HOURLY_MART_SCHEMA
from skyledger.session import new_scratch_path
from skyledger.sources.inputs import read_dimensions, read_input, read_inputs
from skyledger.sources.published import create_database
from skyledger.sources.warehouse import Warehouse

# 48 hourly rows for each of 63 provinces.
NEWEST_ROWS = 3024


def build_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the denormalised snapshot of all current forecasts."""
    return warehouse_after_stages(
        spark, data_dir, warehouse_dir, "snapshot"
    ).snapshot.read()


def newest_snapshot_rows(
    spark: SparkSession, data_dir: str, limit: int = NEWEST_ROWS
) -> DataFrame:
    """Return the `limit` most recently loaded current forecasts in denormalised form."""
    facts = read_input(spark, data_dir, "forecast_records")
    snapshot = marts.snapshot(facts, read_dimensions(spark, data_dir), RULES)
    return snapshot.orderBy(F.desc("id")).limit(limit)


def publish_hourly_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the current forecasts into the hourly mart, and return the mart."""
    return warehouse_after_stages(
        spark, data_dir, warehouse_dir, "hourly"
    ).hourly_mart.read()


def publish_daily_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the current forecasts' daily summaries into the daily mart, and return the mart."""
    return warehouse_after_stages(
        spark, data_dir, warehouse_dir, "daily"
    ).daily_mart.read()


def publish_to_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the marts to a catalog database before and after a load.

    Return the published hourly rows joined to their daily summaries. A new database is created
    if `database` is omitted.
    """
    if database is None:
        database = f"marts_{uuid.uuid4().hex}"
        create_database(spark, database, new_scratch_path(spark))
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for stages in (PUBLISH_STAGES, STAGES_FROM_STAGING):
        run_pending_stages(Run.open(warehouse, RULES, mart_database=database), stages)

    daily_aliases = {
        name: f"day_{name}" for name in ("temperature", "description", "accumulation")
    }
    daily_df = spark.table(f"{database}.daily_mart").select(*DAY_KEY, *daily_aliases)
    return (
        spark.table(f"{database}.hourly_mart")
        .join(daily_df.withColumnsRenamed(daily_aliases), list(DAY_KEY), "left")
        .select(*HOURLY_MART_SCHEMA, *daily_aliases.values())
    )


def retract_bad_captures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    capture_date: date | None = None,
) -> DataFrame:
    """Roll back one day's captures and return the hourly mart with a `restored` flag.

    `capture_date` defaults to the latest capture date in the input hourly mart.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    capture_date = (
        capture_date
        or warehouse.input("hourly_mart").agg(F.max("date_record")).first()[0]
    )
    upkeep.retract_captures(warehouse, capture_date, RULES)
    restored = (
        upkeep.restored_facts_table(warehouse)
        .read()
        .where(F.col("retracted") == F.lit(capture_date))
    )
    mart = warehouse.hourly_mart.read()
    snapshot = warehouse.snapshot.read()
    return marts.flag_published_from(mart, snapshot, restored, "restored")


def refresh_touched_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute only the days affected by the staged batch and return the daily mart."""
    warehouse = warehouse_after_stages(spark, data_dir, warehouse_dir, "transform")
    publish.refresh_affected_days(warehouse, RULES)
    return warehouse.daily_mart.read()


def mart_change_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist and return the inserts and updates that publishing would apply to the hourly mart."""
    changes = publish.record_hourly_changes(
        Warehouse(spark, data_dir, warehouse_dir), RULES
    )
    return changes.selectExpr(
        *HOUR_KEY,
        "change_type",
        "changed_columns",
        "old_temperature",
        "temperature AS new_temperature",
    )


def export_forecast_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export both marts as one JSON document per province and day, and read them back as rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    export = publish.export_documents(
        warehouse, output_dir or f"{warehouse.root}/documents"
    )
    return documents.explode_documents(export.read())


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day in the daily mart against its rows in the hourly mart."""
    return reports.reconcile(*read_inputs(spark, data_dir, "hourly_mart", "daily_mart"))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly mart for each province by week, by month and overall."""
    return reports.period_rollup(read_input(spark, data_dir, "hourly_mart"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of light, moderate and strong wind per province and direction."""
    return reports.wind_rose(read_input(spark, data_dir, "hourly_mart"))
