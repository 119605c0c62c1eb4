"""Streaming jobs, backfilled from the input tables in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.defaults import RULES
from skyledger.schemas import HOURLY_MART_SCHEMA
from skyledger.sources.deliveries import write_landing
from skyledger.sources.inbox import ARCHIVE
from skyledger.sources.landing import FILES_PER_BATCH
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import fetches, landing, versions
from skyledger.streaming.arrivals import process_new_files
from skyledger.streaming.replay import replay


def stream_landing_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each landing file once as it arrives, and return the staged lines."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    replay(warehouse, "landing_files", landing.keep_staged_lines)
    return landing.staged_lines(warehouse).read()


def stream_landing_folder(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Restore archived landing files to a folder, stream from it, and return the staged lines."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    folder = f"{warehouse.root}/restored/stream"
    file_count = write_landing(warehouse.input("landing_files"), folder, ARCHIVE)
    files_per_batch = min(file_count // batches + 1, FILES_PER_BATCH)
    process_new_files(warehouse, folder, landing.keep_staged_lines, files_per_batch)
    return landing.staged_lines(warehouse).read()


def stream_landing_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update facts and marts from landing files, and return the hourly mart."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    replay(warehouse, "landing_files", landing.keep_marts, rules=RULES)
    return landing.live_hourly_mart(warehouse).read().select(*HOURLY_MART_SCHEMA)


def stream_stitch_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pair each crawl's incoming pages, and return whether they cover the forecast horizon."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    replay(warehouse, "fetched_pages", fetches.keep_crawl_progress)
    return fetches.crawl_progress(warehouse)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count requests as they arrive, and return failures and failing links per hour."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    replay(warehouse, "fetched_pages", fetches.keep_fetch_health)
    return fetches.fetch_health(warehouse).read()


def stream_current_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream fact versions and return the latest version of each slot."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    columns = versions.CURRENT_FORECAST_INPUT
    replay(warehouse, "forecast_records", versions.keep_current_forecasts, columns)
    return versions.current_forecasts(warehouse).read()


def stream_daily_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream fact versions and return daily means and rainfall based on the latest versions."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    columns = versions.DAILY_SUMMARY_INPUT
    replay(warehouse, "forecast_records", versions.keep_daily_summaries, columns)
    return versions.daily_summaries(warehouse).read()


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream fact versions and return the slots revised by 3 °C or more."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    columns = versions.REVISION_ALERT_INPUT
    replay(warehouse, "forecast_records", versions.keep_revision_alerts, columns)
    return versions.revision_alerts(warehouse).read()
