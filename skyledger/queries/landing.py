"""Ingestion and audit queries for landing files and their feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import districts, feeds, inventory
from skyledger.jobs.pipeline import run_pending_stages
from skyledger.jobs.run import Run
from skyledger.plans import lineage, lines
from skyledger.plans.dimensions import max_id
from skyledger.plans.feeds import with_download_path
from skyledger.queries.defaults import RULES
from skyledger.sources.deliveries import write_landing
from skyledger.sources.inbox import ARCHIVE
from skyledger.sources.landing import read_landing
from skyledger.sources.warehouse import Warehouse

# A database in a nonexistent catalog, used to simulate a mart outage.
UNREACHABLE_DATABASE = "unreachable_catalog.marts"


def extract_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore archived landing files, reload staging from them, and return the staging table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run.open(warehouse, RULES, needs_files=False)
    restore_dir = f"{warehouse.root}/restored/{run.name}"
    write_landing(warehouse.input("landing_files"), restore_dir, ARCHIVE)
    # Identify restored files by their archive path rather than the location of the copy.
    files = read_landing(spark, restore_dir).drop("address")
    run_pending_stages(replace(run, files=files), ["extract"], finish=True)
    return warehouse.staging.read()


def landing_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid landing lines and return their locations and rejection reasons."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    parsed = lines.parse_lines(lines.filter_csv_files(warehouse.input("landing_files")))
    quarantined = warehouse.rejected_lines.append(
        lines.rejected_lines(parsed), "landing_files"
    )
    return quarantined.drop("line")


def trace_landing_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist and return each landing line's lineage: whether a load publishes it, or why not."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    files = lines.filter_csv_files(warehouse.input("landing_files"))
    max_fact_id = max_id(warehouse.facts.read())
    trace_table = warehouse.table("line_trace", lineage.TRACE)
    trace_table.replace(
        lineage.trace_lines(files, max_fact_id, warehouse.dimensions(), RULES)
    )
    return trace_table.read()


def blend_district_forecasts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist each district's latest forecast and return a blend per province and hour."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    districts.rebuild_district_tables(
        warehouse, warehouse.input("landing_files"), RULES
    )
    return districts.blended_hours(warehouse).read()


def crawl_due_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Crawl each prepared feed into its own folder, extract the files, and return staged rows."""
    warehouse, landing_root = _prepare_landing_folders(
        spark, data_dir, warehouse_dir, landing_root
    )
    feeds.crawl_due_feeds(warehouse, landing_root, RULES)
    feeds.extract_from_folders(warehouse, landing_root)
    return feeds.feed_staging(warehouse).read()


def extract_due_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract the files of every crawled feed and return each feed's status and counts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    files = with_download_path(warehouse.input("landing_files"))
    return feeds.extract_due_feeds(warehouse, files).selectExpr(
        "id AS config_id", "status", "file_count", "loaded_lines", "rejected_lines"
    )


def audit_landing_folders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Extract the due feeds and return the status of every file under the landing root."""
    setup_args = (spark, data_dir, warehouse_dir, landing_root)
    return inventory.audit_landing_folders(
        *_prepare_landing_folders(*setup_args, everything=True)
    )


def load_due_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract, clean and load the files of every crawled feed, and return all facts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    feeds.extract_due_feeds(
        warehouse, with_download_path(warehouse.input("landing_files"))
    )
    feeds.load_extracted_feeds(warehouse, RULES)
    return warehouse.facts.read()


def feed_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_root: str | None = None,
    mart_database: str | None = UNREACHABLE_DATABASE,
) -> DataFrame:
    """Run the due feeds during a simulated mart outage and return the failure alerts."""
    warehouse, landing_root = _prepare_landing_folders(
        spark, data_dir, warehouse_dir, landing_root
    )
    feeds.run_due_feeds(warehouse, landing_root, RULES, mart_database=mart_database)
    output_cols = ("config_id", "activity_type", "error_detail", "link_id", "recipient")
    return (
        warehouse.alerts.read()
        .where("reason = 'failed'")
        .select(*output_cols)
        .distinct()
    )


def unhealthy_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist and return an alert for each feed that is disabled or stalled in a stage."""
    return feeds.report_unhealthy(Warehouse(spark, data_dir, warehouse_dir))


def _prepare_landing_folders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    landing_root: str | None,
    everything: bool = False,
) -> tuple[Warehouse, str]:
    """Restore the due feeds' folders from the archive and return the warehouse and landing root."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    landing_root = landing_root or f"{warehouse.root}/feed_folders"
    feeds.restore_folders(
        warehouse, landing_root, warehouse.input("landing_files"), everything
    )
    return warehouse, landing_root
