"""Ingestion stages: parse fetched pages into landing files, then load those files into staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.backlog import PageBacklog
from skyledger.jobs.intake import LandingSource, ingest_files, ingest_from_folders
from skyledger.jobs.run import StageOutcome, Run
from skyledger.plans import crawls, lines
from skyledger.rules import Rules
from skyledger.schemas import REJECTED_CARDS_SCHEMA
from skyledger.session import run_concurrently
from skyledger.sources.deliveries import write_landing
from skyledger.sources.ledger import hour_period_sql
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# Error message for a folder with no new files. Log consumers search for this exact text.
NO_FILES_ERROR = "CSV files not exist"

CRAWL_KEY = {"link_id": "bigint", "fetched_at": "timestamp_ntz"}
CRAWL_PERIOD = hour_period_sql("fetched_at")
LINE_ORDER = (*crawls.CRAWL, "position")
CRAWLED_CARDS_SCHEMA = {
    **REJECTED_CARDS_SCHEMA,
    "file_name": "string",
    "line": "string",
}


def crawl(run: Run) -> StageOutcome:
    """Write one landing file per location and new crawl, and disable the links that failed."""
    warehouse = run.warehouse
    cards_table = _crawled_cards_table(run.warehouse)
    backlog = PageBacklog(warehouse, "runs", run.name, run.pages)
    pages = backlog.pages([run.landing_folder])
    crawl_ledger = warehouse.ledger("crawled", CRAWL_KEY, CRAWL_PERIOD)
    processed_crawls = crawl_ledger.near(pages, run.name)
    cards, failed_crawls = read_pages(
        warehouse, pages, run.rules, cards_table, run.name, processed_crawls
    )
    file_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: write_landing(
            build_landing_records(cards), run.landing_folder, run.name, LINE_ORDER
        ),
        lambda: crawl_ledger.record(cards.select(*CRAWL_KEY).distinct(), run.name),
        lambda: warehouse.rejected_cards.append(
            cards.where("reject_reason IS NOT NULL"), run.name
        ),
        lambda: switch_off_links(warehouse, failed_crawls),
    )
    backlog.finish([run.landing_folder])
    return StageOutcome(
        {"files": file_count}, events=crawls.audit_events(failed_crawls, run.feed_id)
    )


def read_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    rules: Rules,
    cards: Table,
    batch: str,
    done: DataFrame | None = None,
) -> list[DataFrame]:
    """Write and return the parsed cards and failed crawls for enabled links, once per batch.

    All downstream output derives from these, so a retry writes the same files and log rows without
    reparsing any page, even if links have since been disabled.
    """
    links = warehouse.links.read()
    horizon_df = crawls.forecast_horizon(pages, links, done)

    def append_if_absent(table: Table, df: DataFrame) -> DataFrame:
        batch_exists = batch in table.manifest().folders
        return table.read([batch]) if batch_exists else table.append(df, batch)

    return run_concurrently(
        warehouse.spark,
        lambda: append_if_absent(cards, crawls.landing_lines(horizon_df, rules)),
        lambda: append_if_absent(
            warehouse.table("failed_crawls", CRAWL_KEY),
            crawls.filter_by_enabled_links(crawls.failed_crawls(pages), links),
        ),
    )


def build_landing_records(cards: DataFrame) -> DataFrame:
    """Return the valid cards, each with its target `file_path` and the `content` to append."""
    valid_df = cards.where("reject_reason IS NULL")
    return valid_df.selectExpr(
        "*", "file_name AS file_path", "line || '\\n' AS content"
    )


def switch_off_links(warehouse: Warehouse, failed_crawls: DataFrame) -> None:
    """Update the links table to disable links whose crawls failed."""
    warehouse.links.replace(
        crawls.deactivate_failed_links(warehouse.links.read(), failed_crawls)
    )


def read_landed_lines(warehouse: Warehouse) -> DataFrame:
    """Return the landing lines written by runs, with their crawl key, position and file name."""
    landed_df = _crawled_cards_table(warehouse).read().where("reject_reason IS NULL")
    return landed_df.select(*crawls.CRAWL, "position", "file_name", "line")


def extract(run: Run) -> StageOutcome:
    """Reload staging from the CSV files that the run's feed has not consumed yet.

    Files are marked as consumed last, so they are picked up again if the run fails earlier. With no
    new files, existing staged rows are kept, since they may not have been loaded yet. Unreadable
    files are quarantined and trigger an alert; the remaining files are still loaded.
    """
    warehouse = run.warehouse
    feed_id_col = F.lit(run.feed_id).cast("bigint")
    staging = warehouse.staging
    consumed_table = warehouse.consumed_files.table
    if consumed_table.note("run") != run.number:
        if run.files is None:
            ingested = ingest_from_folders(
                warehouse, run.name, {run.feed_id: LandingSource(run.landing_folder)}
            )
        else:
            feed_files = lines.filter_csv_files(run.files).withColumn(
                "config_id", feed_id_col
            )
            ingested = ingest_files(warehouse, run.name, feed_files)
        ingest_error = ingested.errors.get(run.feed_id, "")
        if ingested.files.isEmpty():
            if not run.needs_files and not staging.version():
                staging.replace(staging.read().limit(0))
            return StageOutcome(
                error=ingest_error or NO_FILES_ERROR, ends_run=run.needs_files
            )

        def reload_staging() -> None:
            staged = lines.build_staging_rows(ingested.files)
            staging.replace(staged.rows, rows=staged.count)

        rejected_df = lines.rejected_lines(lines.parse_lines(ingested.files))
        run_concurrently(
            warehouse.spark,
            reload_staging,
            lambda: warehouse.rejected_lines.append(rejected_df, run.name),
        )
        run.stored("staging")
        ingested.mark_consumed(
            staging.read().withColumn("config_id", feed_id_col),
            run=run.number,
            fault=ingest_error,
        )
    return StageOutcome(
        {"rows": staging.note("rows")}, fault=consumed_table.note("fault", "")
    )


def _crawled_cards_table(warehouse: Warehouse) -> Table:
    return warehouse.table("crawled_cards", CRAWLED_CARDS_SCHEMA)
