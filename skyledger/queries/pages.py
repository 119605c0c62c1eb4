"""Queries that parse hour cards from fetched pages, audit crawls and write landing files."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.acquire import read_landed_lines
from skyledger.jobs.audit import build_log_rows
from skyledger.operators.markup import CARD_TEXTS, FIELD_TEXTS, LABELLED_TEXTS
from skyledger.plans import cards, crawls
from skyledger.queries.defaults import RULES, warehouse_after_stages
from skyledger.schemas import AUDIT_EVENTS_SCHEMA, LINE_FIELDS, REJECTED_CARDS_SCHEMA
from skyledger.session import materialize
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.warehouse import Warehouse


def page_hour_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location heading and raw fields of every hour card."""
    return _cards(spark, data_dir).select(
        "fetch_id", "card_no", "heading", *FIELD_TEXTS
    )


def card_labelled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw wind, humidity, UV, cloud and rain text from each card's labelled paragraphs."""
    return _cards(spark, data_dir).select("fetch_id", "card_no", *LABELLED_TEXTS)


def card_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card into landing fields, with a rejection reason for invalid cards."""
    reading_cols = LINE_FIELDS[LINE_FIELDS.index("temperature") :]
    return cards.with_readings(_cards(spark, data_dir)).select(
        "fetch_id", "card_no", "time_forecast", *reading_cols, "reject_reason"
    )


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 24 dated cards per crawl, from today's page followed by tomorrow's."""
    return _read_horizon(spark, data_dir).drop(*CARD_TEXTS)


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is missing per day, to detect layout drift masked by defaults."""
    return cards.layout_drift(read_input(spark, data_dir, "fetched_pages"))


def digit_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that lose a sign or decimal point during digits-only parsing."""
    return cards.find_lossy_digit_parses(_cards(spark, data_dir))


def crawl_to_landing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write landing files for new crawls of enabled links and return all landing lines."""
    return read_landed_lines(
        warehouse_after_stages(spark, data_dir, warehouse_dir, "crawl")
    )


def card_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected cards in the forecast horizon, with the reason and invalid raw values."""
    lines = crawls.landing_lines(_read_horizon(spark, data_dir), RULES)
    return lines.where("reject_reason IS NOT NULL").select(*REJECTED_CARDS_SCHEMA)


def deactivate_failed_links(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Disable links whose page for today could not be fetched, and return all links."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    failed_crawls = crawls.failed_crawls(warehouse.input("fetched_pages"))
    links = materialize(
        crawls.deactivate_failed_links(warehouse.links.read(), failed_crawls)
    )
    warehouse.links.replace(links)
    return links


def link_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each link's crawl history to identify disabled links worth re-enabling."""
    return crawls.link_reliability(
        *read_inputs(spark, data_dir, "data_link", "fetched_pages")
    )


def crawl_audit_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed_id: int = 1,
) -> DataFrame:
    """Log and return audit events for failed crawls of enabled links and for stage completion."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    failed_crawls = crawls.failed_crawls(warehouse.input("fetched_pages"))
    events = crawls.audit_events(
        crawls.filter_by_enabled_links(failed_crawls, warehouse.links.read()), feed_id
    )
    return warehouse.log.append(build_log_rows(events)).select(*AUDIT_EVENTS_SCHEMA)


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.explode_hour_cards(read_input(spark, data_dir, "fetched_pages"))


def _read_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.forecast_horizon(
        *read_inputs(spark, data_dir, "fetched_pages", "data_link")
    )
