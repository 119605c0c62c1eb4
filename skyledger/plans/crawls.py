"""Process crawls: requests for today's and tomorrow's pages sharing `link_id` and `fetched_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import format_date, format_time
from skyledger.functions.readings import landing_file_name, or_null_word
from skyledger.operators.joins import lookup, same
from skyledger.plans.cards import IS_GOOD_PAGE, parse_pages, with_readings
from skyledger.rules import HORIZON_HOURS, Rules
from skyledger.schemas import (
    AUDIT_EVENTS_SCHEMA,
    LINE_FIELDS,
    REJECTED_CARDS_SCHEMA,
    conform_to_schema,
)

CRAWL = ("link_id", "fetched_at")

# Audit log text for the crawl stage. Log consumers search for these exact strings.
CRAWL_ACTIVITY = "CRAWL"
CRAWL_DESCRIPTION = "Get data from web"
LINK_ERROR = "Error with link at id is"


def filter_by_enabled_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Keep rows whose `link_id` refers to an enabled link."""
    return df.join(links.where("flag").selectExpr("id AS link_id"), "link_id", "semi")


def forecast_horizon(
    pages: DataFrame,
    links: DataFrame,
    processed: DataFrame | None = None,
    hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Return the first `hours` cards of each crawl, taking today's and then tomorrow's.

    Crawls without a page for today produce no rows. All cards use that page's heading. Disabled
    links and already `processed` crawls are filtered out before parsing.
    """

    def filter_pending(requests: DataFrame) -> DataFrame:
        enabled = filter_by_enabled_links(requests, links)
        return (
            enabled
            if processed is None
            else enabled.join(processed, list(CRAWL), "anti")
        )

    crawls = (
        parse_pages(pages.where("page_day IN (1, 2)"), filter_pending)
        .groupBy(*CRAWL)
        .agg(_last_attempt(1).alias("today"), _last_attempt(2).alias("tomorrow"))
        .where("today IS NOT NULL")
    )
    horizon_expr = (
        f"slice(concat(today.cards, coalesce(tomorrow.cards, array())), 1, {hours})"
    )
    cards = crawls.selectExpr(
        *CRAWL,
        "today.heading",
        "today.fetch_id AS today_id",
        "tomorrow.fetch_id AS tomorrow_id",
        "size(today.cards) AS cards_today",
        f"posexplode({horizon_expr}) AS (index, card)",
    )
    return cards.selectExpr(
        *CRAWL,
        "index + 1 AS position",
        "if(index < cards_today, today_id, tomorrow_id) AS fetch_id",
        "if(index < cards_today, index, index - cards_today) + 1 AS card_no",
        "heading",
        "date_add(date(fetched_at), if(index < cards_today, 0, 1)) AS date_forecast",
        "card.*",
    )


def landing_lines(horizon: DataFrame, rules: Rules) -> DataFrame:
    """Build each card's `file_name` and `line`. Rows with a `reject_reason` must not be written."""
    records = with_readings(horizon, rules.keep_signs).withColumns(
        {
            "province": F.col("heading"),
            "time_record": format_time("fetched_at", rules.twelve_hour_clock),
            "date_record": format_date("fetched_at"),
            "date_forecast": format_date("date_forecast"),
        }
    )
    return records.select(
        *REJECTED_CARDS_SCHEMA,
        landing_file_name("heading", "time_record", "date_record").alias("file_name"),
        F.concat_ws(";", *map(or_null_word, LINE_FIELDS)).alias("line"),
    )


def crawl_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per crawl, indicating whether any request for today's page `succeeded`."""
    return pages.groupBy(*CRAWL).agg(
        F.expr(f"any(page_day = 1 AND {IS_GOOD_PAGE}) AS succeeded")
    )


def failed_crawls(pages: DataFrame) -> DataFrame:
    """Return crawls that failed to fetch today's page, regardless of tomorrow's page."""
    return crawl_outcomes(pages).where("NOT succeeded").select(*CRAWL)


def link_reliability(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return crawl statistics for each link, with a `state` based on its latest outcomes."""
    outcomes = crawl_outcomes(pages).groupBy("link_id")
    link_stats = outcomes.agg(
        F.expr("count(*) AS crawls"),
        F.expr("count_if(NOT succeeded) AS failed_crawls"),
        F.expr("max(fetched_at) FILTER (WHERE succeeded) AS last_success_at"),
        F.expr("max(fetched_at) FILTER (WHERE NOT succeeded) AS last_failure_at"),
    )
    state = """CASE WHEN crawls = 0 THEN 'untried'
                    WHEN failed_crawls = 0 THEN 'reliable'
                    WHEN last_success_at > last_failure_at THEN 'recovered'
                    ELSE 'failing' END"""
    return (
        lookup(links.selectExpr("id AS link_id", "flag"), link_stats, same("link_id"))
        .fillna(0, ["crawls", "failed_crawls"])
        .withColumn("state", F.expr(state))
    )


def deactivate_failed_links(links: DataFrame, failures: DataFrame) -> DataFrame:
    """Disable links that have failed crawls and add the failure count as `failed_crawls`."""
    return lookup(
        links, failures.groupBy("link_id").count(), {"link_id": F.col("id")}
    ).selectExpr(
        "id",
        "link",
        "if(flag AND count > 0, false, flag) AS flag",
        "coalesce(count, 0) AS failed_crawls",
    )


def audit_events(failures: DataFrame, feed_id: int) -> DataFrame:
    """Build the crawl stage's audit events: one error per failed crawl and a completion event."""
    errors = failures.selectExpr(
        *CRAWL, "'ERR' AS status", f"concat('{LINK_ERROR}', link_id) AS error_detail"
    )
    completion = failures.sparkSession.sql(
        "SELECT 'SUCCESS' AS status, '' AS error_detail"
    )
    events = errors.unionByName(completion, allowMissingColumns=True).withColumns(
        {
            "activity_type": F.lit(CRAWL_ACTIVITY),
            "description": F.lit(CRAWL_DESCRIPTION),
            "config_id": F.lit(feed_id),
        }
    )
    return conform_to_schema(events, AUDIT_EVENTS_SCHEMA)


def _last_attempt(day: int) -> Column:
    return F.expr(
        f"max_by(struct(fetch_id, heading, cards), if(page_day = {day}, fetch_id, NULL))"
    )
