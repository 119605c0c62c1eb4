"""Tables maintained from a stream of fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import truncate_to_hour
from skyledger.plans.cards import IS_GOOD_PAGE, parse_pages
from skyledger.plans.crawls import CRAWL, filter_by_enabled_links
from skyledger.rules import HORIZON_HOURS
from skyledger.sources.upserts import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import for_each_change

_HOUR_KEY = ("hour_start", "page_day")


def crawl_progress(warehouse: Warehouse) -> DataFrame:
    """Return the latest fetches of each crawl's two pages and whether they cover the horizon."""
    card_count_sql = "coalesce(day1_cards + coalesce(day2_cards, 0), 0)"
    return (
        _get_crawl_pages_table(warehouse)
        .read()
        .selectExpr(
            *CRAWL,
            "day1_fetch_id",
            "day2_fetch_id",
            f"least({card_count_sql}, {HORIZON_HOURS}) AS cards",
            f"""CASE WHEN day1_fetch_id IS NULL THEN 'failed'
                     WHEN {card_count_sql} >= {HORIZON_HOURS} THEN 'complete'
                     ELSE 'short' END AS outcome""",
        )
    )


def keep_crawl_progress(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `crawl_progress` for the enabled links. A later attempt replaces an earlier one."""
    requests_df = filter_by_enabled_links(pages, warehouse.links.read())
    parsed_df = parse_pages(requests_df).selectExpr(
        *CRAWL,
        "size(cards) AS cards",
        *(
            f"if(page_day = {day}, fetch_id, NULL) AS day{day}_fetch_id"
            for day in (1, 2)
        ),
    )
    # Failed requests return no page, but are included so that their crawl is still recorded.
    failed_df = requests_df.where(f"NOT ({IS_GOOD_PAGE})").select(*CRAWL)
    by_crawl = parsed_df.unionByName(failed_df, allowMissingColumns=True).groupBy(
        *CRAWL
    )
    progress_df = by_crawl.agg(
        *(F.expr(f"max(day{day}_fetch_id) AS day{day}_fetch_id") for day in (1, 2)),
        *(
            F.expr(f"max_by(cards, day{day}_fetch_id) AS day{day}_cards")
            for day in (1, 2)
        ),
    )
    return for_each_change(
        progress_df,
        warehouse,
        "crawl_progress",
        _get_crawl_pages_table(warehouse).upsert,
    )


def fetch_health(warehouse: Warehouse) -> UpsertTable:
    """Return the table of request, failure, timeout and failing link counts per hour and page."""
    count_fields = dict.fromkeys(
        ["requests", "failures", "timeouts", "failing_links"], "bigint"
    )
    schema = {"hour_start": "timestamp_ntz", "page_day": "int", **count_fields}
    return warehouse.upsert_table("fetch_health", schema, _HOUR_KEY)


def keep_fetch_health(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `fetch_health`.

    Each failed request emits an extra sentinel row with a null `fetch_id` to represent its link.
    Deduplication then leaves one row per request and per failing link, however late a duplicate
    arrives, so plain counts work for both. State stays limited to a few numbers per key.
    """
    outcomes_df = pages.select(
        "link_id",
        "page_day",
        truncate_to_hour("fetched_at").alias("hour_start"),
        F.expr(f"NOT ({IS_GOOD_PAGE}) AS failed"),
        F.expr("http_status IS NULL AS timed_out"),
        F.expr(
            f"explode(if({IS_GOOD_PAGE}, array(fetch_id), array(fetch_id, NULL))) AS fetch_id"
        ),
    )
    by_hour = outcomes_df.dropDuplicates([*_HOUR_KEY, "link_id", "fetch_id"]).groupBy(
        *_HOUR_KEY
    )
    counts_df = by_hour.agg(
        F.expr("count(fetch_id) AS requests"),
        F.expr("count(if(failed, fetch_id, NULL)) AS failures"),
        F.expr("count(if(timed_out, fetch_id, NULL)) AS timeouts"),
        F.expr("count_if(fetch_id IS NULL) AS failing_links"),
    )
    return for_each_change(
        counts_df, warehouse, "fetch_health", fetch_health(warehouse).upsert
    )


def _get_crawl_pages_table(warehouse: Warehouse) -> UpsertTable:
    schema = {
        "link_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "day1_fetch_id": "bigint",
        "day1_cards": "int",
        "day2_fetch_id": "bigint",
        "day2_cards": "int",
    }
    return warehouse.upsert_table("crawl_pages", schema, ("fetched_at", "link_id"))
