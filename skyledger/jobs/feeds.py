"""Jobs that run a stage for all due feeds, each with its own landing folder and status.

A stage updates the feed table last. Until then, a retry reuses the batch id and overwrites the
failed attempt's output. A failed feed is logged and raises an alert without blocking the others.
Feeds share every Spark job, so a stage's job count does not grow with the number of feeds.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.failures import format_error, capture_error, try_with_bisection
from skyledger.jobs import acquire, publish
from skyledger.jobs.audit import build_log_rows, raise_alerts
from skyledger.jobs.backlog import PageBacklog
from skyledger.jobs.conform import add_descriptions, append_facts
from skyledger.jobs.intake import (
    IngestBatch,
    LandingSource,
    ingest_files,
    ingest_from_folders,
)
from skyledger.jobs.run import Run
from skyledger.plans import cleaning, crawls, feeds, lines
from skyledger.rules import Rules
from skyledger.schemas import (
    ALERTS_SCHEMA,
    STAGING_WITH_LINEAGE_SCHEMA,
    conform_with_missing_columns,
)
from skyledger.session import (
    create_local_df,
    materialize,
    require_shared_path,
    run_concurrently,
)
from skyledger.sources.deliveries import write_delivery
from skyledger.sources.files import Folder
from skyledger.sources.inbox import ARCHIVE, get_feed_dir
from skyledger.sources.ledger import ProcessedKeyLedger
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# Keep these messages stable: users search log rows and alerts for them.
EXTRACT_DESCRIPTION = "Load landing files into staging"
TRANSFORM_DESCRIPTION = "Clean and key the staged rows"
LOAD_DESCRIPTION = "Append versions to the fact history"
SNAPSHOT_DESCRIPTION = "Rebuild the snapshot"
MISSING_FOLDER_ERROR = "Download path does not exist or failed to access path"
MART_CONNECTION_ERROR = "Cant connect to Mart DB"
_ACTIVITY_DESCRIPTIONS = {
    crawls.CRAWL_ACTIVITY: crawls.CRAWL_DESCRIPTION,
    "EXTRACT": EXTRACT_DESCRIPTION,
    "TRANSFORM": TRANSFORM_DESCRIPTION,
    "LOAD": LOAD_DESCRIPTION,
    "SNAPSHOT": SNAPSHOT_DESCRIPTION,
    "AGGREGATE_TO_DATAMART": "Publish both marts",
}


def run_due_feeds(
    warehouse: Warehouse,
    landing_root: str,
    rules: Rules,
    pages: DataFrame | None = None,
    mart_database: str | None = None,
) -> None:
    """Run every enabled feed from its current stage through to publishing the marts."""
    crawl_due_feeds(warehouse, landing_root, rules, pages)
    extract_from_folders(warehouse, landing_root)
    load_extracted_feeds(warehouse, rules)
    publish_loaded_feeds(warehouse, rules, mart_database)


def report_unhealthy(warehouse: Warehouse, batch: str | None = None) -> DataFrame:
    """Write and return an alert for each disabled or stuck feed."""
    unhealthy = feeds.unhealthy_feeds(warehouse.feeds.read())
    return warehouse.alerts.append(
        conform_with_missing_columns(unhealthy, ALERTS_SCHEMA), batch
    ).select(*unhealthy.columns)


def set_status(warehouse: Warehouse, condition: Column, status: str) -> None:
    """Update the status of the feeds that match `condition`."""
    updated_status = F.when(condition, status).otherwise(F.col("status"))
    warehouse.feeds.replace(warehouse.feeds.read().withColumn("status", updated_status))


def feed_staging(warehouse: Warehouse) -> Table:
    """Return the staging table partitioned by feed. Row ids start at 1 within each feed."""
    schema = {"config_id": "bigint", **STAGING_WITH_LINEAGE_SCHEMA}
    return warehouse.table("feed_staging", schema, "config_id", cut_by="id")


def get_feed_quarantine_table(quarantine: Table) -> Table:
    """Return the per-feed variant of a quarantine table, which adds a `config_id` column."""
    schema = {"config_id": "bigint", **quarantine.schema}
    return replace(quarantine, path=f"{quarantine.path}_by_feed", schema=schema)


def sources(
    warehouse: Warehouse, landing_root: str, condition: str = "true"
) -> dict[int, LandingSource]:
    """Return the landing source of each feed that has a folder and matches a SQL condition."""
    paths = _get_download_paths(
        warehouse, f"download_path IS NOT NULL AND ({condition})"
    )
    return {
        feed_id: LandingSource(get_feed_dir(landing_root, path), f"{path}/")
        for feed_id, path in paths.items()
    }


def restore_folders(
    warehouse: Warehouse,
    landing_root: str,
    archive: DataFrame,
    restore_all: bool = False,
) -> None:
    """Restore each due feed's archived files to its folder, unless already restored.

    With `restore_all`, restore every feed and write unmatched files to the root, named by path.
    """
    due_condition = f"{restore_all} OR {feeds.has_status('PREPARED')} OR {feeds.has_status('CRAWLED')}"
    folders = {
        source.prefix: source.folder
        for source in sources(warehouse, landing_root, due_condition).values()
    }
    prefix = F.regexp_extract("file_path", "(?s)^.*/", 0)
    routed_files = archive.withColumn(
        "destination", F.when(prefix.isin(*folders), prefix).otherwise("")
    )
    delivery_files = routed_files.withColumn(
        "file_path", F.substr("file_path", F.length("destination") + 1)
    )
    if restore_all:
        folders[""] = landing_root
    _, errors = write_delivery(delivery_files, folders, landing_root, ARCHIVE)
    if errors:
        raise ExceptionGroup(
            f"could not restore {sorted(errors)}", list(errors.values())
        )


def crawl_due_feeds(
    warehouse: Warehouse,
    landing_root: str,
    rules: Rules,
    pages: DataFrame | None = None,
) -> None:
    """Crawl each prepared feed into its landing folder, and disable feeds without a folder.

    Feeds are processed in id order, each using the links that the previous one left enabled. The
    first disables every failing link, so all later feeds see the same links and pages only need
    to be parsed once.
    """
    paths = _get_download_paths(warehouse, feeds.has_status("PREPARED"))
    if not paths:
        return
    require_shared_path(
        warehouse.spark, Folder(warehouse.spark, landing_root).address()
    )
    crawl_paths = {feed_id: path for feed_id, path in paths.items() if path is not None}
    errors, link_errors = dict.fromkeys(paths, MISSING_FOLDER_ERROR), []
    if crawl_paths:
        backlog = PageBacklog(warehouse, "feeds", _batch(warehouse), pages)
        due_paths = crawl_paths.values()
        try:
            cards, failed_crawls = _read_new_pages(
                warehouse, set(due_paths), backlog.pages(due_paths), rules
            )
        except Exception as error:
            errors |= dict.fromkeys(crawl_paths, format_error(error))
        else:
            delivered_paths = _write_landing_files(
                warehouse, landing_root, crawl_paths, cards, failed_crawls
            )
            backlog.finish(delivered_paths)
            errors |= {
                feed_id: ""
                for feed_id, path in crawl_paths.items()
                if path in delivered_paths
            }
            link_errors = [
                crawls.audit_events(failed_crawls, min(crawl_paths)).where(
                    "status = 'ERR'"
                )
            ]

    _record_stage_outcomes(
        warehouse, crawls.CRAWL_ACTIVITY, errors, "CRAWLED", *link_errors
    )
    statuses = {
        feed_id: "ERR" if errors[feed_id] else "CRAWLED" for feed_id in crawl_paths
    }
    _store_statuses(warehouse, statuses, switch_off=paths.keys() - crawl_paths.keys())


def extract_from_folders(warehouse: Warehouse, landing_root: str) -> DataFrame:
    """Extract new files from the folders of all crawled feeds, and return each feed's outcome.

    Feeds that share a folder each ingest every file once, whenever they become due. A feed with
    unreadable files gets one log entry and one alert, and continues with its remaining files.
    """
    due_sources = sources(warehouse, landing_root, feeds.has_status("CRAWLED"))
    return _extract_batch(
        warehouse, lambda batch: ingest_from_folders(warehouse, batch, due_sources)
    )


def extract_due_feeds(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Like `extract_from_folders`, but for a DataFrame of files with a `download_path` column."""
    feed_files = feeds.files_of_due_feeds(warehouse.feeds.read(), files)
    return _extract_batch(
        warehouse, lambda batch: ingest_files(warehouse, batch, feed_files)
    )


def load_extracted_feeds(warehouse: Warehouse, rules: Rules) -> None:
    """Clean and load the rows of all extracted feeds as one batch, ordered by feed and id.

    Missing values are never filled from another feed's rows. A failed batch is bisected to isolate
    the failing feeds, which get the status `ERR` and keep their staged rows.
    """
    due_ids = _get_feeds_with_files(warehouse, "EXTRACTED")
    if not due_ids:
        return
    activities = dict.fromkeys(due_ids, "LOAD")
    failures = try_with_bisection(
        due_ids,
        lambda feed_ids: _load_feed_batch(warehouse, rules, feed_ids, activities),
    )
    errors = dict.fromkeys(due_ids, "") | {
        feed_id: format_error(error) for feed_id, error in failures.items()
    }
    for activity in sorted(set(activities.values())):
        activity_errors = {
            feed_id: errors[feed_id]
            for feed_id in due_ids
            if activities[feed_id] == activity
        }
        _record_stage_outcomes(warehouse, activity, activity_errors, "LOADED")
    _store_statuses(
        warehouse,
        {feed_id: "ERR" if feed_id in failures else "LOADED" for feed_id in due_ids},
    )


def publish_loaded_feeds(
    warehouse: Warehouse, rules: Rules, mart_database: str | None = None
) -> None:
    """Rebuild the snapshot and publish both marts, once for all loaded feeds.

    The feeds are reset to `PREPARED` even on failure: their facts are already persisted, so the
    next successful publish includes them.
    """
    due_ids = _get_feeds_with_files(warehouse, "LOADED")
    if not due_ids:
        return
    run = Run.open(warehouse, rules, mart_database=mart_database)
    error = capture_error(lambda: publish.build_snapshot(run))
    _record_stage_outcomes(
        warehouse, "SNAPSHOT", dict.fromkeys(due_ids, error), "SNAPSHOT_LOADED"
    )
    if not error:
        cause = capture_error(
            lambda: (publish.publish_hourly(run), publish.publish_daily(run))
        )
        errors = dict.fromkeys(due_ids, cause and MART_CONNECTION_ERROR)
        _record_stage_outcomes(
            warehouse, "AGGREGATE_TO_DATAMART", errors, "PREPARED", cause=cause
        )
    _store_statuses(warehouse, dict.fromkeys(due_ids, "PREPARED"))


def _landed_crawls_ledger(warehouse: Warehouse) -> ProcessedKeyLedger:
    key_schema = {"download_path": "string", **acquire.CRAWL_KEY}
    return warehouse.ledger("landed_crawls", key_schema, acquire.CRAWL_PERIOD)


def _read_new_pages(
    warehouse: Warehouse, paths: set[str], pages: DataFrame, rules: Rules
) -> list[DataFrame]:
    """Return the cards of crawls missing from at least one folder, and the failed crawls."""
    batch = _batch(warehouse)
    landed_crawls = (
        _landed_crawls_ledger(warehouse)
        .near(pages, batch)
        .where(F.col("download_path").isin(*paths))
    )
    fully_landed_crawls = (
        landed_crawls.groupBy(*crawls.CRAWL).count().where(f"count = {len(paths)}")
    )
    cards_table = warehouse.table("feed_cards", acquire.CRAWLED_CARDS_SCHEMA)
    return acquire.read_pages(
        warehouse, pages, rules, cards_table, batch, fully_landed_crawls
    )


def _write_landing_files(
    warehouse: Warehouse,
    landing_root: str,
    paths: Mapping[int, str],
    cards: DataFrame,
    failed_crawls: DataFrame,
) -> Collection[str]:
    """Write missing crawls to each feed's folder, and return the download paths that succeeded."""
    batch, ledger, (first_id, *other_ids) = (
        _batch(warehouse),
        _landed_crawls_ledger(warehouse),
        paths,
    )
    folders = {path: get_feed_dir(landing_root, path) for path in paths.values()}
    enabled_link_cards = cards.join(failed_crawls, "link_id", "anti")

    def fan_out_cards(
        col_name: str, first_value: object, other_values: Sequence, data_type: str
    ) -> DataFrame:
        exploded = F.explode(
            F.from_json(F.lit(json.dumps(other_values)), f"array<{data_type}>")
        )
        return cards.withColumn(col_name, F.lit(first_value)).unionByName(
            enabled_link_cards.withColumn(col_name, exploded)
        )

    candidate_cards = fan_out_cards(
        "download_path", paths[first_id], list(folders)[1:], "string"
    )
    new_cards = candidate_cards.join(
        ledger.near(cards, batch), list(ledger.keys), "anti"
    )
    records = acquire.build_landing_records(new_cards).withColumnRenamed(
        "download_path", "destination"
    )
    delivered_paths, _ = write_delivery(
        records, folders, landing_root, batch, acquire.LINE_ORDER
    )
    written_keys = (
        new_cards.where(F.col("download_path").isin(*delivered_paths))
        .select(*ledger.keys)
        .distinct()
    )
    rejected_cards = fan_out_cards("config_id", first_id, other_ids, "bigint").where(
        "reject_reason IS NOT NULL"
    )
    run_concurrently(
        warehouse.spark,
        lambda: ledger.record(written_keys, batch),
        lambda: get_feed_quarantine_table(warehouse.rejected_cards).append(
            rejected_cards, batch
        ),
        lambda: acquire.switch_off_links(warehouse, failed_crawls),
    )
    return delivered_paths


def _extract_batch(
    warehouse: Warehouse, ingest_fn: Callable[[str], IngestBatch]
) -> DataFrame:
    """Extract one batch. If all staging fails, consume no files and log the error per due feed."""
    try:
        ingest_batch = ingest_fn(_batch(warehouse))
        outcomes, file_counts = _stage_files(warehouse, ingest_batch)
    except Exception as error:
        ingest_batch = ingest_from_folders(warehouse, _batch(warehouse), {})
        outcomes, file_counts = _stage_files(warehouse, ingest_batch)
        ingest_batch = replace(
            ingest_batch, errors=dict.fromkeys(file_counts, format_error(error))
        )
    extracted_ids = [feed_id for feed_id in file_counts if file_counts[feed_id]]
    errors = (
        dict.fromkeys(file_counts, acquire.NO_FILES_ERROR)
        | dict.fromkeys(extracted_ids, "")
        | ingest_batch.errors
    )
    run_concurrently(
        warehouse.spark,
        lambda: _record_stage_outcomes(
            warehouse, "EXTRACT", errors, "EXTRACTED", going_on=extracted_ids
        ),
        lambda: ingest_batch.mark_consumed(
            feed_staging(warehouse).read(list(map(str, extracted_ids)))
        ),
    )
    warehouse.feeds.replace(outcomes)
    return outcomes


def _stage_files(
    warehouse: Warehouse, ingest_batch: IngestBatch
) -> tuple[DataFrame, dict[int, int]]:
    """Stage the new files, and return every feed's outcome and the file count per due feed."""
    # Row numbering already sorts by feed, so the write produces few files without a shuffle.
    staging = replace(feed_staging(warehouse), shuffles=False)
    parsed_lines = lines.parse_lines(ingest_batch.files)
    outcomes = materialize(
        feeds.extraction_outcomes(
            warehouse.feeds.read(), ingest_batch.files, parsed_lines
        )
    )
    file_counts = dict(outcomes.where("was_due").select("id", "file_count").collect())
    if extracted_ids := [
        str(feed_id) for feed_id, file_count in file_counts.items() if file_count
    ]:
        all_staged_ids = sorted({*staging.note("feeds", []), *extracted_ids})
        rejected_lines = lines.rejected_lines(parsed_lines)
        run_concurrently(
            warehouse.spark,
            lambda: staging.replace(
                feeds.staging_rows_per_feed(ingest_batch.files),
                extracted_ids,
                feeds=all_staged_ids,
            ),
            lambda: get_feed_quarantine_table(warehouse.rejected_lines).append(
                rejected_lines, ingest_batch.batch
            ),
        )
    return outcomes, file_counts


def _load_feed_batch(
    warehouse: Warehouse,
    rules: Rules,
    feed_ids: Sequence[int],
    activities: dict[int, str],
) -> None:
    """Load these feeds' staged rows, tracking each feed's current activity in `activities`.

    The fact table's metadata records each feed's loaded staging folder, so none is loaded twice.
    """
    staging = feed_staging(warehouse)
    fact_table = warehouse.facts
    loaded_folders = fact_table.note("feed_folders", {})
    partitions = set(map(str, feed_ids))
    pending_folders = {
        feed_id: folder
        for feed_id, folder in staging.manifest().folders.items()
        if feed_id in partitions and loaded_folders.get(feed_id) != folder
    }
    if not pending_folders:
        return
    activities.update(dict.fromkeys(map(int, pending_folders), "TRANSFORM"))
    staged_rows, rules = staging.read(pending_folders), replace(
        rules, fill_scope=("config_id", *rules.fill_scope)
    )
    add_descriptions(warehouse.descriptions, staged_rows)
    dims = warehouse.dimensions()
    cleaned_rows, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            cleaning.clean(staged_rows, dims, rules, carry=["config_id"])
        ),
        lambda: get_feed_quarantine_table(warehouse.rejected_rows).append(
            cleaning.rejected_rows(staged_rows, dims, rules),
            f"facts-{fact_table.version()}",
        ),
    )
    activities.update(dict.fromkeys(map(int, pending_folders), "LOAD"))
    append_facts(
        fact_table,
        cleaned_rows,
        ("config_id", "id"),
        feed_folders=loaded_folders | pending_folders,
    )


def _batch(warehouse: Warehouse) -> str:
    return f"feeds-{warehouse.feeds.version():09d}"


def _get_download_paths(warehouse: Warehouse, condition: str) -> dict[int, str | None]:
    """Return the download path of each feed that matches a SQL condition, ordered by id."""
    matching_feeds = (
        warehouse.feeds.read().where(condition).select("id", "download_path")
    )
    return dict(sorted(matching_feeds.collect()))


def _get_feeds_with_files(warehouse: Warehouse, status: str) -> list[int]:
    """Return the ids of enabled feeds in `status` for which this warehouse has extracted files."""
    extracted_ids = set(map(int, feed_staging(warehouse).note("feeds", [])))
    return sorted(
        _get_download_paths(warehouse, feeds.has_status(status)).keys() & extracted_ids
    )


def _record_stage_outcomes(
    warehouse: Warehouse,
    activity: str,
    errors: Mapping[int, str],
    next_status: str,
    *extra_events: DataFrame,
    cause: str = "",
    going_on: Collection[int] = (),
) -> None:
    """Log a stage's outcome for each feed in `errors`, and raise alerts.

    A feed is logged with `next_status` if its error message is empty, or if it is listed in
    `going_on`, the feeds that continue despite an error.
    """
    failed_ids = {feed_id for feed_id, error in errors.items() if error}.difference(
        going_on
    )
    outcomes = [
        (
            feed_id,
            error,
            "ERR" if error else "SUCCESS",
            "ERR" if feed_id in failed_ids else next_status,
        )
        for feed_id, error in errors.items()
    ]
    schema = "config_id bigint, error_detail string, status string, feed_status string"
    events = create_local_df(warehouse.spark, outcomes, schema).coalesce(1)
    for extra_df in extra_events:
        events = events.unionByName(extra_df, allowMissingColumns=True)
    description = ": ".join(filter(None, [_ACTIVITY_DESCRIPTIONS[activity], cause]))
    log_batch = f"{_batch(warehouse)}-{activity}"
    log_rows = build_log_rows(events, activity_type=activity, description=description)
    raise_alerts(warehouse, warehouse.log.append(log_rows, log_batch), log_batch)


def _store_statuses(
    warehouse: Warehouse, statuses: Mapping[int, str], switch_off: Collection[int] = ()
) -> None:
    status_col = F.col("status")
    for new_status in set(statuses.values()):
        feed_ids = [
            feed_id
            for feed_id, feed_status in statuses.items()
            if feed_status == new_status
        ]
        status_col = F.when(F.col("id").isin(feed_ids), new_status).otherwise(
            status_col
        )
    is_enabled = F.col("flag") & ~F.col("id").isin(*switch_off)
    warehouse.feeds.replace(
        warehouse.feeds.read().withColumns({"status": status_col, "flag": is_enabled})
    )
