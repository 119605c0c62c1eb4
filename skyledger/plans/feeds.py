"""Feed status, alerts and extraction. Each feed has a landing folder, contact and last status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.plans.lines import filter_csv_files, build_staging_rows
from skyledger.rules import HORIZON_HOURS


def has_status(status: str) -> str:
    """Return a SQL predicate matching enabled feeds with exactly this status."""
    return f"coalesce(flag AND status = '{status}', false)"


def unhealthy_feeds(feeds: DataFrame) -> DataFrame:
    """Return alerts for feeds that are disabled or did not complete a stage.

    The status of a completed stage ends in `ED`, such as `CRAWLED`.
    """
    unhealthy = feeds.where("NOT flag OR NOT endswith(trim(status), 'ED')")
    return _feed_contacts(unhealthy).selectExpr(
        "*", "if(NOT flag, 'disabled', 'unfinished') AS reason"
    )


def failure_alerts(logs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one alert per distinct logged error, addressed to the feed's contact."""
    failures = logs.where("status = 'ERR'").selectExpr(
        "config_id", "activity_type", "error_detail", "link_id", "'failed' AS reason"
    )
    return failures.distinct().join(_feed_contacts(feeds), "config_id", "left")


def with_download_path(files: DataFrame) -> DataFrame:
    """Add each file's parent folder as `download_path`, dropping paths without a folder."""
    folder = F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    return files.where("contains(file_path, '/')").withColumn("download_path", folder)


def files_of_due_feeds(feeds: DataFrame, files: DataFrame) -> DataFrame:
    """Join CSV files to enabled, crawled feeds on `download_path`, adding `config_id`."""
    folders = feeds.where(has_status("CRAWLED")).selectExpr(
        "id AS config_id", "download_path"
    )
    return filter_csv_files(files).join(folders, "download_path")


def staging_rows_per_feed(files: DataFrame) -> DataFrame:
    """Build staging rows with an `id` that starts at 1 per feed and continues across its files."""
    numbered = build_staging_rows(files, order=("config_id", "file_path")).rows
    first_ids = numbered.groupBy("config_id").agg(F.min("id").alias("first_id"))
    joined = lookup(numbered, broadcast_if_small(first_ids), same("config_id"))
    return joined.withColumn("id", F.expr("id - first_id + 1")).drop("first_id")


def extraction_outcomes(
    feeds: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return every feed with its file and line counts and its status after extraction."""
    items = files.selectExpr("config_id", "'file' AS kind").unionByName(
        lines.where(f"line_no <= {HORIZON_HOURS}").selectExpr(
            "config_id", "if(reason IS NULL, 'loaded', 'rejected') AS kind"
        )
    )
    counts = items.groupBy(F.expr("config_id AS id")).agg(
        F.expr("count_if(kind = 'file') AS file_count"),
        F.expr("count_if(kind = 'loaded') AS loaded_lines"),
        F.expr("count_if(kind = 'rejected') AS rejected_lines"),
    )
    return (
        feeds.join(counts, "id", "left")
        .fillna(0, ["file_count", "loaded_lines", "rejected_lines"])
        .withColumn("was_due", F.expr(has_status("CRAWLED")))
        .withColumn(
            "status",
            F.expr("if(was_due, if(file_count = 0, 'ERR', 'EXTRACTED'), status)"),
        )
    )


def file_outcomes(parts: DataFrame, feeds: DataFrame, consumed: DataFrame) -> DataFrame:
    """Return the load outcome and `loaded_lines` for each file and feed.

    `parts` holds the existing file parts, with a null `config_id` if outside every feed's folder.
    `feeds` is the state before extraction, and `consumed` holds all parts extracted so far.
    """
    loaded_counts = consumed.select("config_id", "address", "loaded_lines")
    files = (
        parts.select("config_id", "address", "file_path", "is_empty")
        .dropDuplicates(["config_id", "address"])
        .join(loaded_counts, ["config_id", "address"], "left")
        .groupBy("file_path", "config_id")
        .agg(
            F.expr("coalesce(sum(loaded_lines), 0) AS loaded_lines"),
            F.expr("any(loaded_lines IS NULL) AS is_unread"),
            F.expr("every(is_empty) AS is_empty"),
        )
    )
    outcome_expr = """CASE WHEN config_id IS NULL THEN 'no_feed'
                   WHEN NOT endswith(file_path, '.csv') THEN 'not_csv'
                   WHEN NOT flag <=> true THEN 'feed_off'
                   WHEN is_unread AND NOT status <=> 'CRAWLED' THEN 'waiting'
                   WHEN is_unread AND NOT is_empty THEN 'unreadable'
                   WHEN loaded_lines = 0 THEN 'nothing_loaded'
                   ELSE 'loaded' END AS fate"""
    joined = lookup(
        files, feeds.select("id", "flag", "status"), {"id": F.col("config_id")}
    )
    return joined.selectExpr("file_path", "config_id", outcome_expr, "loaded_lines")


def _feed_contacts(feeds: DataFrame) -> DataFrame:
    recipient = F.trim("error_to_email").alias("recipient")
    return feeds.select(F.col("id").alias("config_id"), "flag", "status", recipient)
