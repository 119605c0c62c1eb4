"""Discover landing files that feeds have not extracted yet, and quarantine unreadable ones.

Each feed bookmarks its position in its folder's delivery markers, so only new deliveries are listed
and read. The consumed-files ledger is the source of truth, including for loose files and files
passed as DataFrame rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.failures import format_error, try_in_parallel, try_with_bisection
from skyledger.plans import lines
from skyledger.session import create_local_df, materialize
from skyledger.sources.inbox import ARCHIVE, Bookmark, Inbox
from skyledger.sources.landing import read_loose_files, read_shards
from skyledger.sources.warehouse import Warehouse

# Keep this message stable: users search the log for it.
UNREADABLE_FILES_ERROR = "Landing files could not be read"


class LandingSource(NamedTuple):
    """A feed's landing folder and the prefix used to build paths from its file names."""

    folder: str
    prefix: str = ""


@dataclass(frozen=True)
class IngestBatch:
    """The files discovered for extraction in one batch.

    Attributes:
        files: the new, readable files, as `config_id, file_path, content, addresses`.
        held_back: all new parts of files that have at least one unreadable part.
        errors: the error message for each feed with unreadable files or an inaccessible folder.
        bookmarks: each feed's read position once the files are consumed.
    """

    warehouse: Warehouse
    batch: str
    files: DataFrame
    held_back: DataFrame
    errors: Mapping[int, str]
    bookmarks: Mapping[int, Bookmark] = field(default_factory=dict)

    def mark_consumed(self, staged_rows: DataFrame, /, **metadata) -> None:
        """Record the files as extracted, along with the staged row count of each."""
        join_keys = ["config_id", "file_path"]
        parts = self.files.join(
            staged_rows.groupBy(*join_keys).count(), join_keys, "left"
        ).selectExpr(*join_keys, "count", "posexplode(addresses) AS (place, address)")
        previous_bookmarks = _get_previous_bookmarks(self.warehouse, self.batch)
        bookmark_state = {
            "batch": self.batch,
            "before": previous_bookmarks,
            "after": {**previous_bookmarks, **self.bookmarks},
        }
        ledger_rows = parts.withColumn(
            "loaded_lines", F.expr("if(place = 0, coalesce(count, 0), 0)")
        )
        self.warehouse.consumed_files.record(
            ledger_rows, self.batch, reading=bookmark_state, **metadata
        )


def ingest_files(warehouse: Warehouse, batch: str, parts: DataFrame) -> IngestBatch:
    """Assemble each feed's files from the parts that it has not extracted in any other batch.

    Parts are keyed by `config_id` and `address`. Rows without an address are whole files, keyed
    by path. A file with an unreadable part is quarantined and stays unconsumed, so it is retried
    until it is repaired or removed.
    """
    has_problem_column = "problem" in parts.columns
    defaults = {"address": "file_path", "delivery": "''", "problem": "string(NULL)"}
    parts = parts.withColumns(
        {name: F.expr(defaults[name]) for name in defaults if name not in parts.columns}
    )
    new_parts = warehouse.consumed_files.unseen(parts, batch)
    files = materialize(lines.assemble_files(new_parts, ["config_id"]))

    unreadable_files = files.where("problem IS NOT NULL")
    errors = {}
    if has_problem_column:
        errors = {
            feed_id: UNREADABLE_FILES_ERROR
            for (feed_id,) in unreadable_files.select("config_id").distinct().collect()
        }
    if errors or batch in warehouse.unreadable_files.manifest().folders:
        quarantine_unreadable_parts(warehouse, new_parts, batch)
    deferred_parts = new_parts.join(
        unreadable_files, ["config_id", "file_path"], "semi"
    )
    readable_files = files.where("problem IS NULL").drop("problem")
    return IngestBatch(warehouse, batch, readable_files, deferred_parts, errors)


def ingest_from_folders(
    warehouse: Warehouse, batch: str, sources: Mapping[int, LandingSource]
) -> IngestBatch:
    """Like `ingest_files`, but for new files in each feed's folder. All folders are read together.

    Parts are keyed by path and delivery, so moving the folders does not cause re-ingestion.
    """
    spark = warehouse.spark
    previous_bookmarks = _get_previous_bookmarks(warehouse, batch)
    inboxes = {
        feed_id: Inbox(spark, source.folder) for feed_id, source in sources.items()
    }
    listings, failures = try_in_parallel(
        spark,
        inboxes,
        lambda feed_id: inboxes[feed_id].shards_since(
            previous_bookmarks.get(feed_id, Bookmark())
        ),
    )
    shards_by_folder = defaultdict(dict)
    for feed_id, (unread_shards, _) in listings.items():
        shards_by_folder[inboxes[feed_id].address] |= inboxes[feed_id].locate(
            unread_shards
        )
    feed_folder_rows = [
        (feed_id, inboxes[feed_id].address, sources[feed_id].prefix)
        for feed_id in listings
    ]
    feed_folders = create_local_df(
        spark, feed_folder_rows, "config_id bigint, folder string, prefix string"
    )
    part_dfs = [read_shards(spark, {})]

    def filter_unconsumed(listed_files: DataFrame) -> DataFrame:
        new_parts = warehouse.consumed_files.unseen(
            assign_parts_to_feeds(listed_files, feed_folders), batch
        )
        return listed_files.join(
            new_parts.selectExpr("location AS address"), "address", "semi"
        )

    def read_folders(folders: Sequence[str]) -> None:
        unread_shards = {
            shard: files
            for folder in folders
            for shard, files in shards_by_folder[folder].items()
        }
        part_dfs.append(
            read_shards(spark, unread_shards).union(
                read_loose_files(spark, folders, filter_unconsumed)
            )
        )

    folder_failures = try_with_bisection(sorted(shards_by_folder), read_folders)
    failures |= {
        feed_id: folder_failures[folder]
        for feed_id, folder, _ in feed_folder_rows
        if folder in folder_failures
    }
    ingest_batch = ingest_files(
        warehouse,
        batch,
        assign_parts_to_feeds(reduce(DataFrame.union, part_dfs), feed_folders),
    )
    unfinished_shards = _unfinished_shards(ingest_batch)
    return replace(
        ingest_batch,
        errors={
            **ingest_batch.errors,
            **{feed_id: format_error(error) for feed_id, error in failures.items()},
        },
        bookmarks={
            feed_id: end_bookmark._replace(
                unfinished=unfinished_shards.get(feed_id, [])
            )
            for feed_id, (_, end_bookmark) in listings.items()
            if feed_id not in failures
        },
    )


def assign_parts_to_feeds(parts: DataFrame, feed_folders: DataFrame) -> DataFrame:
    """Join parts to feeds on folder, setting each feed's `config_id`, file path and `address`."""
    path = F.concat_ws("", "prefix", "file_path")
    delivery = F.when(~F.col("delivery").isin("", ARCHIVE), F.col("delivery"))
    feed_parts = parts.join(feed_folders, "folder").withColumnRenamed(
        "address", "location"
    )
    return feed_parts.withColumns(
        {"file_path": path, "address": F.concat_ws("#", path, delivery)}
    )


def quarantine_unreadable_parts(
    warehouse: Warehouse, parts: DataFrame, batch: str
) -> DataFrame:
    """Write and return the feed, path, `location` and `reason` of each unreadable part."""
    location = F.col("location" if "location" in parts.columns else "address")
    unreadable_parts = parts.where("problem IS NOT NULL").withColumnRenamed(
        "problem", "reason"
    )
    return warehouse.unreadable_files.append(
        unreadable_parts.withColumn("location", location), batch
    )


def _get_previous_bookmarks(warehouse: Warehouse, batch: str) -> dict[int, Bookmark]:
    """Return the bookmarks from before this batch, even if an earlier attempt advanced them."""
    bookmark_state = warehouse.consumed_files.table.note(
        "reading", {"batch": None, "after": {}}
    )
    bookmarks = bookmark_state[
        "before" if bookmark_state["batch"] == batch else "after"
    ]
    return {
        int(feed_id): Bookmark(*bookmark) for feed_id, bookmark in bookmarks.items()
    }


def _unfinished_shards(ingest_batch: IngestBatch) -> dict[int, list[str]]:
    if not ingest_batch.errors:
        return {}
    parts_by_feed = ingest_batch.held_back.where("shard <> ''").groupBy("config_id")
    return dict(parts_by_feed.agg(F.collect_set("shard")).collect())
