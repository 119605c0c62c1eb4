"""Incremental ingestion from a landing folder, at a cost proportional to the new data.

Each stream row is a marker that references thousands of files. Deliveries include their own
markers. Loose files have none, so the consumer detects new ones by joining against those it has
already seen, and writes markers for them to its warehouse. Spark's checkpoint therefore never
tracks individual data files.
"""

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.jobs.audit import build_log_rows, raise_alerts
from skyledger.jobs.feeds import EXTRACT_DESCRIPTION
from skyledger.jobs.intake import UNREADABLE_FILES_ERROR, quarantine_unreadable_parts
from skyledger.operators.ordered import assign_row_ids
from skyledger.plans.lines import filter_csv_files
from skyledger.schemas import LANDING_FILES
from skyledger.session import materialize
from skyledger.sources import landing
from skyledger.sources.files import Folder
from skyledger.sources.inbox import (
    Bookmark,
    Inbox,
    part_period_sql,
    parse_marker_shards,
)
from skyledger.sources.journal import Journal, stream_entries
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import catch_up, for_each_batch


def process_new_files(
    warehouse: Warehouse,
    folder: str,
    job: Callable[..., DataStreamWriter],
    files_per_batch: int = landing.FILES_PER_BATCH,
    feed_id: int | None = None,
    **options,
) -> None:
    """Run a streaming job with `options` on the files added to `folder` since the last call.

    The job's checkpoint ensures that each marker is processed exactly once. The bookmark saved
    after the job catches up only avoids relisting earlier markers, so losing it causes no data loss.
    Alerts for unreadable files go to the contact for `feed_id`.
    """
    spark = warehouse.spark
    tracker = _LooseFileTracker(warehouse, job.__name__)
    tracker.announce_new(folder, files_per_batch)
    bookmarks = Journal(spark, f"{warehouse.root}/bookmarks/{job.__name__}")
    last_entry = len(bookmarks)
    start_offsets = (
        bookmarks.read(last_entry) if last_entry else json.dumps([Bookmark(), 0])
    )
    end_offsets = json.dumps([Inbox(spark, folder).end(), len(tracker.marks)])

    delivery_offset, loose_offset = json.loads(start_offsets)
    delivery_markers = landing.stream_landing(
        spark, folder, files_per_batch, Bookmark(*delivery_offset)
    )
    loose_markers = stream_entries(
        spark, tracker.marks.glob_after(loose_offset), 1
    ).select("*", F.lit(folder))
    feed_id_col = F.lit(feed_id).cast("bigint")
    catch_up(
        job(
            delivery_markers.union(loose_markers).withColumn("config_id", feed_id_col),
            warehouse,
            **options,
        )
    )
    if end_offsets != start_offsets:
        bookmarks.append(end_offsets)


def for_each_arrival(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a stream writer that passes each batch's CSV files to `batch_fn`.

    Files are read once and materialized in balanced partitions. The stream must have either the
    columns `file_path, arrived_at, content`, or `mark` and `folder`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "mark" in batch_df.columns:
            batch_fn(
                _read_with_quarantine(warehouse, batch_df.collect(), name, batch_id),
                batch_id,
            )
        else:
            batch_fn(
                materialize(filter_csv_files(batch_df).hint("rebalance")), batch_id
            )

    return for_each_batch(stream, warehouse, name, process_batch)


class _LooseFileTracker:
    """Tracks the loose files seen by one consumer (`follower`), in groups with one marker each."""

    def __init__(self, warehouse: Warehouse, follower: str):
        self._spark = warehouse.spark
        self._follower = follower
        key_schema = {"address": "string"}
        self._seen = warehouse.ledger(
            f"loose_files/{follower}", key_schema, part_period_sql()
        )
        self.marks = Journal(
            warehouse.spark, f"{warehouse.root}/loose_marks/{follower}"
        )

    def announce_new(self, folder: str, files_per_marker: int) -> None:
        """Write markers for unseen files, oldest first. A group left without a marker is rebuilt."""
        if not Folder(self._spark, folder).has_names():
            return
        unseen_df = self._seen.unseen(
            landing.list_loose_files(self._spark, folder), self._next_group()
        )
        new_files = assign_row_ids(unseen_df, ["modificationTime", "address"], start=0)
        for first_id in range(0, new_files.count, files_per_marker):
            group = self._next_group()
            group_df = new_files.rows.where(
                F.col("id").between(first_id, first_id + files_per_marker - 1)
            )
            self._seen.record(group_df, group)
            self.marks.append(json.dumps({"follower": self._follower, "group": group}))

    def read(self, folder: str, group: str) -> DataFrame:
        """Read the parts of a group's files, skipping files that have been removed."""

        def filter_to_group(listing_df: DataFrame) -> DataFrame:
            return listing_df.join(self._seen.table.read([group]), "address", "semi")

        return landing.read_loose_files(self._spark, [folder], filter_to_group)

    def _next_group(self) -> str:
        return f"group-{len(self.marks) + 1}"


def _read_marker_parts(warehouse: Warehouse, marker: str, folder: str) -> DataFrame:
    payload = json.loads(marker)
    if "group" in payload:
        return _LooseFileTracker(warehouse, payload["follower"]).read(
            folder, payload["group"]
        )
    shards = Inbox(warehouse.spark, folder).locate(parse_marker_shards(marker))
    return landing.read_shards(warehouse.spark, shards)


def _read_with_quarantine(
    warehouse: Warehouse, markers: list[Row], name: str, batch_id: int
) -> DataFrame:
    """Read the files referenced by `markers` and retry those the previous batch could not read.

    Unreadable files are excluded and quarantined for the next batch to retry. A replay also excludes
    the files that its first attempt excluded, because some tables may already contain the batch.
    """
    batch_name = f"{name}-{batch_id}"
    previous_batch_name = f"{name}-{batch_id - 1}"
    retry_paths = _get_quarantined_paths(warehouse, previous_batch_name)
    excluded_paths = _get_quarantined_paths(warehouse, batch_name)
    part_dfs = (_read_marker_parts(warehouse, row.mark, row.folder) for row in markers)
    parts_df = reduce(
        DataFrame.union, part_dfs, landing.read_files(warehouse.spark, retry_paths)
    )
    problem_col = F.coalesce(
        "problem", F.when(F.col("address").isin(excluded_paths), "read_failed")
    )
    feed_id_col = F.lit(markers[0].asDict().get("config_id") if markers else None)
    parts_df = parts_df.withColumns({"problem": problem_col, "config_id": feed_id_col})

    if not parts_df.where("problem IS NOT NULL").isEmpty():
        new_failures_df = quarantine_unreadable_parts(
            warehouse, parts_df, batch_name
        ).where(~F.col("location").isin(retry_paths))
        event = {
            "activity_type": "EXTRACT",
            "description": EXTRACT_DESCRIPTION,
            "error_detail": UNREADABLE_FILES_ERROR,
        }
        log_df = build_log_rows(
            new_failures_df.select("config_id").distinct(), status="ERR", **event
        )
        raise_alerts(warehouse, warehouse.log.append(log_df, batch_name), batch_name)
    return parts_df.where("problem IS NULL").select(*LANDING_FILES)


def _get_quarantined_paths(warehouse: Warehouse, batch_name: str) -> list[str]:
    table = warehouse.unreadable_files
    if batch_name not in table.manifest().folders:
        return []
    return [
        location
        for (location,) in table.read([batch_name]).select("location").collect()
    ]
