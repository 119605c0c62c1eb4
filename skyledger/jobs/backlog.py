"""Incremental discovery of unprocessed fetched pages, without a full table scan.

The pages table grows as files are added. Each batch records the fetch hours in its new files and
processes those hours in full. All requests of a crawl share a fetch hour, so a crawl split across
old and new files is read completely, even with late-arriving files.
"""

import json
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.sources.inputs import get_input_path
from skyledger.sources.journal import Journal
from skyledger.sources.ledger import hour_period_sql
from skyledger.sources.pruning import (
    FILE_FINGERPRINT_SQL,
    FILE_MTIME_COLUMN,
    prune_by_modification_time,
)
from skyledger.sources.warehouse import Warehouse

_PAGES_TABLE = "fetched_pages"
_FETCH_HOUR_EXPR = hour_period_sql("fetched_at")
_FILE_HOURS_SCHEMA = {"stamp": "bigint", "written_at": "timestamp", "hour": "bigint"}


class _BacklogCheckpoint(NamedTuple):
    """The completed `batches`, and each landing folder's offset into that list (`reached`).

    A checkpoint is valid for one version of the `links` table. Another writer may enable a link,
    making its old pages pending, so a version mismatch triggers a full rescan.
    """

    links: int
    batches: list[str]
    reached: dict[str, int]


class PageBacklog:
    """The pending pages for one batch of a crawl `job`. `pages_override`, if set, replaces them."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        batch: str,
        pages_override: DataFrame | None = None,
    ):
        self._warehouse = warehouse
        self._batch = batch
        self._given = pages_override
        self._files = warehouse.ledger(f"page_files/{job}", _FILE_HOURS_SCHEMA, "hour")
        self._journal = Journal(
            warehouse.spark, f"{warehouse.root}/page_progress/{job}"
        )
        self._progress = self._valid_progress()

    def pages(self, folders: Collection[str]) -> DataFrame:
        """Return all pages for the hours in which any of these landing folders may lack a crawl."""
        if self._given is not None:
            # A retry reuses these pages' cards, so no attempt of this batch may claim a file.
            self._files.record(self._files.table.read([]), self._batch, links=None)
            return self._given
        _, batches, offsets = self._progress
        completed_batches = batches[: min(offsets.get(folder, 0) for folder in folders)]
        new_files = self._new_files(completed_batches)
        # List the table only now, so the scan includes every file that the batch has claimed.
        pages = self._warehouse.input(_PAGES_TABLE)
        if not completed_batches or self._files.table.note("links") is None:
            return pages
        pruned_df = prune_by_modification_time(
            pages,
            new_files.union(self._files.near(new_files, self._batch)),
            "written_at",
        )
        if pruned_df is None:
            return pages.limit(0)
        hours = sorted(
            hour for (hour,) in new_files.select("hour").distinct().collect()
        )
        return pruned_df.where(f"{_FETCH_HOUR_EXPR} IN ({', '.join(map(str, hours))})")

    def finish(self, folders: Collection[str]) -> None:
        """Commit a checkpoint once the pages have landed in `folders` and failed links are disabled.

        If a batch fails before this point, no data is lost: the next batch treats its files as new.
        """
        links_version = self._files.table.note("links")
        if links_version is None:
            return
        batches = [*self._progress.batches, self._batch]
        offsets = self._progress.reached | dict.fromkeys(folders, len(batches))
        # Expect exactly one new links version: this batch's own write to disable failed links.
        self._journal.append(
            json.dumps(_BacklogCheckpoint(links_version + 1, batches, offsets))
        )

    def _valid_progress(self) -> _BacklogCheckpoint:
        initial = _BacklogCheckpoint(self._warehouse.links.version(), [], {})
        last_entry = len(self._journal)
        checkpoint = (
            _BacklogCheckpoint(*json.loads(self._journal.read(last_entry)))
            if last_entry
            else initial
        )
        return checkpoint if checkpoint.links == initial.links else initial

    def _new_files(self, completed_batches: list[str]) -> DataFrame:
        """Record and return the fetch hours of each file not covered by `completed_batches`.

        A retry reuses the cards from the first attempt, so it must reuse that attempt's files too.
        """
        table = self._files.table
        if self._batch not in table.manifest().folders:
            self._files.record(
                self._unseen(completed_batches), self._batch, links=self._progress.links
            )
        return table.read([self._batch]).select(*_FILE_HOURS_SCHEMA)

    def _unseen(self, completed_batches: list[str]) -> DataFrame:
        warehouse = self._warehouse
        pages = self._warehouse.input(_PAGES_TABLE)
        if not completed_batches:
            return _hours_by_file(pages)
        path = get_input_path(warehouse.data_dir, _PAGES_TABLE)
        processed_files = self._files.table.read(completed_batches)
        listing_df = warehouse.spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        )
        new_files = _select_with_file_metadata(listing_df).join(
            processed_files.select("stamp"), "stamp", "anti"
        )
        pruned_df = prune_by_modification_time(pages, new_files, "written_at")
        return (
            processed_files.limit(0)
            if pruned_df is None
            else _hours_by_file(pruned_df).join(new_files, "stamp", "semi")
        )


def _select_with_file_metadata(scan_df: DataFrame, *columns: str) -> DataFrame:
    return scan_df.selectExpr(
        f"{FILE_FINGERPRINT_SQL} AS stamp",
        f"{FILE_MTIME_COLUMN} AS written_at",
        *columns,
    )


def _hours_by_file(pages: DataFrame) -> DataFrame:
    return _select_with_file_metadata(pages, f"{_FETCH_HOUR_EXPR} AS hour").distinct()
