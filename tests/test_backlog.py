"""Test that runs read only unprocessed page and loose files. Pages and corruption are synthetic."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.jobs import acquire, feeds
from skyledger.jobs.run import Run
from skyledger.queries.defaults import RULES
from skyledger.schemas import FEEDS, LINKS, PAGES
from skyledger.sources.landing import read_landing, read_loose_files
from skyledger.sources.warehouse import Warehouse
from tests.support.folders import corrupt_checksum, drop, line
from tests.support.tables import arrow
from tests.support.work import measured
from tests.test_incremental_intake import PAGE_HTML, START

SECONDS_PER_DAY = 86_400


@pytest.fixture
def warehouse(spark, tmp_path, root):
    (tmp_path / "fetched_pages.parquet").mkdir()
    links = [(1, "a", True), (2, "b", False)]
    feed_configs = [
        (1, True, "PREPARED", "one", None),
        (2, True, "LOADED", "two", None),
    ]
    pq.write_table(arrow(links, LINKS), tmp_path / "data_link.parquet")
    pq.write_table(arrow(feed_configs, FEEDS), tmp_path / "feed_config.parquet")
    return Warehouse(spark, str(tmp_path), root)


def write_fetch_file(warehouse, name, hours, link=1, day=1, status=200) -> Path:
    rows = [
        (n, link, day, START + timedelta(hours=hour), status, PAGE_HTML)
        for n, hour in enumerate(hours)
    ]
    path = Path(warehouse.data_dir, "fetched_pages.parquet", f"{name}.parquet")
    pq.write_table(arrow(rows, PAGES), path)
    return path


def crawl(warehouse, run_id, pages=None) -> int:
    return acquire.crawl(Run(warehouse, run_id, RULES, pages=pages)).counts["files"]


def test_crawl_skips_previously_processed_pages(spark, warehouse):
    rows_read = []
    for run_id in range(1, 5):
        write_fetch_file(warehouse, run_id, [run_id] * 200)
        with measured(spark) as metrics:
            assert crawl(warehouse, run_id) == 1
        rows_read.append(metrics.rows_read)
    # For a processed file, only its listing and ledger rows are read, not its 200 pages.
    assert rows_read[-1] - rows_read[1] < 20
    assert crawl(warehouse, 5) == 0


def test_crawl_detects_late_files_rewritten_files_and_newly_enabled_links(warehouse):
    write_fetch_file(warehouse, "today", [5])
    write_fetch_file(warehouse, "disabled", [7], link=2)
    assert crawl(warehouse, 1) == 1

    # In isolation, the day 2 page would count as a failed crawl and disable its link.
    write_fetch_file(warehouse, "tomorrow", [5], day=2)
    os.utime(
        write_fetch_file(warehouse, "late", [-500]), (SECONDS_PER_DAY, SECONDS_PER_DAY)
    )
    assert crawl(warehouse, 2) == 1
    write_fetch_file(warehouse, "today", [5, 6])
    assert crawl(warehouse, 3) == 1
    warehouse.links.replace(warehouse.links.read().withColumn("flag", F.lit(True)))
    assert crawl(warehouse, 4) == 1

    write_fetch_file(warehouse, "failed", [8], link=2, status=500)
    assert crawl(warehouse, 5) == 0
    assert warehouse.links.read().where("flag").select("id").collect() == [(1,)]


@pytest.mark.parametrize("is_given_pages", [False, True])
def test_pages_arriving_after_failed_attempt_are_deferred_to_next_run(
    warehouse, monkeypatch, is_given_pages
):
    def fail(*_):
        raise OSError("made-up failure")

    write_fetch_file(warehouse, "first", [1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(acquire, "switch_off_links", fail)
        crawl(
            warehouse, 1, warehouse.input("fetched_pages") if is_given_pages else None
        )
    write_fetch_file(warehouse, "between", [2])
    crawl(warehouse, 1)
    assert crawl(warehouse, 2) == 1
    assert acquire.read_landed_lines(warehouse).count() == 2


def test_feed_backfills_pages_missed_while_not_due(spark, warehouse):
    landing_root = f"{warehouse.root}/landing"
    for hour, due_predicate in enumerate(("true", "id = 1", "id = 2")):
        write_fetch_file(warehouse, hour, [hour])
        feeds.set_status(warehouse, F.expr(due_predicate), "PREPARED")
        feeds.crawl_due_feeds(warehouse, landing_root, RULES)
    assert [
        read_landing(spark, f"{landing_root}/{name}").count() for name in ("one", "two")
    ] == [2, 3]


def test_old_unreadable_file_does_not_trigger_rescan_of_processed_files(
    spark, tmp_path
):
    processed_files = {f"{index}.csv": 2 for index in range(200)}
    for name, day in {"bad.csv": 1, **processed_files, "new.csv": 3}.items():
        drop(tmp_path, {name: line()})
        os.utime(tmp_path / name, (day * SECONDS_PER_DAY, day * SECONDS_PER_DAY))
    corrupt_checksum(tmp_path / "bad.csv")

    def read_files(*names):
        is_selected = F.col("file_path").isin(*names)
        with measured(spark) as metrics:
            parts = read_loose_files(
                spark, [str(tmp_path)], lambda df: df.where(is_selected)
            )
        return sorted(parts.select("file_path", "problem").collect()), metrics.rows_read

    _, baseline_rows = read_files("new.csv")
    parts, rows_with_old_file = read_files("new.csv", "bad.csv")
    assert parts == [("bad.csv", "read_failed"), ("new.csv", None)]
    assert rows_with_old_file - baseline_rows < 10
