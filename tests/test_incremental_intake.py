"""Tests that ingestion cost scales with new data, not the number of feeds or previous runs."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.failures import try_with_bisection
from skyledger.jobs import acquire, feeds
from skyledger.jobs.intake import LandingSource, ingest_files, ingest_from_folders
from skyledger.jobs.run import Run
from skyledger.queries.defaults import RULES
from skyledger.schemas import PAGES
from skyledger.sources.files import Folder
from skyledger.sources.inbox import Bookmark, Inbox, parse_marker_shards
from skyledger.sources.journal import Journal
from skyledger.sources.landing import read_landing
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.arrivals import process_new_files
from skyledger.streaming.landing import keep_staged_lines, staged_lines
from tests.support.folders import deliver_files, find_delivered_part, drop, line
from tests.support.tables import make_df, write_inputs
from tests.support.work import measured

START = datetime(2024, 3, 4)
# Synthetic forecast page for these tests.
PAGE_HTML = (
    "<h1 class=header-loc>Town, Doi Gio</h1><div class='accordion-item hour'>"
    "<h2 class=date><div>1 PM</div></h2><p>Wind <span class=value>NE 12 km/h</span></p></div>"
)


def pages(spark, *hours):
    rows = [
        (hour, 1, 1, START + timedelta(hours=hour), 200, PAGE_HTML) for hour in hours
    ]
    return make_df(spark, rows, **PAGES)


def make_warehouse_with_feeds(spark, folder, feed_count):
    feed_configs = [
        (n, True, "PREPARED", f"in/{n}", None) for n in range(1, feed_count + 1)
    ]
    data_dir = write_inputs(
        folder, feed_config=feed_configs, data_link=[(1, "a", True)]
    )
    return Warehouse(spark, data_dir, f"{folder}/warehouse")


def test_spark_job_count_is_independent_of_feed_count(spark, tmp_path, configure):
    # Force every file listing to run as a Spark job, and keep plans independent of task timing.
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"})
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    job_counts = []
    for feed_count in (5, 500):
        warehouse = make_warehouse_with_feeds(
            spark, tmp_path / str(feed_count), feed_count
        )
        landing_dir = f"{warehouse.root}/landing"
        with measured(spark) as metrics:
            feeds.crawl_due_feeds(warehouse, landing_dir, RULES, pages(spark, 0))
            outcomes_df = feeds.extract_from_folders(warehouse, landing_dir)
        assert (
            outcomes_df.where("status = 'EXTRACTED' AND loaded_lines = 1").count()
            == feed_count
        )
        assert read_landing(spark, f"{landing_dir}/in/{feed_count}").count() == 1
        job_counts.append(metrics.jobs)
    assert job_counts[0] == job_counts[1]


def test_unwritable_folder_fails_only_its_feed(spark, tmp_path):
    warehouse = make_warehouse_with_feeds(spark, tmp_path, 3)
    drop(tmp_path, {"landing/in/2": "a file where the folder should be"})
    feeds.crawl_due_feeds(warehouse, f"{tmp_path}/landing", RULES, pages(spark, 0))
    statuses = [feed.status for feed in warehouse.feeds.read().orderBy("id").collect()]
    assert statuses == ["CRAWLED", "ERR", "CRAWLED"]
    alerts_df = warehouse.alerts.read().select("config_id", "error_detail")
    assert alerts_df.collect() == [(2, feeds.MISSING_FOLDER_ERROR)]


def test_multi_folder_ingestion_supports_hadoop_file_systems(
    spark, tmp_path, remote_root
):
    warehouse = make_warehouse_with_feeds(spark, tmp_path, 3)
    feeds.crawl_due_feeds(warehouse, remote_root, RULES, pages(spark, 0, 6))
    outcomes_df = feeds.extract_from_folders(warehouse, remote_root)
    assert outcomes_df.select("file_count", "loaded_lines").collect() == [(2, 2)] * 3


def test_delivery_retry_after_failure_between_markers_records_each_shard_once(
    spark, root, monkeypatch
):
    files = {f"{n}.csv": "x" for n in range(200)}
    original_append = Journal.append

    def append_and_fail(journal, text):
        original_append(journal, text)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", append_and_fail)
        deliver_files(spark, root, "first", files)
    deliver_files(spark, root, "first", files)
    markers = spark.read.text(Inbox(spark, root).marks_since(Bookmark())).collect()
    shards = [shard for (marker,) in markers for shard in parse_marker_shards(marker)]
    assert len(shards) == len(set(shards)) and len(markers) == 3
    assert read_landing(spark, root).count() == len(files)


def test_removed_delivery_is_skipped(spark, tmp_path):
    for name in ("old", "new"):
        deliver_files(spark, tmp_path / "landing", name, {f"{name}.csv": "x"})
    (tmp_path / "landing/_deliveries/old").rename(tmp_path / "retired")
    assert read_landing(spark, f"{tmp_path}/landing").first().file_path == "new.csv"


def test_streaming_does_not_list_consumed_deliveries(spark, empty_dir, root, tmp_path):
    warehouse = Warehouse(spark, empty_dir, root)
    landing_dir = tmp_path / "landing"
    listed_counts = []
    for day in range(6):
        # Later deliveries sort earlier by name and have decades-old file modification times.
        deliver_files(
            spark,
            landing_dir,
            f"day-{9 - day}",
            {f"{name}.csv": line(day) for name in "ab"},
        )
        os.utime(
            find_delivered_part(landing_dir, f"day-{9 - day}", "a.csv"),
            (86_400, 86_400),
        )
        with measured(spark) as metrics:
            process_new_files(warehouse, str(landing_dir), keep_staged_lines)
        listed_counts.append(metrics.files_listed)
    assert len(set(listed_counts[1:])) == 1

    (tmp_path / "warehouse/bookmarks").rename(tmp_path / "mislaid")
    process_new_files(warehouse, str(landing_dir), keep_staged_lines)
    staged_df = staged_lines(warehouse).read().select("temperature", "file_path")
    assert sorted(staged_df.collect()) == [
        (str(day), f"{n}.csv") for day in range(6) for n in "ab"
    ]


def test_standalone_files_load_exactly_once_without_checkpoint_tracking(
    spark, empty_dir, root, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, empty_dir, root)
    landing_dir = tmp_path / "landing"
    file_names = [f"dropped-{n}.csv" for n in range(6)]
    original_append = Journal.append

    def fail_on_second_append(journal, text):
        if len(journal):
            raise OSError("made-up failure")
        original_append(journal, text)

    drop(landing_dir, dict.fromkeys(file_names[1:], line()))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail_on_second_append)
        process_new_files(
            warehouse, str(landing_dir), keep_staged_lines, files_per_batch=2
        )
    drop(landing_dir, {file_names[0]: line()})
    os.utime(landing_dir / file_names[0], (86_400, 86_400))
    for _ in range(2):
        process_new_files(
            warehouse, str(landing_dir), keep_staged_lines, files_per_batch=2
        )
    assert sorted(staged_lines(warehouse).read().toPandas().file_path) == file_names
    assert staged_lines(warehouse).version() == 3
    source_logs = [
        log.read_text() for log in Path(root).glob("checkpoints/*/sources/*/[0-9]*")
    ]
    assert source_logs and "dropped" not in "".join(source_logs)


def test_journal_glob_matches_exactly_the_entries_after_offset(spark, tmp_path):
    journal_dir = tmp_path / "odd [name] {a,b}"
    drop(
        journal_dir,
        {f"00/00/{n // 100:02d}/{n % 100:02d}": str(n) for n in range(1, 210)},
    )
    journal = Journal(spark, str(journal_dir))
    journal.append("210")
    assert (len(journal), journal.read(210)) == (210, "210")
    for offset in (0, 9, 99, 100, 199, 209):
        entries = spark.read.text(journal.glob_after(offset)).collect()
        assert sorted(int(text) for (text,) in entries) == list(range(offset + 1, 211))


def test_stale_bookmark_does_not_skip_files_in_new_landing_folder(
    spark, empty_dir, tmp_path
):
    warehouse = Warehouse(spark, empty_dir, str(tmp_path / "warehouse"))

    def ingest(batch_id, folder):
        batch = ingest_from_folders(
            warehouse, batch_id, {1: LandingSource(str(tmp_path / folder))}
        )
        batch.mark_consumed(batch.files)
        return sorted(path for (path,) in batch.files.select("file_path").collect())

    deliver_files(spark, tmp_path / "old", "first", {"a.csv": "x"})
    assert ingest("one", "old") == ingest("one", "old") == ["a.csv"]
    Folder(spark, str(tmp_path / "old")).move_to(Folder(spark, str(tmp_path / "moved")))
    assert ingest("two", "moved") == []
    deliver_files(spark, tmp_path / "new", "second", {"b.csv": "x"})
    deliver_files(spark, tmp_path / "new", "third", {"c.csv": "x"})
    assert ingest("three", "new") == ["b.csv", "c.csv"]


def test_crawl_and_extract_read_cost_is_constant_across_runs(spark, tmp_path):
    warehouse = make_warehouse_with_feeds(spark, tmp_path, 1)
    io_counts = []
    for run_id in range(1, 11):
        # Each run's input also replays the previous run's crawl.
        run = Run(warehouse, run_id, RULES, pages=pages(spark, run_id - 1, run_id))
        with measured(spark) as metrics:
            acquire.crawl(run)
            assert acquire.extract(run).counts == {"rows": 1 + (run_id == 1)}
        io_counts.append((metrics.rows_read, metrics.files_listed))
    assert len(set(io_counts[2:])) == 1

    late_data_run = Run(warehouse, 11, RULES, pages=pages(spark, -500, 0, 5))
    assert acquire.crawl(late_data_run).counts == {"files": 1}


def test_dataframe_ingestion_prunes_consumed_file_lookup_by_hour(
    spark, empty_dir, root
):
    warehouse = Warehouse(spark, empty_dir, root)
    lookup_counts = []

    def ingest(batch_id, names):
        files_df = make_df(
            spark, [(name, "x") for name in names], file_path="string", content="string"
        )
        input_df = files_df.withColumns(
            {"config_id": F.lit(1), "address": F.col("file_path")}
        )
        lookup_counts.append(warehouse.consumed_files.near(input_df, batch_id).count())
        batch = ingest_files(warehouse, batch_id, input_df)
        batch.mark_consumed(batch.files)
        return batch.files.count()

    for hour in range(5):
        names = [
            f"Crawl_A, B_{file_hour:02d}_15_00_10-03-2024.csv"
            for file_hour in (hour, hour + 1)
        ]
        assert ingest(f"hour-{hour}", names) == 1 + (hour == 0)
    assert lookup_counts == [0, 1, 1, 1, 1]
    edge_cases = [
        "plain.csv",
        "Crawl_x_99_99_99_31-02-2024.csv",
        "Crawl_x_00_00_00_01-01-0001.csv",
    ]
    assert (ingest("odd", edge_cases), ingest("again", [*edge_cases, *names])) == (3, 0)


def test_bisection_isolates_failing_items_in_few_attempts():
    loaded_items, attempts = [], []

    def load(items):
        attempts.append(items)
        if 77 in items:
            raise OSError("made-up failure")
        loaded_items.extend(items)

    assert list(try_with_bisection(range(512), load)) == [77]
    assert (
        loaded_items == [item for item in range(512) if item != 77]
        and len(attempts) == 19
    )
