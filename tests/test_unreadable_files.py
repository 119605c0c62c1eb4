"""Failure isolation for unreadable files and folders. All contacts and corruption are synthetic."""

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import feeds, intake
from skyledger.jobs.intake import UNREADABLE_FILES_ERROR
from skyledger.jobs.inventory import audit_landing_folders
from skyledger.jobs.pipeline import run_pending_stages
from skyledger.jobs.run import Run
from skyledger.queries.defaults import RULES
from skyledger.sources.landing import read_files, read_landing
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.arrivals import process_new_files
from skyledger.streaming.landing import keep_staged_lines, staged_lines
from tests.support import awkward
from tests.support.folders import (
    corrupt_checksum,
    deliver_files,
    find_delivered_part,
    drop,
    line,
)
from tests.support.tables import write_inputs

FEEDS = [
    (n, True, "CRAWLED", name, f"{name}@example.org") for n, name in enumerate("abc", 1)
]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, root, tmp_path):
    tables = awkward.tables(seed=1) | {"feed_config": FEEDS, "forecast_records": []}
    return Warehouse(spark, write_inputs(tmp_path / "data", **tables), root)


def rows(table, *columns):
    return sorted(map(tuple, table.read().select(*columns).collect()))


def set_feed_status(warehouse, status="CRAWLED", which="true"):
    feeds.set_status(warehouse, F.expr(which), status)


def test_read_reports_failure_reason_for_each_unreadable_file(
    spark, landing, configure
):
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    drop(landing, {"good.csv": "a", "bad.csv": "b", "huge.csv": "c" * 1001})
    deliver_files(spark, landing, "first", {"fine.csv": "d\n", "torn.csv": "e\n"})
    corrupt_checksum(landing / "bad.csv")
    corrupt_checksum(find_delivered_part(landing, "first", "torn.csv"))
    parts_df = read_landing(spark, str(landing)).select(
        "file_path", "content", "problem"
    )
    assert sorted(parts_df.collect()) == [
        ("bad.csv", None, "read_failed"),
        ("fine.csv", "d\n", None),
        ("good.csv", "a", None),
        ("huge.csv", None, "too_large"),
        ("torn.csv", None, "read_failed"),
    ]
    remaining_df = read_files(
        spark, [f"{landing}/good.csv", f"{landing}/taken away.csv"]
    )
    assert remaining_df.select("file_path").collect() == [("good.csv",)]


def test_unreadable_files_alert_once_per_feed_and_load_after_repair(
    spark, warehouse, landing
):
    drop(landing, {"a/good.csv": line(1), "a/bad.csv": line(2), "b/x.csv": line(3)})
    drop(landing, {"c/only.csv": line(4)})
    deliver_files(
        spark, landing / "a", "first", {"grown.csv": line(5), "whole.csv": line(6)}
    )
    deliver_files(spark, landing / "a", "second", {"grown.csv": line(7)})
    corrupt_part = find_delivered_part(landing / "a", "first", "grown.csv")
    repairs = [
        corrupt_checksum(file)
        for file in (landing / "a/bad.csv", landing / "c/only.csv", corrupt_part)
    ]

    feeds.extract_from_folders(warehouse, str(landing))
    feeds.load_extracted_feeds(warehouse, RULES)
    assert rows(warehouse.facts, "temperature") == [(1,), (3,), (6,)]
    assert rows(warehouse.feeds, "id", "status") == [
        (1, "LOADED"),
        (2, "LOADED"),
        (3, "ERR"),
    ]
    assert rows(warehouse.alerts, "recipient", "activity_type", "error_detail") == [
        (f"{name}@example.org", "EXTRACT", UNREADABLE_FILES_ERROR) for name in "ac"
    ]
    log_rows = rows(warehouse.log, "activity_type", "config_id", "status")
    assert log_rows[:3] == [
        ("EXTRACT", 1, "ERR"),
        ("EXTRACT", 2, "SUCCESS"),
        ("EXTRACT", 3, "ERR"),
    ]
    assert rows(warehouse.unreadable_files, "*") == [
        (1, "a/bad.csv", f"file:{landing}/a/bad.csv", "read_failed"),
        (1, "a/grown.csv", f"file:{corrupt_part}", "read_failed"),
        (3, "c/only.csv", f"file:{landing}/c/only.csv", "read_failed"),
    ]
    assert rows(warehouse.consumed_files, "file_path") == [
        (path,) for path in ("a/good.csv", "a/whole.csv", "b/x.csv")
    ]

    for repair in repairs:
        repair()
    corrupt_checksum(landing / "a/good.csv")
    set_feed_status(warehouse, which="id <> 2")
    feeds.extract_from_folders(warehouse, str(landing))
    assert rows(
        feeds.feed_staging(warehouse), "file_path", "line_no", "temperature"
    ) == [
        ("a/bad.csv", 1, "2"),
        ("a/grown.csv", 1, "5"),
        ("a/grown.csv", 2, "7"),
        ("b/x.csv", 1, "3"),
        ("c/only.csv", 1, "4"),
    ]
    assert warehouse.alerts.read().count() == 2


def test_unreadable_folder_fails_only_its_own_feed(
    spark, warehouse, landing, monkeypatch
):
    for name in "abc":
        deliver_files(spark, landing / name, "first", {"x.csv": line()})
    repair = corrupt_checksum(landing / "a/_marks/00/00/00/01")
    read_shards = intake.read_shards

    def deny_access_to_folder_c(session, shards):
        if any(f"{landing}/c/" in shard for shard in shards):
            raise PermissionError("made-up refusal")
        return read_shards(session, shards)

    with monkeypatch.context() as patch:
        patch.setattr(intake, "read_shards", deny_access_to_folder_c)
        feeds.extract_from_folders(warehouse, str(landing))
    assert rows(warehouse.feeds, "id", "status") == [
        (1, "ERR"),
        (2, "EXTRACTED"),
        (3, "ERR"),
    ]
    (_, read_error), access_alert = rows(warehouse.alerts, "config_id", "error_detail")
    assert "ChecksumException" in read_error and access_alert == (
        3,
        "PermissionError: made-up refusal",
    )

    repair()
    set_feed_status(warehouse, which="status = 'ERR'")
    feeds.extract_from_folders(warehouse, str(landing))
    assert rows(feeds.feed_staging(warehouse), "config_id") == [(1,), (2,), (3,)]


def test_page_parse_error_fails_only_crawling_feeds(warehouse, landing):
    drop(landing, {"b/x.csv": line(), "c/x.csv": line()})
    set_feed_status(warehouse, "PREPARED", "id = 1")
    failing_expr = F.expr("if(fetch_id >= 0, raise_error('made-up damage'), html)")
    pages_df = warehouse.input("fetched_pages").withColumn("html", failing_expr)
    feeds.run_due_feeds(warehouse, str(landing), RULES, pages_df)
    assert rows(warehouse.feeds, "id", "status") == [
        (1, "ERR"),
        (2, "PREPARED"),
        (3, "PREPARED"),
    ]
    (alert,) = warehouse.alerts.read().collect()
    assert (alert.config_id, alert.activity_type) == (1, "CRAWL")
    assert (
        "made-up damage" in alert.error_detail and warehouse.facts.read().count() == 2
    )


def test_failed_extraction_alerts_all_due_feeds_and_consumes_no_files(
    warehouse, landing, monkeypatch
):
    def fail(_):
        raise OSError("made-up failure")

    drop(landing, {"a/x.csv": line()})
    monkeypatch.setattr("skyledger.plans.feeds.staging_rows_per_feed", fail)
    feeds.extract_from_folders(warehouse, str(landing))
    assert rows(warehouse.feeds, "status") == [("ERR",)] * 3
    assert rows(warehouse.alerts, "error_detail") == [("OSError: made-up failure",)] * 3
    assert warehouse.consumed_files.read().isEmpty()


def test_pipeline_run_skips_unreadable_files_until_repaired(spark, warehouse, landing):
    def extract():
        run = Run.open(warehouse, RULES, files=read_landing(spark, str(landing)))
        run_pending_stages(run, ["extract"], finish=True)
        return rows(warehouse.staging, "file_path")

    drop(landing, {"good.csv": line(), "bad.csv": line()})
    repair = corrupt_checksum(landing / "bad.csv")
    assert extract() == [("good.csv",)]
    repair()
    assert extract() == [("bad.csv",)]
    assert rows(warehouse.log, "run", "status") == [
        (1, "ERR"),
        (1, "SUCCESS"),
        (2, "SUCCESS"),
    ]
    assert rows(warehouse.alerts, "recipient", "error_detail") == [
        ("a@example.org", UNREADABLE_FILES_ERROR)
    ]


def test_stream_retries_unreadable_file_in_every_batch(spark, warehouse, landing):
    def ingest_file(name):
        drop(landing, {name: line()})
        process_new_files(warehouse, str(landing), keep_staged_lines, feed_id=2)
        return "".join(
            path[0] for (path,) in rows(staged_lines(warehouse), "file_path")
        )

    deliver_files(spark, landing, "first", {"torn.csv": line()})
    repair = corrupt_checksum(find_delivered_part(landing, "first", "torn.csv"))
    assert (ingest_file("a.csv"), ingest_file("b.csv")) == ("a", "ab")
    repair()
    assert (ingest_file("c.csv"), ingest_file("d.csv")) == ("abct", "abcdt")
    assert rows(warehouse.alerts, "recipient", "error_detail") == [
        ("b@example.org", UNREADABLE_FILES_ERROR)
    ]


def test_audit_includes_files_skipped_by_extraction(spark, warehouse, landing):
    expected = {
        "a/good.csv": (1, "loaded", 1),
        "a/bad.csv": (1, "unreadable", 0),
        "a/_hidden.csv": (1, "unreadable", 0),
        "a/notes.txt": (1, "not_csv", 0),
        "a/deep/er/x.csv": (None, "no_feed", 0),
        "b/x.csv": (2, "waiting", 0),
        "top.csv": (None, "no_feed", 0),
    }
    drop(landing, dict.fromkeys(expected, line()) | {"a/empty.csv": ""})
    deliver_files(spark, landing / "forgotten", "first", {"x.csv": line()})
    deliver_files(spark, landing / "c", "first", {"grown.csv": line()})
    deliver_files(spark, landing / "c", "second", {"grown.csv": line() * 2})
    corrupt_checksum(landing / "a/bad.csv")
    expected |= {
        "a/empty.csv": (1, "nothing_loaded", 0),
        "c/grown.csv": (3, "loaded", 3),
        "forgotten/x.csv": (None, "no_feed", 0),
    }
    for _ in range(2):
        set_feed_status(warehouse)
        set_feed_status(warehouse, "PREPARED", "id = 2")
        audit_rows = audit_landing_folders(warehouse, str(landing)).collect()
        assert sorted(audit_rows) == sorted(
            (path, *outcome) for path, outcome in expected.items()
        )
