import random
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.queries import streams
from skyledger.queries.defaults import RULES
from skyledger.schemas import (
    DAILY_MEANS,
    DAY_KEY,
    FACTS_SCHEMA,
    HOUR_KEY,
    HOURLY_MART_SCHEMA,
    LANDING_FILES,
    to_ddl,
)
from skyledger.sources.inputs import INPUT_SCHEMAS, get_input_path, read_input
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import fetches, landing, versions
from skyledger.streaming.arrivals import process_new_files
from skyledger.streaming.batches import get_batch_time, catch_up
from tests.support import pages as plain
from tests.support.folders import drop, line
from tests.support.tables import (
    Database,
    arrow,
    as_dicts,
    assert_same_rows,
    make_df,
    read_input_rows,
)
from tests.support.work import measured


@pytest.fixture
def deliver_badly(spark, awkward_dir, root, tmp_path, monkeypatch):
    """Stream a table in two unordered batches; the second fails after commit once per table."""

    def stream_with_failures(table, job):
        warehouse = Warehouse(spark, awkward_dir, root)
        schema = INPUT_SCHEMAS[table]
        rows = read_input_rows(awkward_dir, table)
        inbox = tmp_path / "inbox"
        random.Random(0).shuffle(rows)
        inbox.mkdir()
        stream_df = spark.readStream.schema(to_ddl(schema)).parquet(str(inbox))
        pq.write_table(arrow(rows[::2], schema), inbox / "first.parquet")
        catch_up(job(stream_df, warehouse))

        original_commit = Table._commit
        failed_paths = set()

        def commit_and_fail_once(target_table, *args):
            original_commit(target_table, *args)
            if target_table.path not in failed_paths:
                failed_paths.add(target_table.path)
                raise OSError("made-up failure")

        monkeypatch.setattr(Table, "_commit", commit_and_fail_once)
        pq.write_table(arrow(rows[1::2], schema), inbox / "second.parquet")
        while True:
            try:
                catch_up(job(stream_df, warehouse))
            except StreamingQueryException as error:
                assert "made-up failure" in str(error)
            else:
                assert failed_paths
                return warehouse

    return stream_with_failures


@pytest.mark.parametrize(
    ("query", "table", "job", "result"),
    [
        (
            "landing_lines",
            "landing_files",
            landing.keep_staged_lines,
            landing.staged_lines,
        ),
        (
            "fetch_health",
            "fetched_pages",
            fetches.keep_fetch_health,
            fetches.fetch_health,
        ),
        (
            "current_forecast",
            "forecast_records",
            versions.keep_current_forecasts,
            versions.current_forecasts,
        ),
        (
            "daily_summary",
            "forecast_records",
            versions.keep_daily_summaries,
            versions.daily_summaries,
        ),
        (
            "revision_alerts",
            "forecast_records",
            versions.keep_revision_alerts,
            versions.revision_alerts,
        ),
    ],
)
def test_streams_tolerate_out_of_order_data_and_failures(
    deliver_badly, query, table, job, result
):
    warehouse = deliver_badly(table, job)
    expected = Database(warehouse.data_dir).expected(f"stream_{query}")
    assert_same_rows(result(warehouse).read(), expected)


def expected_crawls(data_dir):
    for (link_id, fetched_at), days in plain.crawls(data_dir).items():
        card_count = sum(
            len(days[day]["cards"]) for day in (1, 2) if day in days and 1 in days
        )
        yield {
            "link_id": link_id,
            "fetched_at": fetched_at,
            **{
                f"day{day}_fetch_id": days.get(day, {}).get("fetch_id")
                for day in (1, 2)
            },
            "cards": min(card_count, 24),
            "outcome": (
                "failed"
                if 1 not in days
                else "complete" if card_count >= 24 else "short"
            ),
        }


def test_pages_are_merged_into_crawls(spark, sample_dir):
    assert_same_rows(
        streams.stream_stitch_pages(spark, sample_dir), expected_crawls(sample_dir)
    )


def test_out_of_order_pages_are_merged_into_crawls(deliver_badly):
    warehouse = deliver_badly("fetched_pages", fetches.keep_crawl_progress)
    assert_same_rows(
        fetches.crawl_progress(warehouse), expected_crawls(warehouse.data_dir)
    )


def expected_hourly_mart(data_dir):
    """Return the hourly mart and fact count after cleaning and publishing one file at a time."""
    database, fact_count = Database(data_dir), 0
    original_descriptions = database.sql("FROM description_dim")
    database.put("hourly_mart", arrow([], HOURLY_MART_SCHEMA))
    files = read_input_rows(data_dir, "landing_files")
    for file in sorted(files, key=lambda file: (file["arrived_at"], file["file_path"])):
        database.put("description_dim", original_descriptions)
        database.put("landing_files", arrow([file], LANDING_FILES))
        database.put("records_staging", database.expected("extract_to_staging"))
        rows = as_dicts(database.expected("transform_staging"))
        fact_rows = [row | {"is_expired": False} for row in rows]
        fact_count += len(fact_rows)
        database.put("forecast_records", arrow(fact_rows, FACTS_SCHEMA))
        database.put("description_dim", database.expected("grow_description_dim"))
        database.put("hourly_mart", database.expected("publish_hourly_mart"))
    return as_dicts(database.sql("FROM hourly_mart")), fact_count


def expected_daily_summary(hourly_rows):
    rows_by_day = defaultdict(list)
    for hourly_row in hourly_rows:
        rows_by_day[hourly_row["province"], hourly_row["date_forecast"]].append(
            hourly_row
        )
    for key, rows in rows_by_day.items():
        non_null = {
            name: [row[name] for row in rows if row[name] is not None]
            for name in HOURLY_MART_SCHEMA
        }
        yield {
            **dict(zip(DAY_KEY, key)),
            **{
                name: fmean(non_null[name]) if non_null[name] else None
                for name in DAILY_MEANS
            },
            "accumulation": (
                sum(non_null["accumulation"]) if non_null["accumulation"] else None
            ),
            "description": Counter(
                sorted(non_null["description"]) or [None]
            ).most_common(1)[0][0],
            "is_available": True,
        }


def test_rerunning_completed_replay_is_idempotent(spark, small_dir, root):
    first_result = as_dicts(streams.stream_current_forecast(spark, small_dir, root))
    assert (
        versions.current_forecasts(Warehouse(spark, small_dir, root)).last_batch() == 2
    )
    assert_same_rows(
        streams.stream_current_forecast(spark, small_dir, root), first_result
    )


@pytest.mark.parametrize("layout", ["one file", "many files", "partitioned"])
def test_each_file_layout_is_fully_replayed_in_batches_with_restart(
    spark, small_dir, root, tmp_path, monkeypatch, layout
):
    facts_df = read_input(spark, small_dir, "forecast_records")
    writer = facts_df.repartition(4 if layout == "many files" else 1).write
    partition_col = "date_forecast" if layout == "partitioned" else None
    writer.parquet(
        get_input_path(str(tmp_path), "forecast_records"), partitionBy=partition_col
    )
    table = versions.current_forecasts(Warehouse(spark, small_dir, root))
    before_restart = []

    def restart(job):
        before_restart.append((table.last_batch(), spark.streams.active))
        catch_up(job)

    monkeypatch.setattr("skyledger.streaming.replay.catch_up", restart)
    current_df = streams.stream_current_forecast(spark, str(tmp_path), root)
    assert_same_rows(
        current_df, Database(small_dir).expected("stream_current_forecast")
    )
    assert before_restart == [(0, [])] and table.last_batch() >= 2
    assert layout != "many files" or not Path(root, "replay").exists()


@pytest.mark.parametrize(
    ("table", "job", "rows_written"),
    [
        ("fetched_pages", fetches.keep_fetch_health, 1),
        ("forecast_records", versions.keep_current_forecasts, 1),
        ("forecast_records", versions.keep_daily_summaries, 2),
        ("forecast_records", versions.keep_revision_alerts, 1),
    ],
)
def test_batch_write_volume_is_independent_of_state_size(
    spark, awkward_dir, root, tmp_path, table, job, rows_written
):
    """All rows share one hour and date to simulate hot keys."""
    warehouse = Warehouse(spark, awkward_dir, root)
    schema = INPUT_SCHEMAS[table]
    inbox = tmp_path
    stream_df = spark.readStream.schema(to_ddl(schema)).parquet(f"{inbox}/*.parquet")
    common_fields = {
        "page_day": 1,
        "fetched_at": datetime(2024, 3, 4),
        "date_forecast": 100,
    }

    def run_batch(batch_id, keys):
        ids = ((key, batch_id * 10**6 + key) for key in keys)
        base_row = {
            "time_forecast": "10:00",
            "temperature": 10 * batch_id,
            **common_fields,
        }
        rows = [
            base_row | {"link_id": k, "province_id": k, "id": n, "fetch_id": n}
            for k, n in ids
        ]
        pq.write_table(arrow(rows, schema), inbox / f"{batch_id}.parquet")
        with measured(spark) as metrics:
            catch_up(job(stream_df, warehouse))
        changelogs = Path(root).glob(
            f"checkpoints/*/state/*/*/{batch_id + 1}.changelog"
        )
        return metrics.rows_written, sum(log.stat().st_size for log in changelogs)

    _, small, (_, state_bytes), large = map(
        run_batch, range(4), [range(9), [1], range(20_000), [1]]
    )
    assert small[0] == large[0] == rows_written
    assert 0 < large[1] < 1.2 * small[1] < state_bytes / 100


def test_rows_written_per_streamed_line_are_independent_of_mart_size(
    spark, awkward_dir, root, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir, root)
    inbox = tmp_path / "inbox"

    def run_batch(prefix, hours):
        drop(
            inbox,
            {f"{prefix}{hour}.csv": line(hour=hour, sky="Sunny") for hour in hours},
        )
        with measured(spark) as metrics:
            process_new_files(warehouse, str(inbox), landing.keep_marts, rules=RULES)
        return metrics.rows_written

    # One row each: processed file, fact version, slot's current version, hourly mart, daily mart.
    assert (run_batch("a", [1]), run_batch("b", range(100)), run_batch("c", [1])) == (
        5,
        401,
        5,
    )
    assert landing.get_live_facts(warehouse).read().where("is_expired").count() == 2


def test_compaction_keeps_latest_row_per_key_and_drops_tombstones(
    spark, root, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.upserts._BATCHES_BEFORE_COMPACTION", 2)
    schema = {"key": "int", "value": "string"}
    table = Warehouse(spark, "", root).upsert_table(
        "t", schema, ["key"], shown="value <> ''"
    )
    batches = [
        [(1, "a"), (2, "b"), (3, "c")],
        [(2, "")],
        [(1, "A")],
        [(3, ""), (4, "d")],
    ]
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(make_df(spark, batches[batch_id], **schema), batch_id)
    assert sorted(table.read().collect()) == [(1, "A"), (4, "d")]
    assert table.read_among(make_df(spark, [(1,), (3,)], key="int")).collect() == [
        (1, "A")
    ]
    assert "batch-0" not in table.table.manifest().folders
    table.compact()
    assert table.table.read().count() == table.read().count() == 2


def test_batch_time_is_captured_once_and_reused_on_replay(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir, str(tmp_path / "own"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    clock = iter([datetime(2024, 3, 4, 23, 59), datetime(2024, 3, 5, 0, 1)]).__next__
    for hour in (10, 11):
        undated_line = (
            f"Town, Doi Gio;;;{hour}:00;05-03-2024;20;30;Hail;NE;12;70;3;20;40;0"
        )
        (inbox / f"{hour}.csv").write_text(undated_line)
        process_new_files(
            warehouse, str(inbox), landing.keep_marts, rules=RULES, clock=clock
        )
    published_rows = (
        landing.live_hourly_mart(warehouse).read().orderBy("time_forecast").collect()
    )
    capture_times = [(row.date_record.day, row.time_record) for row in published_rows]
    assert capture_times == [(4, "23:59:00"), (5, "00:01:00")]
    assert get_batch_time(warehouse, "marts-0", clock) == datetime(2024, 3, 4, 23, 59)
