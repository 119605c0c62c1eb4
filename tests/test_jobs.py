"""Tests for the persisted output and idempotency of individual jobs."""

from dataclasses import replace

import pytest

from skyledger.jobs import publish, upkeep
from skyledger.jobs.feeds import feed_staging, load_extracted_feeds, set_status
from skyledger.jobs.pipeline import run_pending_stages
from skyledger.jobs.run import Run, RunStopped
from skyledger.queries import facts, landing, marts, pages, staging
from skyledger.queries.catalog import expected_sql
from skyledger.queries.defaults import RULES
from skyledger.schemas import FACTS_SCHEMA, HOURLY_MART_SCHEMA, STAGING
from skyledger.sources.landing import read_landing
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import (
    Database,
    arrow,
    as_dicts,
    assert_same_rows,
    read_input_rows,
)


@pytest.fixture
def where(spark, awkward_dir, root):
    return spark, awkward_dir, root


@pytest.fixture
def warehouse(where):
    return Warehouse(*where)


@pytest.fixture
def database(awkward_dir):
    return Database(awkward_dir)


def get_facts_with_expiry_flags(database, query_name):
    return database.sql(
        f"""SELECT f.* REPLACE (flags.is_expired AS is_expired)
            FROM forecast_records f JOIN ({expected_sql(query_name)}) flags USING (id)"""
    )


def test_audit_log_preserves_existing_rows(where, warehouse):
    appended_counts = [pages.crawl_audit_log(*where).count() for _ in range(2)]
    assert (
        warehouse.log.read().count() == sum(appended_counts) == 2 * appended_counts[0]
    )


def test_files_are_marked_consumed_only_after_staging_commit(warehouse, database):
    files_df = warehouse.input("landing_files")
    early_df = files_df.where("arrived_at < '2024-03-05'")
    with pytest.raises(RunStopped):
        run_pending_stages(
            Run.open(warehouse, RULES, files=early_df, stop_after="staging"),
            ["extract"],
        )
    assert warehouse.consumed_files.read().isEmpty()
    run_pending_stages(Run.open(warehouse, RULES, files=files_df), ["extract"])
    assert_same_rows(warehouse.staging.read(), database.expected("extract_to_staging"))
    rejected_df = warehouse.rejected_lines.read().drop("line")
    assert_same_rows(rejected_df, database.expected("landing_rejects"))


def test_due_feeds_are_staged_separately_on_retry(
    where, warehouse, database, monkeypatch
):
    original_commit = Table._commit

    def fail_on_feeds_commit(table, *args):
        if table.path == warehouse.feeds.path:
            raise OSError("made-up failure")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_commit", fail_on_feeds_commit)
        landing.extract_due_feeds(*where)
    expected = database.expected("extract_due_feeds")
    assert_same_rows(landing.extract_due_feeds(*where), expected)

    assert_same_rows(
        warehouse.feeds.read().selectExpr("id AS config_id", "status"), expected
    )
    log_df = warehouse.log.read().select("config_id", "activity_type", "status")
    statuses = {1: "SUCCESS", 2: "SUCCESS", 3: "ERR", 4: "ERR", 9: "SUCCESS"}
    assert sorted(log_df.collect()) == [
        (feed_id, "EXTRACT", status) for feed_id, status in statuses.items()
    ]
    alerts_df = warehouse.alerts.read().select("config_id", "recipient")
    assert sorted(alerts_df.collect()) == [
        (3, "desk@example.org"),
        (4, "desk@example.org"),
    ]

    main_files = database.sql(
        r"FROM landing_files WHERE file_path SIMILAR TO 'in/main/[^/]*\.csv'"
    )
    consumed = [
        file | {"config_id": feed_id}
        for file in as_dicts(main_files)
        for feed_id in (1, 2)
    ]
    consumed.append({"config_id": 9, "file_path": "/top.csv"})
    assert_same_rows(
        warehouse.consumed_files.read().select("config_id", "file_path"), consumed
    )
    database.put("landing_files", main_files)
    for feed_id in ("1", "2"):
        staged_df = feed_staging(warehouse).read([feed_id]).drop("config_id")
        assert_same_rows(staged_df, database.expected("extract_to_staging"))


def test_grow_description_dim_is_idempotent(where, warehouse):
    initial_rows = as_dicts(staging.grow_description_dim(*where))
    warehouse.staging.replace(warehouse.staging.read())
    rerun_df = staging.grow_description_dim(*where)
    assert_same_rows(rerun_df, [row | {"is_new": False} for row in initial_rows])


def test_individual_stages_run_in_any_order_and_read_updated_facts(where, database):
    stale_count = marts.build_snapshot(*where).count()
    facts.expire_superseded(*where)
    database.put(
        "forecast_records", get_facts_with_expiry_flags(database, "expire_superseded")
    )
    assert_same_rows(
        marts.publish_daily_mart(*where), database.expected("publish_daily_mart")
    )
    assert database.expected("build_snapshot").num_rows < stale_count
    assert_same_rows(marts.build_snapshot(*where), database.expected("build_snapshot"))

    updated_descriptions = database.expected("grow_description_dim")
    database.put("forecast_records", facts.load_fact_history(*where).toArrow())
    database.put("description_dim", updated_descriptions)
    assert_same_rows(
        marts.publish_hourly_mart(*where), database.expected("publish_hourly_mart")
    )


def test_open_run_rebuilds_snapshot_when_facts_change(where, warehouse, database):
    run_pending_stages(Run.open(warehouse, RULES), ["snapshot"])
    facts.expire_superseded(*where)
    database.put(
        "forecast_records", get_facts_with_expiry_flags(database, "expire_superseded")
    )
    assert_same_rows(marts.build_snapshot(*where), database.expected("build_snapshot"))


def test_loads_files_with_same_name_from_different_folders(spark, warehouse, tmp_path):
    for name in ("One", "Two"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(f"Town, {name}" + ";x" * 14)
        run = Run.open(
            warehouse, RULES, files=read_landing(spark, str(tmp_path / name))
        )
        run_pending_stages(run, ["extract"], finish=True)
        assert warehouse.staging.read().select("province").collect() == [(name,)]


@pytest.mark.parametrize("query", [facts.expire_superseded, facts.withdraw_hours])
def test_expiry_updates_only_flags_and_is_idempotent(where, warehouse, database, query):
    assert not query(*where).where("newly_expired").isEmpty()
    files_before = warehouse.facts.read().inputFiles()
    assert query(*where).where("newly_expired").isEmpty()
    assert warehouse.facts.read().inputFiles() == files_before
    assert_same_rows(
        warehouse.facts.read(), get_facts_with_expiry_flags(database, query.__name__)
    )


def test_compaction_archives_exactly_the_removed_rows(where, warehouse, database):
    facts.compact_history(*where)
    assert facts.compact_history(*where).where("copies > 1").isEmpty()
    retained_df = warehouse.facts.read()
    archived_df = upkeep.archived_facts_table(warehouse).read()
    assert_same_rows(retained_df, database.expected("compact_history"))
    assert_same_rows(
        retained_df.union(archived_df), database.sql("FROM forecast_records")
    )


@pytest.mark.parametrize("stored", [False, True])
def test_province_merge_remaps_facts_and_expires_superseded(
    where, warehouse, database, stored
):
    if stored:
        warehouse.facts.replace(warehouse.facts.read())
    facts.merge_duplicate_provinces(*where)
    merges = as_dicts(database.expected("merge_duplicate_provinces"))
    assert_same_rows(upkeep.province_survivors(warehouse).read(), merges)
    surviving_ids = {row["province_id"]: row["surviving_id"] for row in merges}
    remapped_rows = [
        row | {"province_id": surviving_ids.get(row["province_id"], row["province_id"])}
        for row in read_input_rows(warehouse.data_dir, "forecast_records")
    ]
    database.put("forecast_records", arrow(remapped_rows, FACTS_SCHEMA))
    merged_ids = {row["surviving_id"] for row in merges if row["group_size"] > 1}
    updated_by_id = {
        row["id"]: row
        for row in as_dicts(get_facts_with_expiry_flags(database, "expire_superseded"))
    }
    expected = [
        updated_by_id[row["id"]] if row["province_id"] in merged_ids else row
        for row in remapped_rows
    ]
    assert (
        remapped_rows != expected != [updated_by_id[row["id"]] for row in remapped_rows]
    )
    assert_same_rows(warehouse.facts.read(), expected)


def test_publish_is_idempotent_and_skips_unchanged_dates(warehouse, database):
    def publish_marts():
        publish.publish_hourly(Run(warehouse, 1, RULES))
        publish.publish_daily(Run(warehouse, 1, RULES))
        return warehouse.hourly_mart.read(["2023-12-31"]).inputFiles()

    assert publish_marts() == publish_marts() != []
    assert_same_rows(
        warehouse.hourly_mart.read(), database.expected("publish_hourly_mart")
    )
    assert_same_rows(
        warehouse.daily_mart.read(), database.expected("publish_daily_mart")
    )


def test_change_feed_stores_full_rows_without_modifying_mart(
    where, warehouse, database
):
    change_count = marts.mart_change_feed(*where).count()
    stored_rows = as_dicts(
        publish.hourly_changes_table(warehouse).read().select(*HOURLY_MART_SCHEMA)
    )
    published_rows = as_dicts(database.expected("publish_hourly_mart"))
    assert len(stored_rows) == change_count and all(
        row in published_rows for row in stored_rows
    )
    assert warehouse.hourly_mart.version() == 0


def test_approx_distinct_slots_is_within_tolerance(spark, data_dir):
    exact_counts = Database(data_dir).sql(
        """SELECT period, count(*) AS row_count, count(DISTINCT province_id) AS provinces,
                  count(DISTINCT (province_id, date_forecast, time_forecast)) AS slots
           FROM forecast_records JOIN date_dim ON date_key = date_record,
                unnest([full_date::VARCHAR, strftime(full_date, '%Y-%m'), 'all']) AS p(period)
           WHERE province_id IS NOT NULL AND date_forecast IS NOT NULL GROUP BY period"""
    )
    approx_counts = facts.approx_distinct_slots(spark, data_dir).collect()
    assert len(approx_counts) == exact_counts.num_rows
    exact_by_period = {row["period"]: row for row in as_dicts(exact_counts)}
    for row in approx_counts:
        assert row.row_count == exact_by_period[row.period]["row_count"]
        for column in ("slots", "provinces"):
            assert row[column] == pytest.approx(
                exact_by_period[row.period][column], rel=0.03
            )
