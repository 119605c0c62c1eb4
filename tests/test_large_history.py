"""Test the large-history code paths on small datasets by lowering the size thresholds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import conform, upkeep
from skyledger.plans import facts, marts
from skyledger.queries.marts import publish_to_catalog, retract_bad_captures
from skyledger.session import with_settings
from skyledger.sources.published import CatalogMart
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, write_inputs
from tests.support.work import measured

SLOTS, VERSIONS = 30, 100


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse of slots on three dates, each with all but its last two versions expired."""
    history = [
        {
            "id": version * SLOTS + slot,
            "province_id": slot,
            "date_forecast": slot % 3,
            "time_forecast": "10:00",
            "is_expired": version < VERSIONS - 2,
        }
        for version in range(VERSIONS)
        for slot in range(SLOTS)
    ]
    return Warehouse(spark, write_inputs(tmp_path, forecast_records=history))


@pytest.fixture
def large(monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("skyledger.plans.facts.BROADCAST_BYTES", 0)
    monkeypatch.setattr("skyledger.sources.writers._FILE_ROWS", 0)


def get_current_ids(warehouse):
    return sorted(row.id for row in warehouse.facts.read_current().collect())


def test_repair_expiry_does_not_shuffle_expired_versions(spark, warehouse, large):
    with measured(spark) as metrics:
        repaired_df = upkeep.repair_expiry(warehouse)
    assert metrics.rows_shuffled < SLOTS * VERSIONS / 4
    assert (repaired_df.count(), repaired_df.where("newly_expired").count()) == (
        SLOTS * VERSIONS,
        SLOTS,
    )
    assert get_current_ids(warehouse) == list(
        range(SLOTS * (VERSIONS - 1), SLOTS * VERSIONS)
    )


def test_initial_load_does_not_shuffle_expired_versions(spark, warehouse, large):
    batch_df = warehouse.input("forecast_records").where(f"id < {SLOTS}")
    with measured(spark) as metrics:
        conform.append_facts(warehouse.facts, batch_df)
    assert metrics.rows_shuffled < SLOTS * VERSIONS / 4
    assert warehouse.facts.note("expired") == 2 * SLOTS
    assert warehouse.facts.read().count() == SLOTS * (VERSIONS + 1)
    assert get_current_ids(warehouse) == list(
        range(SLOTS * VERSIONS, SLOTS * (VERSIONS + 1))
    )


def test_large_history_expiry_matches_default_on_edge_cases(spark, awkward_dir, large):
    warehouse = Warehouse(spark, awkward_dir)
    expected = facts.expire_superseded(warehouse.input("forecast_records"))
    assert_same_rows(upkeep.repair_expiry(warehouse), expected)


def test_large_catalog_mart_write_avoids_extra_shuffle(spark, small_dir, large):
    hourly_df = Warehouse(spark, small_dir).input("hourly_mart")
    mart = CatalogMart(spark, "large_marts", "hourly_mart")
    with measured(spark) as metrics:
        for _ in range(2):
            mart.publish(marts.mark_available, hourly_df, hourly_df)
    assert metrics.rows_shuffled < hourly_df.count() / 2
    assert_same_rows(
        spark.table(mart.name).select(*hourly_df.columns),
        marts.mark_available(hourly_df),
    )


def test_large_publish_matches_default(spark, awkward_dir, request):
    expected = publish_to_catalog(spark, awkward_dir)
    request.getfixturevalue("large")
    assert_same_rows(publish_to_catalog(spark, awkward_dir), expected)


def test_write_settings_do_not_leak_to_other_jobs(spark, configure):
    override_key = "spark.sql.maxConcurrentOutputFileWriters"
    inherited_key = "spark.sql.shuffle.partitions"
    configure({inherited_key: "7"})
    df = with_settings(spark.range(5), {override_key: 9})
    assert [df.sparkSession.conf.get(key) for key in (override_key, inherited_key)] == [
        "9",
        "7",
    ]
    assert df.count() == 5 and spark.conf.get(override_key) == "0"
    assert type(spark).active() is spark


@pytest.mark.parametrize("given", [0, 4000])
def test_merge_parallelism_scales_with_mart_size(spark, tmp_path, monkeypatch, given):
    monkeypatch.setattr("skyledger.sources.buckets._BUCKET_ROWS", 200)
    base_row = {"date_forecast": date(2024, 3, 4), "time_forecast": "10:00"}
    rows = [{"province": str(i), **base_row} for i in range(4000)]
    mart = Warehouse(
        spark, write_inputs(tmp_path / "given", hourly_mart=rows[:given])
    ).hourly_mart
    source_warehouse = Warehouse(
        spark, write_inputs(tmp_path / "grown", hourly_mart=rows)
    )
    source_df = source_warehouse.input("hourly_mart")
    mart.replace(source_df)
    for _ in range(2):
        mart.merge(
            lambda target_df: marts.upsert_hourly(target_df, mart.aligned(source_df)),
            None,
        )
    rows_per_file = dict(mart.read().groupBy(F.input_file_name()).count().collect())
    assert sum(rows_per_file.values()) == 4000 and max(rows_per_file.values()) < 400


def test_large_retraction_matches_default(spark, awkward_dir, request, monkeypatch):
    expected = retract_bad_captures(spark, awkward_dir)
    request.getfixturevalue("large")
    monkeypatch.setattr("skyledger.sources.buckets._BUCKET_ROWS", 1)
    monkeypatch.setattr("skyledger.sources.buckets._MOST_BUCKETS", 7)
    monkeypatch.setattr("skyledger.jobs.publish._LARGE_SNAPSHOT_ROWS", 0)
    assert_same_rows(retract_bad_captures(spark, awkward_dir), expected)
