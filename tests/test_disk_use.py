"""Tests for shuffle and file size optimizations in large runs, using lowered thresholds."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.jobs.snapshot import refresh_snapshot
from skyledger.plans import lines, marts
from skyledger.queries.defaults import RULES
from skyledger.schemas import DAY_KEY
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import make_df
from tests.support.work import measured
from tests.test_incremental_publishing import given, load, publish_and_compare, versions

SNAPSHOT_THRESHOLD_TARGET = "skyledger.jobs.publish._LARGE_SNAPSHOT_ROWS"
HOURS = 1000


@pytest.fixture
def warehouse(spark, tmp_path):
    loaded_warehouse = Warehouse(spark, given(tmp_path, versions(2, HOURS)))
    load(loaded_warehouse, versions(3, 5))
    return loaded_warehouse


def test_large_mart_writes_one_file_per_day_with_one_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(SNAPSHOT_THRESHOLD_TARGET, 0)
    with measured(spark) as first_metrics:
        publish_and_compare(warehouse)
    load(warehouse, versions(2, 7))
    with measured(spark) as second_metrics:
        publish_and_compare(warehouse)
    assert len(warehouse.hourly_mart.read().inputFiles()) == 2
    assert max(first_metrics.rows_shuffled, second_metrics.rows_shuffled) < 1.2 * HOURS


def test_initially_small_mart_merges_using_existing_buckets(warehouse, monkeypatch):
    publish_and_compare(warehouse)
    monkeypatch.setattr(SNAPSHOT_THRESHOLD_TARGET, 0)
    load(warehouse, versions(2, 7))
    assert publish_and_compare(warehouse)[1] == [2]


def test_skewed_hour_is_deduplicated_before_repartitioning_by_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.keyed.SMALL_GROUP_ROWS", 100)
    skewed_warehouse = Warehouse(
        spark, given(tmp_path, versions(2, 1) * HOURS + versions(2, 9))
    )
    snapshot = marts.snapshot(
        skewed_warehouse.facts.read(), skewed_warehouse.dimensions(), RULES
    )
    with measured(spark) as metrics:
        rows = marts.get_latest_hourly_rows(
            snapshot, lambda df: df.repartition(3, *DAY_KEY)
        ).collect()
    assert [row.temperature for row in rows] == [9] * 9
    assert metrics.rows_shuffled < HOURS / 10


def test_broadcast_province_join_does_not_shuffle_facts(spark, tmp_path, configure):
    data_dir = given(
        tmp_path, versions(2, HOURS), province=" ".join(map(str, range(20_000)))
    )
    long_name_warehouse = Warehouse(spark, data_dir)
    load(long_name_warehouse, versions(3, 5))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    with measured(spark) as metrics:
        refresh_snapshot(long_name_warehouse, RULES)
    assert long_name_warehouse.snapshot.note("rows") == HOURS + 5
    assert metrics.rows_shuffled < HOURS / 10


def test_line_numbering_uses_less_disk_than_checkpointing_rows(spark):
    def list_checkpoint_files():
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return set(checkpoint_dir.glob("*/rdd-*/part-*")) | set(
            checkpoint_dir.glob("*/part-*")
        )

    def total_bytes(files):
        return sum(file.stat().st_size for file in files)

    def make_line(n):
        return "Low, High;" + ";".join(str(n * n % (23 + field)) for field in range(14))

    # The landing lines are synthetic test data.
    landing_files = [
        (f"{n}.csv", "\n".join(map(make_line, range(24 * n, 24 * n + 24))))
        for n in range(2000)
    ]
    files_before = list_checkpoint_files()
    staged = lines.build_staging_rows(
        make_df(spark, landing_files, file_path="string", content="string")
    )
    files_after = list_checkpoint_files()
    checkpointed_df = staged.rows.checkpoint()
    assert checkpointed_df.agg(F.count_distinct("id"), F.max("id")).first() == (
        48_000,
        48_000,
    )
    assert (
        0
        < total_bytes(files_after - files_before)
        < total_bytes(list_checkpoint_files() - files_after) / 2
    )


def test_tables_use_zstd_compression_unless_session_overrides_codec(spark, warehouse):
    def get_codecs(table):
        paths = (unquote(urlparse(file).path) for file in table.read().inputFiles())
        return {
            pq.read_metadata(path).row_group(0).column(0).compression for path in paths
        }

    assert get_codecs(warehouse.facts) == {"ZSTD"}
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        warehouse.facts.replace(warehouse.facts.read())
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert get_codecs(warehouse.facts) == {"SNAPPY"}
