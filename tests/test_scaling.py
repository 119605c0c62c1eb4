"""Properties of the physical plans that matter on a large cluster."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import conform, upkeep
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.operators.ordered import scan_groups
from skyledger.plans import cleaning, facts, history, marts
from skyledger.queries.catalog import all_queries
from skyledger.queries.defaults import RULES
from skyledger.session import require_shared_path, new_scratch_path, get_shared_dir
from skyledger.sources.inputs import read_dimensions, read_input, read_inputs
from skyledger.sources.warehouse import Warehouse

QUERIES = all_queries()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "fill_measure_gaps",
        "fill_gaps_within_capture",
        "fill_gaps_until_stable",
        "wind_longest_match",
        "suggest_province_aliases",
        "frequent_new_descriptions",
        "province_freshness",
        "temperature_outliers",
        "wettest_provinces",
        "similar_days",
    ],
)
def test_plans_avoid_cross_joins_and_global_windows(
    spark, small_dir, configure, plan, name
):
    configure(NO_BROADCASTS)
    plan_text = plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan_text
    )


def test_cleaning_shuffles_staging_once_and_avoids_python_udfs(spark, small_dir, plan):
    staging_df = read_input(spark, small_dir, "records_staging")
    plan_text = plan(
        cleaning.clean(staging_df, read_dimensions(spark, small_dir), RULES)
    )
    assert len(re.findall(r"\) Exchange\nInput .*temperature", plan_text)) == 1
    assert not re.search("Python|Arrow", plan_text)


def test_snapshot_pushes_down_filter_and_avoids_shuffle(spark, small_dir, plan):
    facts_df = read_input(spark, small_dir, "forecast_records")
    plan_text = plan(marts.snapshot(facts_df, read_dimensions(spark, small_dir), RULES))
    assert re.search(r"PushedFilters: .*EqualTo\(is_expired", plan_text)
    assert count("Exchange", plan_text) == 0


def test_expiry_and_as_of_reads_avoid_window_functions(spark, small_dir, plan):
    facts_df, dates_df = read_inputs(spark, small_dir, "forecast_records", "date_dim")
    assert count("Window", plan(facts.expire_superseded(facts_df))) == 0
    plan_text = plan(
        history.forecasts_at_lead_time(history.timed_versions(facts_df, dates_df))
    )
    assert count("Window", plan_text) == 0 and "humidity" not in plan_text


def test_reading_seed_facts_pushes_down_date_filter(spark, small_dir, plan):
    plan_text = plan(Warehouse(spark, small_dir).facts.read({"426", "427"}))
    assert re.search(r"PushedFilters: .*In\(date_forecast, \[426,427\]", plan_text)


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        ("load", 2),
        ("repair_expiry", 2),
        ("merge_duplicate_provinces", 2),
        ("compact_history", 3),
    ],
)
def test_jobs_avoid_redundant_fact_table_scans(spark, small_dir, job, passes):
    warehouse = Warehouse(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)
    facts_df = warehouse.input("forecast_records")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = facts_df.mapInArrow(count_rows, facts_df.schema)
    warehouse.facts = replace(warehouse.facts, seed=lambda: instrumented_df)
    if job == "load":
        conform.append_facts(warehouse.facts, facts_df.where("province_id = 2"))
    else:
        getattr(upkeep, job)(warehouse).collect()
    assert rows_read.value <= passes * facts_df.count()


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, configure, plan):
    configure(
        NO_BROADCASTS
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) key"
    )
    lookup_df = spark.range(2000).groupBy(F.expr("id % 999 AS key")).count()
    joined_df = lookup(df, lookup_df, same("key"))
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan(joined_df)


def test_broadcasts_only_tables_within_size_limit(spark, configure, plan):
    configure(NO_BROADCASTS)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for size_limit, expected_broadcasts in ((200_000, 1), (50_000, 0)):
        joined_df = lookup(
            spark.range(9), broadcast_if_small(lookup_df, size_limit), same("id")
        )
        assert count("BroadcastExchange", plan(joined_df)) == expected_broadcasts


def test_scan_groups_splits_skewed_group_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id div 4) AS key")
    scanned_df = scan_groups(df, ["key"], ["id"], number="place", small_group_rows=100)
    stats = (
        scanned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in stats) < 5000
    assert max(row_number for _, _, row_number in stats) == 10_000


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cluster_rejects_node_local_path():
    conf = {"spark.checkpoint.dir": "file:///mounted/scratch"}
    cluster = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn"))
    require_shared_path(cluster, "hdfs://cluster/landing")
    require_shared_path(cluster, "file:/mounted/scratch/landing")
    with pytest.raises(ValueError, match="local to one machine"):
        require_shared_path(cluster, "file:/mounted/scratchpad")
