from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.sources.tables import NULL_PARTITION, Table
from tests.support.tables import make_df

SCHEMA = {"day": "int", "name": "string"}


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, **SCHEMA)


def content(table, partitions=None):
    return sorted(map(tuple, table.read(partitions).collect()), key=str)


def test_new_table_is_empty_with_declared_schema(spark, root):
    empty_df = Table(spark, root, SCHEMA).read()
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == SCHEMA


def test_first_update_copies_unmodified_seed_partitions(spark, root, rows):
    table = Table(
        spark, root, SCHEMA, "day", lambda: rows((1, "a"), (2, "b"), (None, "c"))
    )
    assert content(table, {"2", NULL_PARTITION}) == [(2, "b"), (None, "c")]
    table.replace(rows((2, "B")), {"2"})
    assert content(Table(spark, root, SCHEMA, "day")) == [
        (1, "a"),
        (2, "B"),
        (None, "c"),
    ]


def test_replace_overwrites_or_clears_only_target_partitions(spark, root, rows):
    table = Table(spark, root, SCHEMA, "day")
    table.replace(rows((1, "a"), (2, "b"), (3, "c")), first=1)
    original_files = table.read({"1"}).inputFiles()
    table.replace(rows((2, "B"), (4, "D")), {"2", "3", "4"}, second=F.min("day"))
    assert content(table) == [(1, "a"), (2, "B"), (4, "D")]
    assert table.read({"1"}).inputFiles() == original_files
    assert table.manifest().notes == {"first": 1, "second": 2}


def test_skewed_partition_is_written_by_multiple_tasks(spark, root, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Table(spark, root, {"id": "bigint", "day": "int"}, "day", cut_by="id")
    table.replace(
        spark.range(9000).selectExpr("id", "if(id < 6000, 0, id div 1000) AS day")
    )
    assert len(table.read({"0"}).inputFiles()) == 3
    assert len(table.read({"7"}).inputFiles()) == 1


def test_skewed_partition_is_split_using_precomputed_sizes(spark, root, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id div 1000) AS day")
    table = Table(spark, root, {"id": "bigint", "day": "int"}, "day", cut_by="id")
    replace(table, sizes=table.sizes_of(df)).replace(df)
    assert (
        len(table.read({"0"}).inputFiles()) > 1 == len(table.read({"7"}).inputFiles())
    )
    assert table.read().count() == 9000


def test_replace_rejects_rows_outside_target_partitions(spark, root, rows):
    table = Table(spark, root, SCHEMA, "day")
    table.replace(rows((1, "a"), (2, "b")))
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(rows((1, "A")), {"2"})
    assert content(table) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_table_unchanged(spark, root, rows):
    table = Table(spark, root, SCHEMA, "day")
    table.replace(rows((1, "a"), (2, "b")))
    failing_df = table.read().withColumn(
        "name", F.expr("if(day = 2, raise_error('made up'), 'x')")
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df)
    assert content(table) == [(1, "a"), (2, "b")]


def test_retried_append_replaces_previous_attempt(spark, root, rows):
    table = Table(spark, root, SCHEMA)
    table.append(rows((1, "a")))
    table.append(rows((2, "b")), "retried")
    assert table.append(rows((2, "B")), "retried").collect() == [(2, "B")]
    assert content(table) == [(1, "a"), (2, "B")]
    assert spark.read.parquet(*table.unused_folders()).collect() == [(2, "b")]


def test_concurrent_write_with_stale_manifest_fails(spark, root, rows, monkeypatch):
    table = Table(spark, root, SCHEMA)
    stale_manifest = table.manifest()
    table.replace(rows((1, "fast")))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(Table, "manifest", lambda _: stale_manifest)
        table.replace(rows((1, "slow")))
    assert content(table) == [(1, "fast")]
