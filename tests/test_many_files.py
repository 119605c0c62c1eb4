"""Test that driver overhead does not grow with a delivery's file count, using synthetic files."""

import pytest

from skyledger.sources.files import Folder
from skyledger.sources.landing import list_everything, read_landing, read_shards
from tests.support.folders import (
    corrupt_checksum,
    deliver_files,
    find_delivered_part,
    drop,
    line,
)
from tests.support.work import measured


@pytest.mark.parametrize("read", [read_landing, list_everything])
def test_file_listing_is_not_collected_to_driver(spark, tmp_path, read):
    result_sizes = []
    for num_files in (200, 2000):
        folder = tmp_path / str(num_files)
        deliver_files(
            spark, folder, "first", {f"{i}.csv": line() for i in range(num_files)}
        )
        with measured(spark) as metrics:
            assert read(spark, str(folder)).count() == num_files
        assert metrics.files_listed == 0
        result_sizes.append(metrics.result_bytes)
    assert result_sizes[1] < 1.5 * result_sizes[0]


def test_executor_listing_matches_native_spark_scan(spark, tmp_path, configure):
    configure({"spark.sql.sources.binaryFile.maxLength": "2000"})
    names = ["torn.csv", "100% ữ+.csv", "x" * 300 + ".csv", "other.tmp"]
    deliver_files(
        spark, tmp_path, "first", dict.fromkeys(names, "a\n") | {"huge.csv": "b" * 2001}
    )
    corrupt_checksum(find_delivered_part(tmp_path, "first", "torn.csv"))
    shard = tmp_path / "_deliveries/first/shard=99"
    drop(
        shard,
        {
            "name=empty.csv/part-0.txt": "",
            "_draft/a.csv": "c",
            ".b.csv": "d",
            "c.txt": "e",
        },
    )
    Folder(spark, f"{shard}/name=summed.csv").publish_text("part-0.txt", "f" * 1500)

    paths = list(shard.parent.iterdir())
    executor_parts = read_shards(spark, {f"file:{path}": 1 for path in paths}).collect()
    native_parts = read_shards(spark, {str(path): 1 for path in paths}).collect()
    assert sorted(executor_parts) == sorted(native_parts)
    problems = sorted(part.problem or "" for part in executor_parts)
    assert problems == ["", "", "", "read_failed", "too_large"]


def test_native_listing_does_not_launch_one_task_per_file(spark, tmp_path, configure):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configure({conf_key: "1"})
    spark.conf.unset(conf_key)
    shard = tmp_path / "_deliveries/first/shard=0"
    drop(shard, {f"name={i}.csv/part-0.txt": line() for i in range(300)})
    with measured(spark) as metrics:
        assert read_shards(spark, {str(shard): 300}).count() == 300
    assert metrics.tasks < 100
