import os

import pytest

from skyledger.queries.catalog import all_queries
from skyledger.queries.staging import replace_and_scan_table
from skyledger.sources.deliveries import write_landing
from skyledger.sources.files import Folder
from skyledger.sources.inbox import get_feed_dir
from skyledger.sources.landing import read_landing
from skyledger.sources.stores import CatalogStore, FolderStore, JdbcStore
from tests.support.tables import Database, assert_same_rows, make_df, read_input_rows


@pytest.mark.parametrize("kind", ["folder", "catalog", "database"])
def test_overwritten_table_round_trips(spark, awkward_dir, root, kind):
    store = {
        "folder": FolderStore(root),
        "catalog": CatalogStore("staging_copy"),
        # Embedded Derby ships with Spark, so no database server is needed.
        "database": JdbcStore("jdbc:derby:memory:stores;create=true", "staging_copy"),
    }[kind]
    result_df = replace_and_scan_table(spark, awkward_dir, store)
    assert_same_rows(result_df, read_input_rows(awkward_dir, "records_staging"))


def test_jdbc_store_repr_hides_credentials():
    # These are dummy credentials.
    assert "sesame" not in repr(
        JdbcStore("jdbc:x://u:sesame@host", "t", {"password": "sesame"})
    )


EDGE_CASE_FILE_NAMES = [
    "a, b.csv",
    "../up.csv",
    "_a.csv",
    ".csv",
    "1+1%20:?*.csv",
    "ữ" * 15 + ".csv",
]


def assert_round_trip(spark, landing_dir):
    """Write a delivery twice, verify its contents and return each file's directory within it."""
    names = [*EDGE_CASE_FILE_NAMES, "ữ" * 300 + ".csv"]
    chunks = [
        (name, position, f"{position}ữ\r\n") for name in names for position in (3, 1, 2)
    ]
    unterminated = [
        ("empty.csv", 0, ""),
        ("~!.csv", 0, "a\n\nb\r"),
        ("x" * 300 + ".csv", 0, ""),
    ]
    df = make_df(
        spark, chunks + unterminated, file_path="string", place="int", content="string"
    )
    expected = [(name, "1ữ\r\n2ữ\r\n3ữ\r\n") for name in names] + [
        file[::2] for file in unterminated
    ]
    for _ in range(2):
        assert write_landing(df, landing_dir, "first", ["place"]) == len(expected)
    files = read_landing(spark, landing_dir).collect()
    assert sorted((file.file_path, file.content) for file in files) == sorted(expected)
    return sorted(file.address.split("/")[-3:-1] for file in files)


def test_edge_case_file_names_round_trip_across_file_systems(
    spark, tmp_path, remote_root
):
    local_dir = tmp_path / "in [box] 100%"
    assert assert_round_trip(spark, str(local_dir)) == assert_round_trip(
        spark, remote_root
    )
    assert list(tmp_path.iterdir()) == [local_dir]


def test_retry_completes_failed_delivery_without_duplicates(spark, root, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    files_df = spark.range(30).selectExpr("id || '.csv' AS file_path", "'x' AS content")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", fail)
        write_landing(files_df, root, "first")
    assert read_landing(spark, root).isEmpty()
    write_landing(files_df, root, "first")
    monkeypatch.setattr("skyledger.sources.landing.FILES_PER_BATCH", 16)
    assert_same_rows(read_landing(spark, root).select(*files_df.columns), files_df)


def test_feed_dirs_are_unique_and_stay_under_root():
    paths = ["a/b", "../a", "/a", "a/", "", "a//b", "_a", "a b", "a%20b", "x" * 999]
    feed_dirs = [get_feed_dir("/root", path) for path in paths]
    assert feed_dirs[0] == "/root/a/b"
    assert len(set(feed_dirs)) == len(paths)
    assert all(os.path.normpath(path) == path and len(path) < 200 for path in feed_dirs)


@pytest.mark.parametrize(
    "name", ["extract_to_staging", "stream_landing_folder", "withdraw_hours"]
)
def test_warehouse_supports_remote_hadoop_file_system(
    spark, awkward_dir, remote_root, name
):
    result_df = all_queries()[name](spark, awkward_dir, remote_root)
    assert_same_rows(result_df, Database(awkward_dir).expected(name))


def test_reads_only_top_level_csv_files(spark, tmp_path):
    (tmp_path / "held").mkdir()
    for name in ("100% + more.csv", "b.CSV", "c.tmp", "held/d.csv"):
        # The invalid UTF-8 byte is synthetic test data.
        (tmp_path / name).write_bytes(b"a\xff")
    files_df = read_landing(spark, str(tmp_path)).select("file_path", "content")
    assert files_df.collect() == [("100% + more.csv", "a\N{REPLACEMENT CHARACTER}")]
