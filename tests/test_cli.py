import os

from skyledger.cli import main
from skyledger.queries.catalog import all_queries
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import get_live_facts, live_hourly_mart
from tests.support.folders import drop
from tests.support.tables import Database, assert_same_rows


def line(hour, temperature):
    return f"Town, Doi Gio;;;{hour}:00;04-03-2024;{temperature};30;Hail;NE;12;70;3;20;40;0\n"


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_query_writes_results_to_output_directory(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "unhealthy_feeds",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df, Database(small_dir).expected("unhealthy_feeds"))


def test_stream_ingests_each_file_once_regardless_of_age(
    spark, awkward_dir, root, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    command = [
        "stream",
        "--data",
        awkward_dir,
        "--warehouse",
        root,
        "--landing",
        str(landing_dir),
    ]
    command += ["--now", "2024-03-07T12:00"]
    (landing_dir / "new.csv").write_text(line(10, 20))
    main(command)
    (landing_dir / "old.csv").write_text(line(10, 1) + line(11, 2))
    os.utime(landing_dir / "old.csv", (86_400, 86_400))
    main(command)

    warehouse = Warehouse(spark, awkward_dir, root)
    published_df = (
        live_hourly_mart(warehouse).read().select("time_forecast", "temperature")
    )
    assert sorted(published_df.collect()) == [("10:00", 20), ("11:00", 2)]
    assert get_live_facts(warehouse).read().count() == 3


def test_audit_counts_outcomes_and_archive_moves_old_versions(
    spark, awkward_dir, root, tmp_path, capsys
):
    common_args = ["--data", awkward_dir, "--warehouse", root]
    drop(tmp_path / "all", dict.fromkeys(["in/main/a.csv", "stray.csv"], line(10, 20)))
    main(["audit", *common_args, "--landing-root", str(tmp_path / "all")])
    assert capsys.readouterr().out == "loaded: 2\nno_feed: 1\n"

    main(["archive", "2024-03-02", *common_args])
    stored_in = (
        Database(awkward_dir).expected("archive_old_versions")["stored_in"].to_pylist()
    )
    assert Warehouse(spark, awkward_dir, root).facts.read().count() == stored_in.count(
        "facts"
    )
