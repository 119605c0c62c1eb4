"""Tests that incremental loads and publishes scale with changed data and match a full rebuild."""

import re
from dataclasses import replace
from datetime import date

import pytest

from skyledger.jobs import upkeep
from skyledger.jobs.conform import append_facts
from skyledger.jobs.pipeline import PUBLISH_STAGES, run_pending_stages
from skyledger.jobs.run import Run
from skyledger.jobs.snapshot import description_counts
from skyledger.queries.defaults import RULES
from skyledger.schemas import CLEANED_SCHEMA, NAME_DIMENSION_SCHEMA
from skyledger.sources.buckets import Buckets
from skyledger.sources.published import create_database
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import Database, assert_same_rows, make_df, write_inputs
from tests.support.work import measured

SUN, RAIN, FOG = 1, 2, 3
# Day 1 has two date keys, and keys 2 and 4098 map to the same fact table partition.
DATES = [(day, date(2024, 3, day)) for day in range(1, 6)]
DATES += [(7, date(2024, 3, 1)), (4098, date(2024, 3, 9))]


def versions(date_key, num_hours, description_id=SUN, **overrides):
    keys = {
        "province_id": 1,
        "date_record": 1,
        "date_forecast": date_key,
        "wind_direction_id": 1,
    }
    values = {
        "description_id": description_id,
        "temperature": num_hours,
        "time_record": "08:00:00",
    }
    return [
        keys | values | {"time_forecast": f"{hour}:00"} | overrides
        for hour in range(num_hours)
    ]


def given(folder, facts, province="Đồi Gió"):
    return write_inputs(
        folder,
        forecast_records=[
            {"is_expired": False, **row, "id": n} for n, row in enumerate(facts, 1)
        ],
        date_dim=DATES,
        province_dim=[(1, province, "Doi Gio")],
        description_dim=[(SUN, "Nắng", "Sunny"), (RAIN, "Mưa", "Rain")],
        wind_direction_dim=[(1, None, "N")],
    )


def load(warehouse, rows):
    rows_with_ids = [row | {"id": row_id} for row_id, row in enumerate(rows)]
    append_facts(
        warehouse.facts, make_df(warehouse.spark, rows_with_ids, **CLEANED_SCHEMA)
    )


def publish(warehouse, rules=RULES, **options):
    run_pending_stages(Run.open(warehouse, rules, **options), PUBLISH_STAGES)


def publish_and_compare(warehouse):
    """Publish, compare against a full SQL rebuild, and return the days rewritten in each table."""
    database = Database(warehouse.data_dir)
    tables = warehouse.snapshot, warehouse.hourly_mart, warehouse.daily_mart
    for input_table in (warehouse.facts, warehouse.descriptions, *tables[1:]):
        database.put(input_table.path.rpartition("/")[2], input_table.read().toArrow())
    folders_before = [table.manifest().folders.items() for table in tables]
    publish(warehouse)
    for table, name in zip(
        tables, ("build_snapshot", "publish_hourly_mart", "publish_daily_mart")
    ):
        assert_same_rows(table.read(), database.expected(name))
    assert (
        warehouse.snapshot.note("rows") == database.expected("build_snapshot").num_rows
    )
    changed = (
        table.manifest().folders.items() ^ old
        for table, old in zip(tables, folders_before)
    )
    return [sorted({int(day[-2:]) for day, _ in folders}) for folders in changed]


def test_load_does_not_read_or_rewrite_expired_rows(spark, tmp_path):
    io_counts = []
    for copies in (1, 50):
        data_dir = given(
            tmp_path / str(copies), versions(1, 20) * copies + versions(3, 20)
        )
        warehouse = Warehouse(spark, data_dir)
        load(warehouse, versions(1, 1))
        all_files = set(warehouse.facts.read().inputFiles())
        expired_files = all_files - set(warehouse.facts.read_current().inputFiles())
        with measured(spark) as metrics:
            load(warehouse, versions(1, 5))
        io_counts.append((metrics.rows_read, metrics.rows_written))
        assert expired_files and expired_files < set(
            warehouse.facts.read().inputFiles()
        )
        expiry_counts = dict(
            warehouse.facts.read().groupBy("is_expired").count().collect()
        )
        assert expiry_counts == {False: 40, True: 20 * (copies - 1) + 6}
    assert io_counts[0] == io_counts[1] and io_counts[0][1] == 25


@pytest.mark.parametrize("mart_database", [None, "bucketed_marts"])
def test_upsert_does_not_shuffle_existing_mart_rows(
    spark, tmp_path, monkeypatch, configure, mart_database
):
    configure({"spark.sql.shuffle.partitions": "7"})
    warehouse = Warehouse(spark, given(tmp_path, versions(1, 24)))
    plans = []
    original_write = Buckets.write
    if mart_database:
        create_database(spark, mart_database)
        for name in ("hourly_mart", "daily_mart"):
            mart = getattr(warehouse, name)
            mart.read().write.bucketBy(3, *mart.buckets.keys).saveAsTable(
                f"{mart_database}.{name}"
            )

    def capture_plan_and_write(buckets, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(buckets, df, *args)

    publish(warehouse, mart_database=mart_database)
    load(warehouse, versions(1, 9) + versions(2, 2))
    monkeypatch.setattr(Buckets, "write", capture_plan_and_write)
    publish(warehouse, mart_database=mart_database)
    assert len(plans) == 2
    for plan in plans:
        # The mart scan is the first leaf, so every operator printed before it is downstream of it.
        downstream, scan = re.match(r"(?s)(.*?)(FileScan[^\n]*)", plan).groups()
        assert (
            "Bucketed: true" in scan
            and "FullOuter" in downstream
            and "Exchange" not in downstream
        )
    hourly_df = warehouse.hourly_mart.read()
    hourly_df = (
        spark.table(f"{mart_database}.hourly_mart") if mart_database else hourly_df
    )
    assert dict(hourly_df.groupBy("temperature").count().collect()) == {
        24: 15,
        9: 9,
        2: 2,
    }
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("skyledger")
    ]


def test_mart_keeps_bucket_count_until_rebucketing_threshold(spark, tmp_path):
    warehouse = Warehouse(spark, given(tmp_path, versions(1, 24) + versions(3, 24)))
    for requested, expected in ((3, 3), (2, 3), (11, 3), (12, 12), (5, 12)):
        mart = warehouse.hourly_mart
        warehouse.hourly_mart = replace(
            mart, buckets=replace(mart.buckets, count=requested)
        )
        load(warehouse, versions(1, requested))
        publish_and_compare(warehouse)
        assert warehouse.hourly_mart.note("buckets") == expected


def test_publishes_only_changed_dates_unless_most_frequent_description_changes(
    spark, tmp_path
):
    facts = [row for key in (1, 2, 3, 4098) for row in versions(key, 6)] + versions(
        7, 8
    )
    warehouse = Warehouse(spark, given(tmp_path, facts + versions(5, 2, FOG)))
    load(warehouse, [])
    assert publish_and_compare(warehouse) == [[1, 2, 3, 9]] * 3
    assert publish_and_compare(warehouse) == [[]] * 3

    load(warehouse, versions(1, 6, RAIN))
    assert publish_and_compare(warehouse) == [[1]] * 3
    # Rain becomes most frequent (21 vs. 20) only if the replaced sunny hours are subtracted.
    load(warehouse, versions(2, 15, RAIN))
    assert publish_and_compare(warehouse) == [[2, 9], [2, 9], [1, 2, 3, 9]]
    assert dict(description_counts(warehouse).collect()) == {"Mưa": 21, "Nắng": 20}

    fog_df = make_df(spark, [(FOG, "Sương", "Fog")], **NAME_DIMENSION_SCHEMA)
    warehouse.descriptions.replace(warehouse.descriptions.read().union(fog_df))
    assert publish_and_compare(warehouse) == [[5]] * 3
    warehouse.facts.replace(warehouse.facts.read().limit(0), {"5"})
    assert publish_and_compare(warehouse) == [[5], [], []]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_incremental_publish_does_not_read_unchanged_dates(spark, tmp_path, in_catalog):
    rows_read = []
    for num_hours in (10, 2000):
        warehouse = Warehouse(
            spark, given(tmp_path / str(num_hours), versions(3, num_hours))
        )
        database = f"marts_of_{num_hours}_hours" if in_catalog else None
        load(warehouse, versions(4, 5))
        publish(warehouse, mart_database=database)
        load(warehouse, versions(4, 3, RAIN))
        with measured(spark) as metrics:
            publish(warehouse, mart_database=database)
        rows_read.append(metrics.rows_read)
    assert rows_read[0] == rows_read[1]


def test_catalog_publish_rewrites_partitions_changed_by_loads_or_external_tools(
    spark, tmp_path
):
    facts = [row for day in (1, 2, 3, 4) for row in versions(day, 2)]
    warehouse = Warehouse(spark, given(tmp_path, facts))
    names = ("hourly_mart", "daily_mart")
    create_database(spark, "watched", str(tmp_path / "it's [all] here"))
    hourly_table = "watched.hourly_mart"
    known_files = set()

    def publish_and_get_rewritten_days():
        publish(warehouse, mart_database="watched")
        new_files = [
            set(spark.table(f"watched.{name}").inputFiles()) - known_files
            for name in names
        ]
        known_files.update(*new_files)
        return [
            sorted({int(file.rpartition("/")[0][-2:]) for file in files})
            for files in new_files
        ]

    load(warehouse, [])
    assert publish_and_get_rewritten_days() == [[1, 2, 3, 4]] * 2
    assert publish_and_get_rewritten_days() == [[], []]

    spark.sql(
        f"ALTER TABLE {hourly_table} DROP PARTITION (date_forecast = '2024-03-01')"
    )
    spark.sql(f"""INSERT INTO {hourly_table} (province, time_forecast, date_forecast)
            VALUES ('Elsewhere', '0:00', DATE '2024-03-02')""")
    known_files.update(spark.table(hourly_table).inputFiles())
    load(warehouse, versions(3, 1))
    assert publish_and_get_rewritten_days() == [[1, 2, 3], [3]]
    available_counts_df = (
        spark.table(hourly_table).where("is_available").groupBy("temperature").count()
    )
    assert dict(available_counts_df.collect()) == {2: 7, 1: 1, None: 1}

    load(warehouse, versions(4, 9, RAIN))
    assert publish_and_get_rewritten_days() == [[4], [1, 2, 3, 4]]
    assert {row.description for row in spark.table("watched.daily_mart").collect()} == {
        "Mưa"
    }


def test_publish_detects_dimension_renames_rule_changes_and_external_mart_writes(
    spark, tmp_path
):
    warehouse = Warehouse(spark, given(tmp_path, versions(1, 3) + versions(3, 3)))
    load(warehouse, [])
    publish(warehouse)
    warehouse.hourly_mart.replace(warehouse.hourly_mart.read().limit(0))
    assert publish_and_compare(warehouse) == [[], [1, 3], []]
    given(tmp_path, [], province="Bến Mây")
    assert publish_and_compare(warehouse) == [[1, 3]] * 3
    publish(warehouse, replace(RULES, english_fallback=True))
    assert warehouse.hourly_mart.read().where("wind_direction = 'N'").count() == 6


def inject_commit_failure(monkeypatch, table_name):
    original_commit = Table._commit

    def commit_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("made-up failure")
        original_commit(table, *args)

    monkeypatch.setattr(Table, "_commit", commit_or_fail)


def test_description_counts_recover_from_failure_after_snapshot_commit(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, given(tmp_path, versions(1, 4) + versions(3, 2)))
    load(warehouse, [])
    publish(warehouse)
    load(warehouse, versions(1, 4, RAIN))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch, "description_counts")
        publish(warehouse)
    publish_and_compare(warehouse)
    assert dict(description_counts(warehouse).collect()) == {"Mưa": 4, "Nắng": 2}


@pytest.mark.parametrize("stop", ["forecast_records", "log"])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, stop
):
    withdrawn_rows = versions(3, 2, is_expired=True)
    facts = (versions(1, 4) + versions(2, 3) + withdrawn_rows + versions(5, 1)) * 2
    warehouse = Warehouse(spark, given(tmp_path, facts))
    load(warehouse, [])
    upkeep.archive_old_versions(warehouse, date(2024, 3, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch, stop)
        upkeep.archive_old_versions(warehouse, date(2024, 3, 5))
    load(warehouse, versions(5, 1))
    for _ in range(2):
        upkeep.archive_old_versions(warehouse, date(2024, 3, 5))

    assert sorted(upkeep.archived_versions(warehouse).read().toPandas().id) == list(
        range(1, 10)
    )
    assert sorted(warehouse.facts.read().toPandas().id) == list(range(10, 22))
    log_rows = warehouse.log.read().orderBy("logged_at").collect()
    assert [row.counts["moved"] for row in log_rows][:3] == [4, 5, 0]


def test_new_hourly_mart_derives_bucket_count_from_incoming_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.buckets._BUCKET_ROWS", 20)
    warehouse = Warehouse(spark, given(tmp_path, versions(3, 200)))
    assert publish_and_compare(warehouse) == [[3]] * 3
    assert len(warehouse.hourly_mart.read().inputFiles()) == 10
