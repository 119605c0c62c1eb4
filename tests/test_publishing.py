"""Test catalog publishing, capture retraction, and lineage from landing lines to the mart."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import upkeep
from skyledger.queries import landing, marts
from skyledger.schemas import FACTS_SCHEMA, HOUR_KEY, HOURLY_MART_SCHEMA, SLOT_KEY
from skyledger.sources.inputs import read_input
from skyledger.sources.published import CatalogMart, create_database
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import (
    Database,
    arrow,
    as_dicts,
    assert_same_rows,
    read_input_rows,
)


def publish(database):
    database.put("hourly_mart", database.expected("publish_hourly_mart"))
    database.put("daily_mart", database.expected("publish_daily_mart"))


def load(database):
    updated_dim = database.expected("grow_description_dim")
    database.put("forecast_records", database.expected("load_fact_history"))
    database.put("description_dim", updated_dim)


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_write_preserves_existing_catalog_table(
    spark, small_dir, root, partitioned
):
    input_df = read_input(spark, small_dir, "daily_mart")
    mart = CatalogMart(spark, f"existing_{partitioned}".lower(), "daily_mart")
    create_database(spark, mart.database, f"{root}/it's here")
    input_df.write.saveAsTable(
        mart.name, partitionBy="date_forecast" if partitioned else None
    )
    failing_expr = F.expr("if(length(province) > 0, raise_error('made up'), 'x')")
    with pytest.raises(Exception, match="made up"):
        mart.publish(
            lambda df: df.withColumn("description", failing_expr),
            input_df,
            input_df.limit(0),
        )
    assert_same_rows(spark.table(mart.name), input_df)
    mart.publish(
        lambda df: df.withColumn("description", F.lit("x")), input_df, input_df.limit(0)
    )
    assert_same_rows(
        spark.table(mart.name), input_df.withColumn("description", F.lit("x"))
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_retraction_restores_previous_versions(spark, request, tables, root):
    data_dir = request.getfixturevalue(tables)
    database = Database(data_dir)
    facts = read_input_rows(data_dir, "forecast_records")
    dates_by_key = {
        row["date_key"]: row["full_date"]
        for row in read_input_rows(data_dir, "date_dim")
    }
    latest_capture_date = max(
        dates_by_key[row["date_record"]]
        for row in facts
        if row["date_record"] in dates_by_key
    )
    requested_date = latest_capture_date if tables == "awkward_dir" else None
    retraction_date = requested_date or max(
        filter(None, database.sql("FROM hourly_mart")["date_record"].to_pylist())
    )
    removed = [
        row for row in facts if dates_by_key.get(row["date_record"]) == retraction_date
    ]
    rows_by_slot, restored = defaultdict(list), []
    for row in facts:
        if dates_by_key.get(row["date_record"]) != retraction_date:
            rows_by_slot[tuple(row[column] for column in SLOT_KEY)].append(row)
    for slot in {
        tuple(row[column] for column in SLOT_KEY)
        for row in removed
        if not row["is_expired"]
    }:
        if (
            None not in slot
            and rows_by_slot[slot]
            and all(row["is_expired"] for row in rows_by_slot[slot])
        ):
            restored.append(max(rows_by_slot[slot], key=lambda row: row["id"]))
            restored[-1]["is_expired"] = False
    database.put(
        "forecast_records",
        arrow([row for rows in rows_by_slot.values() for row in rows], FACTS_SCHEMA),
    )
    for mart in ("hourly_mart", "daily_mart"):
        database.put(
            mart,
            database.sql(
                f"FROM {mart} WHERE date_record IS DISTINCT FROM '{retraction_date}'"
            ),
        )
    publish(database)
    snapshot_rows = sorted(
        as_dicts(database.expected("build_snapshot")), key=lambda row: row["id"]
    )
    latest_id_by_hour = {
        (r["province_name"], r["date_forecast"], r["time_forecast"]): r["id"]
        for r in snapshot_rows
    }
    restored_ids = {row["id"] for row in restored}
    expected = [
        row
        | {
            "restored": latest_id_by_hour.get(tuple(map(row.get, HOUR_KEY)))
            in restored_ids
        }
        for row in as_dicts(database.sql("FROM hourly_mart"))
    ]
    assert any(row["restored"] for row in expected)

    warehouse = Warehouse(spark, data_dir, root)
    for _ in range(2):
        assert_same_rows(
            marts.retract_bad_captures(spark, data_dir, root, requested_date), expected
        )
    assert_same_rows(warehouse.facts.read(), database.sql("FROM forecast_records"))
    assert_same_rows(warehouse.daily_mart.read(), database.sql("FROM daily_mart"))
    assert_same_rows(upkeep.archived_facts_table(warehouse).read(), removed)
    log_entries = (
        warehouse.log.read()
        .where("activity_type = 'RETRACT'")
        .orderBy("logged_at")
        .collect()
    )
    counts = [(row.counts["removed"], row.counts["restored"]) for row in log_entries]
    assert counts == [(len(removed), len(restored)), (0, 0)]
