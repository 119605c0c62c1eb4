"""Tests for loads whose conflicting slot keys exceed the broadcast threshold."""

import pytest

from skyledger.jobs import conform
from skyledger.plans import facts
from skyledger.plans.dimensions import max_id
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, write_inputs
from tests.support.work import measured

STORED, NEW, NEW_SLOTS = 3000, 3000, 20


@pytest.fixture(autouse=True)
def large(monkeypatch):
    monkeypatch.setattr("skyledger.plans.facts.BROADCAST_BYTES", 0)
    monkeypatch.setattr("skyledger.sources.writers._FILE_ROWS", 0)


def test_load_shuffles_existing_keys_and_batch_once_each(spark, tmp_path):
    base_row = {"date_forecast": 1, "time_forecast": "10:00", "is_expired": False}
    existing_rows = [{"id": n, "province_id": n, **base_row} for n in range(STORED)]
    new_rows = [{"id": n, "province_id": n % NEW_SLOTS, **base_row} for n in range(NEW)]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path / "stored", forecast_records=existing_rows)
    )
    batch_df = Warehouse(
        spark, write_inputs(tmp_path / "new", forecast_records=new_rows)
    ).facts.read()
    with measured(spark) as metrics:
        conform.append_facts(warehouse.facts, batch_df)
    assert metrics.rows_shuffled < 1.2 * (STORED + NEW)
    current_ids = sorted(row.id for row in warehouse.facts.read_current().collect())
    assert current_ids == [
        *range(NEW_SLOTS, STORED),
        *range(STORED + NEW - NEW_SLOTS, STORED + NEW),
    ]
    assert warehouse.facts.note("expired") == NEW


def test_loading_edge_case_rows_matches_append_then_expire(spark, awkward_dir):
    fact_table = Warehouse(spark, awkward_dir).facts
    existing_df = fact_table.read()
    batch_df = existing_df.where(
        "id % 3 = 0 OR province_id IS NULL OR date_forecast IS NULL"
    )
    appended_df = existing_df.unionByName(
        facts.build_new_versions(batch_df, max_id(existing_df)).rows
    )
    conform.append_facts(fact_table, batch_df)
    assert_same_rows(fact_table.read(), facts.expire_superseded(appended_df))
