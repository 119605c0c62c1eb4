"""Tests for the initial merge that buckets a mart, using a lowered rows-per-bucket target."""

from datetime import date

from skyledger.operators.keyed import last_per_key
from skyledger.plans import marts
from skyledger.schemas import HOUR_KEY
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, write_inputs
from tests.support.work import measured


def test_large_mart_merge_shuffles_each_row_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.sources.buckets._BUCKET_ROWS", 200)

    def make_mart(provinces, temperature):
        forecast_hour = {"date_forecast": date(2024, 3, 4), "time_forecast": "10:00"}
        rows = [
            {"province": str(n), "temperature": temperature, **forecast_hour}
            for n in provinces
        ]
        data_dir = write_inputs(tmp_path / str(temperature), hourly_mart=rows)
        return Warehouse(spark, data_dir).hourly_mart

    mart = make_mart(range(2000), 20)
    source_df = last_per_key(
        make_mart(range(1000, 3000), 30).read(), HOUR_KEY, ["temperature"]
    )
    expected_df = marts.upsert_hourly(mart.read(), source_df)
    for max_shuffled_rows in (4100, 4000):
        with measured(spark) as metrics:
            mart.merge(
                lambda df: marts.upsert_hourly(df, mart.aligned(source_df)), None
            )
        assert metrics.rows_shuffled <= max_shuffled_rows
        assert len(mart.read().inputFiles()) == mart.note("buckets") == 10
        assert_same_rows(mart.read(), expected_df)
