from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest

from skyledger.learning.registry import model_scores
from skyledger.learning.zones import zone_profiles
from skyledger.queries import models
from skyledger.queries.catalog import expected_sql
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import (
    Database,
    assert_same_rows,
    read_input_rows,
    write_inputs,
)

FACTS_WITH_DATES_SQL = "forecast_records f JOIN date_dim ON date_key = date_forecast"
EARLIER_VERSIONS_SQL = f"""({expected_sql("timed_versions")}) e
    JOIN ({expected_sql("timed_versions")}) f USING (province_id, forecast_at)
    WHERE e.recency > 1 AND f.recency = 1 AND forecast_at >= '2024-03-02'"""
HOLDOUT_QUERIES = {
    "learn_feel_like": f"""
        SELECT id, feel_like AS actual FROM {FACTS_WITH_DATES_SQL}
        WHERE temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
          AND wind_speed IS NOT NULL AND (full_date >= '2024-03-02' OR feel_like IS NULL)""",
    "learn_description": f"""
        SELECT f.id, d.id AS actual_id FROM {FACTS_WITH_DATES_SQL}
        LEFT JOIN description_dim d ON d.id = description_id AND name_vi IS NOT NULL
        WHERE full_date >= '2024-03-02' OR d.id IS NULL""",
    "learn_temperature_correction": f"""
        SELECT e.id, e.temperature, f.temperature AS final_temperature FROM {EARLIER_VERSIONS_SQL}
          AND e.temperature BETWEEN -50 AND 60 AND f.temperature BETWEEN -50 AND 60""",
    "learn_rain_chance": f"""
        SELECT e.id, e.precipitation, f.accumulation > 0 AS rained FROM {EARLIER_VERSIONS_SQL}
          AND e.precipitation BETWEEN 0 AND 100 AND f.accumulation IS NOT NULL""",
}


def train(spark, name, data_dir, root):
    """Train a model, check it predicts exactly the holdout rows, and return predictions and report."""
    predictions = getattr(models, name)(spark, data_dir, root).toArrow()
    expected = Database(data_dir).sql(HOLDOUT_QUERIES[name])
    assert_same_rows(predictions.select(expected.column_names), expected)
    assert np.isfinite(predictions.columns[-1].to_numpy()).all()
    (report,) = model_scores(Warehouse(spark, data_dir, root)).read().collect()
    assert Folder(spark, report.path).exists()
    return predictions.to_pandas(), report


def test_feel_like_model_beats_temperature_baseline(spark, sample_dir, root):
    pdf, report = train(spark, "learn_feel_like", sample_dir, root)
    pdf = pdf.merge(
        pd.DataFrame(read_input_rows(sample_dir, "forecast_records")), on="id"
    )
    assert report.score == pytest.approx((pdf.predicted - pdf.actual).abs().mean())
    assert report.baseline == pytest.approx((pdf.temperature - pdf.actual).abs().mean())
    assert report.score <= 0.3 * report.baseline


def test_description_classifier_meets_accuracy_threshold(spark, sample_dir, root):
    pdf, report = train(spark, "learn_description", sample_dir, root)
    labelled_pdf = pdf.dropna()
    assert report.score == pytest.approx(
        (labelled_pdf.predicted_id == labelled_pdf.actual_id).mean()
    )
    assert report.score >= 0.7


def test_temperature_correction_reduces_mae(spark, sample_dir, root):
    pdf, report = train(spark, "learn_temperature_correction", sample_dir, root)
    assert report.score == pytest.approx(
        (pdf.predicted - pdf.final_temperature).abs().mean()
    )
    assert report.score <= 0.75 * (pdf.temperature - pdf.final_temperature).abs().mean()


def test_rain_probability_calibration_reduces_brier_score(spark, sample_dir, root):
    pdf, report = train(spark, "learn_rain_chance", sample_dir, root)
    assert pdf.probability.between(0, 1).all()
    assert report.score == pytest.approx(((pdf.probability - pdf.rained) ** 2).mean())
    assert report.score <= 0.7 * ((pdf.precipitation / 100 - pdf.rained) ** 2).mean()


@pytest.mark.parametrize("name", HOLDOUT_QUERIES)
def test_edge_case_rows_get_predictions(spark, awkward_dir, root, name):
    train(spark, name, awkward_dir, root)


@pytest.mark.parametrize("name", [*HOLDOUT_QUERIES, "cluster_provinces"])
@pytest.mark.parametrize("days", [(1, 2), (2,)], ids=["constant", "untrained"])
def test_models_handle_constant_or_empty_training_data(spark, tmp_path, name, days):
    readings = {"temperature": 20, "feel_like": 21, "humidity": 50, "precipitation": 10}
    common_fields = {
        "province_id": 1,
        "description_id": 1,
        "wind_speed": 5,
        "accumulation": Decimal(0),
    }
    facts = [
        readings
        | common_fields
        | {
            "id": row_id,
            "is_expired": False,
            "date_record": 1,
            "time_record": "00:00:00",
        }
        | {"date_forecast": day, "time_forecast": f"{hour:02d}:00"}
        for row_id, (day, hour, _) in enumerate(product(days, range(24), range(2)))
    ]
    data_dir = write_inputs(
        tmp_path,
        forecast_records=facts,
        date_dim=[(day, date(2024, 3, day)) for day in (1, 2)],
        description_dim=[(1, "Nắng", "Sun")],
    )
    assert getattr(models, name)(spark, data_dir).collect()


@pytest.mark.parametrize(
    ("name", "outcome"),
    [("learn_feel_like", "feel_like"), ("learn_description", "description_id")],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, name, outcome
):
    tables = {
        table: read_input_rows(small_dir, table)
        for table in ("date_dim", "description_dim")
    }
    holdout_keys = {
        day["date_key"]
        for day in tables["date_dim"]
        if day["full_date"] >= models.CUTOFF
    }
    facts = read_input_rows(small_dir, "forecast_records")
    modified_facts = [
        row | {outcome: 3} if row["date_forecast"] in holdout_keys else row
        for row in facts
    ]
    modified_dir = write_inputs(tmp_path, forecast_records=modified_facts, **tables)
    before_df, after_df = (
        getattr(models, name)(spark, folder) for folder in (small_dir, modified_dir)
    )
    assert_same_rows(after_df.select("id", after_df.columns[-1]), before_df)


@pytest.mark.parametrize("name", ["learn_temperature_correction", "learn_rain_chance"])
def test_later_captures_do_not_leak_into_predictions(spark, small_dir, tmp_path, name):
    final_ids = (
        Database(small_dir)
        .sql(f"SELECT DISTINCT f.id FROM {EARLIER_VERSIONS_SQL}")["id"]
        .to_pylist()
    )
    facts_by_id = {
        row["id"]: row for row in read_input_rows(small_dir, "forecast_records")
    }
    for row in map(facts_by_id.get, final_ids):
        row |= {"temperature": 3, "accumulation": Decimal(9), "precipitation": 99}
    dates = read_input_rows(small_dir, "date_dim")
    modified_dir = write_inputs(
        tmp_path, forecast_records=facts_by_id.values(), date_dim=dates
    )
    before_df, after_df = (
        getattr(models, name)(spark, folder) for folder in (small_dir, modified_dir)
    )
    assert_same_rows(
        after_df.join(before_df, "id", "semi").select("id", after_df.columns[-1]),
        before_df,
    )


def test_description_classifier_handles_many_classes_and_noise_features(
    spark, tmp_path
):
    readings = (
        np.random.default_rng(0).integers(0, [30, 10, 60, 100], (12_000, 4)).tolist()
    )
    facts = [
        {"id": row_id, "date_forecast": 1 + (row_id % 4 == 0), "time_forecast": "10:00"}
        | {
            "temperature": temperature,
            "humidity": 50 + humidity_offset,
            "wind_speed": wind,
            "cloud_cover": cloud,
        }
        | {"description_id": (temperature * 10 + humidity_offset) * 7 % 300}
        for row_id, (temperature, humidity_offset, wind, cloud) in enumerate(readings)
    ]
    data_dir = write_inputs(
        tmp_path,
        forecast_records=facts,
        date_dim=[(day, date(2024, 3, day)) for day in (1, 2)],
        description_dim=[(label, f"Trời {label}", None) for label in range(300)],
    )
    pdf = models.learn_description(spark, data_dir).toPandas()
    assert (pdf.predicted_id == pdf.actual_id).mean() >= 0.95


def test_zones_explain_most_variance_between_provinces(spark, sample_dir, root):
    hourly_pdf = Database(sample_dir).expected("current_hours").to_pandas()
    hourly_pdf = hourly_pdf[hourly_pdf.temperature.between(-50, 60)]
    profiles_pdf = hourly_pdf.pivot_table(
        "temperature", "province_id", "time_forecast"
    ).dropna()

    rows_by_zone = defaultdict(list)
    for row in models.cluster_provinces(spark, sample_dir, root).collect():
        rows_by_zone[row.zone].append(row)
    stored_zones = (
        zone_profiles(Warehouse(spark, sample_dir, root))
        .read()
        .orderBy("zone")
        .collect()
    )
    assert (
        [zone.zone for zone in stored_zones] == sorted(rows_by_zone) == list(range(6))
    )
    assert np.all(np.diff([np.mean(zone.mean_profile) for zone in stored_zones]) > 0)
    for zone in stored_zones:
        members = profiles_pdf.loc[
            [row.province_id for row in rows_by_zone[zone.zone]]
        ].to_numpy()
        distances = np.linalg.norm(members - members.mean(axis=0), axis=1)
        assert zone.mean_profile == pytest.approx(members.mean(axis=0))
        assert [row.distance for row in rows_by_zone[zone.zone]] == pytest.approx(
            distances, abs=1e-9
        )
        means = [row.mean_temperature for row in rows_by_zone[zone.zone]]
        assert means == pytest.approx(members.mean(axis=1))
    rows = [row for zone_rows in rows_by_zone.values() for row in zone_rows]
    assert sorted(row.province_id for row in rows) == list(profiles_pdf.index)
    total_sum_of_squares = ((profiles_pdf - profiles_pdf.mean()) ** 2).sum().sum()
    assert sum(row.distance**2 for row in rows) <= 0.05 * total_sum_of_squares
