"""Boundary tests for the history, time series and report queries, with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from skyledger.queries.catalog import all_queries
from tests.support.tables import write_inputs

START = datetime(2024, 3, 1)
DIMENSION_KEYS = {"description_id": 1, "wind_direction_id": 1}
UNNAMED_DIMENSIONS = dict.fromkeys(
    ["description_dim", "wind_direction_dim"], [(1, None, None)]
)


def at(hours, seconds=0):
    return START + timedelta(hours=hours, seconds=seconds)


def make_fact(hour, captured_at=START, province=1, **readings):
    """Build a fact row whose forecast time is `hour` hours after `START`."""
    return {
        "province_id": province,
        "date_record": captured_at.day,
        "time_record": f"{captured_at:%H:%M:%S}",
        "date_forecast": at(hour).day,
        "time_forecast": f"{at(hour):%H:%M}",
        "is_expired": False,
    } | readings


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a query runner that returns sorted rows of selected columns. Fact IDs start at 1."""

    def run_query(name, columns, facts=(), num_provinces=1, **tables):
        data_dir = write_inputs(
            tmp_path,
            forecast_records=[
                row | {"id": row_id} for row_id, row in enumerate(facts, 1)
            ],
            date_dim=[(day, date(2024, 3, day)) for day in range(1, 12)],
            province_dim=[
                (row_id, f"P{row_id}", None) for row_id in range(1, num_provinces + 1)
            ],
            **tables,
        )
        return sorted(
            map(tuple, all_queries()[name](spark, data_dir)[columns.split()].collect())
        )

    return run_query


def test_as_of_cutoff_includes_captures_at_least_twelve_hours_ahead(ask):
    facts = [
        make_fact(30, at(18)),
        make_fact(30, at(18)),
        make_fact(30, at(18, 1)),
        make_fact(30, at(17)),
    ]
    facts.append(make_fact(31, at(19, 1)))
    assert ask("forecast_as_of", "forecast_at id", facts) == [
        (at(30), 2),
        (at(31), None),
    ]


def test_versions_are_ordered_by_capture_time_and_duplicates_have_zero_duration(ask):
    facts = [make_fact(30, at(24)), make_fact(30, at(24)), make_fact(30, at(24, -1))]
    assert ask("version_history", "version_no id valid_from valid_to", facts) == [
        (1, 3, at(24, -1), at(24)),
        (2, 1, at(24), at(24)),
        (3, 2, at(24), None),
    ]


def test_stale_overwrite_requires_strictly_older_capture(ask):
    facts = [
        make_fact(30, at(24), temperature=20),
        make_fact(30, at(24, -1), temperature=17),
    ]
    facts += [make_fact(31, at(24)), make_fact(31, at(24))]
    columns = "winner_id freshest_id seconds_behind temperature_gap"
    assert ask("stale_overwrites", columns, facts) == [(2, 1, 1, -3)]


def test_province_is_stale_only_when_lag_exceeds_one_day(ask):
    facts = [
        make_fact(0, at(48)),
        make_fact(1, at(48)),
        make_fact(0, at(24), 2),
        make_fact(0, at(24, -1), 3),
    ]
    assert ask(
        "province_freshness", "province_id captures seconds_behind state", facts, 4
    ) == [
        (1, 1, 0, "fresh"),
        (2, 1, 86_400, "fresh"),
        (3, 1, 86_401, "stale"),
        (4, 0, None, "never"),
    ]


def test_rolling_rainfall_windows_exclude_lower_bound(ask):
    facts = [
        make_fact(0, accumulation=Decimal(9)),
        make_fact(0, accumulation=Decimal(1)),
    ]
    facts += [make_fact(hour) for hour in (5, 6, 23, 24, 71, 72)]
    columns = "forecast_at rain_6h rain_24h rain_72h hours_known_24h"
    assert ask("rolling_rainfall", columns, facts) == [
        (at(0), 1, 1, 1, 1),
        (at(5), 1, 1, 1, 1),
        (at(6), None, 1, 1, 1),
        (at(23), None, 1, 1, 1),
        (at(24), None, None, 1, 0),
        (at(71), None, None, 1, 0),
        (at(72), None, None, None, 0),
    ]


def test_heat_spell_requires_three_hours_at_35_degrees_and_can_span_midnight(ask):
    feel_like_by_hour = {
        21: 34,
        22: 35,
        23: 37,
        24: 37,
        25: None,
        26: 40,
        27: 40,
        29: 40,
        30: 40,
        31: 34,
    }
    facts = [
        make_fact(hour, feel_like=degrees)
        for hour, degrees in feel_like_by_hour.items()
    ]
    columns = "spell_start spell_end hours peak_feel_like peak_at"
    assert ask("heat_spells", columns, facts) == [(at(22), at(24), 3, 37, at(23))]


def test_coverage_gaps_span_midnight_and_ignore_dst(ask):
    facts = [
        make_fact(22),
        make_fact(23, is_expired=True),
        make_fact(25),
        make_fact(26),
    ]
    facts += [make_fact(217, province=2), make_fact(219, province=2)]
    assert ask(
        "coverage_gaps", "province_id gap_start gap_end missing_hours", facts
    ) == [
        (1, at(23), at(24), 2),
        (2, datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 2), 1),
    ]


def test_wettest_provinces_breaks_ties_by_id_and_excludes_zero_rainfall(ask):
    rainfall = {**dict.fromkeys(range(1, 12), "0.01"), 12: "0.02"}
    facts = [
        make_fact(23, province=key, accumulation=Decimal(mm))
        for key, mm in rainfall.items()
    ]
    facts.append(make_fact(24, accumulation=Decimal(0)))
    ranked = ask("wettest_provinces", "place province_id", facts, 12)
    assert ranked == list(enumerate([12, *range(1, 10)], 1))


def test_outlier_requires_deviation_over_six_mads_and_at_least_five_values(ask):
    groups = {
        0: [20, 20, 20, 26, 13],
        1: [20, 20, 20, 200],
        2: [10, 19, 20, 21, 23, 33],
    }
    facts = [
        make_fact(hour, temperature=value)
        for hour, values in groups.items()
        for value in values
    ]
    outliers = ask("temperature_outliers", "temperature usual spread", facts)
    assert outliers == [(13, 20, 0), (33, 20.5, 2)]


def test_mart_reconciliation_applies_tolerance_and_treats_nan_as_mismatch(ask):
    day = {"date_forecast": date(2024, 3, 1)}
    daily = {"a": 0.01, "b": -0.011, "c": float("nan"), "d": None, "e": None, "f": 0.0}
    hourly = {"a": 0, "b": 0, "c": 0, "d": 0, "e": None, "g": 0}
    marts = {
        name: [
            day | {"province": key, "temperature": degrees}
            for key, degrees in rows.items()
        ]
        for name, rows in (("daily_mart", daily), ("hourly_mart", hourly))
    }
    verdicts = [
        "agrees",
        "differs",
        "differs",
        "differs",
        "agrees",
        "no_hours",
        "no_day",
    ]
    assert ask("reconcile_marts", "province verdict", **marts) == list(
        zip("abcdefg", verdicts)
    )


def test_link_is_recovered_when_latest_crawl_succeeds(ask):
    statuses_by_link = {1: [200, 200], 2: [404, 200], 3: [200, None]}
    pages = [
        (10 * link + hour, link, 1, at(hour), status, "<html>")
        for link, statuses in statuses_by_link.items()
        for hour, status in enumerate(statuses)
    ]
    tables = {
        "data_link": [(link, "a", True) for link in range(1, 5)],
        "fetched_pages": pages * 2,
    }
    assert ask("link_reliability", "link_id crawls failed_crawls state", **tables) == [
        (1, 2, 0, "reliable"),
        (2, 2, 1, "recovered"),
        (3, 2, 1, "failing"),
        (4, 0, 0, "untried"),
    ]


def test_duplicate_slots_require_non_null_keys_and_multiple_versions(ask):
    facts = [
        make_fact(0),
        make_fact(0),
        make_fact(1),
        *[make_fact(2, is_expired=True), make_fact(3, province=None)] * 2,
    ]
    columns = "time_forecast versions max_id current_versions"
    assert ask("duplicate_slots", columns, facts) == [
        ("00:00", 2, 2, 2),
        ("02:00", 2, 6, 0),
    ]


def test_orphan_facts_reports_null_and_unknown_keys_but_not_unnamed_members(ask):
    facts = [make_fact(0, **DIMENSION_KEYS), make_fact(0, province=9, description_id=1)]
    assert ask(
        "orphan_facts", "id column_name key_value problem", facts, **UNNAMED_DIMENSIONS
    ) == [
        (2, "province_id", 9, "unknown"),
        (2, "wind_direction_id", None, "null"),
    ]


def test_excluded_rows_do_not_count_toward_snapshot_limit(ask):
    facts = [
        *[make_fact(0, **DIMENSION_KEYS)] * 3025,
        make_fact(0),
        make_fact(0, is_expired=True, **DIMENSION_KEYS),
    ]
    assert ask("newest_snapshot_rows", "id", facts, **UNNAMED_DIMENSIONS) == [
        (n,) for n in range(2, 3026)
    ]


def test_quantiles_return_observed_values_and_count_duplicates(ask):
    facts = [
        make_fact(0, humidity=value)
        for value in [-7] * 10 + [50] * 80 + [99] * 10 + [None]
    ]
    columns = "measure value_count p05 p50 p95"
    assert ask("approx_measure_quantiles", columns, facts) == [
        ("humidity", 100, -7, 50, 99)
    ]


def test_rollup_weeks_start_on_monday_and_span_months(ask):
    days = [
        (date(2024, 2, 29), 10, 0),
        (date(2024, 3, 3), 20, 1),
        (date(2024, 3, 4), None, 2),
    ]
    mart = [
        {
            "province": "P",
            "date_forecast": day,
            "temperature": degrees,
            "accumulation": Decimal(mm),
        }
        for day, degrees, mm in days
    ]
    columns = "level period_start days mean_temperature total_accumulation rain_days"
    assert ask("period_rollup", columns, hourly_mart=mart) == [
        ("all", date(2024, 2, 29), 3, 15, 3, 2),
        ("month", date(2024, 2, 1), 1, 10, 0, 0),
        ("month", date(2024, 3, 1), 2, 20, 3, 2),
        ("week", date(2024, 2, 26), 2, 15, 1, 1),
        ("week", date(2024, 3, 4), 1, None, 2, 1),
    ]


def test_wind_is_moderate_from_12_to_28(ask):
    winds = [("N", 11), ("N", 12), ("N", 28), ("N", 29), ("n", 0), ("N", -1), (None, 5)]
    mart = [
        {"province": "P", "wind_direction": direction, "wind_speed": speed}
        for direction, speed in winds
    ]
    columns = "wind_direction light_hours moderate_hours strong_hours mean_speed share"
    expected = [("N", 1, 2, 1, 20, 0.8), ("n", 1, 0, 0, 0, 0.2)]
    assert ask("wind_rose", columns, hourly_mart=mart) == expected


def test_revisions_compare_adjacent_versions_and_skip_nulls(ask):
    versions = [
        (20, 1, Decimal(0)),
        (17, 2, Decimal(1)),
        (18, 2, Decimal(2)),
        (None,) * 3,
    ]
    versions.append((40, 1, Decimal(0)))
    facts = [
        make_fact(0, temperature=t, description_id=d, accumulation=mm)
        for t, d, mm in versions
    ]
    change_columns = (
        "mean_temperature_change max_temperature_change description_changes rain_flips"
    )
    assert ask("forecast_revisions", f"revisions {change_columns}", facts) == [
        (4, 2, 3, 1, 1)
    ]


def test_forecast_error_baseline_is_latest_capture_not_latest_load(ask):
    facts = [
        make_fact(30, at(29), temperature=20),
        make_fact(30, at(24, 3599), temperature=27),
    ]
    facts.append(make_fact(30, at(24), temperature=19, humidity=50))
    columns = "measure lead_hours pairs bias mae rmse"
    assert ask("error_by_lead_time", columns, facts) == [("temperature", 6, 2, 3, 4, 5)]


def test_100_percent_rain_chance_falls_in_last_band(ask):
    facts = [make_fact(30, precipitation=chance) for chance in (50, 100, 101)]
    facts += [
        make_fact(31, precipitation=50),
        make_fact(31, at(1), accumulation=Decimal(0)),
    ]
    facts.append(make_fact(30, at(1), accumulation=Decimal("0.01")))
    columns = "band forecasts mean_chance rain_share brier"
    expected = [(50, 2, 0.5, 0.5, 0.25), (90, 1, 1, 1, 0)]
    assert ask("rain_chance_calibration", columns, facts) == expected


def test_daily_conditions_breaks_frequency_ties_by_name(ask):
    facts = [
        make_fact(hour, description_id=key, uv_index=hour)
        for hour, key in enumerate([1, 2, 9, 9])
    ]
    descriptions = [(1, "b", "a"), (2, None, "B")]
    columns = "hours max_uv_index description description_hours"
    assert ask("daily_conditions", columns, facts, description_dim=descriptions) == [
        (4, 3, "B", 1)
    ]


def test_gaps_up_to_one_day_are_linearly_interpolated(ask):
    facts = [
        make_fact(hour, temperature=t)
        for hour, t in {0: 0, 5: None, 24: 12, 49: 7}.items()
    ]
    series = ask(
        "interpolate_hourly_series", "forecast_at temperature is_filled", facts
    )
    interpolated = [
        (at(hour), pytest.approx(hour / 2), 0 < hour < 24) for hour in range(25)
    ]
    assert series == [*interpolated, (at(49), 7, False)]
