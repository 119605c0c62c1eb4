"""Test that each configurable rule has its documented effect."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from skyledger.plans import cleaning, crawls, marts
from skyledger.queries.defaults import RULES
from skyledger.schemas import (
    DATE_DIMENSION_SCHEMA,
    FACTS_SCHEMA,
    LINKS,
    NAME_DIMENSION_SCHEMA,
    PAGES,
    STAGING,
)
from skyledger.sources.inputs import Dimensions
from tests.support.tables import make_df


@pytest.fixture
def dims(spark):
    return Dimensions(
        provinces=make_df(
            spark, [(1, "Một", "One"), (2, "Hai", "Two")], **NAME_DIMENSION_SCHEMA
        ),
        dates=make_df(spark, [(9, date(2024, 3, 7))], **DATE_DIMENSION_SCHEMA),
        descriptions=make_df(
            spark,
            [(1, "Nắng", "Sun"), (2, "Mưa", "Rain"), (3, None, "Fog")],
            **NAME_DIMENSION_SCHEMA,
        ),
        winds=make_df(
            spark, [(1, "Bắc", "N"), (2, "Đông Bắc", "NE")], **NAME_DIMENSION_SCHEMA
        ),
    )


@pytest.mark.parametrize(
    ("changes", "time", "temperature"),
    [
        ({}, "21:15:00", "3"),
        ({"twelve_hour_clock": True}, "09:15:00", "3"),
        ({"keep_signs": True}, "21:15:00", "-3"),
    ],
)
def test_parsing_rules(spark, changes, time, temperature):
    html = """<h1 class="header-loc">Town, One</h1><div class="accordion-item hour">
        <h2 class="date"><div>10 PM</div></h2><div class="temp metric">&minus;3°</div>
        <p>Wind <span class="value">NE 12 km/h</span><p>Rain <span class="value">0.5 cm</span>"""
    pages_df = make_df(
        spark, [(1, 1, 1, datetime(2024, 1, 5, 21, 15), 200, html)], **PAGES
    )
    horizon_df = crawls.forecast_horizon(
        pages_df, make_df(spark, [(1, "a", True)], **LINKS)
    )
    (landing_row,) = crawls.landing_lines(
        horizon_df, replace(RULES, **changes)
    ).collect()
    assert (
        landing_row.file_name
        == f"Crawl_Town, One_{time.replace(':', '_')}_05-01-2024.csv"
    )
    assert landing_row.line == (
        f"Town, One;{time};05-01-2024;22:00;05-01-2024;{temperature};;;NE;12;0;0;0;0;5.0"
    )


@pytest.mark.parametrize(
    ("changes", "temperatures", "winds"),
    [
        ({}, [24, 24, 25, 28, 30], [1, 1, None, None, None]),
        ({"round_half_up": True}, [24, 25, 25, 28, 30], [1, 1, None, None, None]),
        (
            {"fill_scope": cleaning.CAPTURE_KEY},
            [24, 24, 25, 25, 30],
            [1, 1, None, None, None],
        ),
        ({"longest_wind_match": True}, [24, 24, 25, 28, 30], [2, 2, None, None, None]),
        ({"close_wind_gaps": True}, [24, 24, 25, 28, 30], [1, 1, 1, 1, None]),
    ],
)
def test_cleaning_rules(spark, dims, changes, temperatures, winds):
    raw_values = zip(
        ["One"] * 4 + ["Two"], ["24", "", "25", "", "30"], ["NNE", "", "", "", ""]
    )
    rows = [
        dict(zip(("province", "temperature", "wind_direction"), row))
        | {"id": row_id, "time_forecast": "10:00", "date_forecast": "7-3-2024"}
        for row_id, row in enumerate(raw_values)
    ]
    cleaned_df = cleaning.clean(
        make_df(spark, rows, **STAGING), dims, replace(RULES, **changes)
    )
    actual = (
        cleaned_df.orderBy("id").select("temperature", "wind_direction_id").collect()
    )
    assert actual == list(zip(temperatures, winds))


@pytest.mark.parametrize(
    ("changes", "days"),
    [
        ({}, [("Hai", 30, "Mưa", 3), ("Một", 24, "Mưa", 2)]),
        (
            {"own_daily_description": True},
            [("Hai", 30, "Nắng", 3), ("Một", 24, "Mưa", 2)],
        ),
        ({"english_fallback": True}, [("Hai", 30, "Fog", 3), ("Một", 24, "Fog", 2)]),
    ],
)
def test_publishing_rules(spark, dims, changes, days):
    common_fields = {"date_record": 9, "date_forecast": 9, "wind_direction_id": 1}
    values = [(1, 20, 1), (1, 22, 2), (2, 30, 1), (2, 30, 3), (2, 30, 3), (1, 26, 2)]
    rows = [
        dict(zip(("province_id", "temperature", "description_id"), row))
        | common_fields
        | {"id": row_id, "is_expired": row_id == 0, "accumulation": Decimal(1)}
        for row_id, row in enumerate(values)
    ]
    rules = replace(RULES, **changes)
    snapshot_df = marts.snapshot(make_df(spark, rows, **FACTS_SCHEMA), dims, rules)
    summary_df = marts.daily_summary(snapshot_df, rules.own_daily_description)
    actual = summary_df.select(
        "province", "temperature", "description", "accumulation"
    ).collect()
    assert sorted(actual) == days
