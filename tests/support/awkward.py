"""Small input tables with a high proportion of edge cases.

All names, addresses and corrupted text are synthetic test data.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from skyledger.schemas import LINE_FIELDS, MEASURES

PROVINCES = [
    (1, "Đồi Gió", "Doi Gio"),
    (2, "Bến Mây", " Ben May "),
    (3, None, "Nameless"),
    (4, "Đồi Gió", "Windy Hill"),
    (5, "Sông Đục", None),
    (6, "WINDY HILL", "Song Duc"),
    (7, "", "12"),
    (8, None, None),
    (9, "Thung Lũng Của Những Cơn Mưa Dài Bất Tận", "Nameless"),
    (-4, "Âm", "Negative"),
]
DESCRIPTIONS = [
    (1, "Nắng", "Sunny"),
    (2, "Mưa", "Rain"),
    (3, "Mưa", "RAIN"),
    (4, None, "Nắng"),
    (5, "Sương", None),
    (12, "Bụi", "Dust "),
    (13, None, "back\\slash!"),
]
WINDS = [
    (1, "Bắc", "N"),
    (2, "Đông", "E"),
    (5, "Đông Bắc", "NE"),
    (6, None, "Calm"),
    (7, "", "Variable and gusty"),
]
FEEDS = [
    (1, True, "CRAWLED", "in/main", " desk@example.org "),
    (2, True, "CRAWLED", "in/main", None),
    (3, True, "CRAWLED", "in/none", "desk@example.org"),
    (4, True, "CRAWLED", None, "desk@example.org"),
    (5, False, "CRAWLED", "in/side", "desk@example.org"),
    (6, None, "", "in/side", None),
    (7, True, None, "in/side", None),
    (8, True, "CRAWLED ", "in/side", None),
    (9, True, "CRAWLED", "", None),
    (10, False, None, None, None),
]
LINKS = [
    (1, "a", True),
    (2, "a", True),
    (3, None, True),
    (4, "b", False),
    (5, "c", None),
]
DAYS = [date(2024, 2, 29) + timedelta(days) for days in range(12)]
DATES = [(100 - 7 * index, day) for index, day in enumerate(DAYS)]

_EDGE_CASE_NUMBERS = [
    *(None, None, "", "", "null", " ", "1.5", "-3", "007", "+4", "5\n", "٣"),
    *("9" * 9, "9" * 10),
]
_EDGE_CASE_DATES = [
    None,
    "",
    "31-02-2024",
    "4-3-2024",
    "04-3-2024",
    "04/03/2024",
    "72",
    "9",
    " 4-3-2024",
]
_EDGE_CASE_TIMES = ["02:30:59", "24:00:00", ""]
_EDGE_CASE_HOURS = ["7:00", "24:00", "09:15"]
_EDGE_CASE_RAINFALL = [
    "0.50 cm",
    "2 dm",
    "0.01234 m",
    "007 cm",
    "x cm",
    "1 in",
    "3mm",
    "",
]
_EDGE_CASE_TEXTS = {
    "province": [
        *(None, "", " ", " ben may", "windy hill", "12", "77", "1" * 19),
        *("Nameless", "âm", "Doi Gi"),
        *(unicodedata.normalize("NFD", "Bến Mây"), "Atlantis", "oi Gi o", "x"),
        "Thung Lung Cua Nhung Con Mua Dai Bt Tann",
    ],
    "time_record": [None, "", "noon"],
    "date_record": _EDGE_CASE_DATES,
    "time_forecast": [None, "", "7:00", "24:00"],
    "date_forecast": _EDGE_CASE_DATES,
    "description": [
        *(None, "", "2", "02", "99", "Fog", "FOG", "Fo_", "R%", "%", "____", "_" * 9),
        *("Dust", "mưa"),
        *(
            "back\\s%",
            "back\\slash!",
            "%!",
            "50% (maybe)",
            "1_",
            "Sương",
            "%ck_slas%",
            "🌧",
            "￥",
        ),
    ],
    "wind_direction": [
        *(None, None, "", "nne", "5", "44", "??", "calm", "ĐÔNG"),
        "variable and gusty!",
    ],
    "accumulation": [
        None,
        "",
        "trace",
        "0.125",
        "-0.005",
        "1.",
        ".5",
        "9999999.999",
        "12345678",
    ],
}


def tables(seed: int) -> dict[str, list]:
    rng = _EdgeCaseRandom(seed)
    hourly, daily = _generate_marts(rng)
    return {
        "feed_config": FEEDS,
        "data_link": LINKS,
        "fetched_pages": _generate_pages(rng),
        "landing_files": _generate_landing_files(rng),
        "records_staging": _generate_staging_rows(rng),
        "province_dim": PROVINCES,
        "date_dim": DATES,
        "description_dim": DESCRIPTIONS,
        "wind_direction_dim": WINDS,
        "forecast_records": _generate_facts(rng),
        "hourly_mart": hourly,
        "daily_mart": daily,
    }


class _EdgeCaseRandom(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default


def _generate_capture(rng: _EdgeCaseRandom, num_hours: int) -> list[dict]:
    day = rng.choice(DAYS[3:6]).strftime("%d-%m-%Y")
    common_fields = {
        "province": rng.choice(["Đồi Gió", "Bến Mây", "Sông Đục"]),
        "time_record": rng.mostly(f"0{rng.randrange(3)}:15:00", [None, ""]),
        "date_record": day,
        "date_forecast": day,
    }
    rows = []
    for hour in range(num_hours):
        row = common_fields | {
            "time_forecast": f"{hour % 24:02d}:00",
            "description": rng.choice(["Sunny", "rain"]),
            "wind_direction": rng.choice(["N", "NE"]),
            "accumulation": rng.choice(["0", "1.5"]),
        }
        for name, edge_cases in _EDGE_CASE_TEXTS.items():
            row[name] = rng.mostly(
                row[name], edge_cases, 0.3 if len(edge_cases) > 9 else 0.08
            )
        for name in (*MEASURES, "wind_speed"):
            row[name] = rng.mostly(str(rng.randrange(-5, 30)), _EDGE_CASE_NUMBERS, 0.6)
        rows.append(row)
    return rows


def _generate_staging_rows(rng: _EdgeCaseRandom) -> list[dict]:
    rows, row_id = [], -40
    for _ in range(60):
        for row in _generate_capture(rng, 20):
            row_id += rng.mostly(1, [2, 2, 1020], 0.02)
            rows.append(row | {"id": row_id})
    rng.shuffle(rows)
    return rows


def _generate_landing_files(rng: _EdgeCaseRandom) -> list[tuple]:
    paths = [
        *("in/main/b.CSV", "in/main/c.tmp", "in/main/held/d.csv"),
        *("_hidden.csv", ".csv", "/top.csv"),
        *(
            "in/main/50%25 + 1: [x]*?#.csv",
            "../up.csv",
            "in/main/🌧.csv",
            "in/main/￥.csv",
            "",
        ),
        *(f"in/main/{'ữ' * 90}{index}.csv" for index in range(3)),
        *(
            f"in/{rng.choice(['main', 'side'])}/Đồi, Gió_{index}.csv"
            for index in range(14)
        ),
    ]
    files = [("in/main/empty.csv", ""), ("in/main/breaks.csv", "\n\r\n\r;;;\n﻿")]
    for path in paths:
        text = rng.mostly("", ["﻿"])
        for row in _generate_capture(rng, rng.choice([3, 24, 27])):
            name, *fields = (row[field] or "" for field in LINE_FIELDS)
            edge_case_headings = [name, "Town, , ", "Town, , X", f", {name}, Land"]
            heading = rng.mostly(f"Town, {name}", edge_case_headings)
            line = ";".join([heading, *fields]).replace("\n", "")
            line = rng.mostly(
                line, ["", f"{line};;", f"{line};x;y", line.rpartition(";")[0]], 0.1
            )
            text += line + rng.mostly("\n", ["\r\n", "\r"])
        files.append((path, rng.mostly(text, [text.rstrip(), text + "\n\n"], 0.5)))
    return [
        (path, datetime(2024, 3, rng.choice([4, 5, 6]), 0), text)
        for path, text in files
    ]


def _generate_card(rng: _EdgeCaseRandom, hour: int) -> str:
    def render_labeled_value(label, default, edge_cases):
        html = f"<p>{label} <span class=value>{rng.mostly(default, edge_cases)}</span>"
        uppercase_html = html.upper().replace("VALUE", "value")
        return rng.mostly(f"{html}</p>", [html, uppercase_html, ""], 0.15)

    def render_field(classes, default, edge_cases):
        html = f"<div title='a>b' class='{classes}'>{rng.mostly(default, edge_cases)}</div>"
        return rng.mostly(html, [""], 0.1)

    hour_text = f"{(hour + 11) % 12 + 1} {'AM' if hour % 24 < 12 else 'PM'}"
    hour_text = rng.mostly(
        hour_text, ["Now", "13 PM", "0 AM", "03 PM", "3 pm", "", "4&nbsp;AM"], 0.1
    )
    parts = [
        rng.mostly(
            f'<H2 CLASS="date x"><span>Mon</span><div>{hour_text}</div></H2>',
            [""],
            0.05,
        ),
        render_field(
            "metric temp",
            f"{hour}&#176;",
            ["-3°", "&minus;1.5°", "", "-0°", "٣١°", "warm"],
        ),
        render_field(
            "real-feel__text", f"Feels <b>{hour + 2}°</b>", ["1 to 2", "<!-- 9 -->8"]
        ),
        render_field(
            "phrase",
            "Sunny",
            ["Rain;\n cold", "Fog &amp; <em>mist</em>", "", "a < b", "R%"],
        ),
        render_field("precip", "<img src=drop> 40%", ["&lt;5%", "n/a"]),
        rng.mostly("", ["<p>Wind Gusts <span class='value'>30 km/h</span></p>"], 0.05),
        render_labeled_value("Wind", "NE 12 km/h", ["Calm", "E 7", "N  ?"]),
        render_labeled_value("Humidity", "70%", ["", "70.5%"]),
        render_labeled_value("Max UV\tIndex", "3 Low", ["1.5 Low", "14"]),
        render_labeled_value("Cloud Cover", "20%", ["none"]),
        render_labeled_value("Rain", "0.4 mm", _EDGE_CASE_RAINFALL),
        rng.mostly(
            "", ["<p>Rain hours <span class=value>2</span><span class=value>m"], 0.1
        ),
        "<div>Rain <span class=value>outside any paragraph</span></div>",
    ]
    classes = rng.choice(["accordion-item hour", "hour x accordion-item"])
    return f"<div class='{classes}'>{''.join(parts)}</div>"


def _generate_page_html(rng: _EdgeCaseRandom) -> str:
    name = rng.mostly(
        "Town, Đồi Gió", ["Alone", "A: B/C, Bến Mây", f"{'ữ' * 90}, Sông Đục"], 0.4
    )
    fake_card = '<div class="accordion-item hour">'
    html = (
        f"<!DOCTYPE html><title>{fake_card}</title><script>'{fake_card}'</script><!-- {fake_card} -->"
        + rng.mostly(f"<h1>Site</h1><h1 class=header-loc>{name}</h1>", [""], 0.1)
        + "".join(
            _generate_card(rng, hour) for hour in range(rng.choice([0, 5, 10, 20, 26]))
        )
        + "<p>Wind <span class=value>maps</span></p>"
    )
    return rng.mostly(html, [html[: html.index(">", len(html) * 3 // 4) + 1]], 0.1)


def _generate_pages(rng: _EdgeCaseRandom) -> list[tuple]:
    timestamps = [
        datetime(2024, 3, 4, 23, 59, 59, 900_000),
        datetime(2024, 3, 10, 2, 30),
    ]
    rows = []
    for link_id in range(1, 7):
        for fetched_at in (*timestamps, timestamps[1] + timedelta(microseconds=5)):
            for day in rng.choice([[1, 2], [1, 2], [1, 1, 2, 2], [1], [2], [2, 1, 3]]):
                status = rng.mostly(200, [404, None], 0.15)
                html = rng.mostly(_generate_page_html(rng), [None], 0.05)
                rows.append((len(rows), link_id, day, fetched_at, status, html))
    rows += rng.sample(rows, 8)
    rng.shuffle(rows)
    return rows


def _generate_readings(rng: _EdgeCaseRandom) -> dict:
    edge_cases = [None, None, 350, -5, 100]
    rainfall_values = [None, Decimal(0), Decimal(0), Decimal("1.25"), Decimal("-0.1")]
    measures = {
        name: rng.mostly(rng.randrange(30, 40), edge_cases) for name in MEASURES
    }
    return measures | {
        "wind_speed": rng.choice([None, -1, 0, 11, 12, 28, 29]),
        "accumulation": rng.choice(rainfall_values),
    }


def _generate_facts(rng: _EdgeCaseRandom) -> list[dict]:
    date_keys = [key for key, _ in DATES]
    rows = []
    for _ in range(1500):
        day = rng.choice([1, 2, 4, 4, 10])
        row = {
            "province_id": rng.mostly(
                rng.choice([1, 1, 2, 4]), [None, 3, 6, 7, 55, -4]
            ),
            "time_record": rng.mostly(
                f"{rng.choice([2, 14]):02d}:00:00", _EDGE_CASE_TIMES
            ),
            "date_record": rng.mostly(
                date_keys[day - rng.randrange(2)], [None, 5], 0.05
            ),
            "time_forecast": rng.mostly(
                f"{rng.randrange(24):02d}:00", _EDGE_CASE_HOURS, 0.1
            ),
            "date_forecast": rng.mostly(
                date_keys[day], [None, 5, -1, date_keys[day] + 4096], 0.05
            ),
            "description_id": rng.mostly(rng.choice([1, 2, 3]), [None, 4, 5, 14, 999]),
            "wind_direction_id": rng.mostly(1, [None, 6, 44]),
        }
        rows.append(row | _generate_readings(rng))
    rows += rng.sample(rows, 100)
    ids = rng.sample(range(-50, 10**12, 10**8), len(rows))
    return [
        row | {"id": row_id, "is_expired": rng.random() < 0.4}
        for row, row_id in zip(rows, ids)
    ]


def _generate_marts(rng: _EdgeCaseRandom) -> tuple[list[dict], list[dict]]:
    hourly, daily = [], []
    for province in ("Đồi Gió", "đồi gió", "Bến Mây", "Gone"):
        for day in (date(2023, 12, 31), *DAYS[:6]):
            key = {"province": province, "date_forecast": day}
            hour_rows = [
                key
                | _generate_readings(rng)
                | {
                    "time_forecast": f"{hour:02d}:00",
                    "wind_direction": rng.choice([None, "Bắc", "bắc"]),
                    "description": rng.choice([None, "Mưa"]),
                    "is_available": rng.choice([None, True, False]),
                }
                for hour in range(rng.choice([0, 1, 1, 6]))
            ]
            hourly += hour_rows
            first_row = hour_rows[0] if hour_rows else _generate_readings(rng)
            temperature = rng.mostly(
                first_row["temperature"], [None, float("nan"), 35.005], 0.4
            )
            row = {
                "temperature": temperature,
                "accumulation": first_row["accumulation"],
            }
            daily += rng.mostly(
                [key | row | {"is_available": rng.choice([None, False])}], [[]]
            )
    return hourly, daily
