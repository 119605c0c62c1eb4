import random
import re

import pytest

from skyledger.operators.gapfill import fill_from_neighbours, fill_until_stable
from skyledger.queries.staging import fill_gaps_until_stable
from skyledger.schemas import HOUR_KEY, MEASURES
from tests.support.tables import assert_same_rows, make_df, read_input_rows

_ = None


def series(spark, values: dict):
    return make_df(spark, values.items(), id="bigint", value="int")


def collect_column_by_id(df, column="value"):
    return [row[column] for row in df.orderBy("id").collect()]


def reference_fill_pass(values: dict) -> dict:
    filled = dict(values)
    for idx, value in values.items():
        if value is None and idx - 1 in values and idx + 1 in values:
            neighbours = [
                values[i] for i in (idx - 1, idx + 1) if values[i] is not None
            ]
            filled[idx] = (
                round(sum(neighbours) / len(neighbours)) if neighbours else None
            )
    return filled


def reference_gapfill(values: dict) -> tuple[dict, dict]:
    passes, pass_number = dict.fromkeys(values, 0), 0
    while (filled := reference_fill_pass(values)) != values:
        pass_number += 1
        passes |= {idx: pass_number for idx in values if filled[idx] != values[idx]}
        values = filled
    return values, passes


def random_series(seed: int, known_share: float) -> dict:
    rng = random.Random(seed)
    ids = [idx for idx in range(-150, 150 + seed) if rng.random() > 0.03]
    return {
        idx: rng.randrange(-9, 9) if rng.random() < known_share else None for idx in ids
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([20, _, 24, _, 25], [20, 22, 24, 24, 25]),
        ([20, _, _, _, 30], [20, 20, _, 30, 30]),
        ([_, 20, _, _], [_, 20, 20, 20]),
    ],
)
def test_fills_nulls_with_neighbour_mean(spark, values, expected):
    df = series(spark, dict(enumerate(values)))
    assert collect_column_by_id(fill_from_neighbours(df, mean=["value"])) == expected


def test_half_up_rounds_ties_away_from_zero(spark):
    df = series(spark, dict(enumerate([24, _, 25, -2, _, -3])))
    filled_df = fill_from_neighbours(df, mean=["value"], half_up=True)
    assert collect_column_by_id(filled_df) == [24, 25, 25, -2, -3, -3]


@pytest.mark.parametrize("seed", range(4))
def test_block_boundaries_do_not_affect_results(spark, seed):
    values = random_series(seed, known_share=0.5)
    last_id = max(values)
    values |= {last_id - 2: 7, last_id - 1: None, last_id: None}
    filled_df = fill_from_neighbours(
        series(spark, values), mean=["value"], block_bits=2
    )
    assert dict(filled_df.collect()) == reference_fill_pass(values) | {last_id: 7}


@pytest.mark.parametrize("known_share", [0, 0.05, 0.4])
def test_fill_until_stable_matches_repeated_passes(spark, known_share):
    values = random_series(0, known_share)
    expected, passes = reference_gapfill(values)
    filled_df = fill_until_stable(series(spark, values), ["value"])
    assert sorted(map(tuple, filled_df.collect())) == [
        (idx, expected[idx], passes[idx]) for idx in values
    ]


def test_gap_spanning_multiple_tasks_is_filled_from_both_ends(spark):
    endpoints_expr = "CASE id WHEN 0 THEN 10 WHEN 150000 THEN 20 END AS value"
    filled_df = fill_until_stable(
        spark.range(150_001).selectExpr("id", endpoints_expr), ["value"]
    )
    matches_expected = (
        "value = 15 + 5 * sign(id - 75000) AND passes = least(id, 150000 - id)"
    )
    assert filled_df.where(matches_expected).count() == 150_001


def test_staged_measures_are_filled_until_stable(spark, data_dir):
    staged_rows = read_input_rows(data_dir, "records_staging")
    valid_rows = [row for row in staged_rows if all(row[column] for column in HOUR_KEY)]
    expected = {row["id"]: {"id": row["id"], "last_round": 0} for row in valid_rows}
    for column in MEASURES:
        matches = {
            row["id"]: re.fullmatch("-?[0-9]{1,9}", row[column] or "")
            for row in valid_rows
        }
        values, passes = reference_gapfill(
            {idx: match and int(match[0]) for idx, match in matches.items()}
        )
        for idx, row in expected.items():
            row[column] = (
                min(values[idx], 11)
                if column == "uv_index" and values[idx]
                else values[idx]
            )
            row["last_round"] = max(row["last_round"], passes[idx])
    assert_same_rows(fill_gaps_until_stable(spark, data_dir), expected.values())
