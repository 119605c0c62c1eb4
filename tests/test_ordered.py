import random

import pytest

from skyledger.operators.ordered import assign_row_ids, scan_groups
from tests.support.tables import assert_same_rows, make_df


def test_ids_are_consecutive_in_code_point_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        f"{prefix}{i}" for prefix in ("", "Z", "a", "é", "￥", "🌧") for i in range(99)
    ]
    numbered = assign_row_ids(
        make_df(spark, zip(names), name="string"), ["name"], start=2**40
    )
    assert numbered.count == len(names)
    assert numbered.rows.rdd.getNumPartitions() > 1
    expected = [
        {"name": name, "id": row_id} for row_id, name in enumerate(sorted(names), 2**40)
    ]
    assert_same_rows(numbered.rows, expected)


@pytest.mark.parametrize("small_group_rows", [10, 10**6], ids=["split", "whole"])
def test_splitting_skewed_groups_preserves_scan_results(spark, small_group_rows):
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefgh"], [20, 20, *[1] * 8], k=900)
    rows = [
        (key, rng.randrange(3), row_id, row_id if rng.random() < 0.01 else None)
        for row_id, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        group = sorted(row for row in rows if row[0] == key)
        non_nulls = [
            (index, row[3]) for index, row in enumerate(group) if row[3] is not None
        ]
        expected += [
            {
                "id": row[2],
                "place": index + 1,
                "earlier": next(
                    (value for i, value in reversed(non_nulls) if i < index), None
                ),
                "later": next((value for i, value in non_nulls if i > index), None),
            }
            for index, row in enumerate(group)
        ]

    scanned_df = scan_groups(
        make_df(spark, rows, key="string", rank="int", id="bigint", value="int"),
        ["key"],
        ["rank", "id"],
        number="place",
        before={"earlier": "value"},
        after={"later": "value"},
        small_group_rows=small_group_rows,
    )
    assert_same_rows(scanned_df.drop("key", "rank", "value"), expected)
