import random
import re
import unicodedata
from collections import Counter
from itertools import filterfalse

import pytest

from skyledger.operators.matching import (
    edit_candidates,
    join_on_substring,
    join_within_two_edits,
    pattern_candidates,
    unmatched_patterns,
)
from skyledger.plans.dimensions import with_wind_direction_id
from skyledger.queries.staging import suggest_province_aliases
from skyledger.schemas import NAME_DIMENSION_SCHEMA
from skyledger.sources.inputs import read_inputs
from tests.support.tables import assert_same_rows, make_df, read_input_rows


def words(seed, alphabet, lengths, count):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


def side(spark, column, texts):
    return make_df(spark, zip(texts), **{column: "string"}), column


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_substring_join_returns_each_match_once(spark):
    texts = words(1, "a🌧", range(20), 150)
    substrings = words(2, "a🌧", range(12), 80)
    pairs_df = join_on_substring(
        *side(spark, "text", texts), *side(spark, "needle", substrings)
    )
    expected = [
        (text, substring)
        for text in texts
        for substring in substrings
        if substring and substring in text
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_like_patterns_match_full_names_without_escapes(spark):
    names = words(3, "ab\\!\n[*", range(1, 13), 150)
    patterns = {*words(4, "ab\\!.[*?%%%___", range(7), 400), *names}
    patterns |= {"_" * 12, "_" * 13, *(f"{name[:9]}%" for name in names)}

    def matches_any_name(pattern):
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        return any(re.fullmatch(regex, name, re.DOTALL) for name in names)

    unmatched_df = unmatched_patterns(
        make_df(spark, zip(patterns), text="string"),
        "text",
        make_df(spark, zip(names), name="string"),
    )
    assert sorted(text for (text,) in unmatched_df.collect()) == sorted(
        filterfalse(matches_any_name, patterns)
    )


def test_pattern_matching_scales_to_long_names_and_many_wildcards(spark):
    name = "a" * 200_000
    patterns = [name, "%a" * 50, "%a" * 50 + "%b", "_" * 20_000 + "%", "a%" * 20_000]
    names_df, _ = side(spark, "name", [name])
    assert unmatched_patterns(*side(spark, "text", patterns), names_df).collect() == [
        (patterns[2],)
    ]


def test_fuzzy_join_finds_all_pairs_within_two_edits_at_any_length(spark):
    rng = random.Random(5)
    names = words(6, "abc", [0, 1, 2, 5, *range(29, 37), 70], 60)
    texts = set()
    for name in names * 3:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = name[:pos] + rng.choice(["", "x"]) + name[pos + rng.randrange(2) :]
        texts.add(name)
    pairs_df = join_within_two_edits(
        *side(spark, "text", texts), *side(spark, "name", names)
    )
    candidates = (
        (a, b, edit_distance(a, b))
        for a in texts
        for b in names
        if abs(len(a) - len(b)) <= 2
    )
    assert set(map(tuple, pairs_df.collect())) == {
        pair for pair in candidates if pair[2] <= 2
    }


def test_pattern_candidates_avoid_cross_product_on_common_prefix(spark):
    names = [f"chance of rain {word}" for word in words(7, "abcdefgh", [6], 1000)]
    pattern_args = side(spark, "text", [f"{name}%" for name in names])
    assert pattern_candidates(
        *pattern_args, side(spark, "name", names)[0]
    ).count() == len(names)


def test_edit_candidates_avoid_cross_product_on_common_substring(spark):
    names = [
        f"the autonomous coastal {word} province"
        for word in words(8, "abcdefgh", [9], 1000)
    ]
    texts = [name.replace(" province", "x province") for name in names]
    pairs_df = edit_candidates(*side(spark, "text", texts), *side(spark, "name", names))
    assert len(names) <= pairs_df.count() < 5 * len(names)


def test_fuzzy_join_finds_all_pairs_among_near_duplicates(spark):
    names = [
        f"the autonomous coastal {word} province"
        for word in words(9, "ab ", range(6), 60)
    ]
    texts = [*names, names[0][1:], names[1][:-2], names[2].replace("coastal", "costal")]
    pairs_df = join_within_two_edits(
        *side(spark, "text", texts), *side(spark, "name", names)
    )
    candidates = ((a, b, edit_distance(a, b)) for a in texts for b in names)
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        pair for pair in candidates if pair[2] <= 2
    )


@pytest.mark.parametrize("inline_names", [0, 128])
def test_oversized_numeric_key_falls_back_to_wind_name_match(spark, inline_names):
    wind_dim_df = make_df(spark, [(7, "11", None)], **NAME_DIMENSION_SCHEMA)
    df, _ = side(spark, "wind_direction", ["1" * 18, "1" * 19])
    resolved_df = with_wind_direction_id(df, wind_dim_df, inline_names=inline_names)
    assert sorted(resolved_df.collect()) == [("1" * 18, int("1" * 18)), ("1" * 19, 7)]


def test_large_wind_dimension_join_matches_inline_lookup(spark, awkward_dir):
    staging_df, wind_dim_df = read_inputs(
        spark, awkward_dir, "records_staging", "wind_direction_dim"
    )
    for longest_match in (False, True):
        joined_df = with_wind_direction_id(
            staging_df, wind_dim_df, longest_match, inline_names=2
        )
        assert_same_rows(
            joined_df, with_wind_direction_id(staging_df, wind_dim_df, longest_match)
        )
        resolved_row = joined_df.where("wind_direction = 'nne'").first()
        assert resolved_row.wind_direction_id == (5 if longest_match else 1)


def test_alias_suggestions(spark, data_dir):
    def strip_diacritics(name):
        return re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", name)).replace("đ", "d")

    known_names = [
        (province["id"], province[column].lower().strip(" "))
        for province in read_input_rows(data_dir, "province_dim")
        for column in ("name_vi", "name_en")
        if province[column] is not None
    ]
    staged_names = (
        row["province"] or "" for row in read_input_rows(data_dir, "records_staging")
    )
    expected = []
    for name, row_count in Counter(
        text.lower().strip(" ") for text in staged_names
    ).items():
        if not re.fullmatch("[0-9]*", name) and all(
            name != other for _, other in known_names
        ):
            nearest = min(
                (edit_distance(strip_diacritics(name), strip_diacritics(other)), key)
                for key, other in known_names
            )
            distance, key = nearest if nearest[0] <= 2 else (None, None)
            suggestion = {"province_id": key, "distance": distance}
            expected.append({"name": name, "row_count": row_count, **suggestion})
    assert_same_rows(suggest_province_aliases(spark, data_dir), expected)
