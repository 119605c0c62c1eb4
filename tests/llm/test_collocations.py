"""Tests for n-gram counting and collocation scoring. All texts are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.collocations import find_collocations, rank_collocations
from skyledger.llm.ngrams import NgramCounts, count_ngrams
from skyledger.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, run_duckdb_query, table
from tests.support.work import measured

DOCS_SCHEMA = "lang string, text string"


def counted(docs, max_words=4):
    counts = Counter()
    for lang, text in docs:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", clause)
            for size in range(1, max_words + 1):
                phrases = (
                    " ".join(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(docs, min_count, limit):
    counts = counted(docs)
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(count for phrase, count in freqs.items() if " " not in phrase)
        candidates = {
            phrase: count
            for phrase, count in freqs.items()
            if " " in phrase and count >= min_count
        }
        rows = []
        for phrase, count in candidates.items():
            enclosing_counts = (
                other_count
                for other, other_count in candidates.items()
                if f" {phrase} " in f" {other} "
            )
            if (
                sum(100 * other_count >= 80 * count for other_count in enclosing_counts)
                == 1
            ):
                split_positions = (match.start() for match in re.finditer(" ", phrase))
                split_counts = [
                    (freqs[phrase[:pos]], freqs[phrase[pos + 1 :]])
                    for pos in split_positions
                ]
                scores = [2_000_000 * count // sum(pair) for pair in split_counts]
                rows.append(
                    (
                        phrase,
                        count,
                        *split_counts[scores.index(min(scores))],
                        total_words,
                        min(scores),
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:limit], 1))


def assert_counts(spark, docs, min_count, max_words=4, **sizes):
    result = count_ngrams(
        table(spark, docs, DOCS_SCHEMA).coalesce(3), min_count, max_words, **sizes
    )
    expected = [
        (*key, count)
        for key, count in counted(docs, max_words).items()
        if count >= min_count
    ]
    assert sorted(map(tuple, result.phrases.collect())) == sorted(expected)


@pytest.fixture(scope="module")
def corpus():
    langs = ["en", "de", None, "und", ""]
    docs = [
        (langs[seed % 5], generate_prose(seed, 150, "ta ke ri")) for seed in range(30)
    ]
    docs += [("en", "New  York\tCity Hall is big; in new york. la la la la la la")] * 4
    return docs + [("en", text) for text in EDGE_CASE_TEXTS * 3]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"block_bytes": 97, "shard_ngrams": 500},
        {"fingerprint_bits": 2, "block_bytes": 900},
    ],
)
def test_counts_are_exact_across_blocks_shards_and_hash_collisions(
    spark, corpus, sizes
):
    assert_counts(spark, corpus, 3, **sizes)


def test_distinguishes_words_with_colliding_polynomial_hashes(spark):
    # A Thue-Morse word and its complement have the same polynomial hash for any odd base modulo 2^64.
    word, complement = (
        "".join(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in ("ab", "ba")
    )
    assert len(set(Words(f"{word} {complement}".encode()).hashes())) == 1
    assert_counts(
        spark,
        [("en", f"{word} x. {complement} x. {word} x. {word} y. {complement} y")],
        2,
    )


def test_counts_ngrams_across_block_boundaries(spark):
    text = " ".join(f"w{n % 7}  v{n % 3}" for n in range(120_000))
    assert_counts(spark, [("en", text)], 300, max_words=5, block_bytes=50_000)


def test_shuffle_row_count_does_not_grow_with_frequent_ngrams(spark):
    text = " ".join(f"w{n}" for n in range(3000))
    with measured(spark) as metrics:
        assert_counts(spark, [("en", text)] * 6, 6, block_bytes=len(text))
    assert metrics.rows_shuffled < 500


@pytest.mark.parametrize("limit", [5, 2000])
def test_ranking_matches_reference(spark, corpus, limit):
    conflicting_columns = dict.fromkeys(
        ["phrase", "words", "block", "rank", "count"], F.lit(None).cast("int")
    )
    result = find_collocations(
        table(spark, corpus, DOCS_SCHEMA).withColumns(conflicting_columns),
        3,
        per_language=limit,
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        reference_collocations(corpus, 3, limit)
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 2**61 + 1
    left_count = 2**62 + 5
    right_count = 2**62 + 7
    rows = [
        ("en", "a b", phrase_count),
        ("en", "a", left_count),
        ("en", "b", right_count),
    ]
    phrases = table(spark, rows, "lang string, phrase string, count bigint")
    totals = table(spark, [("en", 2**63 - 1)], "lang string, words bigint")
    (row,) = rank_collocations(NgramCounts(phrases, totals)).collect()
    assert (
        row.score == 2_000_000 * phrase_count // (left_count + right_count) == 499_999
    )


@pytest.mark.parametrize("docs", [[], [(None, None), ("en", ""), ("de", "one two")]])
def test_returns_no_rows_without_frequent_ngrams(spark, docs):
    assert find_collocations(table(spark, docs, DOCS_SCHEMA)).collect() == []


def test_top_collocations_matches_reference_sql(spark, sample_dir):
    result = queries.top_collocations(spark, sample_dir)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result.drop("lang", "phrase").dtypes} == {"bigint"}
    expected = run_duckdb_query(sample_dir, queries.TOP_COLLOCATIONS_SQL)
    assert sorted(map(tuple, result.collect())) == expected != []
