"""Tests for ranked lexical search. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.lexical_index import build_index
from skyledger.llm.lexical_search import Segment, search
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_duckdb_query,
    table,
)

DOCS = "doc_id bigint, text string"
ITEMS = "item_id string, text string"


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def reference_search(docs, items, k, weight=50, saturation=20):
    indexed_docs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in indexed_docs)
    terms_by_item = defaultdict(set)
    doc_freqs = Counter(term for _, term_freqs in indexed_docs for term in term_freqs)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score_document(query_terms, term_freqs):
        length_norm = (
            100
            - weight
            + weight * term_freqs.total() * len(indexed_docs) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(indexed_docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + saturation * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score_document(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in indexed_docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def assert_rows_equal(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    texts = [generate_prose(seed, rng.choice([1, 5, 40, 300])) for seed in range(150)]
    docs = list(enumerate([*texts, *[texts[3]] * 30, *EDGE_CASE_TEXTS], -20))
    rng.shuffle(docs)
    items = [(f"item {n}", generate_prose(900 + n, 1 + n)) for n in range(12)]
    items += [(f"odd {n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    items += [
        ("copy", texts[3]),
        (None, "Ta"),
        (None, "ke ke"),
        ("unknown", "zzz"),
        items[0],
    ]
    return [*docs, (None, "ta ke"), docs[0], (docs[1][0], "ke TA")], items


@pytest.mark.parametrize(
    ("k", "segment_postings", "block_queries", "knows_queries"),
    [(1, 10**6, 100, False), (7, 300, 4, True), (2000, 2000, 100, True)],
)
def test_ranking_matches_brute_force_search(
    spark, corpus, k, segment_postings, block_queries, knows_queries
):
    docs = table(spark, corpus[0], DOCS).coalesce(2)
    items = table(spark, corpus[1], ITEMS)
    index = build_index(
        docs, items if knows_queries else None, segment_postings=segment_postings
    )
    assert_rows_equal(
        search(index, items, k, block_queries=block_queries),
        reference_search(*corpus, k),
    )


def test_handles_custom_scoring_parameters_and_conflicting_columns(spark, corpus):
    conflicting_columns = dict.fromkeys(
        ["id", "term", "score", "rank", "segment", "block"], F.lit("own")
    )
    docs = table(spark, corpus[0], DOCS)
    items = table(spark, corpus[1], ITEMS)
    index = build_index(docs.withColumns(conflicting_columns), length_weight=100)
    result = search(index, items.withColumns(conflicting_columns), 5, saturation=12)
    assert_rows_equal(result, reference_search(*corpus, 5, weight=100, saturation=12))


def test_groups_postings_by_length_and_frequency_and_prunes_low_scoring_strata(spark):
    texts = ["x x", "x y", "X y", *["x" + " filler" * 19] * 200]
    postings = build_index(documents(spark, texts).coalesce(1)).postings.where(
        "term = 'x'"
    )
    (row,) = postings.collect()
    assert (row.strata, row.tfs, row.sizes) == ([55, 55, 100], [2, 1, 1], [1, 2, 200])
    segment = Segment(postings.withColumn("weight", F.lit(1)).toArrow(), saturation=20)
    slots, _ = segment.best(np.array([0]), k=2)
    assert (slots.tolist(), segment.visited) == ([0, 1], 3)


def test_indexes_very_long_text_without_truncation(spark):
    docs = [
        (1, "word " * 400_000 + "z" * 100_000 + " last"),
        (2, "last word"),
        (3, "other"),
    ]
    items = [("a", "LAST word"), ("b", "z" * 100_000)]
    items_df = table(spark, items, ITEMS)
    index = build_index(table(spark, docs, DOCS), items_df)
    assert_rows_equal(search(index, items_df), reference_search(docs, items, 50))


def test_counts_terms_across_passages_in_mixed_length_texts(spark):
    docs = list(
        enumerate(
            generate_prose(n, size)
            for n, size in enumerate([9, 120_000, 0, 30, 60_000, 4])
        )
    )
    items = [(f"item {n}", generate_prose(50 + n, 20)) for n in range(3)]
    index = build_index(table(spark, docs, DOCS).coalesce(1))
    assert_rows_equal(
        search(index, table(spark, items, ITEMS)), reference_search(docs, items, 50)
    )


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, "!"], ["a"]), (["a", "b"], [])]
)
def test_returns_no_rows_for_empty_tables_and_texts(spark, texts, asked):
    items = table(spark, [("only", text) for text in asked], ITEMS)
    assert search(build_index(documents(spark, texts), items), items).collect() == []


def test_ranked_documents_matches_reference_sql(spark, sample_dir):
    result = queries.ranked_documents(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, result.collect())) == run_duckdb_query(
        sample_dir, queries.RANKED_DOCUMENTS_SQL
    )
