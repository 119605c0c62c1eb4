import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import search
from skyledger.llm.queries import TOP_INNER_PRODUCTS_SQL, top_inner_products
from tests.llm.support import run_duckdb_query, table

SMALL_TILES = {"bucket_rows": 64, "shard_values": 800, "block_values": 60}


def brute_force_search(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return sorted(results)


def generate_vectors(seed, count=600):
    """Generate vectors whose norms span two orders of magnitude.

    About a third are duplicates, and some are zero vectors.
    """
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(count, 4)) * rng.lognormal(2, 1, size=(count, 1))
    values[::3], values[1::50] = values[0], 0
    return values


def test_query_matches_reference_sql(spark, sample_dir):
    rows = sorted(map(tuple, top_inner_products(spark, sample_dir).collect()))
    assert rows == run_duckdb_query(sample_dir, TOP_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize("kind, step", [("bigint", 1), ("double", 0.125)])
def test_search_is_exact_across_many_shards_and_blocks(spark, kind, step):
    rows = list(
        enumerate((generate_vectors(1).astype(int) * step).tolist(), start=-300)
    )
    vectors = table(spark, rows, f"vec_id bigint, embedding array<{kind}>")
    result_df = search.top_k_inner_products(
        vectors.where("vec_id % 7 = 0"), vectors, 5, **SMALL_TILES
    )
    queries = [row for row in rows if row[0] % 7 == 0]
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        queries, rows, 5
    )


def test_norm_and_coordinate_pruning_reduce_work_without_losing_results(monkeypatch):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(6000, 2)) * 1000).astype(int)
    values[:3000] = (
        values[:3000] * 5000 / np.linalg.norm(values[:3000], axis=1, keepdims=True)
    )
    rows = pa.table({"key": range(len(values)), "vector": values.tolist()})
    original_narrowest = search._CoordinateIndex.narrowest
    candidate_counts = []

    def spy_narrowest(*args):
        ranges = original_narrowest(*args)
        candidate_counts.extend(ranges[1])
        return ranges

    monkeypatch.setattr(search._CoordinateIndex, "narrowest", spy_narrowest)
    top_k = search._TopKAccumulator(
        search._Vectors(rows[:30], 2), np.full(30, -np.inf), 3, True
    )
    was_searched = [
        search._search_bucket(top_k, bucket)
        for bucket in search._Vectors(rows, 2).buckets(500)
    ]
    assert was_searched[0] and not any(was_searched[6:])
    assert np.median(candidate_counts) < 500 / 16
    vectors = list(enumerate(values.tolist()))
    expected = [
        (query, n, score)
        for query, _, n, score in brute_force_search(vectors[:30], vectors, 3)
    ]
    assert list(zip(*top_k.found().to_pydict().values())) == expected


def test_duplicate_vectors_are_capped_before_search(spark, monkeypatch):
    rows = [(n, [9, 9] if n % 3 else [n % 7, -n]) for n in range(900)]
    original_number_sorted = search.number_sorted
    row_counts = []

    def spy_number_sorted(df, **kwargs):
        row_counts.append(df.count())
        return original_number_sorted(df, **kwargs)

    monkeypatch.setattr(search, "number_sorted", spy_number_sorted)
    vectors = table(spark, rows, "vec_id bigint, embedding array<int>").repartition(3)
    result_df = search.top_k_inner_products(
        vectors.where("vec_id < 12 OR vec_id = 899"), vectors, 4
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        [*rows[:12], rows[899]], rows, 4
    )
    assert row_counts == [300 + 5]


@pytest.mark.parametrize("query", [[0, 0], [0.0, 0.0], [1, 0]])
def test_verifies_few_candidates_when_all_scores_tie(monkeypatch, query):
    keys = np.random.default_rng(3).permutation(20_000)
    vector_type = pa.array([query]).type
    rows = pa.table(
        {
            "key": keys,
            "vector": pa.array([[7, n] for n in range(len(keys))], vector_type),
        }
    )
    original_products = search._products
    pair_counts = []

    def spy_products(queries, pairs, *args):
        pair_counts.append(len(pairs))
        return original_products(queries, pairs, *args)

    monkeypatch.setattr(search, "_products", spy_products)
    query_vectors = search._Vectors(pa.table({"key": [1], "vector": [query]}), 2)
    top_k = search._TopKAccumulator(query_vectors, np.full(1, -np.inf), 3, True)
    for bucket in search._Vectors(rows, 2).buckets(200):
        search._search_bucket(top_k, bucket)
    assert top_k.found()["key"].to_pylist() == [0, 2, 3]
    assert sum(pair_counts) < 500


def test_unselective_query_replicates_shards_only_to_its_own_block(spark, monkeypatch):
    rows = [(n, [2_000 // (n + 1), 0]) for n in range(2_000)]
    vectors = table(spark, rows, "vec_id bigint, embedding array<int>")
    original_meetings = search._meetings
    shuffle_counts = []

    def record_shuffle_count(*args):
        routed_queries, replicated_vectors = original_meetings(*args)
        shuffle_counts.append(replicated_vectors.count())
        return routed_queries, replicated_vectors

    monkeypatch.setattr(search, "_meetings", record_shuffle_count)
    for queries in (rows[:99], [*rows[:99], (-1, [0, 0])]):
        queries_df = table(spark, queries, "vec_id bigint, embedding array<int>")
        result_df = search.top_k_inner_products(
            queries_df, vectors, 3, shard_values=40, block_values=20
        )
        assert sorted(map(tuple, result_df.collect())) == brute_force_search(
            queries, rows, 3
        )
    assert (
        shuffle_counts[0] == 10 * 20
        and shuffle_counts[0] < shuffle_counts[1] < 3 * shuffle_counts[0]
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [nan, 1.0]),
        (6, [-inf, 1.0]),
        (7, [None, 1.0]),
        (None, [1.0, 1.0]),
    ]
    input_df = table(spark, rows, "vec_id bigint, embedding array<float>").withColumn(
        "key", F.lit(1)
    )
    vectors = search.quantize(input_df, 64)
    valid_rows = [(0, [64, -1]), (1, [32]), (2, []), (3, [-64, 64, 576])]
    result_df = search.top_k_inner_products(vectors, vectors, 20)
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        valid_rows, valid_rows, 20
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [2**31, n]) for n in range(1, 5)] + [(9, [2**40, 0])]
    vectors = table(spark, rows, "vec_id bigint, embedding array<bigint>")
    result_df = search.top_k_inner_products(vectors.where("vec_id = 1"), vectors, 3)
    expected = [(1, 1, 9, 2**63 - 1), (1, 2, 4, 2**62 + 4), (1, 3, 3, 2**62 + 3)]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors = table(spark, [(1, [1])], "vec_id bigint, embedding array<int>")
    assert search.top_k_inner_products(vectors.limit(0), vectors, 3).count() == 0
    assert search.top_k_inner_products(vectors, vectors.limit(0), 3).count() == 0
