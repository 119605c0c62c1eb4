import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm.queries import near_duplicates
from skyledger.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_prose,
    read_parquet_rows,
    table,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in sorted(
            reference_connected_components(fingerprints, edges).items()
        )
    ]


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_dir, "documents")
    }
    assert collect_sorted(
        near_duplicates(spark, small_dir)
    ) == reference_duplicate_groups(texts)


def test_edge_case_texts_and_incremental_edits_match_brute_force(spark):
    words = generate_prose(1, 600).split()
    revisions = []
    for step in range(30):
        words[step * 17] = f"edit{step}"
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE\ttwo",
        *revisions,
        generate_prose(2, 50_000),
        generate_prose(2, 50_000) + " more",
    ]
    docs = documents(spark, texts).withColumns(
        {"node": F.lit(1), "fingerprint": F.lit(2)}
    )
    rows = collect_sorted(near_duplicate_groups(docs))
    assert rows == reference_duplicate_groups(dict(enumerate(texts)))
    assert len({row["component_id"] for row in rows}) < len(
        {row["fingerprint"] for row in rows}
    )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(2, 1024), (2, 40), (3, 150), (1, 40), (0, 8)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    nodes = {rng.getrandbits(64) for _ in range(50)}
    for _ in range(400):
        flipped_bits = rng.sample(range(0, 64, 3), rng.randint(2, 6))
        nodes.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_nodes_df = table(
        spark, [(node - (node >> 63 << 64),) for node in nodes], "node bigint"
    )

    edges = build_hamming_edges(signed_nodes_df, distance, bucket_rows).collect()
    reference_edges = [
        (a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= distance
    ]
    actual = reference_connected_components(
        nodes, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == reference_connected_components(nodes, reference_edges)


def test_edge_count_is_linear_in_dense_group_size(spark):
    assert build_hamming_edges(spark.range(1024).toDF("node")).count() < 4 * 1024


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (2, text_b),
        (7, None),
        (8, ""),
    ]
    rows += [(11, text_c)]
    docs = table(spark, rows, "doc_id bigint, text string").withColumn(
        "listed", F.lit("x")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(deduplicated_df)] == [2, 5, 7, 11]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
