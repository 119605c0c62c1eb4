"""Tests for line-level deduplication. All texts are synthetic."""

import random
import re
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from skyledger.llm import line_dedup, queries
from skyledger.llm.line_dedup import BloomFilterPair, drop_repeated_lines
from skyledger.operators.joins import broadcast_if_small
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_prose,
    run_duckdb_query,
    table,
)


def reference_line_dedup(texts, min_documents=2, keep_first=False, min_length=1):
    doc_lines = [(text or "").split("\n") for text in texts]
    positions_by_key = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for line_no, line in enumerate(lines):
            key = re.sub(
                "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
            )
            positions_by_key[key].append((doc_id, line_no))
    dropped_positions = {
        position
        for key, positions in positions_by_key.items()
        if len(key) >= min_length
        and len(positions) > 1
        and len(dict(positions)) >= min_documents
        for position in positions[keep_first:]
    }
    for doc_id, (text, lines) in enumerate(zip(texts, doc_lines)):
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in dropped_positions
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        yield {"doc_id": doc_id, "text": text and "\n".join(retained_lines), **counts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    common_lines = [
        "Accept all",
        " ACCEPT all\r",
        "É",
        "é",
        "éa",
        "",
        "\v",
        "\xa0x",
        "x",
        "\x1cx",
    ]
    line_pool = [*common_lines * 6, *(generate_prose(seed, 4) for seed in range(300))]
    generated_texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(80)
    ]
    return [
        *generated_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "only here\nOnly here\n",
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"min_documents": 10},
        {"min_documents": 1, "keep_first": True},
        {"min_documents": 3, "keep_first": True, "min_length": 2},
        {"min_length": 0},
    ],
)
def test_line_dedup_matches_reference(spark, texts, options):
    result = drop_repeated_lines(documents(spark, texts).repartition(3), **options)
    assert collect_sorted(result) == list(reference_line_dedup(texts, **options))


def test_saturated_bloom_filters_and_shuffle_joins_preserve_results(
    spark, texts, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        line_dedup, "broadcast_if_small", lambda df: broadcast_if_small(df, 0)
    )
    result = drop_repeated_lines(documents(spark, texts), bits_per_line=0.1)
    assert collect_sorted(result) == list(reference_line_dedup(texts))
    assert "Broadcast" not in get_executed_plan(result)


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    line = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id < 600 THEN id % 300 ELSE id END")
    lines = spark.range(30_000).select(line.alias("line"))
    lines = lines.withColumn("hash", F.shiftrightunsigned(F.xxhash64("line"), 1))
    filters = BloomFilterPair(words=5_000, shard_words=700)
    duplicate_filter = filters.seen_twice(lines.select(F.array("hash").alias("hashes")))
    candidates = (
        line_dedup.apply_bloom_filter(lines, duplicate_filter, filters.words)
        .toPandas()
        .line
    )
    assert (candidates < 600).sum() == lines.where("line < 600").count()
    assert (candidates >= 600).sum() < 200


def test_bloom_filters_unpickle_without_package_installed(tmp_path):
    unpickle_command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_command,
        input=cloudpickle.dumps(BloomFilterPair(1)),
        cwd=tmp_path,
        check=True,
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb", 7, 7),
        (1, "A\nc", 8, 8),
        (1, "A\nc", 8, 8),
        (1, "b\nd", None, 9),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lines int, n_dropped int")
    result = drop_repeated_lines(docs.withColumn("doc", F.lit("own")), keep_first=True)
    assert result.columns == ["doc_id", "text", "lines", "n_dropped", "doc", "n_lines"]
    assert sorted(result.collect(), key=str) == [
        (1, "c", 8, 1, "own", 2),
        (1, "c", 8, 1, "own", 2),
        (1, "d", None, 1, "own", 2),
        (None, "a\nb", 7, 0, "own", 2),
    ]


def test_handles_very_long_text_and_empty_input(spark):
    texts = [
        "\n".join(f"line {n}\nfooter" for n in range(150_000)),
        "Footer\nline 149999",
    ]
    assert collect_sorted(drop_repeated_lines(documents(spark, texts))) == list(
        reference_line_dedup(texts)
    )
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    assert drop_repeated_lines(documents(spark, [None])).collect() == [(0, None, 1, 0)]


def test_deduplicated_lines_matches_reference_sql(spark, sample_dir):
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == run_duckdb_query(
        sample_dir, queries.DEDUPLICATED_LINES_SQL
    )
    assert any(row.n_dropped for row in rows)
