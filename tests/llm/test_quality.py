import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.additive import BoostingParams, fit_additive
from skyledger.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    term_importances,
    text_features,
)
from skyledger.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_prose,
    read_parquet_rows,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def taught(spark):
    # Odd ids get deliberately corrupted text.
    texts = [
        generate_prose(n, 60).replace(" ", "### ") if n % 2 else generate_prose(n, 60)
        for n in range(80)
    ]
    return documents(spark, texts), table(
        spark, [(n, 1 - n % 2) for n in range(80)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(taught):
    return fit_quality_model(*taught)


def test_held_out_predictions_match_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample_dir, "labels")
    }
    rows = collect_sorted(quality_scores(spark, sample_dir))
    assert len(rows) == len(read_parquet_rows(sample_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            sum(row["predicted"] == label for row in held_out)
            >= 0.93 * len(held_out)
            > 0
        )


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return ((model.probability(features[2000:]) > 0.5) == labels[2000:]).mean()

    pairwise_model = fit_additive(
        features[:2000], labels[:2000], BoostingParams(pairs=1, pair_cycles=40)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert accuracy(pairwise_model) > 0.93
    assert (
        accuracy(fit_additive(features[:2000], labels[:2000], BoostingParams(pairs=0)))
        < 0.6
    )


def test_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURES, text_features(pa.array(["Go go go 42%\nGo go go 42%\nEnd."]))[0])
    )
    expected = {
        "characters": 30,
        "letter_share": 15 / 30,
        "capital_share": 3 / 15,
        "digit_share": 4 / 30,
        "symbol_share": 2 / 30,
        "longest_word": 4,
        "distinct_word_share": 4 / 9,
        "top_word_share": 4 / 9,
        "echoed_word_share": 2 / 9,
        "distinct_trigram_share": 5 / 7,
        "words_per_line": 3,
        "finished_line_share": 1 / 3,
        "distinct_line_share": 2 / 3,
        "distinct_line_character_share": 16 / 28,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "same same", "same same", generate_prose(1, 500)]
    unbatched = np.vstack(
        [text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.isfinite(unbatched).all()
    assert (text_features(pa.array(texts)) == unbatched).all()


def test_scores_edge_case_duplicate_and_long_texts_without_truncation(spark, model):
    text_with_corrupt_tail = generate_prose(2, 3_000) + generate_prose(
        3, 150_000
    ).replace(" ", "### ")
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_prose(2, 60),
            generate_prose(2, 60),
            text_with_corrupt_tail,
        ],
    )
    scored_df = score_quality(
        docs.withColumns({"score": F.lit("old"), "id": F.lit(7)}), model
    )
    rows = collect_sorted(scored_df)
    assert scored_df.columns == ["doc_id", "text", "score", "id", "predicted"]
    assert "Exchange" not in get_executed_plan(scored_df)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert rows[0]["score"] == rows[1]["score"]
    assert rows[-3]["score"] == rows[-2]["score"] > 0.7 > rows[-1]["score"]
    assert score_quality(docs.limit(0), model).count() == 0


def test_invalid_labels_duplicates_and_partitioning_do_not_change_model(
    spark, taught, model
):
    docs, labels = taught
    invalid_labels = table(
        spark, [(None, 1), (3, None), (4, 7), (999, 0)], LABELS_SCHEMA
    )
    refitted_model = fit_quality_model(
        docs.union(docs).repartition(5), labels.union(labels).union(invalid_labels)
    )
    assert term_importances(refitted_model) == term_importances(model)


def test_unmatched_labels_do_not_count_towards_max_rows(spark, taught, model):
    docs, labels = taught
    unmatched_labels = spark.range(1_000, 200_000).selectExpr(
        "id AS doc_id", "1 AS quality"
    )
    refitted_model = fit_quality_model(
        docs, labels.union(unmatched_labels), max_rows=80
    )
    assert term_importances(refitted_model) == term_importances(model)


def test_training_sample_respects_max_rows(taught):
    assert abs(fit_quality_model(*taught, max_rows=1).intercept) == pytest.approx(
        np.log(2)
    )


def test_scores_default_to_one_half_without_labels(spark, taught):
    docs, labels = taught
    scored_df = score_quality(docs, fit_quality_model(docs, labels.limit(0)))
    assert {(row["score"], row["predicted"]) for row in collect_sorted(scored_df)} == {
        (0.5, 0)
    }
