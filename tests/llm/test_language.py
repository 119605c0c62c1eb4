import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from skyledger.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_prose,
    read_parquet_rows,
    table,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ta ke ri mo nu sel",
    "bb": "sch ung ü ber ke ta",
    "cc": "да ко ли ну ст",
}


def make_training_rows():
    languages = ["aa"] * 30 + ["bb"] * 6 + ["cc"] * 2
    return [
        (doc_id, generate_prose(doc_id, 40, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, make_training_rows(), LABELLED_SCHEMA))


def plain_verdict(text):
    """Return the expected language and score using a pure-Python reference implementation."""

    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    def extract_features(word, order):
        padded = f" {word} " if order > 1 else word
        ngrams = [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]
        return ngrams if order else [word]

    counts = defaultdict(Counter)
    for _, training_text, lang in make_training_rows():
        for order in range(5):
            counts[lang, order].update(
                f
                for word in tokenize(training_text)
                for f in extract_features(word, order)
            )

    log_scores = dict.fromkeys(SYLLABLES, 0.0)
    n_matched_words = 0
    for word in tokenize(text):
        for order in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, order)
                if any(counts[label, order][f] for label in log_scores)
            ]
            for lang in log_scores:
                probs = [
                    counts[lang, order][f] / counts[lang, order].total()
                    for f in known_features
                ]
                log_scores[lang] += sum(
                    math.log(prob / 1e-6) / len(known_features)
                    for prob in probs
                    if prob
                )
            if known_features:
                n_matched_words += 1
                break
    best_lang = max(log_scores, key=log_scores.get)
    n_words = len(tokenize(text))
    normalizer = sum(
        math.exp((score - log_scores[best_lang]) / math.sqrt(n_words))
        for score in log_scores.values()
    )
    return best_lang, pytest.approx(n_matched_words / n_words / normalizer)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    rows = collect_sorted(document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_known_words_and_all_backoff_levels_match_reference(spark, model):
    texts = [
        "ke",
        "TA ke",
        "takerimonusel",
        "xschx",
        "qüq",
        "xyx ke",
        "кода",
        "ke, ber1ta",
        "xyx",
    ]
    rows = collect_sorted(identify_language(documents(spark, texts), model))
    assert [(row["lang_pred"], row["score"]) for row in rows] == list(
        map(plain_verdict, texts)
    )


def test_handles_edge_case_texts_ties_and_conflicting_columns(spark, model):
    mixed_language_text = (
        generate_prose(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_prose(2, 100_000, SYLLABLES["cc"])
    )
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "́", "漢字", "sch" * 100_000, mixed_language_text]
    )
    result = identify_language(
        docs.withColumns({"verdict": F.lit(1), "score": F.lit("")}), model
    )
    rows = collect_sorted(result)
    assert result.columns == ["doc_id", "text", "verdict", "score", "lang_pred"]
    assert "Exchange" not in get_executed_plan(result)
    for row in rows:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert 0 <= row["score"] <= 1
    assert [row["lang_pred"] for row in rows[-3:]] == ["aa", "bb", "cc"]
    assert rows[-3]["score"] == 0


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = documents(spark, [None, "123", "漢字", "takeri monu", "schung über"])
    filtered_rows = collect_sorted(filter_by_language(docs.union(docs), model))
    assert [row["doc_id"] for row in filtered_rows] == [3, 3, 4, 4]
    assert (
        collect_sorted(filter_by_language(docs, model, languages=["bb"]))
        == collect_sorted(docs)[4:]
    )
    assert filter_by_language(docs.limit(0), model).count() == 0


def test_capped_training_sample_covers_all_languages(spark, model):
    sampled_model = fit_language_model(
        table(spark, make_training_rows(), LABELLED_SCHEMA), max_rows=9
    )
    assert sampled_model.languages == ["aa", "bb", "cc"]
    assert len(sampled_model.worth) < len(model.worth)


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label", None), (None, None, "aa"), (2, "42", "bb")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    (row,) = collect_sorted(identify_language(documents(spark, ["some words"]), model))
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_training_sample_stays_bounded_with_duplicate_and_null_ids(spark):
    rows = [
        ([7, None][n % 2], f"same {generate_prose(n, 20)}", "aa") for n in range(500)
    ]
    deduped_rows = [min(rows[start::2], key=lambda row: row[1]) for start in (0, 1)]
    full_model, deduped_model = (
        fit_language_model(table(spark, data, LABELLED_SCHEMA))
        for data in (rows, deduped_rows)
    )
    assert full_model.worth.tolist() == deduped_model.worth.tolist()
