"""Tests for the corpus pipeline. All documents, including the email address, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.corpus import PIECE_MODEL, SURROGATE_KEY_SETTING, surrogate_key
from skyledger.llm.pieces import decode_pieces
from skyledger.llm.vocabularies import get_tokenizer_path
from skyledger.session import materialize_as_table
from tests.llm.support import collect_sorted, generate_prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_prose(99, 30)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    texts = {doc_id: generate_prose(doc_id, 200) for doc_id in range(6)}
    texts |= {
        6: generate_prose(6, 60_000),
        10: None,
        11: "",
        12: "12345 ...",
        20: texts[0].upper(),
    }
    texts |= {
        21: texts[6] + " ta",
        30: f"{generate_prose(7, 100)} {BENCHMARK_ITEM}",
        31: f"{generate_prose(8, 900)} {BENCHMARK_ITEM}",
    }
    texts[40] = f"{generate_prose(9, 50)} nobody@example.org {generate_prose(10, 50)}"
    rows = [
        (doc_id, text, [None, "aa"][doc_id % 2], None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("score", "surrogates", "component_id")}
    )

    expected_ids = sorted([*texts, 1])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [1, 20, 21], [30], []]
    ):
        output_df = materialize_as_table(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes
        assert [row["doc_id"] for row in collect_sorted(output_df)] == expected_ids
        docs = output_df

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    for row in collect_sorted(
        decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL))
    ):
        assert row["round_trip"] and row["n_chars"] == len(row["text"])
        assert (row["text"] == texts[row["doc_id"]]) == (row["doc_id"] != 40)
        assert "nobody@" not in row["text"]


def test_cli_requires_key_and_resumes_after_failed_write(
    spark, corpus_dir, monkeypatch, capsys, request
):
    rows = [(doc_id, "text", "aa", None, 4) for doc_id in range(3)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    conditions = ["doc_id > 0", "assert_true(doc_id = 1) IS NULL", "doc_id < 2"]

    def fake_stage(spark, docs, sf_dir):
        return docs.where(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fake_stage), ("second", fake_stage)]
    )
    argv = [corpus_dir, f"{corpus_dir}/work"]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)

    spark.conf.set(SURROGATE_KEY_SETTING, "made-up key")
    request.addfinalizer(lambda: spark.conf.unset(SURROGATE_KEY_SETTING))
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["first", "2"], ["second", "1"]]
    assert spark.read.parquet(report[-1][2]).collect() == [rows[1]]


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).count() == 0


def test_unlabelled_corpus_warns_and_keeps_texts_with_letters(spark):
    rows = [
        (doc_id, text, None, None, 0)
        for doc_id, text in enumerate([generate_prose(1, 50), "漢字", "123", None])
    ]
    with pytest.warns(UserWarning, match="no document has a language label"):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
        )
    assert sorted(filtered_df.collect()) == rows[:2]


def test_warns_when_using_default_public_key(spark):
    with pytest.warns(UserWarning, match="public key"):
        surrogate_key(spark)
