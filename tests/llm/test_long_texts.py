"""Tests that chunking long texts into passages preserves results and bounds memory usage."""

import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import iter_passages
from skyledger.llm.corpus import PIECE_MODEL
from skyledger.llm.language import fit_language_model
from skyledger.llm.pieces import PieceCodec
from skyledger.llm.quality import text_features
from skyledger.llm.vocabularies import read_piece_model, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, table

OTHER_SYLLABLES = "sch ung ü ber ke ta"
TEXTS = [
    generate_prose(1, 200).replace(". ", ".\n") * 2,
    *EDGE_CASE_TEXTS,
    generate_prose(2, 50, OTHER_SYLLABLES),
    "echo  echo echo " * 9 + "x" * 300 + "  ",
    "漢字だけの文。" * 30,
]
PASSAGE_SIZES = pytest.mark.parametrize("size", [1, 7, 100])


@pytest.fixture(scope="module")
def languages(spark):
    training_rows = [
        (1, generate_prose(1, 500), "aa"),
        (2, generate_prose(2, 500, OTHER_SYLLABLES), "bb"),
    ]
    return fit_language_model(
        table(spark, training_rows, "doc_id int, text string, lang string")
    )


@pytest.fixture(scope="module")
def piece_model():
    return read_piece_model(get_tokenizer_path(PIECE_MODEL))


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30), max_size=5), st.integers(1, 8))
def test_chunking_is_lossless_and_respects_word_boundaries(texts, size):
    passages_by_text = [[] for _ in texts]
    for row_slice, batch in iter_passages(texts, re.compile(" "), size):
        for passages, passage in zip(passages_by_text[row_slice], batch, strict=True):
            assert " " not in passage[size:]
            passages.append(passage)
    assert ["".join(passages) for passages in passages_by_text] == texts
    assert [" ".join(passages).split() for passages in passages_by_text] == [
        text.split() for text in texts
    ]


@PASSAGE_SIZES
def test_chunking_preserves_quality_features(size):
    assert (
        text_features(pa.array(TEXTS), size) == text_features(pa.array(TEXTS))
    ).all()


@PASSAGE_SIZES
def test_chunking_preserves_language_predictions(languages, size):
    expected = languages.identify(pa.array(TEXTS)).to_pylist()
    assert languages.identify(pa.array(TEXTS), size).to_pylist() == [
        *map(pytest.approx, expected)
    ]


@PASSAGE_SIZES
def test_chunking_preserves_token_ids(piece_model, size):
    texts = [text or "" for text in TEXTS]
    reference_tokenizer = SentencePieceProcessor(model_proto=piece_model.serialized)
    ids = PieceCodec(piece_model, size).encode(pa.array(texts))
    assert ids.to_pylist() == reference_tokenizer.encode(texts)


def test_peak_memory_is_bounded_for_very_long_text(languages, piece_model):
    text = pa.array([((generate_prose(1, 1_000) + "\n") * 4_000)[:20_000_000]])
    for compute in (text_features, languages.identify, PieceCodec(piece_model).encode):
        tracemalloc.start()
        compute(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 150e6, compute
