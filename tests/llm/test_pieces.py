import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.corpus import PIECE_MODEL
from skyledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from skyledger.llm.queries import piece_ids
from skyledger.llm.viterbi import StreamingViterbi
from skyledger.llm.vocabularies import read_piece_model, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_prose,
    read_parquet_rows,
    table,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(read_piece_model(path))


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write a small unigram model with cross-word pieces and no byte fallback; return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    vocab = "▁ a b c aa ab bc ca ▁a ▁ab abc aaa cab b▁a ▁c▁ abca".split()
    normal_pieces = [
        serialize_piece(text, -rng.randint(8, 40) / 4, 1) for text in vocab
    ]
    model_path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    model_path.write_bytes(
        b"".join(
            [
                serialize_piece("<unk>", 0, 2),
                serialize_piece("<s>", 0, 3),
                *normal_pieces,
            ]
        )
    )
    return str(model_path)


def test_corpus_token_ids_match_sentencepiece_and_round_trip(spark, small_dir, library):
    texts = [row["text"] for row in read_parquet_rows(small_dir, "documents")]
    rows = collect_sorted(piece_ids(spark, small_dir))
    assert [row["ids"] for row in rows] == library.encode(texts, num_threads=1)
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)


@settings(deadline=None, max_examples=300)
@given(text=st.text("aeinrst  =-*\n\r.é漢😀") | st.text())
def test_arbitrary_text_round_trips(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert codec.decode(ids).to_pylist() == [text]
    assert "▁" in text or ids[0].as_py() == library.encode(text)


def test_unigram_segmentation_matches_sentencepiece(unigram_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbc  xy", k=rng.randint(0, 60))) for _ in range(400)
    ]
    texts += ["a" * size + "b" for size in (5_000, 5_001, 5_002)]
    ids = PieceCodec(read_piece_model(unigram_path)).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=unigram_path).encode(
        texts
    )


@pytest.mark.parametrize(
    "text", [generate_prose(1, 2_000).replace(" ", ""), "a" * 5_000, " " * 5_000]
)
def test_streaming_viterbi_emits_ids_with_bounded_lookahead(path, text):
    model = read_piece_model(path)
    consumed_chars = []
    committed_length = 0
    max_piece_length = max(map(len, model.pieces))
    for token_id in StreamingViterbi(model).stream(
        consumed_chars.append(c) or c for c in text
    ):
        assert len(consumed_chars) - committed_length <= 4 * max_piece_length
        committed_length += len(model.spellings[token_id])
    assert committed_length == len(text)


def test_edge_case_duplicate_and_very_long_texts_round_trip_in_spark(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "twice",
        "twice",
        generate_prose(1, 100_000),
        "x" * 200_000,
    ]
    docs = documents(spark, texts).withColumns(
        {"ids": F.lit("old"), "encoded": F.lit(1)}
    )
    encoded_df = encode_pieces(docs, path, verify=True)
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "ids",
        "encoded",
        "n_tokens",
        "round_trip",
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)
    rows = collect_sorted(decode_pieces(encoded_df.drop("text"), path))
    assert [row["text"] for row in rows] == texts
    assert all(row["round_trip"] for row in rows)
    assert [(row["ids"], row["n_tokens"]) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert decode_pieces(encode_pieces(docs.limit(0), path), path).count() == 0


def test_decodes_control_tokens_invalid_ids_and_incomplete_utf8(spark, path, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        [1, *word_ids, 2],
        [*word_ids, None],
        [*word_ids, -5],
        [*word_ids, 10**6],
        [*word_ids, lead_byte_id],
    ]
    decoded_df = decode_pieces(
        table(spark, enumerate(rows), "doc_id int, ids array<int>"), path
    )
    assert [row["text"] for row in collect_sorted(decoded_df)] == [
        "word",
        *["word ⁇ "] * 3,
        "word�",
    ]


def test_rejects_unsupported_model_type(path, tmp_path):
    word_model_path = tmp_path / "word.model"
    word_model_path.write_bytes(Path(path).read_bytes() + bytes([0x12, 2, 0x18, 3]))
    with pytest.raises(ValueError, match="no unigram or BPE"):
        read_piece_model(str(word_model_path))


def test_transition_table_overflow_preserves_token_ids(path, library, monkeypatch):
    monkeypatch.setattr("skyledger.llm.viterbi._TABLE_BITS", 7)
    small_table_codec = PieceCodec(read_piece_model(path))
    for texts in (
        [generate_prose(1, 300), ""],
        [""],
        [generate_prose(2, 300), "=" * 70 + " end"],
    ):
        assert small_table_codec.encode(pa.array(texts)).to_pylist() == library.encode(
            texts
        )
