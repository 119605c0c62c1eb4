"""Encodes texts as SentencePiece ids and decodes them again, row by row and without a shuffle.

The ids match the SentencePiece library's, with two exceptions. First, the library treats a literal
U+2581 as a space and so loses it; here it is encoded as bytes, unless the model normalises its
input anyway. Second, unigram paths whose scores differ only by rounding may be ranked differently.
"""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    CHUNK_BYTES,
    build_list_array,
    offsets,
    iter_passages,
    build_struct_array,
    make_text_udf,
)
from skyledger.llm.columns import column, unique_column_name
from skyledger.llm.viterbi import BatchedViterbi
from skyledger.llm.vocabularies import SPACE_MARK, PieceModel, read_piece_model

_WORD_START = re.compile("(?<=[^ ]) ")
_NOWHERE = re.compile("(?!)")


def encode_pieces(
    docs: DataFrame, model_path: str, *, verify: bool = False, text_column: str = "text"
) -> DataFrame:
    """Tokenise each text, adding `ids` and `n_tokens` columns. No BOS or EOS id is added.

    With `verify`, the ids are decoded again and `round_trip` reports whether the result matches the
    text. A null text has null ids, 0 tokens and passes the round trip; an empty text has no ids.
    Existing columns with these names are overwritten; other columns and duplicate rows are kept.
    Empty input gives empty output. Texts are processed a passage at a time without truncation, and
    each only needs memory for a few copies of the text and its ids.
    """
    fields = {"ids": "array<int>", "n_tokens": "int"}
    if verify:
        fields["round_trip"] = "boolean"
    initial_codec = PieceCodec(read_piece_model(model_path))
    # Python workers reuse broadcasts across tasks, which preserves the codec's cached Viterbi steps.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> pa.StructArray:
        codec = worker_cache.value.setdefault("codec", initial_codec)
        result = {"ids": codec.encode(texts)}
        result["n_tokens"] = result["ids"].value_lengths().fill_null(0)
        if verify:
            result["round_trip"] = pc.equal(
                codec.decode(result["ids"]), texts
            ).fill_null(True)
        return build_struct_array(**result)

    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in fields.items()
    )
    temp_column = unique_column_name(docs, "encoded")
    return (
        docs.withColumn(
            temp_column, make_text_udf(encode, return_schema)(column(text_column))
        )
        .withColumns({name: F.col(temp_column)[name] for name in fields})
        .drop(temp_column)
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Decode each row's ids into `text_column`, keeping all other columns.

    A null array decodes to null. Control ids produce no text, a null or out-of-vocabulary id
    decodes to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = PieceCodec(read_piece_model(model_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn(text_column, decode(column(ids_column)))


class PieceCodec:
    """Encodes and decodes Arrow columns. Caches are built lazily in the task that uses them."""

    def __init__(self, model: PieceModel, passage_size: int = CHUNK_BYTES):
        self._model = model
        self._passage_size = passage_size
        self._spellings = pa.array(model.spellings, pa.binary())
        # If no piece spans a word boundary, all Viterbi paths converge at the start of each word.
        self._words_are_apart = not any(
            " " in piece.lstrip(" ") for piece in model.pieces
        )
        self._lanes = self._normalizer = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        self._lanes = self._lanes or BatchedViterbi(self._model)
        normalized = [
            self._normalized(text) if text else "" for text in texts.to_pylist()
        ]
        boundary = _WORD_START if self._words_are_apart else _NOWHERE
        id_buffer = array("i")
        counts = np.zeros(len(normalized), np.int64)
        for row_indices, passages in iter_passages(
            normalized, boundary, self._passage_size
        ):
            counts[row_indices] += self._encode_onto(id_buffer, passages)
        ids = np.frombuffer(id_buffer, np.int32)
        bounds = offsets(counts)

        if not self._model.byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            is_unknown = ids == self._model.unknown_id
            repeats = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, bounds
            )
            ids = np.delete(ids, repeats)
            bounds = bounds - np.searchsorted(repeats, bounds)
        return build_list_array(np.diff(bounds), pa.array(ids), texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._model.unknown_id,
        )
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        text_bytes = pc.binary_join(
            build_list_array(sizes, self._spellings.take(valid_ids), ids.is_null()), b""
        )
        dummy_prefix = b" " * self._model.adds_space
        texts = [
            (
                None
                if text is None
                else text.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for text in text_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _encode_onto(self, id_buffer: array, passages: list[str]) -> np.ndarray:
        """Append the ids of normalised passages to `id_buffer` and return their token counts."""
        if max(map(len, passages)) > 2 * self._passage_size:
            # Stream passages that could not be split, to avoid allocating intermediate arrays.
            ends = [len(id_buffer)]
            for passage in passages:
                id_buffer.extend(self._lanes.viterbi.stream(passage))
                ends.append(len(id_buffer))
            return np.diff(ends)

        code_points = np.frombuffer("".join(passages).encode("utf-32-le"), np.uint32)
        bounds = offsets([len(passage) for passage in passages])
        is_start = np.zeros(len(code_points) + 1, bool)
        is_space = code_points == ord(" ")
        is_start[1:-1] = is_space[1:] & ~is_space[:-1] & self._words_are_apart
        is_start[bounds] = True
        starts = np.flatnonzero(is_start[:-1])
        ids, counts = self._lanes.encode(code_points, starts)
        id_buffer.frombytes(ids.tobytes())
        return np.diff(offsets(counts)[np.searchsorted(starts, bounds)])

    def _normalized(self, text: str) -> str:
        model = self._model
        if not model.rewrites_text:
            return " " * model.adds_space + text
        if self._normalizer is None:
            self._normalizer = sentencepiece.SentencePieceProcessor(
                model_proto=model.serialized
            )
        return self._normalizer.normalize(text).replace(SPACE_MARK, " ")
