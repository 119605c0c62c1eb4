"""Score document quality with an additive model over document-level text statistics.

The features capture text structure rather than vocabulary, so the model is language-agnostic.
"""

import re
import unicodedata
from array import array
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.additive import AdditiveModel, BoostingParams, fit_additive
from skyledger.llm.batches import (
    CHUNK_BYTES,
    build_list_array,
    offsets,
    iter_passages,
    runs,
    make_text_udf,
)
from skyledger.llm.characters import HASH_MULTIPLIER, CodePoints, SpanHasher, distinct
from skyledger.llm.columns import column

FEATURES = (
    "characters",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "doubled_character_share",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "finished_line_share",
    "distinct_line_share",
    "distinct_line_character_share",
)

_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
# Common prose punctuation in Latin, East Asian, Arabic and Indic scripts.
_PROSE_PUNCTUATION = ".,;:!?'\"()-…‘’“”«»¿¡。、，！？،؟।"
_WHITESPACE = re.compile(r"\s")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit a quality model on at most `max_rows` labelled documents, sampled by id hash.

    `FEATURES` are extracted on the executors, so no text is collected to the driver. Labels other
    than 0 and 1, null ids, and labels with no matching document are dropped, and rows are
    deduplicated. If no valid labels remain, the model scores every document 0.5.
    """
    label_df = labels.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    )
    text_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    valid_df = (
        label_df.where("label IN (0, 1)")
        .join(text_df.select("id"), "id", "semi")
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    features_udf = make_text_udf(_extract_feature_arrays, "array<double>")
    examples = (
        text_df.join(F.broadcast(sample_df), "id")
        .select("id", "label", features_udf(F.col("text")).alias("features"))
        .distinct()
        .orderBy(F.xxhash64("id"), "label", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_additive(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy(), boosting
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Scores depend only on the row's text, so there is no shuffle and identical texts get the same
    score. Null text is treated as empty. Existing `score` and `predicted` columns are overwritten;
    other columns are preserved. Empty input returns an empty DataFrame. Long texts are never
    truncated: they are split into passages at whitespace, and words are retained only as hashes
    between passages.
    """
    predict = make_text_udf(
        lambda texts: pa.array(model.probability(text_features(texts))), "double"
    )
    scored_df = docs.withColumn("score", predict(column(text_column)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def term_importances(model: AdditiveModel) -> dict[tuple[str, ...], float]:
    """Return the log-odds range of each feature or feature pair, in descending order."""
    importances = {
        tuple(FEATURES[index] for index in term): float(np.ptp(table))
        for term, table in model.tables.items()
    }
    return dict(sorted(importances.items(), key=lambda item: -item[1]))


def text_features(texts: pa.Array, passage_size: int = CHUNK_BYTES) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. A ratio with a zero denominator is 0."""
    texts = texts.fill_null("")
    counts, word_hashes = defaultdict(lambda: np.zeros(len(texts))), array("Q")
    for rows, passages in iter_passages(texts.to_pylist(), _WHITESPACE, passage_size):
        code_points = CodePoints(passages)
        char_classes = code_points.mapped(_kind, np.uint8)
        word_counts, max_word_lengths, hashes = _word_counts(code_points, char_classes)
        for name, values in (
            _character_counts(code_points, char_classes) | word_counts
        ).items():
            counts[name][rows] += values
        counts["longest_word"][rows] = np.maximum(
            counts["longest_word"][rows], max_word_lengths
        )
        word_hashes.frombytes(hashes.tobytes())
    counts |= _repetition_counts(
        np.frombuffer(word_hashes, np.uint64), counts["words"].astype(int)
    )
    counts |= _line_counts(texts)

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    features = {
        "characters": counts["characters"],
        "letter_share": ratio("letters", "characters"),
        "capital_share": ratio("capitals", "letters"),
        "digit_share": ratio("digits", "characters"),
        "punctuation_share": ratio("marks", "characters"),
        "symbol_share": ratio("symbols", "characters"),
        "doubled_character_share": ratio("doubled", "characters"),
        "mean_word_length": ratio("word_characters", "words"),
        "longest_word": counts["longest_word"],
        "short_word_share": ratio("short_words", "words"),
        "plain_word_share": ratio("plain_words", "words"),
        "distinct_word_share": ratio("distinct_words", "words"),
        "top_word_share": ratio("top_word", "words"),
        "echoed_word_share": ratio("echoes", "words"),
        "distinct_trigram_share": 1 - ratio("repeated_trigrams", "trigrams"),
        "words_per_line": ratio("words", "lines"),
        "finished_line_share": ratio("finished_lines", "lines"),
        "distinct_line_share": ratio("distinct_lines", "lines"),
        "distinct_line_character_share": ratio(
            "distinct_line_characters", "line_characters"
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return build_list_array(
        [len(FEATURES)] * len(texts), pa.array(text_features(texts).ravel())
    )


def _kind(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


def _character_counts(
    code_points: CodePoints, char_classes: np.ndarray
) -> dict[str, np.ndarray]:
    def count(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, code_points.bounds[:-1], dtype=np.int32)

    uppercase_counts = count(char_classes == _CAPITAL)
    return {
        "characters": code_points.lengths,
        "letters": uppercase_counts + count(char_classes == _LETTER),
        "capitals": uppercase_counts,
        "digits": count(char_classes == _DIGIT),
        "marks": count(char_classes == _PUNCTUATION),
        "symbols": count(char_classes == _SYMBOL),
        "doubled": count(
            (code_points.points == np.roll(code_points.points, 1))
            & (char_classes != _SPACE)
        ),
    }


def _word_counts(
    code_points: CodePoints, char_classes: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return per-passage word counts and maximum word lengths, plus the hash of every word."""
    starts, ends = runs(char_classes != _SPACE)
    text_ids = code_points.texts_of(starts)
    lengths = ends - starts
    n_texts = len(code_points.lengths)
    is_plain = (char_classes[starts] <= _CAPITAL) & (char_classes[ends - 1] == _LETTER)
    counts = {
        "words": np.bincount(text_ids, None, n_texts),
        "word_characters": np.bincount(text_ids, lengths, n_texts),
        "short_words": np.bincount(text_ids, is_plain & (lengths <= 3), n_texts),
        "plain_words": np.bincount(text_ids, is_plain, n_texts),
    }
    max_word_lengths = np.zeros(n_texts, lengths.dtype)
    np.maximum.at(max_word_lengths, text_ids, lengths)
    hashes = SpanHasher(code_points.points)(starts, ends)
    return counts, max_word_lengths, hashes ^ (hashes >> np.uint64(29))


def _repetition_counts(
    word_hashes: np.ndarray, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Count word and trigram repeats per text. Sorts each text's `word_hashes` slice in place."""
    trigram_hashes = word_hashes[:-2] * np.uint64(HASH_MULTIPLIER)
    trigram_hashes += word_hashes[1:-1]
    trigram_hashes *= np.uint64(HASH_MULTIPLIER)
    trigram_hashes += word_hashes[2:]

    def count_repeats(start: int, end: int) -> tuple[int, ...]:
        if start == end:
            return 0, 0, 0, 0, 0
        words = word_hashes[start:end]
        trigrams = trigram_hashes[start : max(end - 2, start)]
        n_adjacent = np.count_nonzero(words[1:] == words[:-1])
        words.sort()
        trigrams.sort()
        (edges,) = np.concatenate(([True], words[1:] != words[:-1], [True])).nonzero()
        n_repeated = np.count_nonzero(trigrams[1:] == trigrams[:-1])
        return (
            n_adjacent,
            len(edges) - 1,
            (edges[1:] - edges[:-1]).max(),
            len(trigrams),
            n_repeated,
        )

    names = ("echoes", "distinct_words", "top_word", "trigrams", "repeated_trigrams")
    rows = [
        count_repeats(*bounds) for bounds in pairwise(offsets(word_counts).tolist())
    ]
    return dict(zip(names, np.reshape(rows, (-1, len(names))).T))


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return line statistics for each text, ignoring empty lines."""
    line_lists = pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    lines = line_lists.flatten()
    text_ids = line_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    is_punctuated = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list(_PROSE_PUNCTUATION))
    )
    _, unique_idx = distinct(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    n_texts = len(texts)
    return {
        "lines": np.bincount(text_ids, lengths > 0, n_texts),
        "line_characters": np.bincount(text_ids, lengths, n_texts),
        "finished_lines": np.bincount(text_ids, np.asarray(is_punctuated), n_texts),
        "distinct_lines": np.bincount(
            text_ids[unique_idx], lengths[unique_idx] > 0, n_texts
        ),
        "distinct_line_characters": np.bincount(
            text_ids[unique_idx], lengths[unique_idx], n_texts
        ),
    }
