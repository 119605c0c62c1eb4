"""Word-based language identification with backoff to shorter character n-grams.

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known n-grams, using the highest order that has a match. See Jauhiainen et al.,
"HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    CHUNK_BYTES,
    expand_ranges,
    offsets,
    iter_passages,
    pieces,
    runs,
    build_struct_array,
    make_text_udf,
)
from skyledger.llm.characters import CodePoints, SpanHasher, distinct
from skyledger.llm.columns import column, unique_column_name
from skyledger.operators.joins import broadcast_if_small
from skyledger.session import limit_arrow_batch_size, materialize

UNDETERMINED = "und"

# An n-gram's order is its length. Order 0 is reserved for whole words.
_WORD = 0
# Safe split points for long texts: whitespace, digits and common punctuation.
_WORD_SEPARATOR = re.compile(r"[\s!-@、。，]")


@dataclass(frozen=True)
class LanguageModel:
    """A sparse (CSR) matrix of per-language weights for hashed words and n-grams.

    The entries for `keys[i]` are the slice `starts[i]:starts[i + 1]` of `users` (language indices)
    and `worth` (weights).
    """

    languages: list[str]
    longest_gram: int
    keys: pd.Index
    starts: np.ndarray
    users: np.ndarray
    worth: np.ndarray

    def identify(
        self, texts: pa.Array, passage_size: int = CHUNK_BYTES
    ) -> pa.StructArray:
        """Return the `lang_pred` and `score` for each text."""
        num_texts = len(texts)
        if not self.languages:
            return build_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, num_texts), score=np.zeros(num_texts)
            )
        sums = np.zeros((len(self.languages) + 2, num_texts))
        has_letter = np.zeros(num_texts, bool)
        for rows, words in _words_by_passage(texts, passage_size):
            word_scores, is_known = self._word_worth(words)
            characters = words.characters
            text_indices = characters.texts_of(words.all_starts)
            for total, values in zip(
                sums, [*word_scores, is_known, np.ones_like(is_known)]
            ):
                total[rows] += np.bincount(
                    text_indices, values[words.numbers], len(characters.lengths)
                )
            is_letter = characters.mapped(str.isalpha, bool)
            has_letter[rows] |= np.logical_or.reduceat(
                is_letter, characters.bounds[:-1]
            )

        word_counts = np.maximum(sums[-1], 1)
        # Words in a text are highly correlated, so use sqrt(n) as the effective sample size.
        logits = sums[:-2] / np.sqrt(word_counts)
        known_ratio = sums[-2] / word_counts
        confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        label_indices = np.where(has_letter, logits.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return build_struct_array(
            lang_pred=labels.take(label_indices),
            score=confidence * known_ratio * has_letter,
        )

    def _word_worth(self, words: "_Words") -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's per-language scores and whether any feature matched."""
        num_words = len(words.starts)
        scores = np.zeros((len(self.languages), num_words))
        is_known = np.zeros(num_words, bool)
        for order in (_WORD, *range(self.longest_gram, 0, -1)):
            word_ids, keys = words.features(order, np.flatnonzero(~is_known))
            rows = self.keys.get_indexer(keys)
            word_ids = word_ids[rows >= 0]
            rows = rows[rows >= 0]
            match_counts = np.bincount(word_ids, minlength=num_words)
            feature_indices, entries = expand_ranges(
                self.starts[rows], self.starts[rows + 1] - self.starts[rows]
            )
            entry_word_ids = word_ids[feature_indices]
            flat_indices = self.users[entries] * num_words + entry_word_ids
            np.add.at(
                scores.ravel(),
                flat_indices,
                self.worth[entries] / match_counts[entry_word_ids],
            )
            is_known |= match_counts > 0
        return scores, is_known


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 8_000,
    longest_gram: int = 4,
    unseen_frequency: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit word and n-gram frequencies on the full text of at most `max_rows` labelled documents.

    The sample is balanced across languages; a language below its quota contributes all its rows.
    Rows are deduplicated by id and label, keeping the minimum text. Rows with a null label are
    dropped; if no rows remain, the model has no languages.

    A feature not observed in a language is assigned `unseen_frequency`. Rarer features would score
    no higher and are pruned, so the model has at most `1 / unseen_frequency` entries per language
    and n-gram order, regardless of text length.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        F.xxhash64(column(id_column)).alias("draw"),
        column(label_column).cast("string").alias("language"),
        F.make_valid_utf8(column(text_column)).alias("text"),
    ).where("language IS NOT NULL")
    counts = materialize(
        _balanced_sample(labelled, max_rows)
        .mapInArrow(
            partial(_count_features, longest_gram),
            "language string, order bigint, key bigint, count double",
        )
        .groupBy("language", "order", "key")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language", "order").agg(F.sum("count").alias("total"))
    weight = F.log(F.col("count") / F.col("total")) - math.log(unseen_frequency)
    entries = (
        counts.join(F.broadcast(totals), ["language", "order"])
        .select("key", "language", weight.alias("worth"))
        .where("worth > 0")
        .toArrow()
        .sort_by([("key", "ascending"), ("language", "ascending")])
    )
    languages = sorted(entries["language"].unique().to_pylist())
    language_indices = pc.index_in(
        entries["language"], pa.array(languages, pa.string())
    )
    keys, entry_counts = np.unique(entries["key"].to_numpy(), return_counts=True)
    return LanguageModel(
        languages,
        longest_gram,
        pd.Index(keys),
        offsets(entry_counts),
        language_indices.to_numpy().astype(np.int64),
        entries["worth"].to_numpy(),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, classifying each row's full text independently.

    The score is the predicted language's probability among the model's languages, multiplied by
    the fraction of words with a known feature. Null texts and texts without letters get `und` with
    score 0, as do all texts if the model has no languages. Ties are broken alphabetically.

    Existing columns with these two names are overwritten; other columns and duplicate rows are
    preserved. Empty input returns an empty DataFrame. Texts are processed passage by passage
    without truncation, so memory use scales with the longest span that has no whitespace, digits
    or punctuation.
    """
    prediction_column = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(prediction_column, _predict_language(model, text_column))
        .withColumns(
            {name: F.col(prediction_column)[name] for name in ("lang_pred", "score")}
        )
        .drop(prediction_column)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring at least `min_score` in one of `languages` (default: any), unchanged."""
    prediction = _predict_language(model, text_column)
    is_allowed = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    return make_text_udf(model.identify, "lang_pred string, score double")(
        column(text_column)
    )


def _balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample rows roughly round-robin across languages, shuffling only the sampled texts.

    A row's hash, scaled by its language's row count, approximates its rank within that language.
    """
    id_hashes = materialize(labelled.select("language", "draw").distinct())
    language_counts = broadcast_if_small(id_hashes.groupBy("language").count())
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    ranks = (
        id_hashes.join(language_counts, "language")
        .select(approx_rank.alias("place"))
        .orderBy("place")
    )
    rank_cutoff = ranks.limit(max_rows).agg(F.max("place")).first()[0]
    sampled = labelled.join(language_counts, "language").where(
        approx_rank <= F.lit(rank_cutoff)
    )
    deduplicated = sampled.groupBy("language", "draw").agg(F.min("text").alias("text"))
    return deduplicated.select("language", "text")


def _count_features(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            groups = (
                _words_by_passage(chunk, 1 << 20) for chunk in pieces(texts, 1 << 20)
            )
            for _, words in chain.from_iterable(groups):
                word_counts = np.bincount(words.numbers)
                for order in range(longest_gram + 1):
                    word_ids, keys = words.features(order, np.arange(len(word_counts)))
                    key_ids, unique_indices = distinct(keys)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(unique_indices)),
                            "order": np.full(len(unique_indices), order),
                            "key": keys[unique_indices],
                            "count": np.bincount(key_ids, word_counts[word_ids]).astype(
                                float
                            ),
                        }
                    )


def _words_by_passage(
    texts: pa.Array, passage_size: int
) -> Iterator[tuple[slice, "_Words"]]:
    for rows, passages in iter_passages(
        texts.fill_null("").to_pylist(), _WORD_SEPARATOR, passage_size
    ):
        yield rows, _Words(passages)


def _normalize_char(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark; map all else to a space."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


class _Words:
    """A batch of tokenized texts. `numbers` maps each token to its distinct-word index."""

    def __init__(self, texts: list[str]):
        self.characters = CodePoints(texts)
        normalized = self.characters.mapped(_normalize_char, np.uint64)
        self._hashes = SpanHasher(normalized)
        self.all_starts, all_ends = runs(normalized != ord(" "))
        self.numbers, unique_indices = distinct(self._hashes(self.all_starts, all_ends))
        self.starts = self.all_starts[unique_indices]
        self.ends = all_ends[unique_indices]

    def features(
        self, order: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash key of each feature of the given distinct words.

        N-grams of two or more characters include the spaces padding the word.
        """
        padding = int(order > 1)
        starts = self.starts[word_ids] - padding
        ends = self.ends[word_ids] + padding
        if order != _WORD:
            parent_indices, starts = expand_ranges(
                starts, np.maximum(ends - starts - order + 1, 0)
            )
            word_ids = word_ids[parent_indices]
            ends = starts + order
        return word_ids, (self._hashes(starts, ends) + np.uint64(order)).view(np.int64)
