"""Exact counts of frequent word n-grams in a corpus, using Rabin-Karp fingerprints.

Nearly all n-grams are rare, so they are filtered out before being materialised as strings:

1. Texts are stored in numbered, single-language *blocks* of bounded size.
2. Polynomial prefix hashes give each n-gram in a block a fingerprint. Each distinct fingerprint is
   shuffled to its *shard* with its count and block id.
3. Each shard sums the counts and sends the frequent fingerprints back to their source blocks.
4. Each block compares their occurrences word by word and builds the actual phrases.
5. Each block emits one row of phrases and counts per shard, and the shard aggregates them.

A hash collision can only inflate a fingerprint's count, and step 4 separates the colliding n-grams.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyledger.llm.batches import build_list_array, pack_arrays, unpack_arrays
from skyledger.llm.characters import SpanHasher
from skyledger.llm.words import Words, encoded, build_translation_table, mix_hashes
from skyledger.session import (
    limit_arrow_batch_size,
    materialize,
    materialize_as_table,
    get_shuffle_partitions,
)

BLOCK_BYTES = 4 << 20
SHARD_NGRAMS = 2 << 20
UNKNOWN_LANGUAGE = "und"

# Phrases never span these punctuation marks or a line break.
_NORMALIZATION_TABLE = build_translation_table(spaces=b"\t", breaks=b".,;:!?\n\v\f\r")
_REST_OF_WORD = re.compile(rb"[^ \n]*")
_BLOCK_SCHEMA = "lang string, words long, bytes long, text binary"
_PACKED_PHRASES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "lang": pa.string(),
        "phrases": pa.string(),
        "counts": pa.binary(),
    }
)
_PHRASES_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)


class NgramCounts(NamedTuple):
    """The `count` of each frequent `phrase` per `lang`, and the number of `words` per `lang`."""

    phrases: DataFrame
    totals: DataFrame


def count_ngrams(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    fingerprint_bits: int = 32,
) -> NgramCounts:
    """Count n-grams of 1 to `max_words` words that occur at least `min_count` times in a `lang`.

    The `text` is split into segments at `.,;:!?` and line breaks, then into words at spaces and
    tabs, with A-Z lowercased. Occurrences lie within a segment and may overlap. A fingerprint is a
    shard id plus `fingerprint_bits` hash bits (at most 32). Block, shard and fingerprint sizes do
    not affect the result.

    A null language is treated as `und`, and a null text as empty. Duplicate rows are each counted,
    other columns are ignored, and empty input gives empty results. A very long text is split across
    blocks without losing any phrase, so it only needs memory for a few copies of the text.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(
        F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))).alias("lang"),
        F.make_valid_utf8("text").alias("text"),
    )
    chunked = texts.mapInArrow(
        _BlockBuilder(block_bytes, max_words - 1).blocks, _BLOCK_SCHEMA
    )
    # Materialise the blocks so that their ids stay stable if an executor is lost.
    blocks = materialize(chunked.withColumn("block", F.monotonically_increasing_id()))
    totals = materialize_as_table(
        blocks.groupBy("lang").agg(F.sum("words").alias("words"))
    )
    total_words = totals.agg(F.sum("words")).first()[0] or 0

    num_shards = max(
        math.ceil(total_words * max_words / shard_ngrams), get_shuffle_partitions(spark)
    )
    counter = _FingerprintCounter(min_count, max_words, num_shards, fingerprint_bits)
    partial_counts = blocks.mapInArrow(
        counter.tally, "shard long, block long, marks binary, counts binary"
    )
    frequent = partial_counts.groupBy("shard").applyInArrow(
        lambda rows: counter.frequent(rows), "shard long, block long, marks binary"
    )
    verified = (
        blocks.groupBy("block")
        .cogroup(frequent.groupBy("block"))
        .applyInArrow(
            lambda block, candidates: counter.verified(block, candidates),
            "shard long, lang string, phrases string, counts binary",
        )
    )
    phrase_counts = verified.groupBy("shard").applyInArrow(
        lambda rows: counter.summed(rows), "lang string, phrase string, count long"
    )
    return NgramCounts(materialize_as_table(phrase_counts), totals)


@dataclass(frozen=True)
class _BlockBuilder:
    """Packs texts into compressed blocks.

    A block owns the n-grams that start in its first `words` words. It also includes the next
    `overlap` words so that these n-grams are not truncated.
    """

    block_bytes: int
    overlap: int

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(bytearray)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), encoded(batch["text"])):
                buffers[lang] += text.translate(_NORMALIZATION_TABLE) + b"\n"
                while len(buffers[lang]) >= self.block_bytes:
                    yield self._take_block(lang, buffers[lang])
            if sum(map(len, buffers.values())) > 8 * self.block_bytes:
                yield from self._drain(buffers)
        yield from self._drain(buffers)

    def _drain(self, buffers: dict[str, bytearray]) -> Iterator[pa.RecordBatch]:
        while buffers:
            yield self._take_block(*buffers.popitem())

    def _take_block(self, lang: str, buffer: bytearray) -> pa.RecordBatch:
        overlap_start = _REST_OF_WORD.match(buffer, self.block_bytes).end()
        end = (
            re.compile(rb"(?: +[^ \n]+){0,%d}" % self.overlap)
            .match(buffer, overlap_start)
            .end()
        )
        text = bytes(buffer[:end])
        del buffer[:overlap_start]
        block = {
            "lang": lang,
            "words": len(Words(text[:overlap_start])),
            "bytes": len(text),
            "text": pa.compress(text, "zstd", asbytes=True),
        }
        return pa.RecordBatch.from_pylist([block])


@dataclass(frozen=True)
class _FingerprintCounter:
    """The fingerprint counting stages. The `marks` column holds each fingerprint's low 32 bits."""

    min_count: int
    max_words: int
    shards: int
    mark_bits: int

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row of partial counts per block and shard.

        Counts are capped at `min_count`, since shards only check that threshold.
        """
        for block in (row for batch in batches for row in batch.to_pylist()):
            fingerprints = [
                hashes for *_, hashes in self._ngrams(block, _decompress_words(block))
            ]
            fingerprints, counts = np.unique(
                np.concatenate(fingerprints), return_counts=True
            )
            counts = np.minimum(counts, self.min_count).astype(self._count_type)
            shards, sizes = np.unique(fingerprints >> 32, return_counts=True)
            columns = {
                "shard": shards,
                "block": np.full(len(shards), block["block"]),
                "marks": pack_arrays(sizes, fingerprints.astype(np.uint32)),
                "counts": pack_arrays(sizes, counts),
            }
            yield pa.record_batch(columns)

    def frequent(self, partial_counts: pa.Table) -> pa.Table:
        """Filter one shard's rows to the fingerprints that reach `min_count` across all blocks."""
        sizes, low_bits = unpack_arrays(partial_counts["marks"], np.uint32)
        _, counts = unpack_arrays(partial_counts["counts"], self._count_type)
        codes, _ = pd.factorize(low_bits)
        is_frequent = (np.bincount(codes, counts) >= self.min_count)[codes]
        filtered_sizes = np.diff(
            np.cumsum(is_frequent)[np.cumsum(sizes) - 1], prepend=0
        )
        keys = partial_counts.select(["shard", "block"])
        return keys.append_column(
            "marks", pack_arrays(filtered_sizes, low_bits[is_frequent])
        ).filter(filtered_sizes > 0)

    def verified(self, blocks: pa.Table, candidates: pa.Table) -> pa.Table:
        """Count a block's phrases whose fingerprint is in `candidates`, with one row per shard.

        One occurrence of each fingerprint represents all occurrences with the same words. Any other
        occurrence is a hash collision and is counted separately.
        """
        if not len(candidates):
            return _PACKED_PHRASES_SCHEMA.empty_table()
        (block,) = blocks.to_pylist()
        sizes, low_bits = unpack_arrays(candidates["marks"], np.uint32)
        frequent = pd.Index(
            np.repeat(candidates["shard"].to_numpy(), sizes) << 32 | low_bits
        )
        words = _decompress_words(block)
        encoded_words = words.strings().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        tables = []
        for size, starts, fingerprints in self._ngrams(block, words):
            codes = frequent.get_indexer(fingerprints)
            starts = starts[codes >= 0]
            codes = codes[codes >= 0]
            start_by_code = np.empty(len(frequent), np.intp)
            start_by_code[codes] = starts
            representatives = start_by_code[codes]
            for offset in range(size):
                is_collision = (
                    word_ids[representatives + offset] != word_ids[starts + offset]
                )
                representatives[is_collision] = starts[is_collision]
            representatives, counts = np.unique(representatives, return_counts=True)
            shards = (
                frequent.to_numpy()[codes[np.searchsorted(starts, representatives)]]
                >> 32
            )
            parts = (
                encoded_words.dictionary.take(word_ids[representatives + offset])
                for offset in range(size)
            )
            phrases = pc.binary_join_element_wise(*parts, " ")
            tables.append(
                pa.table({"shard": shards, "phrase": phrases, "count": counts})
            )
        return _by_shard(pa.concat_tables(tables), block["lang"])

    def summed(self, packed: pa.Table) -> pa.Table:
        """Sum one shard's per-block counts from `verified` and return the frequent phrases."""
        sizes, counts = unpack_arrays(packed["counts"], np.uint32)
        langs = packed["lang"].take(np.repeat(np.arange(len(sizes)), sizes))
        phrases = pc.list_flatten(pc.split_pattern(packed["phrases"], "\n"))
        unpacked = pa.table(
            [langs, phrases, counts.astype(np.int64)], schema=_PHRASES_SCHEMA
        )
        sums = unpacked.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        sums = sums.select(["lang", "phrase", "count_sum"]).rename_columns(
            _PHRASES_SCHEMA.names
        )
        return sums.filter(pc.greater_equal(sums["count"], self.min_count))

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)

    def _ngrams(
        self, block: dict, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram size with the block's start positions and fingerprints for it."""
        hasher = SpanHasher(words.hashes())
        segment_sizes = words.per_line()
        remaining_words = (
            np.repeat(np.cumsum(segment_sizes), segment_sizes) - np.arange(len(words))
        )[: block["words"]]
        lang_hash = np.uint64(xxh3_64_intdigest(block["lang"].encode()))
        for size in range(1, self.max_words + 1):
            starts = np.flatnonzero(remaining_words >= size)
            hashes = mix_hashes(hasher(starts, starts + size) + lang_hash)
            shards = (hashes >> 32) * self.shards >> 32
            yield size, starts, (
                shards << 32 | hashes & (1 << self.mark_bits) - 1
            ).view(np.int64)


def _by_shard(phrase_counts: pa.Table, lang: str) -> pa.Table:
    """Pack a block's phrases into one newline-delimited string per shard.

    This is safe because phrases never contain a line break.
    """
    phrase_counts = phrase_counts.sort_by("shard")
    shards, sizes = np.unique(phrase_counts["shard"].to_numpy(), return_counts=True)
    phrases = pc.binary_join(
        build_list_array(sizes, phrase_counts["phrase"].combine_chunks()), "\n"
    )
    counts = pack_arrays(sizes, phrase_counts["count"].to_numpy().astype(np.uint32))
    return pa.table(
        [shards, pa.repeat(lang, len(shards)), phrases, counts],
        schema=_PACKED_PHRASES_SCHEMA,
    )


def _decompress_words(block: dict) -> Words:
    return Words(pa.decompress(block["text"], block["bytes"], "zstd", asbytes=True))
