"""Removal of lines that many documents share, such as menus, footers and cookie notices.

Most lines occur once, and only their hashes are shuffled. Each hash goes through a pair of Bloom
filters: a hash already present in the first filter is added to the second. Lines that match the
second filter are duplicate candidates. Only these are shuffled and counted by their exact text, so
a false positive costs time but never removes a line.

Each filter is an array of 64-bit words, and a hash sets a few bits in a single word. The array
grows with the corpus, so it is split into shards that are built in separate tasks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyledger.llm.batches import pack_arrays, make_text_udf, unpack_arrays
from skyledger.llm.columns import let
from skyledger.llm.words import encoded
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.session import materialize_as_table

# The low bits of a hash encode four bit positions, six bits each. The rest select the word.
_PLACE_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24
_DOCUMENT_KEY = ("id", "digest")


@dataclass(frozen=True)
class BloomFilterPair:
    """The seen-once and seen-twice Bloom filters, each `words` 64-bit words long.

    A task holds `shard_words` words of each filter in memory.
    """

    words: int
    shard_words: int = 1 << 20

    def seen_twice(self, hashes: DataFrame) -> DataFrame:
        """Build both filters from the `hashes` array column and return the seen-twice filter.

        The result has one (`word`, `bits`) row per non-zero word, so its size scales with the
        number of repeated lines.
        """

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield self._filled_shard(batches)

        sharded = hashes.select("hashes").mapInArrow(
            self._by_shard, "shard long, hashes binary"
        )
        return sharded.groupBy("shard").applyInArrow(
            build_shard, "word long, bits long"
        )

    def _by_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group hashes by shard, emitting each at most twice per batch to limit skew."""
        for batch in batches:
            hashes = batch["hashes"].flatten().drop_null().to_numpy()
            hashes, counts = np.unique(hashes, return_counts=True)
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            shards = (hashes >> _WORD_SHIFT) % self.words // self.shard_words
            unique_shards, sizes = np.unique(shards, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": unique_shards,
                    "hashes": pack_arrays(sizes, hashes[np.argsort(shards)]),
                }
            )

    def _filled_shard(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        seen_once, seen_twice = np.zeros(
            (2, min(self.words, self.shard_words)), np.int64
        )
        for batch in batches:
            first_word = batch["shard"][0].as_py() * self.shard_words
            hashes, counts = np.unique(
                unpack_arrays(batch["hashes"], np.int64)[1], return_counts=True
            )
            words = (hashes >> _WORD_SHIFT) % self.words - first_word
            masks = reduce(
                np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _PLACE_SHIFTS)
            )
            is_repeat = (counts > 1) | (seen_once[words] & masks == masks)
            np.bitwise_or.at(seen_twice, words[is_repeat], masks[is_repeat])
            np.bitwise_or.at(seen_once, words, masks)
        nonzero = np.flatnonzero(seen_twice)
        return pa.record_batch(
            {"word": nonzero + first_word, "bits": seen_twice[nonzero]}
        )


def apply_bloom_filter(
    lines: DataFrame, seen_twice: DataFrame, words: int
) -> DataFrame:
    """Return the rows whose `hash` may be in `seen_twice`, a Bloom filter of `words` words."""
    word_index = F.shiftright("hash", _WORD_SHIFT) % words
    mask = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in _PLACE_SHIFTS
    )
    probed = lookup(
        lines, broadcast_if_small(seen_twice), {"word": word_index}, "inner"
    )
    return probed.where(f"(~bits & ({mask})) = 0").drop("bits")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = False,
    min_length: int = 1,
    bits_per_line: float = 16,
) -> DataFrame:
    """Remove repeated lines from `text`, adding `n_lines` (before removal) and `n_dropped`.

    Lines are split on `\\n` and compared by a normalised key: the line trimmed of ASCII whitespace,
    with A-Z lowercased. A key is repeated if it has at least `min_length` characters, occurs more
    than once, and appears in at least `min_documents` rows. All of its occurrences are removed,
    except that `keep_first` keeps the first one in the document with the smallest `doc_id`. Null
    ids sort first. `bits_per_line` sizes the Bloom filters and does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Every row counts as a
    document, and rows with the same id and text get the same result. Existing `n_lines` and
    `n_dropped` columns are overwritten; other columns pass through. Empty input gives empty output.
    Texts are never truncated, and each needs a few times its size in memory.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    join_keys = {"id": F.col("doc.doc_id"), "digest": F.xxhash64(text)}
    candidates = materialize_as_table(
        _find_duplicate_candidates(rows, join_keys, min_length, bits_per_line)
    )
    duplicates = broadcast_if_small(_confirm_duplicates(candidates, min_documents))

    lines = lookup(candidates, duplicates, same("key"), "inner").withColumn(
        "line", F.explode("lines")
    )
    if keep_first:
        lines = lines.where(
            "NOT (id <=> first_id AND digest = first_digest AND line = first_line)"
        )
    joined = lookup(rows, _group_lines_by_document(lines), join_keys)
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    updates = {
        "text": F.when(F.col("lines").isNull(), text).otherwise(
            _remove_lines(text, F.col("lines"))
        ),
        "n_lines": (F.zeroifnull(newline_count) + 1).cast("bigint"),
        "n_dropped": F.zeroifnull(F.array_size("lines")).cast("bigint"),
    }
    updated_doc = reduce(
        lambda doc, update: doc.withField(*update), updates.items(), F.col("doc")
    )
    return joined.select(updated_doc.alias("doc")).select("doc.*")


def _find_duplicate_candidates(
    rows: DataFrame, join_keys: dict[str, Column], min_length: int, bits_per_line: float
) -> DataFrame:
    """Return each document's keys flagged by the Bloom filters, with line numbers in `lines`."""

    def hash_lines(texts: pa.Array) -> pa.Array:
        hashes = [
            [
                xxh3_64_intdigest(key) >> 1 if len(key) >= min_length else None
                for key in _keys(text)
            ]
            for text in encoded(texts)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<key: string, lines: array<int>>>")
    def extract_keys(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        entries = map(_lines_by_key, encoded(texts), numbers.to_pylist())
        entry_type = pa.struct({"key": pa.string(), "lines": pa.list_(pa.int32())})
        return pa.array(list(entries), pa.list_(entry_type))

    doc_key_columns = [value.alias(name) for name, value in join_keys.items()]
    hashes = make_text_udf(hash_lines, "array<bigint>")(F.col("doc.text"))
    hashed = materialize_as_table(rows.select(*doc_key_columns, hashes.alias("hashes")))
    total_lines = hashed.agg(F.sum(F.size("hashes"))).first()[0] or 1
    filters = BloomFilterPair(math.ceil(total_lines * bits_per_line / 64))

    lines = hashed.select(*_DOCUMENT_KEY, F.posexplode("hashes").alias("line", "hash"))
    candidate_lines = apply_bloom_filter(
        lines.where("hash IS NOT NULL"), filters.seen_twice(hashed), filters.words
    )
    candidate_docs = lookup(
        rows, _group_lines_by_document(candidate_lines), join_keys, "inner"
    )
    keys = extract_keys(F.make_valid_utf8("doc.text"), "lines")
    return candidate_docs.select(*doc_key_columns, F.inline_outer(keys)).where(
        F.length("key") >= min_length
    )


def _confirm_duplicates(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Return the keys confirmed as duplicates by exact counts, each with its first occurrence."""
    location = F.struct(*_DOCUMENT_KEY, F.array_min("lines").alias("line"))
    key_stats = candidates.groupBy("key").agg(
        F.count("*").alias("documents"),
        F.sum(F.size("lines")).alias("occurrences"),
        F.min(location).alias("first"),
    )
    duplicates = key_stats.where(f"documents >= {min_documents} AND occurrences > 1")
    return duplicates.selectExpr(
        "key", *(f"first.{n} AS first_{n}" for n in (*_DOCUMENT_KEY, "line"))
    )


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    return broadcast_if_small(
        lines.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("line").alias("lines"))
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(remaining, lambda index: lines[index]), "\n")

    return let(F.split(text, "\n"), join_remaining)


def _keys(text: bytes) -> list[bytes]:
    """Return each line's key. On bytes, `lower` and `strip` are ASCII-only, as keys require."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _lines_by_key(text: bytes, numbers: list[int]) -> list[tuple[bytes, list[int]]]:
    keys, lines = _keys(text), defaultdict(list)
    for number in numbers:
        lines[keys[number]].append(number)
    return list(lines.items())
