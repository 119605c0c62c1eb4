"""Detect benchmark passages in training documents and remove the contaminated documents.

Each task groups its documents into shards of a few megabytes, builds a suffix array over the words
of each shard, and binary-searches it for every suffix of every benchmark item. Words are compared
exactly, and no document text is shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

import pickle
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    build_list_array,
    offsets,
    rebatch_by_size,
    runs,
    build_struct_array,
    make_text_udf,
)
from skyledger.llm.columns import column, unique_column_name
from skyledger.llm.suffixes import find_maximal_matches, build_suffix_array
from skyledger.operators.joins import broadcast_if_small
from skyledger.session import limit_arrow_batch_size, materialize

_SEARCH_RESULT_SCHEMA = (
    "struct<n_words: bigint, hit: array<struct<doc_word: bigint, length: bigint>>, matches: array<"
    "struct<doc_word: bigint, length: bigint, item_id: string, item_word: bigint, count: bigint>>>"
)
_BLOCKS_PER_TASK = 4

# Translation table that maps word bytes to lowercase and all other bytes to 0.
_WORD_BYTES = re.sub(rb"[^0-9a-z\x80-\xff]", b"\0", bytes(range(256)).lower())


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with the benchmark `items` (`item_id`, `text`).

    A match is a verbatim passage of at least `window` words, or a shorter item in full. Returns
    the id column and:

    - `matches`: the longest match per item (the first one on ties) as `doc_word`, `length`,
      `item_id` and `item_word`, with zero-based word offsets, plus the item's total match `count`;
    - `longest_match`: the maximum match length, or 0;
    - `n_words` and `n_hit`: the word count, and the number of words covered by a match;
    - `item_ids`: the matched item ids, as sorted strings;
    - `contaminated`: whether `n_hit` is nonzero and at least `min_percent` of `n_words`.

    Null and empty texts have no words, in either input. An item with a null id counts towards
    `n_hit` but is omitted from `item_ids`, and items that share an id are listed once. Documents
    are deduplicated by id and text, with null treated as a regular id. Other columns are ignored,
    and empty inputs produce no matches. Texts are never truncated, and even for highly repetitive
    text, memory scales with the number of words plus items rather than their product.

    Documents are scanned once, and each suffix array is built once. A benchmark of at most
    `block_bytes` is shipped in the task closure. A larger one stays distributed: the suffix arrays
    are materialized in the shared directory and cross-joined with blocks of about that size.
    """
    texts = docs.select(
        column(id_column).alias("id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
        column(text_column).alias("text"),
    )
    items = items.selectExpr(
        "string(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.where("text IS NOT NULL").distinct()
    size = (
        items.selectExpr(
            "sum(8L + octet_length(concat_ws('', item_id, text)))"
        ).first()[0]
        or 0
    )
    if size <= block_bytes:
        results = _search_single_block(texts, items, window, max(shard_bytes, size))
    else:
        items = items.repartition(size // (block_bytes * _BLOCKS_PER_TASK) + 1)
        results = _search_multi_block(
            texts, items, window, max(shard_bytes, block_bytes), block_bytes
        )

    merge_exprs = (
        F.sort_array(F.flatten(F.collect_set(name))).alias(name)
        for name in ("hit", "matches")
    )
    merged = results.groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"), *merge_exprs
    )
    return merged.withColumn("n_hit", _count_covered_words(F.col("hit"))).select(
        F.col("id").alias(id_column),
        "n_words",
        "n_hit",
        F.expr(
            "array_sort(array_distinct(array_compact(matches.item_id))) AS item_ids"
        ),
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated"),
        F.expr("coalesce(array_max(matches.length), 0) AS longest_match"),
        "matches",
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows of `docs` whose id `find_contamination` flags, leaving the rest unchanged.

    Rows with the same id, including null, are kept or dropped together. Clean duplicates are kept.
    """
    report = find_contamination(docs, items, id_column=id_column, **options)
    join_key = unique_column_name(docs, "spoilt")
    flagged_ids = broadcast_if_small(
        report.where("contaminated").select(column(id_column).alias(join_key))
    )
    return docs.join(
        flagged_ids, column(id_column).eqNullSafe(F.col(join_key)), "left_anti"
    )


def summarize_leaked_items(report: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return each matched item's longest match and its location from a `find_contamination` report.

    `n_matches` is the item's total match count. Ties go to the earliest match in the corpus.
    """
    matches = report.select(column(id_column).alias("id"), F.inline("matches"))
    longest_match = F.min(
        F.struct(-F.col("length"), "id", "doc_word", "item_word", "length")
    )
    return (
        matches.groupBy("item_id")
        .agg(F.sum("count").alias("n_matches"), longest_match.alias("best"))
        .select(
            "item_id",
            "n_matches",
            "best.length",
            "best.item_word",
            "best.id",
            "best.doc_word",
        )
        .withColumnRenamed("id", id_column)
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start offset."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["doc_word"] + span["length"])
        newly_covered = end - F.greatest(acc["end"], span["doc_word"])
        return F.struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    return F.aggregate(spans, F.expr("struct(0L AS words, 0L AS end)"), add_span)[
        "words"
    ]


def _search_single_block(
    texts: DataFrame, items: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Search for a benchmark that fits in one block, within the tasks that scan the documents."""
    block = _BenchmarkBlock(
        window, *(values.combine_chunks() for values in items.toArrow().columns)
    )

    def search_batch(batch: pa.Array) -> pa.StructArray:
        return _DocumentShard(batch, block.vocabulary).search(block)

    result = make_text_udf(search_batch, _SEARCH_RESULT_SCHEMA, shard_bytes)(
        F.col("text")
    )
    return texts.withColumn("found", result).select("id", "text_hash", "found.*")


def _search_multi_block(
    texts: DataFrame, items: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> DataFrame:
    """Search for a benchmark of any size, returning a row per document plus one per matched block.

    Each task holds a few materialized blocks and streams the materialized shards in a nested loop
    join. Neither side is shuffled or broadcast.
    """
    limit_arrow_batch_size(texts.sparkSession)
    key_schema = f"id {texts.schema['id'].dataType.simpleString()}, text_hash bigint"
    shards = materialize(
        texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
            partial(_build_shards, shard_bytes),
            f"documents array<struct<{key_schema}, n_words bigint>>, shard binary",
        )
    )
    blocks = items.mapInArrow(
        partial(_build_blocks, window, block_bytes), "block binary"
    )
    pairs = shards.crossJoin(materialize(blocks).hint("shuffle_replicate_nl"))
    matched = pairs.mapInArrow(
        _search_shard_block_pairs, f"{key_schema}, found {_SEARCH_RESULT_SCHEMA}"
    )
    return matched.select("id", "text_hash", "found.*").unionByName(
        shards.select(F.inline("documents")), allowMissingColumns=True
    )


def _build_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, shard_bytes):
        shard = _DocumentShard(batch["text"])
        documents = build_struct_array(
            id=batch["id"], text_hash=batch["text_hash"], n_words=shard.counts
        )
        yield pa.record_batch(
            {
                "documents": build_list_array([len(batch)], documents),
                "shard": [shard.to_bytes()],
            }
        )


def _build_blocks(
    window: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, block_bytes):
        yield pa.record_batch(
            {"block": [_BenchmarkBlock(window, *batch.columns).to_bytes()]}
        )


def _search_shard_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for documents, shard, block in zip(*batch.columns):
            results = _DocumentShard.from_bytes(shard).search(
                _BenchmarkBlock.from_bytes(block)
            )
            ids, hashes, _ = documents.values.flatten()
            result_batch = pa.record_batch(
                {"id": ids, "text_hash": hashes, "found": results}
            )
            yield result_batch.filter(
                pc.greater(results.field("matches").value_lengths(), 0)
            )


class _EncodedTexts:
    """Texts encoded as one-based vocabulary ids, with a 0 separator after each text.

    The vocabulary is built from the texts unless one is given. Out-of-vocabulary words also get 0.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None):
        words, self.counts = _tokenize(texts)
        self.vocabulary = (
            words.unique().drop_null() if vocabulary is None else vocabulary
        )
        self.numbers = np.insert(self.numbers_of(words)[::2], np.cumsum(self.counts), 0)
        self.starts = offsets(self.counts + 1)

    def numbers_of(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, serialized: pa.BinaryScalar):
        instance = cls.__new__(cls)
        vars(instance).update(pickle.loads(serialized.as_buffer()))
        return instance


class _BenchmarkBlock(_EncodedTexts):
    """A batch of benchmark items encoded as search queries."""

    def __init__(self, window: int, ids: pa.Array, texts: pa.Array):
        super().__init__(texts)
        # Copy the ids, because pickling a slice would serialize its entire parent batch.
        self.ids = pa.concat_arrays([ids]).cast(pa.string())
        self.needed = np.minimum(self.counts, window)


class _DocumentShard(_EncodedTexts):
    """A batch of documents indexed by a word-level suffix array."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None):
        super().__init__(texts, vocabulary)
        self._order = build_suffix_array(self.numbers).astype(np.int32)

    def search(self, block: _BenchmarkBlock) -> pa.StructArray:
        """Return each document's `n_words`, covered spans (`hit`) and longest `matches`."""
        query_ids = block.numbers
        if block.vocabulary is not self.vocabulary:
            query_ids = np.insert(self.numbers_of(block.vocabulary), 0, 0)[query_ids]
        min_lengths = np.repeat(block.needed, block.counts + 1)
        match_ends = np.zeros(len(self.numbers), np.int64)
        partials = [np.zeros((6, 0), np.int64)]
        for batch in find_maximal_matches(
            self.numbers, self._order, query_ids, min_lengths
        ):
            np.maximum.at(match_ends, batch.training, batch.training + batch.length)
            doc = self.texts_at(batch.training)
            item = block.texts_at(batch.test)
            fields = [
                doc,
                item,
                -batch.length,
                batch.training,
                batch.test,
                np.ones_like(doc),
            ]
            partials.append(_reduce_matches_by_pair(np.stack(fields)))
            if len(partials) > 16:
                partials = [_reduce_matches_by_pair(np.hstack(partials))]

        doc, item, neg_length, doc_pos, item_pos, count = _reduce_matches_by_pair(
            np.hstack(partials)
        )
        matches = build_struct_array(
            doc_word=doc_pos - self.starts[doc],
            length=-neg_length,
            item_id=block.ids.take(item),
            item_word=item_pos - block.starts[item],
            count=count,
        )
        starts, ends = runs(
            np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        )
        span_docs = self.texts_at(starts)
        spans = build_struct_array(
            doc_word=starts - self.starts[span_docs], length=ends - starts
        )
        return build_struct_array(
            n_words=self.counts,
            hit=build_list_array(
                np.bincount(span_docs, minlength=len(self.counts)), spans
            ),
            matches=build_list_array(
                np.bincount(doc, minlength=len(self.counts)), matches
            ),
        )


def _reduce_matches_by_pair(matches: np.ndarray) -> np.ndarray:
    """Keep the longest match per (document, item) pair and sum the match counts.

    Each column is a match, keyed by its first two rows. The lexicographically smallest column per
    key is kept, with its last row replaced by the sum for that key.
    """
    matches = matches[:, np.lexsort(matches[-2::-1])]
    group_starts = np.flatnonzero(np.diff(matches[:2], prepend=-1).any(axis=0))
    return np.vstack(
        [matches[:-1, group_starts], np.add.reduceat(matches[-1], group_starts)]
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat word array and the word count per text.

    To avoid copying the words, the array alternates between a word and a null entry that spans
    the separator after it.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = b" ".join(encoded).translate(_WORD_BYTES)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    edges = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)), len(normalized)
    )
    validity_bitmap = np.full(len(edges) // 8 + 1, 0b01010101, np.uint8)
    buffers = [pa.py_buffer(part) for part in (validity_bitmap, edges, normalized)]
    words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
    text_offsets = offsets([len(text) + 1 for text in encoded])
    return words, np.diff(np.searchsorted(edges[:-1:2], text_offsets))
