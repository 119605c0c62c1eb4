"""An inverted index with postings stratified by document length.

BM25 depends on document length only through the *length norm* m, an integer percentage. Documents
with the same m form a *stratum*. Within a stratum, documents with the same term frequency get the
same score contribution from that term, so they are stored together as one *run*.

The index is split into *segments*. Each is built by the task that reads its documents, holds a
bounded number of postings, and gives each document a *slot*: its local ordinal in id order.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    CHUNK_BYTES,
    build_list_array,
    iter_passages,
    slice_by_size,
    build_struct_array,
    make_text_udf,
)
from skyledger.llm.words import Words, encoded, build_translation_table
from skyledger.session import materialize_as_table

SEGMENT_POSTINGS = 1 << 20

# Every non-alphanumeric ASCII character is a term separator.
_NORMALIZATION_TABLE = build_translation_table(
    spaces=bytes(code for code in range(128) if not chr(code).isalnum())
)
_TERM_SEPARATOR = re.compile(b" ")
_FILTER_HASH_BITS = 22
_POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "strata": pa.list_(pa.int64()),
        "tfs": pa.list_(pa.int32()),
        "sizes": pa.list_(pa.int32()),
        "slots": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


class LexicalIndex(NamedTuple):
    """A materialized index that can be reused across searches.

    Attributes:
        postings: one row per `segment` and `term`. The arrays `strata`, `tfs` and `sizes` describe
            its runs, sorted by ascending length norm and then descending term frequency, and
            `slots` lists their documents.
        members: the `doc_id` for each `segment` and `slot`.
        documents: the number of documents with at least one term.
    """

    postings: DataFrame
    members: DataFrame
    documents: int


def build_index(
    docs: DataFrame,
    queries: DataFrame | None = None,
    length_weight: int = 50,
    segment_postings: int = SEGMENT_POSTINGS,
) -> LexicalIndex:
    """Index the `text` of every row by its integer `doc_id`, in two scans and without a shuffle.

    Terms are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    document of n terms has m = 100 - b + floor(b * n / mean n), where b is `length_weight` as a
    percentage. If `queries` is given, most terms that appear in no query are filtered out.

    Rows with a null id, a null text or no terms are skipped. Every other row is a document, even if
    its id or text is a duplicate. Other columns are ignored, and empty input produces an empty
    index. Texts are processed passage by passage without truncation, so memory use scales with the
    number of distinct terms in their passages.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    length = make_text_udf(_document_lengths, "bigint")(F.col("text"))
    lengths = texts.select(length.alias("n"))
    num_docs, total_terms = lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    term_filter = None if queries is None else _build_query_term_filter(queries)
    indexer = _Indexer(
        num_docs, total_terms or 1, length_weight, segment_postings, term_filter
    )
    schema = docs.sparkSession.createDataFrame(_POSTINGS_SCHEMA.empty_table()).schema
    segments = materialize_as_table(texts.mapInArrow(indexer.segments, schema))
    return LexicalIndex(
        segments.where("term IS NOT NULL").drop("doc_ids"),
        segments.select("segment", F.posexplode("doc_ids").alias("slot", "doc_id")),
        num_docs,
    )


def extract_terms(text: Column) -> Column:
    """Tokenize text into an array of `term` and `hole` (its filter bit), keeping duplicates."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return build_list_array(
            words.per_line(),
            build_struct_array(term=words.strings(), hole=_filter_bit_positions(words)),
        )

    return make_text_udf(tokenize_batch, "array<struct<term: string, hole: bigint>>")(
        text
    )


class _TermFrequencies(NamedTuple):
    """Ids and lengths for a batch of documents, with the frequency of each `row`, `term` pair."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    row: np.ndarray
    term: pa.Array
    tf: np.ndarray


@dataclass(frozen=True)
class _Indexer:
    """Builds the index segments for one partition, using corpus-wide statistics."""

    documents: int
    terms: int
    length_weight: int
    segment_postings: int
    sieve: np.ndarray | None

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, chunks in enumerate(
            self._in_segments(batches), first_segment_id
        ):
            yield from self._stratified(segment_id, chunks)

    def _in_segments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[_TermFrequencies]]:
        chunks, num_rows, num_postings = [], 0, 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(
                sizes, min(CHUNK_BYTES, self.segment_postings)
            ):
                chunks.append(self._counted(batch[row_slice], num_rows))
                num_rows = num_rows + len(chunks[-1].doc_ids)
                num_postings = num_postings + len(chunks[-1].tf)
                if num_rows + num_postings >= self.segment_postings:
                    yield chunks
                    chunks, num_rows, num_postings = [], 0, 0
        if chunks:
            yield chunks

    def _counted(self, docs: pa.RecordBatch, row_offset: int) -> _TermFrequencies:
        lengths = np.zeros(len(docs), np.int64)
        passage_postings = []
        for rows, words in _words_by_passage(docs["text"]):
            word_counts = words.per_line()
            lengths[rows] += word_counts
            passage_postings.append(
                self._postings(
                    words, np.repeat(np.arange(len(docs))[rows], word_counts)
                )
            )
        postings = pa.concat_tables(passage_postings)
        if len(passage_postings) > 1:
            grouped = postings.group_by(["row", "term"], use_threads=False)
            postings = grouped.aggregate([("tf", "sum")]).select(
                ["row", "term", "tf_sum"]
            )
        row, term, tf = (values.combine_chunks() for values in postings.columns)
        doc_ids = np.array(docs["doc_id"])
        return _TermFrequencies(
            doc_ids, lengths, row.to_numpy() + row_offset, term, tf.to_numpy()
        )

    def _postings(self, words: Words, rows: np.ndarray) -> pa.Table:
        """Compute `tf` for each `row` and `term`, given the row index of each word."""
        word_indices = np.arange(len(words))
        if self.sieve is not None:
            bit_positions = _filter_bit_positions(words)
            word_indices = np.flatnonzero(
                self.sieve[bit_positions >> 6] >> (bit_positions & 63) & 1
            )
        terms = words.strings(word_indices).dictionary_encode()
        pairs, tfs = np.unique(
            rows[word_indices] << 32 | terms.indices.to_numpy(), return_counts=True
        )
        posting_terms = terms.dictionary.take(pairs & 0xFFFFFFFF)
        return pa.table({"row": pairs >> 32, "term": posting_terms, "tf": tfs})

    def _stratified(
        self, segment_id: int, chunks: list[_TermFrequencies]
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, rows, terms, tfs = zip(*chunks)
        doc_ids, lengths, rows, tfs = map(np.concatenate, (doc_ids, lengths, rows, tfs))
        terms = pa.concat_arrays(terms).dictionary_encode()
        id_order = np.argsort(doc_ids, kind="stable")
        yield pa.RecordBatch.from_pylist(
            [{"segment": segment_id, "doc_ids": doc_ids[id_order]}], _POSTINGS_SCHEMA
        )

        keys = np.stack(
            [-tfs, self._normalisers(lengths)[rows], terms.indices.to_numpy()]
        )
        order = np.lexsort(keys)
        keys = keys[:, order]
        run_starts = np.flatnonzero(np.diff(keys, prepend=0).any(axis=0))
        negated_tfs, strata, term_ids = keys[:, run_starts]
        run_counts = np.bincount(term_ids)
        columns = {
            "segment": np.full(len(run_counts), segment_id),
            "term": terms.dictionary,
            "strata": build_list_array(run_counts, pa.array(strata)),
            "tfs": build_list_array(run_counts, pa.array(-negated_tfs)),
            "sizes": build_list_array(
                run_counts, pa.array(np.diff(run_starts, append=len(order)))
            ),
            "slots": build_list_array(
                np.bincount(keys[2]), pa.array(np.argsort(id_order)[rows[order]])
            ),
            "doc_ids": pa.nulls(len(run_counts)),
        }
        yield pa.record_batch(columns).cast(_POSTINGS_SCHEMA)

    def _normalisers(self, lengths: np.ndarray) -> np.ndarray:
        """Compute length norms with Python integers, since the products can overflow 64 bits."""
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        scaled = [
            self.length_weight * n * self.documents // self.terms
            for n in unique_lengths.tolist()
        ]
        return (100 - self.length_weight + np.array(scaled, np.int64))[inverse]


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into terms, with one line per text."""
    return Words(
        b"\n".join(text.translate(_NORMALIZATION_TABLE) for text in encoded(texts))
    )


def _words_by_passage(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    normalized = (text.translate(_NORMALIZATION_TABLE) for text in encoded(texts))
    for rows, passages in iter_passages(normalized, _TERM_SEPARATOR):
        yield rows, Words(b"\n".join(passages))


def _document_lengths(texts: pa.Array) -> pa.Array:
    lengths = np.zeros(len(texts), np.int64)
    for rows, words in _words_by_passage(texts):
        lengths[rows] += words.per_line()
    return pa.array(lengths)


def _filter_bit_positions(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(64 - _FILTER_HASH_BITS)).astype(np.int64)


def _build_query_term_filter(queries: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of query terms, 512 KB regardless of the query count."""
    query_terms = queries.select(F.inline_outer(extract_terms(F.col("text")))).dropna()
    bits = F.expr("bit_or(shiftleft(1L, int(hole & 63))) AS bits")
    bitmasks = query_terms.groupBy(F.expr("hole >> 6 AS word")).agg(bits).toArrow()
    term_filter = np.zeros(1 << (_FILTER_HASH_BITS - 6), np.int64)
    term_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return term_filter
