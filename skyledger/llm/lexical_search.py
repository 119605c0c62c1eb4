"""Exact BM25 ranking with integer arithmetic over a length-stratified index.

Each task processes one segment and one block of queries, computing the impact of every run once.
For each query, the sum of its terms' maximum impacts is an upper bound on any score in a stratum.
Strata are visited in descending order of that bound, stopping once none can reach the top k.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import expand_ranges, offsets
from skyledger.llm.lexical_index import LexicalIndex, extract_terms
from skyledger.llm.ranks import top_per_group
from skyledger.operators.joins import lookup, same
from skyledger.operators.ordered import assign_row_ids
from skyledger.session import materialize_as_table

QUERIES_PER_BLOCK = 2_000

_HITS_SCHEMA = pa.schema({"query": pa.int64(), "slot": pa.int64(), "score": pa.int64()})


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 50,
    saturation: int = 20,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` documents for each query's `text` as `item_id, rank, doc_id, score`.

    A term found in df of N documents has weight w = floor(1000 * ln((2N + 2) / (2df + 1))). Each
    distinct query term adds w * floor(10^9 * tf / (1000 * tf + saturation * m)) to the score of a
    document containing it tf times, so `saturation` is BM25's k1 in tenths. Only positive scores
    are returned, and ties are broken by ascending `doc_id`.

    Rows with the same `item_id`, including null, are merged into one query with all their terms.
    Null queries, queries with no terms or matches, and empty inputs produce no rows. Other columns
    are ignored. No process holds all queries, and each query block is joined only to the postings
    of its own terms.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_ids = assign_row_ids(
        queries.select("item_id").distinct(), ["item_id"], start=0
    ).rows
    terms = queries.select("item_id", F.inline_outer(extract_terms(F.col("text"))))
    block_terms = materialize_as_table(
        lookup(terms, query_ids, same("item_id"))
        .groupBy(F.expr(f"id div {block_queries} AS block"), "term")
        .agg(F.collect_set("id").alias("queries"))
    )
    idf_ratio = F.lit(2.0 * index.documents + 2) / (2 * F.sum(F.size("slots")) + 1)
    weights = (
        index.postings.join(block_terms, "term", "semi")
        .groupBy("term")
        .agg(F.floor(1000 * F.ln(idf_ratio)).alias("weight"))
    )
    weighted_terms = materialize_as_table(
        block_terms.join(weights.where("weight > 0"), "term")
    )

    def search_segment(key: tuple, postings: pa.Table) -> pa.Table:
        hits = Segment(postings, saturation).best_of_each(postings["queries"], k)
        return hits.append_column("segment", pa.repeat(key[0], len(hits)))

    hits = (
        index.postings.join(weighted_terms, "term")
        .groupBy("segment", "block")
        .applyInArrow(search_segment, "query long, slot long, score long, segment long")
        .join(index.members, ["segment", "slot"])
    )
    top_hits = top_per_group(hits, "query", [-F.col("score"), F.col("doc_id")], k)
    return top_hits.join(query_ids, top_hits["query"] == query_ids["id"]).select(
        "item_id", "rank", "doc_id", "score"
    )


class Segment:
    """One segment's postings for a subset of terms, each with its `weight`.

    `visited` counts the postings scored across all searches.
    """

    def __init__(self, postings: pa.Table, saturation: int):
        length_norms, tfs, self._sizes, self._slots = (
            pc.list_flatten(postings[name]).to_numpy().astype(np.int64)
            for name in ("strata", "tfs", "sizes", "slots")
        )
        self._run_counts = pc.list_value_length(postings["tfs"]).to_numpy()
        self._first_runs, self._starts = offsets(self._run_counts), offsets(self._sizes)
        weights = np.repeat(postings["weight"].to_numpy(), self._run_counts)
        self._impacts = weights * (
            10**9 * tfs // (1000 * tfs + saturation * length_norms)
        )
        self._normalisers, self._strata = np.unique(length_norms, return_inverse=True)
        # Within a stratum, a term's first run has its highest term frequency.
        is_first_run = np.diff(self._strata, prepend=-1) != 0
        is_first_run[self._first_runs[:-1]] = True
        self._best_impacts = self._impacts * is_first_run
        self._documents = self._slots.max() + 1
        self.visited = 0

    def best_of_each(self, queries_by_term: pa.ChunkedArray, k: int) -> pa.Table:
        """Return the top `k` slots per query, given the queries that contain each term."""
        pairs = {
            "query": pc.list_flatten(queries_by_term),
            "term": pc.list_parent_indices(queries_by_term),
        }
        queries = (
            pa.table(pairs)
            .group_by("query", use_threads=False)
            .aggregate([("term", "list")])
        )
        hits = []
        for query, terms in zip(queries["query"], queries["term_list"]):
            slots, scores = self.best(terms.values.to_numpy(), k)
            hits.append(
                pa.record_batch(
                    [pa.repeat(query, len(slots)), slots, scores], _HITS_SCHEMA.names
                )
            )
        return pa.Table.from_batches(hits, _HITS_SCHEMA).combine_chunks()

    def best(self, term_indices: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` slots and their scores for the terms at the given postings rows.

        The number of strata per iteration doubles, to amortize NumPy overhead over larger arrays.
        """
        _, runs = expand_ranges(
            self._first_runs[term_indices], self._run_counts[term_indices]
        )
        upper_bounds = np.zeros(len(self._normalisers), np.int64)
        np.add.at(upper_bounds, self._strata[runs], self._best_impacts[runs])
        stratum_ranks = np.argsort(np.argsort(-upper_bounds))[self._strata[runs]]

        scores = np.zeros(self._documents, np.int64)
        start = 0
        threshold = 1
        while start < (
            num_candidate_strata := np.count_nonzero(upper_bounds >= threshold)
        ):
            stop = min(2 * start + 1, num_candidate_strata)
            batch_runs = runs[(stratum_ranks >= start) & (stratum_ranks < stop)]
            run_indices, posting_indices = expand_ranges(
                self._starts[batch_runs], self._sizes[batch_runs]
            )
            np.add.at(
                scores,
                self._slots[posting_indices],
                self._impacts[batch_runs][run_indices],
            )
            candidate_scores = scores[scores >= threshold]
            if len(candidate_scores) >= k:
                threshold = np.partition(candidate_scores, -k)[-k]
            start, self.visited = stop, self.visited + len(posting_indices)

        slots = np.flatnonzero(scores >= threshold)
        slots = slots[np.argsort(-scores[slots], kind="stable")[:k]]
        return slots, scores[slots]
