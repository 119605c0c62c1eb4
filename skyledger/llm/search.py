"""Exact top-k inner product search over vectors bucketed by norm.

A vector v can beat a query's k-th best score t only if cos(q, v) >= t / (|q| |v|). Within a bucket
of similar norms, this gives one local cosine threshold per query. A threshold above 1 prunes the
whole bucket. A high threshold bounds each coordinate of v's unit vector to a narrow range, and a
low one still prunes the bucket's lower-norm vectors. See Teflioudi et al., "LEMP: Fast Retrieval
of Large Entries in a Matrix Product" (2015).

Among duplicate vectors, only the k + 1 smallest ids can appear in a result, so the rest are
dropped. Spark sorts the vectors by norm and splits them into shards. Each query gets an initial
score threshold from the highest-norm vectors. Queries are then grouped into blocks and routed only
to shards that could meet their threshold. A task holds one query block and one shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.llm.batches import expand_ranges
from skyledger.llm.columns import column
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.operators.ordered import assign_row_ids, number_sorted
from skyledger.session import materialize

# Bounds are relaxed by this fraction of |q| |v|, well above an inner product's rounding error.
_EPSILON = 1e-9
# Coordinate pruning: how many of a query's largest coordinates to try, and the minimum cosine.
_FOCUS_COORDINATES = 3
_FOCUS_COSINE = 0.5
# Approximate cost of an inner product on gathered rows, relative to one in a matrix multiplication.
_GATHER_COST = 16
_QUERY_BATCH_SIZE = 256


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    bucket_rows: int = 1024,
    shard_values: int = 1 << 22,
    block_values: int = 1 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as `query_id, rank, id, score`.

    Ids are integers, and ties are broken by ascending id. Scores are exact 64-bit integers
    (saturating on overflow) if both inputs have integer components, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors with
    fewer dimensions are zero-padded, so an empty vector scores 0. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored. If either input is
    empty, the result is empty.

    Each task holds about `shard_values` vector components and `block_values` query components.
    """
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, vectors)
    )
    sql_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    query_df = materialize(
        _prepare_vectors(queries, id_column, vector_column, sql_type)
    )
    vector_df = materialize(
        _prepare_vectors(vectors, id_column, vector_column, sql_type)
    )
    candidate_df = _limit_duplicate_vectors(vector_df, k + 1)
    ranked_df = number_sorted(candidate_df.orderBy(F.desc("norm"), "key"), start=0).rows

    n_queries, query_dim = query_df.selectExpr("count(*)", "max(size(vector))").first()
    dim = max(query_dim or 1, vector_df.selectExpr("max(size(vector))").first()[0] or 1)
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"id div {max(shard_values // dim, 1)}")
    )
    stats = (
        sharded_df.groupBy("shard")
        .agg(F.max("norm").alias("norm"))
        .toArrow()
        .sort_by("shard")
    )
    max_norms = stats["norm"].to_numpy()
    seeds = (
        ranked_df.where(F.col("id") <= max(bucket_rows, k))
        .select("key", "vector")
        .toArrow()
    )

    def compute_top_k(
        block: pa.Table, shard: pa.Table, thresholds: np.ndarray
    ) -> _TopKAccumulator:
        top_k = _TopKAccumulator(_Vectors(block, dim), thresholds, k, exclude_own_id)
        for bucket in _Vectors(shard, dim).buckets(bucket_rows):
            if not _search_bucket(top_k, bucket):
                break
        return top_k

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = compute_top_k(pa.table(batch), seeds, np.full(len(batch), -np.inf))
            shard_counts = np.searchsorted(
                -max_norms, -top_k.shortest_useful(), "right"
            )
            columns = [*batch.columns, pa.array(top_k.floors), pa.array(shard_counts)]
            yield pa.record_batch(columns, ["key", "vector", "floor", "reach"])

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return compute_top_k(block, shard, block["floor"].to_numpy()).found()

    routed_df = materialize(
        query_df.select("key", "vector")
        .mapInArrow(
            route_queries,
            f"key bigint, vector array<{sql_type}>, floor double, reach bigint",
        )
        .where("reach > 0")
    )
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_queries * dim / block_values), n_cores // max(len(max_norms), 1), 1
    )
    blocks_df, replicas_df = _meetings(
        routed_df, sharded_df, max(math.ceil(n_queries / n_blocks), 1)
    )
    matches_df = (
        blocks_df.groupBy("shard", "block")
        .cogroup(replicas_df.groupBy("shard", "block"))
        .applyInArrow(search_shard, f"query_id bigint, key bigint, score {sql_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    )
    return (
        matches_df.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("key").alias(id_column), "score")
    )


def quantize(
    rows: DataFrame, scale: int, vector_column: str = "embedding"
) -> DataFrame:
    """Quantise each component x to the integer floor(scale * x). Non-finite values become null."""
    quantized = F.transform(
        column(vector_column).cast("array<double>"),
        lambda value: F.when(F.abs(value) < math.inf, F.floor(value * scale)),
    )
    return rows.withColumn(vector_column, quantized)


def _meetings(
    aimed: DataFrame, sharded: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and vectors for each (`shard`, `block`) pair that must be cogrouped.

    Queries are assigned to blocks by descending `reach` (the number of shards to search). Each
    shard is therefore needed only by a prefix of the blocks, and a query that searches many shards
    causes the extra shards to be replicated only to its own block.
    """
    ranked_df = assign_row_ids(
        aimed.selectExpr("*", "-reach AS place"), ["place", "key"], 0
    ).rows
    blocks_df = ranked_df.selectExpr(
        "*", f"id div {block_rows} AS block", "explode(sequence(0, reach - 1)) AS shard"
    )
    block_starts = blocks_df.where(f"id % {block_rows} = 0")
    max_blocks = broadcast_if_small(
        block_starts.groupBy("shard").agg(F.max("block").alias("last"))
    )
    joined_df = lookup(sharded, max_blocks, same("shard"), "inner")
    return blocks_df, joined_df.selectExpr(
        "key", "vector", "shard", "explode(sequence(0, last)) block"
    )


def _prepare_vectors(
    rows: DataFrame, id_column: str, vector_column: str, kind: str
) -> DataFrame:
    vector = column(vector_column).cast(f"array<{kind}>").alias("vector")
    return (
        rows.select(column(id_column).cast("bigint").alias("key"), vector)
        .where(
            "key IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
        )
        .groupBy("key")
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            "norm",
            F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"),
        )
    )


def _limit_duplicate_vectors(df: DataFrame, count: int) -> DataFrame:
    """Keep the rows with the `count` smallest keys for each distinct vector.

    Only vectors whose hash occurs more than `count` times are compared, and each task applies the
    limit to its own partition before the shuffle.
    """
    digest = F.xxhash64("vector")
    hash_counts = df.groupBy(digest.alias("digest")).count()
    hot_keys = broadcast_if_small(
        hash_counts.where(F.col("count") > count).select("digest")
    )
    rare_df, hot_df = (
        lookup(df, hot_keys, {"digest": digest}, how) for how in ("anti", "semi")
    )
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    return rare_df.union(
        hot_df.withColumn("turn", rank).where(F.col("turn") <= count).drop("turn")
    )


class _Vectors:
    """Zero-padded matrix of `key, vector` rows: `exact` in the input dtype, `real` as float64."""

    def __init__(self, rows: pa.Table, dim: int):
        self._rows, self._width = rows, dim
        vectors = rows["vector"].combine_chunks()
        values = vectors.flatten().to_numpy()
        self.ids = rows["key"].to_numpy()
        self.exact = np.zeros((len(rows), dim), values.dtype)
        self.exact[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            values
        )
        self.real = self.exact.astype(np.float64, copy=False)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.real, self.real))

    def buckets(self, size: int) -> Iterator["_Vectors"]:
        """Yield buckets of up to `size` vectors in descending norm order."""
        order = np.lexsort((self.ids, -self.norms))
        table = self._rows.combine_chunks()
        for start in range(0, len(order), size):
            yield _Vectors(table.take(order[start : start + size]), self._width)

    def directions(self, rows=slice(None)) -> np.ndarray:
        return (
            self.real[rows] / np.where(self.norms[rows], self.norms[rows], 1)[:, None]
        )


class _TopKAccumulator:
    """Running top-k matches for a query block. `floors` holds each query's score threshold."""

    def __init__(
        self, queries: _Vectors, thresholds: np.ndarray, k: int, exclude_own_id: bool
    ):
        self.queries = queries
        self.floors = thresholds.copy()
        self.k = k
        self._exclude_own_id = exclude_own_id
        self._held = np.zeros(len(thresholds), np.int64)
        self._ids = np.zeros((len(thresholds), k), np.int64)
        self._scores = np.zeros((len(thresholds), k), queries.exact.dtype)

    def shortest_useful(self) -> np.ndarray:
        """Return the minimum norm a vector needs to meet each query's score threshold."""
        thresholds = np.maximum(self.floors, 0) * (1 - _EPSILON)
        return thresholds / np.where(self.queries.norms, self.queries.norms, 1)

    def could_win(
        self, rows: np.ndarray, ids: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of query-id pairs that could enter the top k, given score `upper_bounds`.

        A candidate that can only tie the k-th match needs a smaller id. Without this check, a query
        that ties with most vectors, such as the zero vector, would have every pair scored exactly.
        """
        kth_scores = self._scores[rows, -1, None]
        kth_ids = self._ids[rows, -1, None]
        margin = 0.5 if kth_scores.dtype.kind == "i" else 0
        has_capacity = self._held[rows, None] < self.k
        return has_capacity | (upper_bounds > kth_scores + margin) | (ids < kth_ids)

    def verify(self, rows: np.ndarray, bucket: _Vectors, members: np.ndarray) -> None:
        """Compute exact scores for the given (query, bucket member) pairs and update the top k."""
        if self._exclude_own_id:
            is_not_self = self.queries.ids[rows] != bucket.ids[members]
            rows = rows[is_not_self]
            members = members[is_not_self]
        scores = _products(self.queries, rows, bucket, members)
        affected_rows = np.unique(rows)
        range_idx, slots = expand_ranges(
            np.zeros_like(affected_rows), self._held[affected_rows]
        )
        existing_rows = affected_rows[range_idx]
        rows = np.concatenate([existing_rows, rows])
        ids = np.concatenate([self._ids[existing_rows, slots], bucket.ids[members]])
        scores = np.concatenate([self._scores[existing_rows, slots], scores])

        order = np.lexsort((~ids, scores, -rows))[::-1]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self._ids[rows[top], ranks], self._scores[rows[top], ranks] = (
            ids[top],
            scores[top],
        )
        np.maximum.at(self._held, rows[top], ranks + 1)
        full_rows = affected_rows[self._held[affected_rows] == self.k]
        kth_scores = self._scores[full_rows, -1]
        # A score saturated at the int64 minimum ties with any lower product, so it cannot prune.
        thresholds = np.where(kth_scores == np.iinfo(np.int64).min, -np.inf, kth_scores)
        self.floors[full_rows] = np.maximum(self.floors[full_rows], thresholds)

    def found(self) -> pa.Table:
        rows, slots = expand_ranges(np.zeros_like(self._held), self._held)
        columns = [
            self.queries.ids[rows],
            self._ids[rows, slots],
            self._scores[rows, slots],
        ]
        return pa.table(columns, ["query_id", "key", "score"])


def _search_bucket(top_k: _TopKAccumulator, bucket: _Vectors) -> bool:
    """Update `top_k` from a bucket. Return False if the norm bound prunes it for every query."""
    prefix_sizes = np.searchsorted(-bucket.norms, -top_k.shortest_useful(), "right")
    active_rows = np.flatnonzero(prefix_sizes)
    max_scores = top_k.queries.norms * bucket.norms[0]
    tolerances = _EPSILON * max_scores
    cosines = top_k.floors / np.where(max_scores, max_scores, 1) - _EPSILON

    selective_rows = active_rows[cosines[active_rows] >= _FOCUS_COSINE]
    index = _CoordinateIndex(bucket) if len(selective_rows) else None
    for rows in _iter_chunks(selective_rows):
        starts, counts = index.narrowest(top_k.queries.directions(rows), cosines[rows])
        use_index = counts * _GATHER_COST < prefix_sizes[rows]
        range_idx, positions = expand_ranges(starts[use_index], counts[use_index])
        top_k.verify(rows[use_index][range_idx], bucket, index.members[positions])
        prefix_sizes[rows[use_index]] = 0

    remaining_rows = np.flatnonzero(prefix_sizes)
    for rows in _iter_chunks(remaining_rows[np.argsort(prefix_sizes[remaining_rows])]):
        estimates = top_k.queries.real[rows] @ bucket.real[: prefix_sizes[rows].max()].T
        if bucket.exact.dtype.kind == "i":
            estimates.clip(-(2.0**63), 2.0**63, out=estimates)
        thresholds = top_k.floors[rows]
        if np.isinf(thresholds).any() and estimates.shape[1] > top_k.k:
            thresholds = np.maximum(
                thresholds, np.partition(estimates, -top_k.k - 1)[:, -top_k.k - 1]
            )
        is_candidate = estimates >= (thresholds - tolerances[rows])[:, None]
        tied = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 2 * top_k.k)
        upper_bounds = estimates[tied] + tolerances[rows[tied], None]
        is_candidate[tied] &= top_k.could_win(
            rows[tied], bucket.ids[: estimates.shape[1]], upper_bounds
        )
        query_idx, members = np.nonzero(is_candidate)
        top_k.verify(rows[query_idx], bucket, members)
    return len(active_rows) > 0


def _iter_chunks(
    rows: np.ndarray, size: int = _QUERY_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _products(
    queries: _Vectors, rows: np.ndarray, bucket: _Vectors, members: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, using a fixed summation order for deterministic scores."""
    scores = np.zeros(len(rows), bucket.exact.dtype)
    for pairs in _iter_chunks(np.arange(len(rows)), 2048):
        left = queries.exact[rows[pairs]]
        right = bucket.exact[members[pairs]]
        upper_bound = queries.norms[rows[pairs]].max() * bucket.norms[0]
        if scores.dtype.kind == "i" and upper_bound >= 2.0**62:
            scores[pairs] = (
                (left.astype(object) * right).sum(axis=1).clip(-(2**63), 2**63 - 1)
            )
        else:
            scores[pairs] = (left * right).sum(axis=1)
    return scores


class _CoordinateIndex:
    """Index of a bucket's unit vectors, with one sorted list per coordinate."""

    # Coordinates lie in [-1, 1], so offsetting successive lists by this much gives a sorted array.
    _SPACING = 4

    def __init__(self, bucket: _Vectors):
        directions = bucket.directions().T
        order = np.argsort(directions, axis=1)
        offsets = self._SPACING * np.arange(len(directions))[:, None]
        self._values = (np.take_along_axis(directions, order, axis=1) + offsets).ravel()
        self.members = order.ravel()

    def narrowest(
        self, directions: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's candidate range in `members` as a start and count.

        The range covers every vector that meets the query's cosine threshold. The angles that two
        vectors make with an axis differ by at most the angle between them, which bounds each
        coordinate. The narrowest range among the query's largest coordinates is selected.
        """
        axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(directions, axes, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(cosines.clip(-1, 1))[:, None] + math.sqrt(_EPSILON)
        lower = np.cos(np.minimum(axis_angles + max_angles, math.pi)) - _EPSILON
        upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _EPSILON
        starts = np.searchsorted(self._values, lower + self._SPACING * axes, "left")
        counts = (
            np.searchsorted(self._values, upper + self._SPACING * axes, "right")
            - starts
        )
        narrowest_idx = np.arange(len(axes)), counts.argmin(axis=1)
        return starts[narrowest_idx], counts[narrowest_idx]
