"""Approximate nearest neighbour search over earlier points, with a guaranteed error bound.

Only the earliest `k` points with the same vector are needed, so later duplicates are dropped first.
The remaining n points are partitioned into about sqrt(n) Voronoi cells. Pivots are sampled from the
points, so dense regions get more cells. Each query probes its nearest cells first, then only cells
that could contain a point close enough to violate the error bound. A task processes one tile of a
cell at a time and emits only that tile's top matches.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds all collected or broadcast data: the pivots and one row of counts per cell.
MAX_CELLS = 1 << 16
TILE_ROWS = 2048

_POINT_KEY = ("owner", "day")
_ASSIGNMENT_SCHEMA = "owner bigint, day int, vector array<int>, cell bigint"
_MATCHES_SCHEMA = (
    "owner bigint, day int, match_owner bigint, match_day int, distance double"
)


def find_earlier_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    abs_tolerance: float = 0.0,
    approx_factor: float = 1.0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each query's `k` nearest points from earlier days, or all of them if there are fewer.

    Both inputs have the schema `owner bigint, day int, vector array<int>` and are unique by owner
    and day. Matches include a 1-based rank (`place`) and their true Euclidean `distance`, which is
    at most `abs_tolerance` plus `approx_factor` times the distance from an exact search. The
    defaults give exact results; relaxing either one reduces the work.
    """
    broadcast = points.sparkSession.sparkContext.broadcast
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("day", "owner")
    )
    points = materialize(
        points.withColumn("turn", duplicate_rank).where(f"turn <= {k}").drop("turn")
    )
    num_cells = min(MAX_CELLS, math.isqrt(points.count()) + 1)
    sample = (
        points.orderBy(F.xxhash64(*_POINT_KEY))
        .limit(num_cells)
        .select("vector")
        .collect()
    )
    pivots = np.unique(np.array([vector for (vector,) in sample], float), axis=0)

    point_cells = _assign_cells(
        points, broadcast((pivots, np.full(len(pivots), -np.inf))), 1
    )
    first_days = np.array(
        [point_cells.first_days.get(cell, np.inf) for cell in range(len(pivots))]
    )
    index = broadcast((pivots, first_days))

    def search(query_df: DataFrame) -> DataFrame:
        return _search(_assign_cells(query_df, index, k), point_cells, k, tile_rows)

    # Every probed cell has an earlier point, so `k` cells yield `k` matches, or all that exist.
    initial_matches = materialize(_top_k_matches(search(queries), k))
    radius = f"(distance - {abs_tolerance}) / {approx_factor} AS reach"
    unresolved = (
        initial_matches.where(f"place = {k}")
        .selectExpr(*_POINT_KEY, radius)
        .where("reach > 0")
    )
    return _top_k_matches(
        initial_matches.drop("place").unionByName(
            search(queries.join(unresolved, list(_POINT_KEY)))
        ),
        k,
    )


class _CellAssignment(NamedTuple):
    """Rows assigned to a `cell`, with each cell's row count and earliest day."""

    rows: DataFrame
    sizes: dict[int, int]
    first_days: dict[int, int]


def _assign_cells(df: DataFrame, index: Broadcast, count: int) -> _CellAssignment:
    assigned = materialize(
        df.mapInArrow(partial(_probe_cells, index, count), _ASSIGNMENT_SCHEMA)
    )
    cell_stats = assigned.groupBy("cell").agg(F.count("*"), F.min("day")).collect()
    sizes = {cell: size for cell, size, _ in cell_stats}
    return _CellAssignment(assigned, sizes, {cell: day for cell, _, day in cell_stats})


def _search(
    queries: _CellAssignment, points: _CellAssignment, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top `k` matches in every tile of the cells that it probes."""
    cells = sorted(queries.sizes.keys() & points.sizes.keys())

    def count_shards(side: _CellAssignment) -> pa.Array:
        return pa.array(
            [math.ceil(side.sizes[cell] / tile_rows) for cell in cells], pa.int32()
        )

    def group_by_tile(
        side: _CellAssignment, other: _CellAssignment, *keys: str
    ) -> GroupedData:
        counts = {
            "cell": pa.array(cells, pa.int64()),
            "own": count_shards(side),
            "other": count_shards(other),
        }
        shard_counts = F.broadcast(
            side.rows.sparkSession.createDataFrame(pa.table(counts))
        )
        sharded = side.rows.join(shard_counts, "cell").selectExpr(
            *side.rows.columns,
            "int(pmod(xxhash64(day, owner), own)) AS own_shard",
            "explode(sequence(0, other - 1)) AS other_shard",
        )
        return sharded.groupBy("cell", *keys)

    query_tiles = group_by_tile(queries, points, "own_shard", "other_shard")
    cogrouped = query_tiles.cogroup(
        group_by_tile(points, queries, "other_shard", "own_shard")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k), _MATCHES_SCHEMA
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy(*_POINT_KEY).orderBy(
        "distance", "match_owner", "match_day"
    )
    return matches.withColumn("place", F.row_number().over(window)).where(
        f"place <= {k}"
    )


def _probe_cells(
    index: Broadcast, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to its `count` nearest cells that contain an earlier point.

    Rows with a search radius (`reach`) have already probed those cells, so they are assigned to
    all other eligible cells within that radius instead.
    """
    pivots, first_days = index.value
    chunk_size = TILE_ROWS**2 // max(len(pivots), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        sq_distances = _squared_distances(_to_vector_matrix(chunk), pivots)
        is_earlier = first_days < chunk["day"].to_numpy()[:, None]
        probe_mask = _k_smallest_mask(sq_distances, is_earlier, count)
        if "reach" in chunk.column_names:
            # A cell lies entirely beyond the bisecting plane between its pivot and the nearest one.
            pivot_distances = np.sqrt(
                _squared_distances(pivots[sq_distances.argmin(axis=1)], pivots)
            )
            excess = sq_distances - sq_distances.min(axis=1, keepdims=True)
            within_radius = (
                excess <= 2 * pivot_distances * chunk["reach"].to_numpy()[:, None]
            )
            probe_mask = is_earlier & within_radius & ~probe_mask
        row_indices, cells = np.nonzero(probe_mask)
        yield chunk.select([*_POINT_KEY, "vector"]).take(row_indices).append_column(
            "cell", pa.array(cells)
        )


def _top_k_in_tile(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    points = points.sort_by([(name, "ascending") for name in _POINT_KEY])
    sq_distances = _squared_distances(
        _to_vector_matrix(queries), _to_vector_matrix(points)
    )
    is_earlier = points["day"].to_numpy() < queries["day"].to_numpy()[:, None]
    query_indices, point_indices = np.nonzero(
        _k_smallest_mask(sq_distances, is_earlier, k)
    )
    return pa.table(
        {
            **{name: queries[name].take(query_indices) for name in _POINT_KEY},
            **{
                f"match_{name}": points[name].take(point_indices) for name in _POINT_KEY
            },
            "distance": np.sqrt(sq_distances[query_indices, point_indices]),
        }
    )


def _k_smallest_mask(
    values: np.ndarray, eligible: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask selecting up to `count` of the smallest eligible values in each row."""
    count = min(count, values.shape[1])
    indices = np.argpartition(np.where(eligible, values, np.inf), count - 1, axis=1)[
        :, :count
    ]
    mask = np.zeros_like(eligible)
    np.put_along_axis(mask, indices, True, axis=1)
    return mask & eligible


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, which are exact for integer-valued inputs."""
    sq_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(sq_norm_sums - 2 * left @ right.T, 0)


def _to_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["vector"])
        .to_numpy()
        .astype(float)
        .reshape(len(batch), -1)
    )
