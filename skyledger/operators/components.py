"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows logarithmically with path length, so long chains need no iteration limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup
from skyledger.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `a, b`, map each non-root `node` to its component's `root` (minimum node)."""
    links = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = materialize_as_table(links.distinct())
    while not _has_converged(links):
        links = materialize_as_table(_small_star(_large_star(links)))
    return links


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum neighbour of its smaller endpoint."""
    joined = lookup(edges, _min_neighbours(edges), {"node": F.col("root")})
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        lookup(edges, _min_neighbours(edges), {"node": F.col("node")})
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS tangled")
    )
    return nodes.where("tangled").isEmpty()
