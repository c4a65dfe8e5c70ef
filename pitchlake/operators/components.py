"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic, not linear, in the length of the longest chain. Each step is a
pre-aggregated minimum and a join, so no node's adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.joins import attach
from pitchlake.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Given undirected edges as two columns, map each `node` to the smallest node in its component, `root`.

    Root nodes have no row of their own in the result.
    """
    endpoint_columns = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    ).where("node > root")
    edges = materialize(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        attach(edges, root_neighbours, ["root"])
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges_with_min = attach(edges, _min_neighbours(edges), ["node"])
    return edges_with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(1) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()
