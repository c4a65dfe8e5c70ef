"""Run a fixed number of iterations of a linear recurrence over many independent graphs.

Team ratings, PageRank and value iteration all have this form. Graphs measured to be small are
each iterated within a single task, which costs one shuffle in total. For larger graphs, each
iteration is a distributed join and aggregation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.joins import attach
from pitchlake.session import materialize

# Maximum number of nodes plus edges (a few tens of megabytes) for a graph to be iterated in a single task.
TASK_GRAPH_SETTING = "spark.pitchlake.taskGraphRows"
TASK_GRAPH_ROWS = 200_000

# Number of iterations between materializations in the distributed path when `spread` is zero everywhere.
_STEPS_PER_WRITE = 4


def propagate(nodes_df: DataFrame, edges_df: DataFrame, steps: int) -> DataFrame:
    """Return each `graph`, `node` and its `value` after `steps` synchronous updates.

    `nodes_df` has `graph`, `node`, `start`, `base` and `spread`. `edges_df` has `graph`, `source`,
    `node` and `weight`, and both endpoints must exist in `nodes_df`. An update sets a node to its
    `base`, plus `weight` times the source value for each incoming edge, plus the sum of `spread`
    times the value over all nodes in its graph. A null `graph` is treated as a regular graph id.
    """
    graphs_df = materialize(nodes_df.unionByName(edges_df, allowMissingColumns=True))
    max_rows = int(
        graphs_df.sparkSession.conf.get(TASK_GRAPH_SETTING, str(TASK_GRAPH_ROWS))
    )
    sizes_df = graphs_df.groupBy("graph").agg(
        (F.count("*") > max_rows).alias("is_large")
    )
    if sizes_df.where("is_large").isEmpty():
        return _propagate_in_tasks(graphs_df, steps)
    flagged_df = attach(graphs_df, sizes_df, ["graph"])
    small_df = _propagate_in_tasks(flagged_df.where("NOT is_large"), steps)
    return small_df.unionByName(
        _propagate_distributed(materialize(flagged_df.where("is_large")), steps)
    )


def _propagate_in_tasks(graphs_df: DataFrame, steps: int) -> DataFrame:
    def iterate_graph(graph: pa.Table) -> pa.Table:
        is_edge = pc.is_valid(graph["weight"])
        nodes = graph.filter(pc.invert(is_edge))
        edges = graph.filter(is_edge)
        source, target = (
            pc.index_in(edges[endpoint], nodes["node"]).to_numpy()
            for endpoint in ("source", "node")
        )
        value, base, spread = (
            nodes[name].to_numpy() for name in ("start", "base", "spread")
        )
        weight = edges["weight"].to_numpy()
        for _ in range(steps):
            value = (
                base
                + np.bincount(target, weight * value[source], len(value))
                + spread @ value
            )
        return nodes.select(["graph", "node"]).append_column("value", pa.array(value))

    schema = graphs_df.selectExpr("graph", "node", "start AS value").schema.toNullable()
    return graphs_df.groupBy("graph").applyInArrow(iterate_graph, schema)


def _propagate_distributed(graphs_df: DataFrame, steps: int) -> DataFrame:
    nodes_df = graphs_df.where("weight IS NULL").select(
        "graph", "node", "start", "base", "spread"
    )
    edges_df = graphs_df.where("weight IS NOT NULL").select(
        "graph", "source", "node", "weight"
    )
    has_spread = not nodes_df.where("spread != 0").isEmpty()

    values_df = nodes_df.selectExpr("graph", "node", "spread", "start AS value")
    for step in range(1, steps + 1):
        sources_df = values_df.selectExpr("graph", "node AS source", "value")
        messages_df = attach(edges_df, sources_df, ["graph", "source"]).selectExpr(
            "graph", "node", "weight * value AS part"
        )
        base_df = nodes_df.selectExpr("graph", "node", "spread", "base AS part")
        if has_spread:
            spread_df = values_df.groupBy("graph").agg(
                F.expr("sum(spread * value) AS shared")
            )
            base_df = attach(base_df, spread_df, ["graph"]).selectExpr(
                "graph", "node", "spread", "part + shared AS part"
            )
        values_df = (
            base_df.unionByName(messages_df, allowMissingColumns=True)
            .groupBy("graph", "node")
            .agg(F.max("spread").alias("spread"), F.sum("part").alias("value"))
        )
        # The spread term reads the values twice, which would double the query plan on every iteration.
        if has_spread or step % _STEPS_PER_WRITE == 0:
            values_df = materialize(values_df)
    return values_df.drop("spread")
