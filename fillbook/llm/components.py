"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is a partial
aggregation and a join, so a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.operators.relational import lookup_join
from fillbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component.

    Input edges must point from a ``node`` to a smaller ``root``. The smallest node of a component
    has no output row. Iterations are not capped: even a chain of n nodes takes only about log n.
    """
    edges = materialize(
        edges.select("node", "root").where("root < node").distinct(), "edges"
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars, i.e. no node with a root appears in another edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), _min_root())
    )
    return node_stats.where("degree > 1 AND lowest < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(_min_root()).withColumnRenamed("node", "root")
    )
    edges_with_min = lookup_join(edges, min_neighbours, ["root"])
    return edges_with_min.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup_join(
        edges, edges.groupBy("node").agg(_min_root()), ["node"]
    )
    new_edges = edges_with_min.select(
        F.explode(F.array("node", "root")), "lowest"
    ).toDF("node", "root")
    return new_edges.where("root < node").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))


def _min_root() -> Column:
    return F.min("root").alias("lowest")
