"""Connected components by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Adjacency lists are never collected, so components can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import lookup


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. Component roots have no row of their own.
    """
    edges = workspace.store(input_edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)))
        workspace.release(previous_edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy(col("node").alias("parent"))
        .agg(F.min("neighbour").alias("lowest"))
    )
    return lookup(edges, min_neighbours, "parent").selectExpr(
        "node", "least(parent, lowest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_parent = lookup(
        edges, edges.groupBy("node").agg(F.min("parent").alias("lowest")), "node"
    )
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
