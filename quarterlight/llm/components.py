"""Compute the connected components of an edge list using joins.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), converging in few iterations even on long chains. Each node's minimum neighbour is
aggregated and joined back with a salted join, so no task collects all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import Scratch


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    src, dst = edges.columns
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not a root itself."""
    roles = edges.select(F.posexplode(F.array("root", "node")).alias("is_leaf", "node"))
    counts = roles.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return counts.filter("is_leaf = 1 AND n > 1").isEmpty()


def _run_star_contraction(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    min_neighbours = scratch.keep(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    large_star_edges = scratch.keep(
        salted_left_join(edges, min_neighbours, "root").select(
            "node", F.coalesce("least", "root").alias("root")
        )
    )
    min_roots = scratch.keep(
        large_star_edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    root_edges = salted_left_join(large_star_edges, min_roots, "node").select(
        "root", "least"
    )
    small_star_edges = scratch.keep(_orient_edges(root_edges.union(min_roots)))
    scratch.drop(edges, min_neighbours, large_star_edges, min_roots)
    return small_star_edges


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's smallest node. Roots get no row.

    ``edge_list`` must have two columns of non-null nodes. The result is a ``scratch`` table.
    """
    edges = scratch.keep(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        edges = _run_star_contraction(edges, scratch)
    return edges
