"""Compute connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import with_group_minimum
from crosswave.runtime import make_rolling_materializer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its `root`, the smallest node in its component.

    Root nodes get no row of their own. Null endpoints, self-loops and duplicate edges are ignored. The edge count never
    grows, and the latest edges are materialized to shared storage, so losing an executor only reruns part of one step.
    """
    valid_edges = edges_df.toDF("a", "b").filter("a != b")
    edges = valid_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    materialize_next = make_rolling_materializer("links")
    while True:
        edges = materialize_next(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = with_group_minimum(
        _symmetrize_edges(edges), "centre", "neighbour", "least", spread_by="neighbour"
    )
    return adjacency.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, least) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    adjacency = with_group_minimum(edges, "node", "root", "least", spread_by="root")
    return adjacency.selectExpr("IF(root = least, node, root) AS node", "least AS root")
