"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
takes a polylogarithmic number of iterations even on a long chain, never increases the edge count,
and reduces each neighbourhood to its minimum, so no task holds all edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch.functions.columns import named
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest connected node."""
    pairs = edges.toDF("a", "b").where("a <> b")
    canonical_edges = stage(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = stage(_small_star(stage(_large_star(canonical_edges))))
    roots = canonical_edges.selectExpr("low AS node", "low AS component").distinct()
    return canonical_edges.toDF("node", "component").unionByName(roots)


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of the node in ``endpoint_col``."""
    min_neighbours = (
        edges.groupBy("high").agg(*named(least="min(low)")).toDF(endpoint_col, "least")
    )
    return join_lookup(edges, min_neighbours, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = _with_min_neighbour(edges, "low")
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = _with_min_neighbour(edges, "high")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to its root."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        *named(links="count(*)", is_leaf="bool_or(points_down)")
    )
    return degrees.where("is_leaf AND links > 1").isEmpty()
