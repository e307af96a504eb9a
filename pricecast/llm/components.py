"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from pricecast.operators.skew import broadcast_if_small
from pricecast.sources.workspace import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given ``(node, root)`` edges, node > root.

    The smallest node itself has no output row. Alternates large-star and small-star steps (Kiveris
    et al., 2014), so a chain of n nodes takes about log n passes and the edge count never grows.
    """
    edges = checkpoint_to_parquet(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    by_node = edges.groupBy(col("node").alias(join_key))
    return broadcast_if_small(by_node.agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbors(edges, "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbors(edges, "node"), "node")
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (vertex, has_root)"
    )
    not_converged = (bool_or("has_root") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("vertex").agg(not_converged).filter("unsettled").isEmpty()
