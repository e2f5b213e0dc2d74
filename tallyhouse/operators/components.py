"""Distributed connected components for graphs too large for a single machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turn each component into a star around its smallest node. Each step is a min
aggregation per node and a splittable join, so nodes of any degree are supported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(
    edges_df: DataFrame,
    prune_edges: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
) -> DataFrame:
    """Map each node ``id`` to its ``root``, the smallest id in its connected component.

    Root nodes are omitted from the result. Edges with a null endpoint are ignored.

    Args:
        edges_df: The edge list, as two integer columns.
        prune_edges: Reduces the edges before each iteration materializes them in shared storage.
            It must deduplicate them, preserve the components, and maintain ``id`` > ``root``.
    """
    pairs = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.selectExpr("greatest(one, other) AS id", "least(one, other) AS root")
    while True:
        edges = materialize(prune_edges(edges), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, id, root, root, id) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    node_stats = nodes.agg(F.min("other").alias("least"), count("*").alias("degree"))
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _symmetrize_edges(edges)
    roots = neighbours.groupBy("node").agg(F.min(least("node", "other")).alias("root"))
    larger = neighbours.filter(col("other") > col("node"))
    return lookup_join(larger, roots, "node", "inner").select(
        col("other").alias("id"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("id").agg(F.min("root").alias("least"))
    new_id = when(col("root") == col("least"), col("id")).otherwise(col("root"))
    return (
        lookup_join(edges, min_roots, "id", "inner")
        .select(new_id, "least")
        .toDF("id", "root")
    )
