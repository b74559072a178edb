"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and long paths shrink by half in every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, when

from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.sources.scratch import materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with an edge to another node, using the smallest reachable node as its ``component``."""
    non_loop_edges = raw_edges.filter(col(src_col) != col(dst_col))
    edges, edge_count = _materialize_edges(
        non_loop_edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
    )
    while edge_count and not _is_star_forest(edges):
        edges, edge_count = _materialize_edges(
            _small_star(_large_star(edges, edge_count), edge_count)
        )
    roots = (
        edges.select("neighbour")
        .distinct()
        .select(col("neighbour").alias("node"), "neighbour")
    )
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood.

    That minimum is a smaller neighbour or the node itself, so a high-degree hub never has to collect its neighbours.
    """
    min_neighbours = edges.groupBy(col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("least")
    )
    edges_with_min = (
        SkewAwareGroups.of(edges, "neighbour", at_most=edge_count)
        .lookup(min_neighbours)
        .rows()
    )
    return edges_with_min.select(
        "node", coalesce("least", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = (
        SkewAwareGroups.of(edges, "node", at_most=edge_count)
        .totals(least=F.min("neighbour"))
        .rows()
    )
    src_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return edges_with_min.select(
        src_node.alias("node"), col("least").alias("neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND max(neighbour < node)").alias("is_between"))
    )
    return nodes.filter("is_between").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        edges.distinct().observe(observation, count("*").alias("edges"))
    )
    return materialized, observation.get["edges"]
