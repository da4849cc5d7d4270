"""Rating-graph jobs: the dense k-core of users and items, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import graph
from marquee.sources import tables


def user_item_kcore(spark: SparkSession, root: str, k_user: int = 20, k_item: int = 20) -> DataFrame:
    """User-item pairs that survive repeated pruning of users and items with fewer than 20 partners."""
    edges = graph.rating_edges(tables.ratings(spark, root))
    return graph.k_core(edges, k_user, k_item).select("user_id", "item_id", "n_rows")


def user_item_components(spark: SparkSession, root: str) -> DataFrame:
    """Every user and item with its connected component (smallest user id) and component size."""
    return graph.connected_components(graph.rating_edges(tables.ratings(spark, root)))
