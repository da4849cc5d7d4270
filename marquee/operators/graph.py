"""Bipartite user-item graph operators: k-core pruning and connected components.

Both are fixed-point iterations of joins and aggregations over the distinct
(user, item) edges.  Each round is checkpointed so the lineage stays one
round deep, and the loop only pulls one number per round to the driver
(how many rows changed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

MAX_ROUNDS = 1000


def rating_edges(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs with both ids present, with their number of rating rows."""
    r = ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return r.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n_rows"))


def k_core(edges: DataFrame, k_user: int, k_item: int, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The largest edge set in which every user has >= k_user and every item >= k_item edges.

    Repeatedly drops edges of users or items below their threshold; degrees
    are aggregations (a hot user is combined map-side), and the surviving
    ids meet the edges through semi joins.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.checkpoint(eager=True)
    size = current.count()
    for _ in range(max_rounds):
        users = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("__d")).where(F.col("__d") >= k_user)
        items = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("__d")).where(F.col("__d") >= k_item)
        pruned = current.join(users.select("user_id"), "user_id", "left_semi") \
            .join(items.select("item_id"), "item_id", "left_semi").checkpoint(eager=True)
        new_size = pruned.count()
        current = pruned
        if new_size == size:
            return current
        size = new_size
    raise RuntimeError(f"the core was still shrinking after {max_rounds} rounds; allow more with max_rounds")


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node_type, node_id, component_id, component_size) of the bipartite user-item graph.

    component_id is the smallest user id in the component: labels start as
    each user's own id and the minimum is propagated user -> item -> user
    until no label changes.  Each round also jumps pointers: a user whose
    label names another user takes that user's label when it is smaller, so
    long chains collapse in about log(length) rounds instead of length.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select("user_id", "item_id").distinct().checkpoint(eager=True)
    users = e.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint(eager=True)
    items = None
    for _ in range(max_rounds):
        items = (e.join(users, "user_id").groupBy("item_id").agg(F.min("label").alias("label"))
                 .checkpoint(eager=True))
        hop = (e.join(items, "item_id").groupBy("user_id").agg(F.min("label").alias("label")))
        # Few labels stay in use, so their parents soon fit a broadcast and one shared label is no hot key.
        parent = hop.select("label").distinct().join(hop.select(F.col("user_id").alias("label"), F.col("label").alias("__parent")), "label")
        new_users = (hop.join(parent, "label", "left")
                     .select("user_id", F.least("label", F.coalesce("__parent", "label")).alias("label"))
                     .checkpoint(eager=True))
        changed = new_users.join(users.withColumnRenamed("label", "__old"), "user_id") \
            .where(F.col("label") != F.col("__old")).count()
        users = new_users
        if changed == 0:
            break
    else:
        raise RuntimeError(f"component labels were still changing after {max_rounds} rounds; allow more with max_rounds")
    nodes = users.select(F.lit("user").alias("node_type"), F.col("user_id").alias("node_id"),
                         F.col("label").alias("component_id")).unionByName(
        items.select(F.lit("item").alias("node_type"), F.col("item_id").alias("node_id"),
                     F.col("label").alias("component_id")))
    sizes = nodes.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component_id").select("node_type", "node_id", "component_id", "component_size")
