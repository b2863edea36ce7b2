"""Edges, degrees and friend pairs.

The graph is kept as distinct directed edges ``user_id, friend_id`` ("user_id
lists friend_id").  A *friend pair* is two users who each list the other; it is
stored once, as ``user_a < user_b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import canonical_pair


#: Values of ``listed_by`` in links: only ``user_a`` lists the other, only ``user_b`` does, or both do.
BY_A, BY_B, BY_BOTH = 1, 2, 3


def one_way_links(links: DataFrame) -> DataFrame:
    """``user_id, friend_id`` of ``user_a, user_b, listed_by`` where the friend does not list the user back."""
    by_a = F.col("listed_by") == BY_A
    return links.where(F.col("listed_by") != BY_BOTH).select(
        F.when(by_a, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(by_a, F.col("user_b")).otherwise(F.col("user_a")).alias("friend_id"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree``: the length of each user's list (partial count per map task)."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def friend_pairs(edges: DataFrame) -> DataFrame:
    """``user_a, user_b`` for every pair listed in both directions.

    One shuffle on the unordered pair: each edge is keyed by (least, greatest)
    and a pair is kept when both directions arrive.  The key is a pair, so a
    user with a huge list is spread over many partitions.
    """
    a, b = canonical_pair("user_id", "friend_id")
    return (edges.select(a.alias("user_a"), b.alias("user_b"))
            .groupBy("user_a", "user_b").count()
            .where(F.col("count") == 2)
            .drop("count"))


def one_way_edges(edges: DataFrame) -> DataFrame:
    """``user_id, friend_id`` where the friend does not list the user back."""
    a, b = canonical_pair("user_id", "friend_id")
    keyed = edges.select("user_id", "friend_id", a.alias("pa"), b.alias("pb"))
    # With a single listing in the group, min() returns that listing's ids.
    counts = keyed.groupBy("pa", "pb").agg(F.count(F.lit(1)).alias("n"),
                                           F.min("user_id").alias("user_id"),
                                           F.min("friend_id").alias("friend_id"))
    return counts.where(F.col("n") == 1).select("user_id", "friend_id")


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge listed by either side, each once.

    Used by the reachability jobs, where listing in either direction joins two
    users.  Returns ``src, dst`` with each unordered pair present both ways.
    """
    a, b = canonical_pair("user_id", "friend_id")
    pairs = edges.select(a.alias("src"), b.alias("dst")).distinct()
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def mutual_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every friend pair: ``user_id, friend_id``."""
    return (pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
            .unionByName(pairs.select(F.col("user_b").alias("user_id"),
                                      F.col("user_a").alias("friend_id"))))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every id that has a list or is listed: ``user_id``."""
    return (edges.select("user_id")
            .unionByName(edges.select(F.col("friend_id").alias("user_id")))
            .distinct())
