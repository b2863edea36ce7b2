"""Triangles of mutual friendships.

A triangle is three users who are pairwise friend pairs.  Users are put in
an order in which popular ones come last, and each keeps a list of the friends
after them.  No such list is longer than ``sqrt(2 m)`` for ``m`` friend pairs, not
even that of a user whom everybody knows.  For each friend pair the rest of the
first user's list travels once, as one array, to the second user's list; what
both hold closes a triangle.  So every triangle is found once, and what is sent
is bounded by ``m * sqrt(m)`` ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import canonical_pair
from amity.operators.common import common_neighbours
from amity.operators.edges import mutual_edges, out_degrees
from amity.session import written

#: Binary logarithm of the entries that a sketch keeps: up to 4096 users it is exact, and
#: beyond that the standard error is 1.6%.
SKETCH_LOG_ENTRIES = 12


def mutual_degrees(pairs: DataFrame) -> DataFrame:
    """``user_id, degree`` in the mutual graph."""
    return out_degrees(mutual_edges(pairs))


def later_friends(links: DataFrame) -> DataFrame:
    """``user_id, later, unanswered, ignored``: everyone's friends who come after them.

    First come users with few friends, by id, then all others by how many friends
    they have; ties by id.  "Few" is well below ``sqrt(m)`` for ``m`` links, so the
    others are at most ``32 * sqrt(m)`` users and only their numbers of friends
    have to be looked up.  The lists hold ids of four bytes where all ids fit.

    ``links`` are ``user_a, user_b, side``, with a ``side`` of 0 for friend pairs,
    1 where only ``user_a`` lists the other and -1 where only ``user_b`` does.
    All of them are in ``later``.  Those who do not list the user back are also in
    ``unanswered``, and those whom the user does not list in ``ignored``.
    """
    count, least, greatest = links.agg(F.count(F.lit(1)), F.min("user_a"), F.max("user_b")).first()
    ids = "array<int>" if count and -2 ** 31 <= least and greatest < 2 ** 31 else "array<bigint>"
    popular = written(mutual_degrees(links).where(F.col("degree") > int(count ** 0.5 / 16)), "popular-users")
    rank = lambda user: F.broadcast(popular.select(F.col("user_id").alias(f"user_{user}"), F.col("degree").alias(f"degree_{user}")))
    place = lambda user: F.struct(F.coalesce(f"degree_{user}", F.lit(0)).alias("degree"), F.col(f"user_{user}").alias("user_id")).alias(user)
    ranked = links.join(rank("a"), "user_a", "left").join(rank("b"), "user_b", "left").select("side", place("a"), place("b"))
    friend = F.struct(F.greatest("a", "b").alias("rank"), F.when(F.col("a") < F.col("b"), F.col("side")).otherwise(-F.col("side")).alias("side"))
    lists = ranked.groupBy(F.least("a", "b")["user_id"].alias("user_id")).agg(F.array_sort(F.collect_list(friend)).alias("all"))
    only = lambda side: F.filter("all", lambda x: x["side"] == side)["rank"]["user_id"].cast(ids)
    return lists.select("user_id", F.col("all")["rank"]["user_id"].cast(ids).alias("later"), only(1).alias("unanswered"), only(-1).alias("ignored"))


def _corners(links: DataFrame) -> DataFrame:
    """``low, high, third`` of every triangle of ``links``, once, in the order of :func:`later_friends`.

    The lists of ``low`` and ``high`` that tell who does not list whom come with
    it as ``low_marks`` and ``high_marks``, NULL where both are empty.
    """
    marks = F.when((F.size("unanswered") > 0) | (F.size("ignored") > 0), F.struct("unanswered", "ignored"))
    later = written(later_friends(links).select("user_id", "later", marks.alias("marks")), "later-friends")
    rest = (later.select(F.col("user_id").alias("low"), "later", F.col("marks").alias("low_marks"), F.posexplode("later").alias("at", "high"))
            .where(F.col("at") + 1 < F.size("later")).withColumn("rest", F.slice("later", F.col("at") + 2, F.size("later")))
            .select("low", F.col("high").cast("bigint").alias("high"), "low_marks", "rest"))
    # The lists are short, so they are looked up by hash and the arrays on their way are never sorted.
    lists = later.select(F.col("user_id").alias("high"), "later", F.col("marks").alias("high_marks")).hint("shuffle_hash")
    return (rest.join(lists, "high").select("*", F.explode(F.array_intersect("rest", "later")).alias("third"))
            .withColumn("third", F.col("third").cast("bigint")).drop("rest", "later"))


def _friends(pairs: DataFrame) -> DataFrame:
    return pairs.select("user_a", "user_b", F.lit(0).alias("side"))


def list_triangles(pairs: DataFrame) -> DataFrame:
    """``user_a < user_b < user_c`` for every triangle."""
    corners = _corners(_friends(pairs)).select(F.array_sort(F.array("low", "high", "third")).alias("c"))
    return corners.select(*[F.col("c")[i].alias(name) for i, name in enumerate(("user_a", "user_b", "user_c"))])


def estimate_triangles(pairs: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """One row: ``edges`` and ``triangles_estimate``.

    Every friend pair points to the user with more friends, so a triangle is a
    pair whose two users point to the same third one.  The users that someone
    points to are kept as a sketch of bounded size, and the estimated
    intersections are summed over all pairs.  Small sketches are exact.
    """
    degrees = mutual_degrees(pairs)
    rank = lambda side: degrees.select(F.col("user_id").alias(f"user_{side}"), F.struct("degree", "user_id").alias(side))
    ranked = pairs.join(rank("a"), "user_a").join(rank("b"), "user_b")
    arrows = ranked.select(F.least("a", "b")["user_id"].alias("low"), F.greatest("a", "b")["user_id"].alias("high"))
    sketches = arrows.groupBy("low").agg(F.theta_sketch_agg("high", log_entries).alias("sketch"))
    shared = F.theta_sketch_estimate(F.theta_intersection("low_sketch", "high_sketch"))
    met = (arrows.join(sketches.select(F.col("low").alias("high"), F.col("sketch").alias("high_sketch")), "high")
           .join(sketches.select("low", F.col("sketch").alias("low_sketch")), "low"))
    counted = pairs.select(F.lit(1).alias("edge"), F.lit(0.0).alias("shared")).union(met.select(F.lit(0), shared))
    return counted.agg(F.coalesce(F.sum("edge"), F.lit(0)).cast("bigint").alias("edges"),
                       F.coalesce(F.sum("shared"), F.lit(0.0)).alias("triangles_estimate"))


def triangle_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``user_id, degree, triangles``: by how much each user's counts differ between two sets of friend pairs.

    Only triangles with a pair that was made or ended are looked for.  It is
    therefore enough to pass the pairs of everyone who gained or lost a friend.
    Users whose counts stay the same may be missing.
    """
    key = ["user_a", "user_b"]
    parts = []
    for graph, other, sign in ((after, before, 1), (before, after, -1)):
        changed = graph.select(*key).join(other.select(*key), key, "left_anti")
        # A triangle with several changed pairs is found once for each of them.
        corners = (common_neighbours(mutual_edges(graph), changed)
                   .select(F.array_sort(F.array("user_a", "user_b", "common")).alias("corners")).distinct())
        parts += [mutual_edges(changed).select("user_id", F.lit(sign).alias("degree"), F.lit(0).alias("triangles")),
                  corners.select(F.explode("corners").alias("user_id"), F.lit(0).alias("degree"), F.lit(sign).alias("triangles"))]
    return reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))


def triangles_per_user(pairs: DataFrame) -> DataFrame:
    """``user_id, degree, triangles`` for every user with an edge (0 triangles allowed)."""
    per_user = (_corners(_friends(pairs)).select(F.explode(F.array("low", "high", "third")).alias("user_id"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    return (mutual_degrees(pairs).join(per_user, "user_id", "left")
            .select("user_id", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def common_of_friends(pairs: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, common`` for every id that both users of a friend pair list.

    ``pairs`` are all friend pairs and ``edges`` the listings, of which those
    between friends may be left out; without ``edges`` nobody lists anyone but
    friends.  Gives the rows of :func:`common_neighbours` for these
    pairs, but each three users are found once instead of once per pair.
    """
    links = _friends(pairs)
    if edges is not None:
        a, b = canonical_pair("user_id", "friend_id")
        side = F.sum(F.when(F.col("user_id") < F.col("friend_id"), 1).otherwise(-1)).cast("int")
        links = links.union(written(edges.groupBy(a.alias("user_a"), b.alias("user_b")).agg(side.alias("side")).where("side != 0"), "one-way-links"))
    low, high, third = "low", "high", "third"

    def lists(one: str, other: str) -> F.Column:
        """Whether ``one`` lists ``other``."""
        first, second, absent = (one, other, "ignored") if (one, other) in ((low, high), (low, third), (high, third)) else (other, one, "unanswered")
        return ~F.coalesce(F.array_contains(F.col(f"{first}_marks")[absent], F.col(second)), F.lit(False))

    def shared(one: str, other: str, common: str) -> F.Column:
        holds = lists(one, other) & lists(other, one) & lists(one, common) & lists(other, common)
        return F.struct(F.least(one, other).alias("user_a"), F.greatest(one, other).alias("user_b"), F.when(holds, F.col(common)).alias("common"))

    return _corners(links).select(F.inline(F.array(shared(low, high, third), shared(low, third, high), shared(high, third, low)))).where("common is not null")


def count_common_of_friends(pairs: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, mutual_count`` for all friend ``pairs``, 0 included; see :func:`common_of_friends`."""
    found = common_of_friends(pairs, edges).select("user_a", "user_b", F.lit(1).alias("n"))
    return (pairs.select("user_a", "user_b", F.lit(0).alias("n")).unionByName(found)
            .groupBy("user_a", "user_b").agg(F.sum("n").alias("mutual_count")))
