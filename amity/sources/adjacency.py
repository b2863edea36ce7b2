"""Friend-list text: ``user_id<TAB>friend,friend,...`` lines to typed edges and lists.

Rules (one line at a time, so every step is a narrow map before any shuffle):

* trailing TABs are removed; the line must then hold exactly one TAB;
* the text before the TAB is the user id, a base-10 integer after trimming
  spaces, else the line is rejected;
* the text after the TAB is split on commas; a token that is not an integer
  (junk, empty) is skipped, and so is the user's own id;
* all kept lines of a user merge and repeated ids count once.

Rejections carry the first reason that applies: ``blank``, ``no_tab``,
``extra_fields``, ``bad_user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import canonical_pair, is_blank, parse_id, strip_trailing
from amity.operators.edges import BY_A, BY_B

REJECTION_REASONS = ("blank", "no_tab", "extra_fields", "bad_user_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``friend_text`` and ``reason`` (NULL for kept lines)."""
    stripped = strip_trailing("line", "\t")
    tabs = F.size(F.split(stripped, "\t", -1)) - 1
    user_id = parse_id(F.substring_index(stripped, "\t", 1))
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(tabs == 0, F.lit("no_tab"))
        .when(tabs > 1, F.lit("extra_fields"))
        .when(user_id.isNull(), F.lit("bad_user_id"))
    )
    return lines.select(
        "file_name", "line_no",
        user_id.alias("user_id"),
        F.substring_index(stripped, "\t", -1).alias("friend_text"),
        reason.alias("reason"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, reason`` of every line that cannot be read."""
    return (classify_lines(lines)
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason")
            .dropDuplicates(["file_name", "line_no"]))


def _listings(lines: DataFrame) -> DataFrame:
    """``user_id, friend_id`` of every readable friend in every readable line, repeated ones included."""
    kept = classify_lines(lines).where(F.col("reason").isNull())
    tokens = kept.select("user_id", F.explode(F.split("friend_text", ",")).alias("token"))
    return (tokens
            .select("user_id", parse_id("token").alias("friend_id"))
            .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))))


def friend_edges(lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``user_id, friend_id``: user_id lists friend_id.

    This is the graph most other jobs work on.  Unlike one array per user, it
    spreads a user with a huge list over many partitions; the distinct runs as
    a partial aggregate on the map side before the shuffle on the pair key.
    """
    return _listings(lines).distinct()


def friend_links(lines: DataFrame) -> DataFrame:
    """``user_a, user_b, listed_by``: everyone linked, and which of the two lists the other.

    For jobs on friend pairs: a single shuffle on the unordered pair both drops
    repeated listings and finds out who lists whom back.
    """
    a, b = canonical_pair("user_id", "friend_id")
    side = F.when(F.col("user_id") < F.col("friend_id"), BY_A).otherwise(BY_B).cast("tinyint")
    return (_listings(lines).select(a.alias("user_a"), b.alias("user_b"), side.alias("listed_by"))
            .groupBy("user_a", "user_b").agg(F.bit_or("listed_by").alias("listed_by")))


def friend_lists(edges: DataFrame) -> DataFrame:
    """One row per user with a list: ``user_id, friends`` (ascending ids)."""
    return (edges.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))


def edges_from_lists(lists: DataFrame) -> DataFrame:
    """Back from ``user_id, friends`` arrays to directed edges."""
    return lists.select("user_id", F.explode("friends").alias("friend_id"))


def list_lines(lists: DataFrame) -> DataFrame:
    """``user_id, line`` in the friend-list text layout, friends ascending."""
    return lists.select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                 F.array_join(F.array_sort("friends"), ",")).alias("line"))
