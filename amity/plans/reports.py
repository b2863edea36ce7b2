"""The four friend-graph reports, each writing text in its layout.

* :func:`mutual_friends_report` - common friends of requested friend pairs.
* :func:`top_mutual_pairs_report` - the pairs of friends sharing the most friends.
* :func:`mutual_friend_states_report` / :func:`mutual_friend_states_by_label` -
  names and states of one pair's common friends.
* :func:`top_avg_friend_age_report` / :func:`top_avg_friend_age_month_ignored` -
  users whose friends are oldest on average, with their own address.

Each report writes into new folders (writing into an existing one fails) and
returns the rows it wrote, read back from the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions import AS_OF_DEFAULT, age_years, month_ignored
from amity.operators.common import collect_common, common_neighbours
from amity.operators.edges import friend_pairs
from amity.operators.profiles import (
    avg_friend_age,
    collect_labels,
    friend_ages,
    join_address_average,
    known_ages,
    label_friends,
    profile_addresses,
    profile_labels,
    repeated_labels,
    with_average,
)
from amity.operators.ranking import text_key, top_k
from amity.operators.triangles import common_of_friends
from amity.plans import inputs
from amity.session import new_run_dir
from amity.sources import layouts
from amity.sources.requests import request_summary
from amity.sources import tables


# ---------------------------------------------------------------- common friends

def requested_friend_mutuals(edges: DataFrame, requested: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_friends`` for requested pairs that are friend pairs.

    Only the edges of requested users are needed, so the edges are first
    semi-joined to the requested ids (a small side is broadcast by adaptive
    execution when its measured size allows).
    """
    ids = (requested.select(F.col("user_a").alias("user_id"))
           .unionByName(requested.select(F.col("user_b").alias("user_id"))).distinct())
    near = edges.join(ids, "user_id", "left_semi")
    listed = near.join(ids.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    asked_friends = friend_pairs(listed).join(requested, ["user_a", "user_b"], "left_semi")
    return collect_common(common_neighbours(edges, asked_friends)).select(
        "user_a", "user_b", "mutual_friends")


def all_mutual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the common friends of every friend pair that has any."""
    return collect_common(common_of_friends(inputs.pairs(spark, tables_dir), inputs.one_way(spark, tables_dir)))


def mutual_friends_report(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Common friends of every requested pair of friends, as ``a,b<TAB>ids`` lines.

    Lines are sorted by the text ``a,b`` (so ``28041,28056`` precedes
    ``6222,19272``).  Pairs that are not friends both ways, or share nobody,
    give no line.
    """
    out = out_dir or new_run_dir(spark, "mutual_friends_report")
    rows = requested_friend_mutuals(inputs.edges(spark, tables_dir),
                                    inputs.requested_pairs(spark, tables_dir))
    layouts.write_layout(rows, out, "pair_list", order_by=[text_key(["user_a", "user_b"]).alias("_k")])
    return layouts.read_layout(spark, out, "pair_list")


def top_mutual_pairs_report(spark: SparkSession, tables_dir: str, k: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """The ``k`` friend pairs with the most common friends, ties to the smaller pair.

    All pair counts are written to ``<out>/pair_counts`` first; the ranking
    reads them back (cutting the lineage of the expensive first stage) and
    writes the top ``k`` in rank order to ``<out>/top``.
    """
    out = out_dir or new_run_dir(spark, "top_mutual_pairs_report")
    counts_dir, top_dir = f"{out}/pair_counts", f"{out}/top"
    layouts.write_layout(all_mutual_counts(spark, tables_dir), counts_dir, "pair_counts")
    counts = layouts.read_layout(spark, counts_dir, "pair_counts")
    best = top_k(counts, "mutual_count", k, ["user_a", "user_b"])
    layouts.write_layout(best, top_dir, "pair_counts",
                         order_by=[F.col("mutual_count").desc(), "user_a", "user_b"])
    return layouts.read_layout(spark, top_dir, "pair_counts")


def pair_counts_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write all pair counts as text and read the folder back into typed columns."""
    out = out_dir or new_run_dir(spark, "pair_counts_roundtrip")
    layouts.write_layout(all_mutual_counts(spark, tables_dir), out, "pair_counts")
    return layouts.read_layout(spark, out, "pair_counts")


# ---------------------------------------------------------------- names and states

def _pair_edges(edges: DataFrame, a: int, b: int) -> DataFrame:
    return edges.where(F.col("user_id").isin(a, b))


def pair_friend_states(edges: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, labels`` for friend pairs among ``pairs`` that share a friend.

    Labels are ``name:state`` of each common friend, ordered by the friend's
    id; a common friend without a profile is the text ``null``.
    """
    ids = (pairs.select(F.col("user_a").alias("user_id"))
           .unionByName(pairs.select(F.col("user_b").alias("user_id"))).distinct())
    near = edges.join(ids, "user_id", "left_semi")
    asked = friend_pairs(near.join(ids.withColumnRenamed("user_id", "friend_id"),
                                   "friend_id", "left_semi"))
    asked = asked.join(pairs, ["user_a", "user_b"], "left_semi")
    common = common_neighbours(edges, asked)
    wanted = common.select(F.col("common").alias("user_id")).distinct()
    labels = profile_labels(profiles.join(wanted, "user_id", "left_semi"))
    labelled = label_friends(common, labels, friend_col="common")
    return collect_labels(labelled, ["user_a", "user_b"], "common")


def most_requested_friend_pair(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    """The friend pair asked about most often (ties to the smaller pair).

    Used when a single-pair report runs without a pair; only one row reaches
    the driver.  Falls back to the smallest friend pair when nobody asked.
    """
    raw = tables.pair_requests(spark, tables_dir)
    friends = inputs.pairs(spark, tables_dir)
    asked = request_summary(raw).join(friends, ["user_a", "user_b"], "left_semi")
    best = top_k(asked, "requests", 1, ["user_a", "user_b"]).collect()
    if not best:
        best = friends.orderBy("user_a", "user_b").limit(1).collect()
    if not best:
        raise ValueError("the friend lists hold no friend pair")
    return int(best[0]["user_a"]), int(best[0]["user_b"])


def mutual_friend_states_report(spark: SparkSession, tables_dir: str,
                                a: int | None = None, b: int | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """``name:state`` of every common friend of users ``a`` and ``b`` (either order).

    Without a pair, the most requested friend pair is reported.
    """
    if a is None or b is None:
        a, b = most_requested_friend_pair(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "mutual_friend_states_report")
    lo, hi = min(a, b), max(a, b)
    pair = spark.createDataFrame([(lo, hi)], "user_a bigint, user_b bigint")
    # Common friends of one pair need only the two users' own lists: the
    # filter on the parsed user id runs in the scan stage, before any shuffle.
    edges = _pair_edges(inputs.edges(spark, tables_dir), lo, hi)
    rows = pair_friend_states(edges, inputs.current_profiles(spark, tables_dir), pair)
    layouts.write_layout(rows, out, "pair_labels")
    return layouts.read_layout(spark, out, "pair_labels")


def pair_request_friend_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and states of the common friends of every requested friend pair."""
    return pair_friend_states(inputs.edges(spark, tables_dir),
                              inputs.current_profiles(spark, tables_dir),
                              inputs.requested_pairs(spark, tables_dir))


def mutual_friend_states_by_label(spark: SparkSession, tables_dir: str,
                                  a: int | None = None, b: int | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Label-matching form of the states report: equal ``name:state`` counts as one person.

    The labelled lists of ``a`` (if ``a`` lists ``b``) and of ``b`` (if ``b``
    lists ``a``) are pooled; a label seen ``n`` times is reported ``n - 1``
    times, sorted by text.  Without a pair, the most requested friend pair is
    reported.
    """
    if a is None or b is None:
        a, b = most_requested_friend_pair(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "mutual_friend_states_by_label")
    lo, hi = min(a, b), max(a, b)
    edges = _pair_edges(inputs.edges(spark, tables_dir), lo, hi)
    listers = edges.where(
        ((F.col("user_id") == lo) & (F.col("friend_id") == hi))
        | ((F.col("user_id") == hi) & (F.col("friend_id") == lo))).select("user_id")
    pooled = edges.join(listers, "user_id", "left_semi")
    wanted = pooled.select(F.col("friend_id").alias("user_id")).distinct()
    labels = profile_labels(inputs.current_profiles(spark, tables_dir).join(wanted, "user_id", "left_semi"))
    labelled = label_friends(pooled, labels).select(
        F.lit(lo).cast("bigint").alias("user_a"), F.lit(hi).cast("bigint").alias("user_b"), "label")
    rows = repeated_labels(labelled, ["user_a", "user_b"]).where(F.size("labels") > 0)
    layouts.write_layout(rows, out, "pair_labels")
    return layouts.read_layout(spark, out, "pair_labels")


# ---------------------------------------------------------------- friend ages

def address_averages(edges: DataFrame, profiles: DataFrame, as_of: dt.date | str,
                     ignore_birth_month: bool = False) -> DataFrame:
    """``user_id, address, avg_friend_age`` for users with a profile, an average or both."""
    ages = known_ages(profiles, as_of, ignore_birth_month)
    averages = avg_friend_age(friend_ages(edges, ages))
    return join_address_average(profile_addresses(profiles), averages)


def address_average_join(spark: SparkSession, tables_dir: str,
                         as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """Every user's address joined with the average age of their friends (full outer)."""
    return address_averages(inputs.edges(spark, tables_dir),
                            inputs.current_profiles(spark, tables_dir), as_of)


def address_average_roundtrip(spark: SparkSession, tables_dir: str,
                              as_of: dt.date | str = AS_OF_DEFAULT,
                              out_dir: str | None = None) -> DataFrame:
    """Write address and average lines as text, then read them back typed."""
    out = out_dir or new_run_dir(spark, "address_average_roundtrip")
    layouts.write_layout(address_average_join(spark, tables_dir, as_of), out, "address_average")
    return layouts.read_layout(spark, out, "address_average")


def _avg_age_report(spark: SparkSession, tables_dir: str, as_of, k: int,
                    ignore_birth_month: bool, out: str) -> DataFrame:
    joined_dir, top_dir = f"{out}/address_average", f"{out}/top"
    joined = address_averages(inputs.edges(spark, tables_dir),
                              inputs.current_profiles(spark, tables_dir), as_of,
                              ignore_birth_month)
    layouts.write_layout(joined, joined_dir, "address_average")
    ranked = with_average(layouts.read_layout(spark, joined_dir, "address_average"))
    best = top_k(ranked, "avg_friend_age", k, ["user_id"])
    layouts.write_layout(best, top_dir, "ranked_users",
                         order_by=[F.col("avg_friend_age").desc(), "user_id"])
    return layouts.read_layout(spark, top_dir, "ranked_users")


def top_avg_friend_age_report(spark: SparkSession, tables_dir: str,
                              as_of: dt.date | str = AS_OF_DEFAULT, k: int = 15,
                              out_dir: str | None = None) -> DataFrame:
    """The ``k`` users with the highest whole-number average friend age, with address.

    Writes every user's ``id<TAB>address<TAB>avg`` to ``<out>/address_average``
    and the top ``k`` as ``id,address<TAB>avg`` in rank order to ``<out>/top``.
    """
    out = out_dir or new_run_dir(spark, "top_avg_friend_age_report")
    return _avg_age_report(spark, tables_dir, as_of, k, False, out)


def top_avg_friend_age_month_ignored(spark: SparkSession, tables_dir: str,
                                     as_of: dt.date | str = AS_OF_DEFAULT, k: int = 15,
                                     out_dir: str | None = None) -> DataFrame:
    """The same ranking with every birth date moved to January of its year.

    This reproduces reports produced by a date pattern whose month field was
    read as minutes, so every birthday fell in January.
    """
    out = out_dir or new_run_dir(spark, "top_avg_friend_age_month_ignored")
    return _avg_age_report(spark, tables_dir, as_of, k, True, out)


def user_ages(spark: SparkSession, tables_dir: str,
              as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """Every profiled user's age, and the age with the birth month ignored."""
    profiles = inputs.current_profiles(spark, tables_dir)
    return profiles.select(
        "user_id",
        age_years("dob", as_of).alias("age"),
        age_years(month_ignored("dob"), as_of).alias("age_month_ignored"))

