"""Analytics joining the graph with profiles: states, ages, labels and suggestions.

States are compared after trimming white space from both ends, with case and
Unicode form kept; labels (``name:state``) compare exactly as stored.  Ages
are whole 365.25-day years on ``as_of`` (default 2019-09-29).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions import AS_OF_DEFAULT, canonical_pair
from amity.operators.common import common_neighbours, count_common
from amity.operators.edges import out_degrees
from amity.operators.profiles import (
    avg_friend_age,
    friend_ages,
    known_ages,
    profile_ages,
    profile_labels,
    profile_states,
)
from amity.operators.ranking import top_k_per_group
from amity.plans import inputs
from amity.sources import tables


def unprofiled_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``friend_id, listed_by``: listed ids without a profile, and how many users list each."""
    edges = inputs.edges(spark, tables_dir)
    profiles = inputs.current_profiles(spark, tables_dir).select(F.col("user_id").alias("friend_id"))
    listed = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("listed_by"))
    return listed.join(profiles, "friend_id", "left_anti")


def users_without_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, listed_by``: profiled users with no usable friend list."""
    edges = inputs.edges(spark, tables_dir)
    profiles = inputs.current_profiles(spark, tables_dir).select("user_id")
    with_list = edges.select("user_id").distinct()
    listed = edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("listed_by"))
    return (profiles.join(with_list, "user_id", "left_anti").join(listed, "user_id", "left")
            .select("user_id", F.coalesce("listed_by", F.lit(0)).cast("bigint").alias("listed_by")))


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label, users``: ``name:state`` labels held by two or more profiles."""
    labels = profile_labels(inputs.current_profiles(spark, tables_dir))
    return (labels.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
            .where(F.col("users") > 1))


def state_summary(spark: SparkSession, tables_dir: str,
                  as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """``state, users, listed_users, avg_degree, avg_age`` per trimmed state."""
    profiles = inputs.current_profiles(spark, tables_dir)
    degrees = out_degrees(inputs.edges(spark, tables_dir))
    people = (profile_states(profiles)
              .join(profile_ages(profiles, as_of), "user_id")
              .join(degrees, "user_id", "left"))
    return people.groupBy("state").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("degree").alias("listed_users"),
        F.avg("degree").alias("avg_degree"),
        F.avg("age").alias("avg_age"))


def friend_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, state, friends``: each user's friends by the friend's state (NULL: no profile)."""
    edges = inputs.edges(spark, tables_dir)
    states = profile_states(inputs.current_profiles(spark, tables_dir)).select(
        F.col("user_id").alias("friend_id"), "state")
    return (edges.join(states, "friend_id", "left")
            .groupBy("user_id", "state").agg(F.count(F.lit(1)).alias("friends")))


def friend_state_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_state, friend_state, listings`` over listings where both users have a profile."""
    edges = inputs.edges(spark, tables_dir)
    states = profile_states(inputs.current_profiles(spark, tables_dir))
    by_user = states.select("user_id", F.col("state").alias("user_state"))
    by_friend = states.select(F.col("user_id").alias("friend_id"), F.col("state").alias("friend_state"))
    return (edges.join(by_user, "user_id").join(by_friend, "friend_id")
            .groupBy("user_state", "friend_state").agg(F.count(F.lit(1)).alias("listings")))


def same_state_friend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, profiled_friends, same_state, share`` for profiled users with profiled friends."""
    edges = inputs.edges(spark, tables_dir)
    states = profile_states(inputs.current_profiles(spark, tables_dir))
    by_user = states.select("user_id", F.col("state").alias("user_state"))
    by_friend = states.select(F.col("user_id").alias("friend_id"), F.col("state").alias("friend_state"))
    joined = edges.join(by_user, "user_id").join(by_friend, "friend_id")
    same = F.when(F.col("user_state") == F.col("friend_state"), 1).otherwise(0)
    agg = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiled_friends"),
                                        F.sum(same).cast("bigint").alias("same_state"))
    return agg.withColumn("share", F.col("same_state") / F.col("profiled_friends"))


def friend_age_gap(spark: SparkSession, tables_dir: str,
                   as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """``user_id, friends_with_age, avg_gap``: mean absolute age difference to aged friends."""
    edges = inputs.edges(spark, tables_dir)
    ages = known_ages(inputs.current_profiles(spark, tables_dir), as_of)
    own = ages.select("user_id", F.col("age").alias("own_age"))
    joined = friend_ages(edges, ages).join(own, "user_id")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends_with_age"),
        F.avg(F.abs(F.col("own_age") - F.col("age"))).alias("avg_gap"))


def age_band_friendship_matrix(spark: SparkSession, tables_dir: str,
                               as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """``band_low, band_high, pairs``: friend pairs by the ten-year age bands of the two users."""
    pairs = inputs.pairs(spark, tables_dir)
    ages = known_ages(inputs.current_profiles(spark, tables_dir), as_of)
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    bands = ages.select("user_id", band.alias("band"))
    joined = (pairs.join(bands.withColumnRenamed("user_id", "user_a").withColumnRenamed("band", "ba"), "user_a")
              .join(bands.withColumnRenamed("user_id", "user_b").withColumnRenamed("band", "bb"), "user_b"))
    return (joined.select(F.least("ba", "bb").alias("band_low"), F.greatest("ba", "bb").alias("band_high"))
            .groupBy("band_low", "band_high").agg(F.count(F.lit(1)).alias("pairs")))


def top_avg_friend_age_by_state(spark: SparkSession, tables_dir: str,
                                as_of: dt.date | str = AS_OF_DEFAULT, k: int = 15) -> DataFrame:
    """``state, user_id, avg_friend_age, rank``: top ``k`` users per own trimmed state."""
    edges = inputs.edges(spark, tables_dir)
    profiles = inputs.current_profiles(spark, tables_dir)
    averages = avg_friend_age(friend_ages(edges, known_ages(profiles, as_of)))
    ranked = top_k_per_group(averages.join(profile_states(profiles), "user_id"), ["state"],
                             [F.col("avg_friend_age").desc(), F.col("user_id")], k)
    return ranked.select("state", "user_id", "avg_friend_age", "rank")


def approx_age_quantiles_by_state(spark: SparkSession, tables_dir: str,
                                  as_of: dt.date | str = AS_OF_DEFAULT,
                                  accuracy: int = 10000) -> DataFrame:
    """``state, median_age, p90_age`` from per-state quantile sketches (rank error 1/accuracy)."""
    profiles = inputs.current_profiles(spark, tables_dir)
    aged = known_ages(profiles, as_of).join(profile_states(profiles), "user_id")
    q = aged.groupBy("state").agg(
        F.percentile_approx("age", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"))
    return q.select("state", F.col("q")[0].cast("bigint").alias("median_age"),
                    F.col("q")[1].cast("bigint").alias("p90_age"))


# ---------------------------------------------------------------- suggestions

def suggestion_feature_table(edges: DataFrame, profiles: DataFrame, suggestions: DataFrame,
                             as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """Snapshot features of every suggestion.

    Columns: ``suggestion_id, user_id, candidate_id, shown_at, mutual_count,
    already_friends, same_state, age_gap, user_degree, candidate_degree,
    accepted``.  Common friends are counted once per distinct (user,
    candidate) pair with the degree-ordered common-neighbour join.
    """
    asked = suggestions.select(F.col("user_id").alias("user_a"),
                               F.col("candidate_id").alias("user_b")).distinct()
    degrees = out_degrees(edges)
    mutual = count_common(common_neighbours(edges, asked, degrees))
    a, b = canonical_pair("user_id", "friend_id")
    listings = edges.select(a.alias("pa"), b.alias("pb")).groupBy("pa", "pb").count()
    both_ways = listings.where(F.col("count") == 2).select(
        F.col("pa"), F.col("pb"), F.lit(True).alias("already_friends"))
    states = profile_states(profiles)
    ages = profile_ages(profiles, as_of)
    s = suggestions.alias("s")
    out = (s.join(mutual.withColumnRenamed("user_a", "user_id").withColumnRenamed("user_b", "candidate_id"),
                  ["user_id", "candidate_id"], "left")
           .withColumn("pa", F.least("user_id", "candidate_id"))
           .withColumn("pb", F.greatest("user_id", "candidate_id"))
           .join(both_ways, ["pa", "pb"], "left")
           .join(states.select("user_id", F.col("state").alias("us")), "user_id", "left")
           .join(states.select(F.col("user_id").alias("candidate_id"), F.col("state").alias("cs")),
                 "candidate_id", "left")
           .join(ages.select("user_id", F.col("age").alias("ua")), "user_id", "left")
           .join(ages.select(F.col("user_id").alias("candidate_id"), F.col("age").alias("ca")),
                 "candidate_id", "left")
           .join(degrees.select("user_id", F.col("degree").alias("ud")), "user_id", "left")
           .join(degrees.select(F.col("user_id").alias("candidate_id"), F.col("degree").alias("cd")),
                 "candidate_id", "left"))
    return out.select(
        "suggestion_id", "user_id", "candidate_id", "shown_at",
        F.coalesce("mutual_count", F.lit(0)).cast("bigint").alias("mutual_count"),
        F.coalesce("already_friends", F.lit(False)).alias("already_friends"),
        F.when(F.col("us").isNotNull() & F.col("cs").isNotNull(),
               F.col("us") == F.col("cs")).alias("same_state"),
        F.abs(F.col("ua") - F.col("ca")).cast("bigint").alias("age_gap"),
        F.coalesce("ud", F.lit(0)).cast("bigint").alias("user_degree"),
        F.coalesce("cd", F.lit(0)).cast("bigint").alias("candidate_degree"),
        "accepted")


def suggestion_features(spark: SparkSession, tables_dir: str,
                        as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """Graph and profile features of every friend suggestion, answered or not."""
    feats = suggestion_feature_table(inputs.edges(spark, tables_dir),
                                     inputs.current_profiles(spark, tables_dir),
                                     tables.suggestion_outcomes(spark, tables_dir), as_of)
    return feats.select("suggestion_id", "mutual_count", "already_friends", "same_state",
                        "age_gap", "user_degree", "candidate_degree", "accepted")


def acceptance_rate_by_mutual_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bucket, suggestions, accepted, rate`` of answered suggestions by common-friend count."""
    feats = suggestion_features(spark, tables_dir).where(F.col("accepted").isNotNull())
    m = F.col("mutual_count")
    bucket = (F.when(m == 0, "0").when(m == 1, "1").when(m == 2, "2")
              .when(m <= 5, "3-5").when(m <= 10, "6-10").otherwise("11+"))
    agg = feats.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.sum(F.col("accepted").cast("int")).cast("bigint").alias("accepted"))
    return agg.withColumn("rate", F.col("accepted") / F.col("suggestions"))
