"""Joins of the graph with profiles: labels, addresses and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import address, age_years, label, month_ignored, trim_ws


def profile_labels(profiles: DataFrame) -> DataFrame:
    """``user_id, label``: ``name:state`` exactly as stored."""
    return profiles.select("user_id", label("name", "state").alias("label"))


def profile_addresses(profiles: DataFrame) -> DataFrame:
    """``user_id, address``: ``street,city,state`` exactly as stored."""
    return profiles.select("user_id", address("street", "city", "state").alias("address"))


def profile_states(profiles: DataFrame) -> DataFrame:
    """``user_id, state`` with white space trimmed from both ends."""
    return profiles.select("user_id", trim_ws("state").alias("state"))


def profile_ages(profiles: DataFrame, as_of: dt.date | str,
                 ignore_birth_month: bool = False) -> DataFrame:
    """``user_id, age`` in whole 365.25-day years; NULL when the birth date is.

    With ``ignore_birth_month`` every birth date counts as the same day of
    January of its year.
    """
    dob = month_ignored("dob") if ignore_birth_month else F.col("dob")
    return profiles.select("user_id", age_years(dob, as_of).alias("age"))


def known_ages(profiles: DataFrame, as_of, ignore_birth_month: bool = False) -> DataFrame:
    return profile_ages(profiles, as_of, ignore_birth_month).where(F.col("age").isNotNull())


def friend_ages(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """``user_id, friend_id, age``: each listed friend that has an age."""
    return edges.join(ages.select(F.col("user_id").alias("friend_id"), "age"), "friend_id")


def avg_friend_age(aged_edges: DataFrame) -> DataFrame:
    """``user_id, avg_friend_age``: sum of friends' ages div their number (truncated).

    Sum and count are partial aggregates, so a user with a huge list is
    combined on the map side before the shuffle.
    """
    return (aged_edges.groupBy("user_id")
            .agg(F.expr("sum(age) div count(age)").cast("bigint").alias("avg_friend_age")))


def join_address_average(addresses: DataFrame, averages: DataFrame) -> DataFrame:
    """Full outer join on ``user_id``: users with an address, an average or both."""
    return addresses.join(averages, "user_id", "full").select("user_id", "address", "avg_friend_age")


def with_average(joined: DataFrame) -> DataFrame:
    """Keep users that have an average; a missing address stays NULL."""
    return joined.where(F.col("avg_friend_age").isNotNull())


def label_friends(edges: DataFrame, labels: DataFrame, friend_col: str = "friend_id") -> DataFrame:
    """Left join each friend to its label; a friend without a profile gets ``null`` as text."""
    named = labels.select(F.col("user_id").alias(friend_col), F.col("label").alias("_label"))
    return (edges.join(named, friend_col, "left")
            .withColumn("label", F.coalesce(F.col("_label"), F.lit("null")))
            .drop("_label"))


def collect_labels(labelled: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One ``labels`` array per key, ordered by ``order_col`` ascending."""
    return (labelled.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(order_col, "label"))).alias("_l"))
            .select(*keys, F.transform("_l", lambda s: s["label"]).alias("labels")))


def repeated_labels(pooled: DataFrame, keys: list[str]) -> DataFrame:
    """Bag intersection by label: a label seen ``n`` times in a key's pool appears ``n - 1`` times.

    Counting is a partial aggregate on (key, label); only labels that repeat
    are gathered, sorted by text in code-point order.
    """
    counted = pooled.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    repeats = counted.where(F.col("n") > 1).select(
        *keys, F.array_repeat("label", (F.col("n") - 1).cast("int")).alias("copies"))
    return (repeats.groupBy(*keys)
            .agg(F.array_sort(F.flatten(F.collect_list("copies"))).alias("labels")))
