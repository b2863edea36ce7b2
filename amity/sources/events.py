"""The friendship change feed: validation and one row per event.

An event is valid when ``friend_id`` is set and differs from ``user_id`` and
``action``, trimmed and case-folded, is ``add`` or ``remove``.  Rows that share
an ``event_id`` are deliveries of one event; a delivery is identified by its
``received_at``, so replaying the same rows never counts a delivery twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import canonical_pair, trim_ws

ACTIONS = ("add", "remove")


def normalized_action() -> F.Column:
    return F.lower(trim_ws("action"))


def is_valid_event() -> F.Column:
    return (F.col("friend_id").isNotNull()
            & (F.col("friend_id") != F.col("user_id"))
            & normalized_action().isin(*ACTIONS)).eqNullSafe(True)


def invalid_events(raw: DataFrame) -> DataFrame:
    reason = (F.when(F.col("friend_id").isNull(), F.lit("missing_friend"))
              .when(F.col("friend_id") == F.col("user_id"), F.lit("self_friend"))
              .otherwise(F.lit("bad_action")))
    return raw.where(~is_valid_event()).withColumn("reason", reason)


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """Valid rows, normalized: ``event_id, user_a, user_b, actor, action, event_time, received_at``."""
    a, b = canonical_pair("user_id", "friend_id")
    return raw.where(is_valid_event()).select(
        "event_id", a.alias("user_a"), b.alias("user_b"),
        F.col("user_id").alias("actor"), normalized_action().alias("action"),
        "event_time", "received_at")


def events_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``event_id``; ``received_at`` is the first arrival.

    All deliveries of an event carry the same content, so ``min_by`` on the
    arrival time picks it; the aggregate is partial, so hot actors do not
    concentrate in one task (the key is the event id).
    """
    content = F.struct("user_a", "user_b", "actor", "action", "event_time")
    return (deliveries.groupBy("event_id")
            .agg(F.min_by(content, "received_at").alias("e"),
                 F.min("received_at").alias("received_at"),
                 F.count_distinct("received_at").alias("deliveries"))
            .select("event_id", "e.user_a", "e.user_b", "e.actor", "e.action",
                    "e.event_time", "received_at", "deliveries"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Valid, deduplicated events of a batch read of the feed."""
    return events_from_deliveries(valid_deliveries(raw))
