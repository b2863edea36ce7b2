"""Access to the input tables of one data folder.

A data folder holds one Parquet table per input: ``adjacency_lines``,
``profile_lines``, ``pair_requests``, ``friend_events`` and
``suggestion_outcomes``.  Text files in the original friend-list and profile
layouts can be read into the same line shape with :func:`read_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.sources import adjacency, profiles

ADJACENCY_LINES = "adjacency_lines"
PROFILE_LINES = "profile_lines"
PAIR_REQUESTS = "pair_requests"
FRIEND_EVENTS = "friend_events"
SUGGESTION_OUTCOMES = "suggestion_outcomes"

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

FRIEND_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ADJACENCY_LINES)


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROFILE_LINES)


def pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIR_REQUESTS)


def friend_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRIEND_EVENTS)


def suggestion_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUGGESTION_OUTCOMES)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name, line_no, line``.

    ``line_no`` orders the lines of one file: the byte offset of the split the
    line came from, shifted left 23 bits, plus the line's position in that
    split.  It is not the 1-based line number, but it sorts lines of a file the
    same way, which is all the "later line wins" rule needs.  (A split holding
    more than 8 million lines would need a wider position field.)
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    position = F.col("row_id").bitwiseAND(F.lit((1 << 33) - 1))
    return raw.select(
        "file_name",
        (F.shiftleft(F.col("block_start"), 23) + position).alias("line_no"),
        "line",
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Friend-list text files at ``path`` as ``user_id, friends`` (one clean list per user)."""
    return adjacency.friend_lists(adjacency.friend_edges(read_text_lines(spark, path)))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile text files at ``path`` as one typed, current profile per user."""
    return profiles.current_profiles(read_text_lines(spark, path))
