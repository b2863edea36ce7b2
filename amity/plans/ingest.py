"""Ingest jobs: raw lines to clean tables, with quarantine and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.session import new_run_dir
from amity.sources import adjacency, profiles, requests, tables


def adjacency_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse friend-list lines into one sorted, distinct friend list per user.

    Writes ``quarantine`` (file_name, line_no, reason of unreadable lines) and
    ``friend_lists`` (user_id, friends) as Parquet under ``out_dir`` and
    returns the written lists.
    """
    out = out_dir or new_run_dir(spark, "adjacency_ingest")
    lines = tables.adjacency_lines(spark, tables_dir)
    adjacency.rejected_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    lists = adjacency.friend_lists(adjacency.friend_edges(lines))
    lists.write.mode("errorifexists").parquet(f"{out}/friend_lists")
    return spark.read.parquet(f"{out}/friend_lists")


def profile_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse profile lines into one current, typed profile per user.

    Writes ``quarantine`` and ``profiles`` as Parquet under ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "profile_ingest")
    lines = tables.profile_lines(spark, tables_dir)
    profiles.rejected_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    profiles.current_profiles(lines).write.mode("errorifexists").parquet(f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles")


def pair_request_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate requested pairs; one row per unordered pair with its request count.

    Invalid requests (no second user, or the same user twice) go to
    ``quarantine``; the pairs to ``pairs``.
    """
    out = out_dir or new_run_dir(spark, "pair_request_ingest")
    raw = tables.pair_requests(spark, tables_dir)
    requests.invalid_requests(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    requests.request_summary(raw).write.mode("errorifexists").parquet(f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


def adjacency_line_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reason, lines``: how many friend-list lines are rejected for each reason."""
    rejected = adjacency.rejected_lines(tables.adjacency_lines(spark, tables_dir))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def profile_line_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reason, lines``: rejected, superseded and current-but-undated profile lines.

    A kept line is ``superseded`` when a later kept line has the same id; the
    current line of a user counts as ``invalid_date`` when its date is
    unreadable.
    """
    lines = tables.profile_lines(spark, tables_dir)
    rejected = profiles.rejected_lines(lines).select("reason")
    per_user = (profiles.kept_lines(lines).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("kept"),
                     F.max_by("dob", F.struct("file_name", "line_no")).alias("dob")))
    superseded = per_user.where(F.col("kept") > 1).select(
        F.lit("superseded").alias("reason"), (F.col("kept") - 1).alias("n"))
    undated = per_user.where(F.col("dob").isNull()).select(
        F.lit("invalid_date").alias("reason"), F.lit(1).cast("bigint").alias("n"))
    counted = (rejected.withColumn("n", F.lit(1).cast("bigint"))
               .unionByName(superseded).unionByName(undated))
    return counted.groupBy("reason").agg(F.sum("n").cast("bigint").alias("lines"))


def duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with two or more readable profile lines, and which line is current."""
    kept = profiles.kept_lines(tables.profile_lines(spark, tables_dir))
    latest = F.max(F.struct("file_name", "line_no"))
    return (kept.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("kept_lines"), latest.alias("w"))
            .where(F.col("kept_lines") > 1)
            .select("user_id", "kept_lines", F.col("w.file_name").alias("file_name"),
                    F.col("w.line_no").alias("line_no")))
