"""Parsed inputs shared by the jobs.

Parsing the line tables (splitting, validating, de-duplicating) is the most
expensive common step, and most jobs need the parsed edges or profiles
several times over.  Each parsed input is therefore written once per input
file version as a table in the shared folder and every job of the session
reads that table.  The key is the source file's path, length and
modification time, so a changed input is parsed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators.edges import BY_BOTH, one_way_links
from amity.session import path_exists, shared_dir
from amity.sources import adjacency, events, profiles, requests, tables

_WRITTEN: dict[tuple, str] = {}


def _stamp(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        summary = fs.getContentSummary(hpath)
        size = summary.getLength()
        mtime = max([s.getModificationTime() for s in fs.listStatus(hpath)] or [status.getModificationTime()])
    else:
        size, mtime = status.getLen(), status.getModificationTime()
    return f"{fs.makeQualified(hpath).toString()}|{size}|{mtime}"


def _written(spark: SparkSession, name: str, sources: list[str],
             build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once per source version and session; read back as a table."""
    stamp = "\n".join(_stamp(spark, p) for p in sources)
    key = (spark.sparkContext.applicationId, name, stamp)
    path = _WRITTEN.get(key)
    if path is None or not path_exists(spark, f"{path}/_SUCCESS"):
        digest = hashlib.sha1(f"{key}".encode()).hexdigest()[:16]
        path = f"{shared_dir(spark)}/amity-inputs/{name}-{digest}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def written_once(spark: SparkSession, name: str, tables_dir: str, sources: tuple[str, ...],
                 build: Callable[[], DataFrame]) -> DataFrame:
    """A table that several jobs derive from the ``sources``, built once per version of them."""
    return _written(spark, name, [tables.table_path(tables_dir, source) for source in sources], build)


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges ``user_id, friend_id`` of the friend-list snapshot."""
    source = tables.table_path(tables_dir, tables.ADJACENCY_LINES)
    return _written(spark, "edges", [source],
                    lambda: adjacency.friend_edges(tables.adjacency_lines(spark, tables_dir)))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = tables.table_path(tables_dir, tables.ADJACENCY_LINES)
    return _written(spark, "links", [source],
                    lambda: adjacency.friend_links(tables.adjacency_lines(spark, tables_dir)))


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot friend pairs ``user_a < user_b`` (each lists the other)."""
    return _links(spark, tables_dir).where(F.col("listed_by") == BY_BOTH).select("user_a", "user_b")


def one_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges ``user_id, friend_id`` of the snapshot whose friend does not list the user back."""
    return one_way_links(_links(spark, tables_dir))


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per user."""
    source = tables.table_path(tables_dir, tables.PROFILE_LINES)
    return _written(spark, "profiles", [source],
                    lambda: profiles.current_profiles(tables.profile_lines(spark, tables_dir)))


def requested_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requested_pairs(tables.pair_requests(spark, tables_dir))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, deduplicated events of the change feed."""
    source = tables.table_path(tables_dir, tables.FRIEND_EVENTS)
    return _written(spark, "events", [source],
                    lambda: events.clean_events(tables.friend_events(spark, tables_dir)))
