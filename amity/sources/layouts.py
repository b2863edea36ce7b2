"""Tab-separated report layouts: writing results as text and reading them back.

=================  ==========================================  ========================
layout             line                                        columns
=================  ==========================================  ========================
pair_list          ``a,b<TAB>m1,m2,...``                       user_a, user_b, mutual_friends
pair_counts        ``a,b<TAB>count<TAB>m1,m2,...``             + mutual_count
pair_labels        ``a,b<TAB>label,label,...``                 user_a, user_b, labels
address_average    ``id<TAB>street,city,state<TAB>avg``        user_id, address, avg_friend_age
ranked_users       ``id,street,city,state<TAB>avg``            user_id, address, avg_friend_age
=================  ==========================================  ========================

A NULL value is written as an empty field and an empty field reads back as
NULL.  Writers never overwrite: writing into an existing folder fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS = ("pair_list", "pair_counts", "pair_labels", "address_average", "ranked_users")


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def _pair_key() -> Column:
    return F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string"))


def _ids(c: str) -> Column:
    return F.coalesce(F.array_join(F.col(c), ","), F.lit(""))


def format_lines(df: DataFrame, layout: str) -> Column:
    """The text line of one row in ``layout``."""
    if layout == "pair_list":
        return F.concat_ws("\t", _pair_key(), _ids("mutual_friends"))
    if layout == "pair_counts":
        return F.concat_ws("\t", _pair_key(), _text("mutual_count"), _ids("mutual_friends"))
    if layout == "pair_labels":
        return F.concat_ws("\t", _pair_key(), F.coalesce(F.array_join("labels", ","), F.lit("")))
    if layout == "address_average":
        return F.concat_ws("\t", _text("user_id"), _text("address"), _text("avg_friend_age"))
    if layout == "ranked_users":
        return F.concat(_text("user_id"), F.lit(","), _text("address"), F.lit("\t"),
                        _text("avg_friend_age"))
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def write_layout(df: DataFrame, path: str, layout: str, order_by: list | None = None) -> None:
    """Write ``df`` as text lines in ``layout``; fail if ``path`` exists.

    With ``order_by`` the rows are range-partitioned and sorted first, so the
    part files, read in name order, hold the lines in that order.
    """
    lines = df.select(format_lines(df, layout).alias("value"), *(order_by or []))
    if order_by:
        lines = lines.orderBy(*order_by)
    lines.select("value").write.mode("errorifexists").text(path)


def _nullable(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _id_array(c: Column) -> Column:
    return F.array_sort(F.transform(F.split(c, ","), lambda t: t.try_cast("bigint")))


def read_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a folder written in ``layout`` back into typed columns."""
    # By default a carriage return would end a line, too.
    raw = spark.read.option("lineSep", "\n").text(path)
    v = F.col("value")
    if layout in ("pair_list", "pair_counts", "pair_labels"):
        key = F.substring_index(v, "\t", 1)
        rest = F.expr("substring(value, instr(value, '\t') + 1)")
        a = F.substring_index(key, ",", 1).try_cast("bigint").alias("user_a")
        b = F.substring_index(key, ",", -1).try_cast("bigint").alias("user_b")
        if layout == "pair_list":
            ids = _nullable(rest)
            return raw.select(a, b, F.when(ids.isNotNull(), _id_array(ids)).alias("mutual_friends"))
        if layout == "pair_labels":
            labels = _nullable(rest)
            return raw.select(a, b, F.when(labels.isNotNull(), F.split(labels, ",")).alias("labels"))
        count = _nullable(F.substring_index(rest, "\t", 1))
        ids = _nullable(F.substring_index(rest, "\t", -1))
        return raw.select(a, b, count.try_cast("bigint").alias("mutual_count"),
                          F.when(ids.isNotNull(), _id_array(ids)).alias("mutual_friends"))
    # The id and the average cannot hold a separator, the address between them may hold any character of a line.
    separator = {"address_average": "\t", "ranked_users": ","}.get(layout)
    if separator:
        pattern = rf"(?s)^([^{separator}]*){separator}(.*)\t([^\t]*)$"
        return raw.select(
            _nullable(F.regexp_extract(v, pattern, 1)).try_cast("bigint").alias("user_id"),
            _nullable(F.regexp_extract(v, pattern, 2)).alias("address"),
            _nullable(F.regexp_extract(v, pattern, 3)).try_cast("bigint").alias("avg_friend_age"))
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
