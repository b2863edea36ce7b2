"""Top-k reports and text-key ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, score: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties to the smaller ``tie_break``.

    The cut is by rows, even inside a tie.  Spark plans this as
    TakeOrderedAndProject: every task keeps its own ``k`` best rows and only
    those are merged, so no full sort of the input happens.
    """
    return df.orderBy(F.col(score).desc(), *_cols(tie_break)).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Every task keeps only its own first ``k`` rows of a group before the
    shuffle (WindowGroupLimit in the plan), so a huge group reaches the final
    ranking as ``k`` rows from each task.
    """
    window = Window.partitionBy(*group).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("bigint")))


def text_key(cols: list[str]) -> Column:
    """The comma-joined key as text, e.g. ``28041,28056`` sorts before ``6222,19272``."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def order_by_text_key(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.orderBy(text_key(cols))


def rank_within_groups(df: DataFrame, group: str, order: str, path: str) -> DataFrame:
    """Add ``rank`` (1, 2, ...) of each row within its ``group`` by ascending ``order``.

    A window over the group would sort a hot group in one task.  Instead the
    rows are range-partitioned on (group, order), so a large group spans many
    partitions; each partition numbers its rows, the small table of
    per-partition counts gives every partition's offset within the group, and
    the rank is offset plus position.  The numbered rows are written to
    ``path`` first so that partition ids are fixed.
    """
    spark = df.sparkSession
    numbered = (df.repartitionByRange(group, order).sortWithinPartitions(group, order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    numbered.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    blocks = stored.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (stored.join(offsets.select("_pid", group, "_offset", "_first"), ["_pid", group])
            .withColumn("rank", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_offset", "_first"))
