"""Mixing document sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies: the
source's target size over its size.  The documents stand in order of size,
their expected copies are summed from the start of the source, one random
offset is added, and a document is taken once for each whole number that the
running sum crosses at it.  As neighbours in that order are about equally long,
the words taken come close to the target and not only the documents taken.

Documents that are long against the target would miss it, whatever the offset.
They are settled first, from the longest on.  The ways to take them that leave
the others closest to an even share are followed up, and the best one wins.  The
others then share what is left of the target.

No source passes through one task.  It is cut into blocks of similar size, the
blocks' counts are summed first, and each block then numbers its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.common import words, written
from amity.operators.ranking import top_k_per_group

ROWS_PER_BLOCK = 50_000
#: Documents longer than this share of the target are settled one by one, the longest ones of each source at most.
LONG, SETTLED = 0.01, 100
#: Ways to take the settled documents that are followed up.
WAYS = 32


def _source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """``target`` of each source: its share by weight, at most ``max_copies`` times its size.

    What a source cannot take goes to the others by weight.  The end state is a
    common level: every source gets ``weight * level`` or its limit.  Walking
    the sources from the lowest limit per weight, the level that the rest would
    share rises while limits bind and falls after that, so it is the highest one.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    place = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    before = lambda name: F.coalesce(F.sum(name).over(by_limit), F.lit(0.0))
    level = ((F.sum("source_size").over(everything) - before("limit"))
             / (F.sum("weight").over(everything) - before("weight")))
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def _settle_long(rows: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``source``, ``docs`` (id and copies) and what they leave of the source: ``left_target`` and ``left_size``."""
    def settle(state: Column, doc: Column) -> Column:
        others, even = state["size"] - doc["size"], F.col("target") / F.col("source_size")

        def way(before: Column, copies: Column) -> Column:
            left = before["target"] - copies * doc["size"]
            # How far that is below zero or above what the others can give, and from an even share for them.
            missed = F.greatest(F.lit(0.0), -left, left - max_copies * others)
            return F.struct(missed.alias("missed"), F.abs(left - even * others).alias("uneven"), left.alias("target"), F.concat(before["copies"], F.array(copies)).alias("copies"))

        ways = F.flatten(F.transform(state["ways"], lambda w: F.transform(F.sequence(F.lit(0), F.lit(max_copies)), lambda c: way(w, c))))
        return F.struct(others.alias("size"), F.slice(F.array_sort(ways), 1, WAYS).alias("ways"))

    long = rows.select("source", "id", "size", "key", "tie").join(targets, "source").where((F.col("size") > 0) & (F.col("size") > LONG * F.col("target")))
    long = (top_k_per_group(long, ["source"], [F.desc("size"), "key", "tie", "id"], SETTLED)
            .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "size"))).alias("docs")))
    first = F.struct(F.lit(0.0).alias("missed"), F.lit(0.0).alias("uneven"), F.col("target"), F.expr("cast(array() as array<int>)").alias("copies"))
    start = F.struct(F.col("source_size").alias("size"), F.array(first).alias("ways"))
    best = (targets.join(long, "source", "left").withColumn("docs", F.coalesce("docs", F.expr("array()")))
            .withColumn("end", F.aggregate("docs", start, settle)).withColumn("best", F.col("end.ways")[0]))
    return best.select("source", F.transform("docs", lambda d, i: F.struct(d["id"].alias("id"), F.get("best.copies", i).alias("copies"))).alias("docs"),
                       F.greatest("best.target", F.lit(0.0)).alias("left_target"), F.col("end.size").alias("left_size"))


def plan_mix(docs: DataFrame, size: Column | None = None, source: str = "source", key: str = "doc_id",
             weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Sources get ``weights`` in code-point order, repeating, with the null
    source last.  ``size`` is the number of words by default.  Returns ``row``
    (the input row as a struct, so its columns cannot clash), ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``).

    Null and empty texts have size 0; a source of only such texts has target 0
    and is not taken.  Equal rows stand next to each other and may be taken a
    different number of times.  An empty table gives an empty result.  The same
    rows and seed give the same mix.
    """
    size = F.size(words(F.col("text"))) if size is None else size
    # The prefix puts the null source after every other one.
    name = F.coalesce(F.concat(F.lit("a"), F.col(source).cast("string")), F.lit("b"))
    rows = written(docs.select(F.struct("*").alias("row"), name.alias("source"), size.cast("long").alias("size"), F.col(key).alias("key"),
                               F.xxhash64("*").alias("tie"), F.monotonically_increasing_id().alias("id")), "mix-rows")
    targets = written(_source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies), "mix-targets")
    settled = written(_settle_long(rows, targets, max_copies), "mix-settled")
    targets = targets.join(settled.drop("docs"), "source")
    rows = rows.join(settled.select(F.inline("docs")), "id", "left")
    known = rows.where("copies is not null").join(targets, "source")

    rows = rows.where("copies is null").drop("copies")
    slices = rows.count() // ROWS_PER_BLOCK + 1
    # Eight classes for each doubling of the size, and as many slices of a class as the table needs.
    block = F.struct(F.floor(F.log2(F.col("size") + 1) * 8).alias("class"),
                     F.pmod(F.xxhash64("key", "tie"), F.lit(slices)).alias("slice"))
    rows = rows.withColumn("block", block)
    blocks = rows.groupBy("source", "block").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(blocks.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(targets, "source"), "mix-starts").drop("rows")
    place = F.col("start") + F.row_number().over(Window.partitionBy("source", "block").orderBy("size", "key", "tie"))
    # A multiple of 1/1024, so that whole expected copies stay whole in floating point.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / 1024
    each = F.coalesce(F.try_divide("left_target", "left_size"), F.lit(0.0))
    crossed = F.floor(F.col("place") * F.col("each") + F.col("offset")) - F.floor((F.col("place") - 1) * F.col("each") + F.col("offset"))
    sampled = (rows.join(starts, ["source", "block"]).withColumns({"place": place, "each": each, "offset": offset})
               .withColumn("copies", F.least(crossed, F.lit(max_copies)).cast("int")))
    columns = ["row", "size", "source_size", "target", "copies"]
    return sampled.select(columns).union(known.select(columns))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: the input's columns, one row for each copy taken."""
    plan = plan_mix(docs, **options).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
