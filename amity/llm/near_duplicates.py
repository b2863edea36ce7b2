"""Grouping near-duplicate documents by the 5-word shingles that they share.

1. Each document's shingle set gets 128 universal hash minima, cut into 32
   bands.  Documents with the same set are one node from here on.
2. Nodes that agree in a band meet in a bucket.  Small buckets give all their
   pairs, large ones pair everyone with one member.
3. Pairs are verified on the full sets: first each node's likeliest link, and
   then only the pairs that would still join two groups.
4. Large buckets that still hold several groups are searched block by block,
   so a link that does not involve the chosen member is found as well.
5. Groups are the connected components, by alternating large-star and small-star.

Two documents with a similarity of 0.75 share no band with a chance of about 5
in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import written

WORDS = 5
#: Least similarity (shared shingles for each shingle of either text), in hundredths.
SIMILAR = 75
BANDS, ROWS = 32, 4
SMALL_BUCKET = 16
BLOCK = 1_000
SKETCH = "struct<n_shingles:long,same:binary,bands:array<long>>"

_RANDOM = np.random.default_rng(20240229)
_LETTERS = _RANDOM.integers(1, 2**63, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z as a-z
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_MULTIPLY = _RANDOM.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _RANDOM.integers(0, 2**32, BANDS * ROWS, np.uint32)
_IN_BAND = _RANDOM.integers(0, 2**62, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_IN_SHINGLE = _RANDOM.integers(0, 2**62, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Shingles:
    """Turns texts into sorted arrays of the 64-bit hashes of their distinct shingles."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        if len(data) >= len(self.up):
            self.up = _powers(_BASE, 2 * len(data) + 1)
            self.down = _powers(pow(_BASE, -1, 2**64), 2 * len(data) + 1)
        edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * self.up[:len(data)])])
        hashes = _mixed((sums[ends] - sums[starts]) * self.down[starts])
        if len(hashes) == 0:
            return hashes
        width = min(WORDS, len(hashes))
        count = len(hashes) - width + 1
        whole = sum((hashes[i:i + count] * _IN_SHINGLE[i] for i in range(width)), np.uint64(width))
        return np.unique(_mixed(whole))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(short[i:i + 2048, None] * _MULTIPLY + _ADD).min(0) for i in range(0, len(short), 2048)]
    return np.min(parts, 0)


def band_keys(minima: np.ndarray) -> np.ndarray:
    mixed = (minima.reshape(BANDS, ROWS).astype(np.uint64) * _IN_BAND).sum(1) + np.arange(BANDS, dtype=np.uint64)
    return _mixed(mixed).view(np.int64)


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    if 100 * min(len(one), len(other)) < SIMILAR * max(len(one), len(other)):
        return False
    shared = len(one) + len(other) - len(np.union1d(one, other))
    return 100 * shared >= SIMILAR * (len(one) + len(other) - shared)


def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    shingles = Shingles()
    for texts in batches:
        rows = []
        for found in map(shingles, texts):
            same = np.array([found.sum(), _mixed(found + np.uint64(1)).sum()], np.uint64).tobytes()
            rows.append((len(found), same, band_keys(signature(found)) if len(found) else np.empty(0, np.int64)))
        yield pd.DataFrame(rows, columns=["n_shingles", "same", "bands"])


def _shingle_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    shingles = Shingles()
    for texts in batches:
        yield texts.map(lambda text: shingles(text).tobytes())


def _linked(ones: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(ones, others)], dtype=bool)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the least node reachable) of every node in ``links`` (a, b).

    Large-star links every larger neighbour of a node to the least one around it,
    small-star does so for the smaller neighbours.  Both keep components as they
    are, and the links end as one star for each component.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        ways = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        if larger:
            ways = ways.union(ways.select("v", "u"))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        moved = ways.join(least, "u").where("v > u" if larger else "v != least").select(F.col("v").alias("a"), F.col("least").alias("b"))
        return moved if larger else moved.union(least.select(F.col("u").alias("a"), F.col("least").alias("b")))

    summary = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, summary(links)
    while before != now:
        links = written(star(star(links, larger=True), larger=False).where("a != b").distinct(), "stars")
        before, now = now, summary(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(links.select("b", "b").distinct())


def _in_groups(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """Add the group of ``node``; a node without links is its own group."""
    found = groups.select(F.col("node").alias(node), F.col("group").alias(name))
    return rows.join(found, node, "left").withColumn(name, F.coalesce(name, node))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").where(F.pandas_udf(_linked, "boolean")("a_set", "b_set")).select("a", "b")


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different groups inside large buckets.

    A bucket's members are cut into blocks, and each task compares two blocks.
    It skips pairs whose hash minima are far from similar and pairs that are
    connected already, and returns at most one link for each member.
    """
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("node")
        nodes, found = frame["node"].tolist(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        minima = np.stack([signature(s) for s in found])
        group, links = frame["group"].to_numpy().copy(), []
        for i in range(len(nodes)):
            alike = (minima[i + 1:] == minima[i]).mean(1)
            for j in (i + 1 + np.argsort(-alike, kind="stable")[:int((alike >= SIMILAR / 100 - 0.2).sum())]).tolist():
                if group[i] != group[j] and similar(found[i], found[j]):
                    links.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"])

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    paired = (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("blocks", F.array_sort(F.array("own", "other"))))
    kind = members.schema["node"].dataType.simpleString()
    return (paired.join(sets, "node").select("bucket", "blocks", "node", "group", "shingles")
            .groupBy("bucket", "blocks").applyInPandas(compare, f"a {kind}, b {kind}"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the least doc_id of the document's group, and only that
    document is kept.  Texts with fewer than five words are one shingle; null
    texts and texts without words are linked with nothing.  Repeated rows are in
    one group; a row without doc_id is kept and linked with nothing.
    """
    sketches = written(docs.select("doc_id", F.pandas_udf(_sketch, SKETCH)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    nodes = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("same")
                    .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "nodes")

    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first")).where("members > 1")
    entries = written(entries.join(shared, "bucket"), "buckets")
    small = (entries.where(F.col("members") <= SMALL_BUCKET).groupBy("bucket").agg(F.sort_array(F.collect_list("node")).alias("m"))
             .select(F.explode(F.flatten(F.transform("m", lambda x, i: F.transform(F.slice("m", i + 2, F.size("m")), lambda y: F.struct(x.alias("a"), y.alias("b")))))).alias("p"))
             .select("p.*"))
    large = entries.where((F.col("members") > SMALL_BUCKET) & (F.col("node") != F.col("first"))).select(F.col("first").alias("a"), F.col("node").alias("b"))
    pairs = written(small.union(large).groupBy("a", "b").agg(F.count(F.lit(1)).alias("bands")).where("a != b"), "pairs")

    wanted = entries.select(F.col("node").alias("doc_id")).distinct()
    sets = written(docs.join(wanted, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), F.pandas_udf(_shingle_set, "binary")("text").alias("shingles")), "sets")

    likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", -F.col("a"))).alias("a"))
    links = [written(_verified(likeliest, sets), "likely-links")]
    groups = connected_components(links[0])
    apart = _in_groups(_in_groups(pairs, groups, "a", "a_group"), groups, "b", "b_group").where("a_group != b_group")
    links.append(written(_verified(apart.join(likeliest, ["a", "b"], "left_anti"), sets), "other-links"))
    groups = connected_components(reduce(DataFrame.union, links))

    members = written(_in_groups(entries.where(F.col("members") > SMALL_BUCKET).select("bucket", "members", "node"), groups, "node", "group"), "members")
    mixed = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
    links.append(written(_links_in_blocks(members.join(mixed, "bucket"), sets), "block-links"))
    if not links[-1].isEmpty():
        groups = connected_components(reduce(DataFrame.union, links))

    component = F.coalesce("group", "node", "doc_id")
    return (sketches.join(_in_groups(nodes.select("same", "node"), groups, "node", "group"), "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with the columns of the input.

    Rows are judged one by one, whatever their doc_id: of repeated rows one
    stays, and rows that share a doc_id but not a text do not affect each other.
    The first row of a group stays, in the order in which Spark reads them.  Rows
    without words all stay.  An empty table gives an empty result.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("doc")), "rows")
    dropped = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "doc.text")).where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select("doc.*")
