"""A trie of conversation openings: which conversations share their first turns, and what sharing them saves.

The trie is built by halves, as in a van Emde Boas layout.  All conversations
are cut at half the greatest depth, and everything up to the cut gets a name:
the least conversation that starts like that.  What lies above the cut is one
smaller trie, what lies below is a forest with the names as roots.  Both are
built in the same way and at the same time, so the number of rounds is the
logarithm of the greatest depth, and every turn is named once.  The totals of
subtrees are then grafted upwards along the same cuts.

The cuts fall on depths divisible by a power of two, so the turns between two
cuts are always a block of such a length.  Rows are single turns and blocks,
never whole conversations, however long one is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.common import words, written
from amity.operators.ranking import rank_within_groups
from amity.session import new_run_dir

_NONE = hashlib.sha256(b"").hexdigest()


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _cut_level(depth: str = "depth") -> Column:
    """How often two divides the depth: the round in which a cut at this depth is named."""
    return F.expr(f"bit_count(({depth} & -{depth}) - 1)")


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, digest, words``: numbered turns, with a digest in place of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = _digest(F.length(role).cast("string"), F.lit(":"), role, text)
    short = turns.where("conv_id is not null").select(F.struct(F.col("turn"), digest.alias("digest")).alias("place"), "conv_id", F.size(words(text)).cast("long").alias("words"))
    ranked = rank_within_groups(short, "conv_id", "place", new_run_dir(turns.sparkSession, "numbered-turns"))
    return written(ranked.select("conv_id", F.col("rank").alias("depth"), "place.digest", "words"), "turns")


def _named(turns: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """``conv_id, depth, name, root, words``: the node of every conversation at every depth, and its root below the last cut."""
    # Blocks of 1, 2, 4, ... turns that start at a multiple of their length.
    blocks = [turns.select("conv_id", (F.col("depth") - 1).alias("at"), "digest", "words")]
    for _ in range(levels - 1):
        halves = blocks[-1].groupBy("conv_id", F.shiftright("at", 1).alias("block")).agg(
            F.count(F.lit(1)).alias("n"), F.min_by("digest", "at").alias("one"), F.max_by(F.struct("digest", "words"), "at").alias("other"))
        blocks.append(written(halves.where("n = 2").select("conv_id", F.col("block").alias("at"), _digest(F.col("one"), F.col("other.digest")).alias("digest"), "other.words"), "turn-blocks"))
    least = conversations.agg(F.min("conv_id")).first()[0]
    kind = conversations.schema["conv_id"].dataType
    names = [conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(least).cast(kind).alias("name"), F.lit(None).cast(kind).alias("root"), F.lit(0).cast("long").alias("words"))]
    for level in reversed(range(levels)):
        below = blocks[level].where("at % 2 = 0").select("conv_id", F.shiftleft("at", level).alias("cut"), F.shiftleft(F.col("at") + 1, level).alias("depth"), "digest", "words")
        roots = _union(names).select("conv_id", F.col("depth").alias("cut"), F.col("name").alias("root"))
        below = below.join(roots, ["conv_id", "cut"])
        key = ["depth", "root", "digest"]
        names.append(written(below.join(below.groupBy(*key).agg(F.min("conv_id").alias("name")), key)
                             .select("conv_id", "depth", "name", "root", "words"), "trie-names"))
    return _union(names)


def _subtree_totals(nodes: DataFrame, names: DataFrame, levels: int) -> DataFrame:
    """``depth, name, n_leaves, saved_tokens`` summed over each node's subtree.

    First every node hands its total to its root at the cut above, shortest
    pieces first.  Then each has all down to the next cut, and takes what lies
    beyond it from the nodes at that cut, which are finished earlier.
    """
    key, sums = ["depth", "name"], [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    own = nodes.select(*key, "root", "n_leaves", "saved_tokens")
    received = [own]
    pieces = {}
    for level in [*range(levels), 64]:  # 64 is the level of depth 0.
        pieces[level] = written(_union(received).where(_cut_level() == level).groupBy(*key).agg(F.max("root").alias("root"), *sums), "trie-pieces")
        if level < 64:
            received.append(pieces[level].select((F.col("depth") - (1 << level)).alias("depth"), F.col("root").alias("name"), F.lit(None).cast(own.schema["root"].dataType).alias("root"), "n_leaves", "saved_tokens"))
    done = [pieces[64].drop("root")]
    # Nodes at a cut, and their ancestors at the shorter cuts above.
    over = names.select(F.col("conv_id").alias("name"), F.col("depth").alias("above"), F.col("name").alias("ancestor"))
    above = written(nodes.where("depth > 0 and depth % 2 = 0").select(*key, F.explode(F.sequence(F.lit(0), _cut_level() - 1)).alias("level"))
                    .withColumn("above", F.expr("depth - shiftleft(1L, level)")).join(over, ["name", "above"]), "trie-ancestors")
    for level in reversed(range(levels)):
        beyond = (above.where(F.col("level") == level).join(_union(done), key)
                  .select(F.col("above").alias("depth"), F.col("ancestor").alias("name"), "n_leaves", "saved_tokens"))
        done.append(written(pieces[level].drop("root").unionByName(beyond).groupBy(*key).agg(*sums), "trie-totals"))
    return _union(done)


def _end_digests(ends: DataFrame) -> DataFrame:
    """``depth, name, ends_sha256``: hash of the ascending, comma-joined ids of the conversations that end at a node.

    The ids are first joined to longer pieces all over the cluster; one task
    then reads a node's pieces in order and keeps only the state of the hash.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            joined = rows.groupby(["depth", "name"], sort=False)["conv_id"].agg(first="first", ids=lambda ids: ",".join(map(str, ids)))
            yield pa.RecordBatch.from_pandas(joined.reset_index(), schema=piece_schema, preserve_index=False)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, found = None, None, []
        for batch in batches:
            for depth, name, ids in zip(*(batch[c].to_pylist() for c in ("depth", "name", "ids"))):
                if (depth, name) != node:
                    if state:
                        found.append((*node, state.hexdigest()))
                    node, state = (depth, name), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["depth", "name", "ends_sha256"])
                found = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], ["depth", "name", "ends_sha256"])

    piece_schema = pa.schema([("depth", pa.int64()), ("name", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    order = ["depth", "name"]
    joined = (ends.repartitionByRange(*order, "conv_id").sortWithinPartitions(*order, "conv_id")
              .mapInArrow(pieces, "depth long, name long, first long, ids string"))
    return (joined.repartition(*order).sortWithinPartitions(*order, "first")
            .mapInArrow(digests, "depth long, name long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of a conversation, the empty one included.

    ``turns`` has conv_id (a whole number), turn, role and text.  Turns are in order of ``turn``, null
    first, equal ones in a fixed order by content; null roles and texts are
    empty, and rows without conv_id are left out.  ``conversations`` may name
    further conv_ids, which have no turn.  Repeated rows are turns of their own.
    No conversation gives no row.

    ``conv_id`` is the least conversation that starts like that, ``depth`` the
    number of turns, ``parent_conv_id`` the conv_id of the opening with one turn
    less.  ``n_convs`` conversations start like that; ``n_children`` openings
    have one turn more.  Over the opening and all longer ones, ``n_leaves`` is
    the number of those that nothing continues, and ``saved_tokens`` the words
    that need no second reading if each shared turn is read once.
    ``ends_sha256`` is a hash of the conversations that end there.
    """
    turns = _turns(turns)
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id"))
    everyone = written(everyone.distinct(), "conversations")
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    levels = deepest.bit_length()
    names = _named(turns, everyone, levels)

    key = ["depth", "name"]
    nodes = names.groupBy(*key).agg(F.count(F.lit(1)).alias("n_convs"), F.max("root").alias("root"), F.max("words").alias("words"))
    parents = names.select(F.col("conv_id").alias("name"), (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent_conv_id"))
    nodes = written(nodes.join(parents, key, "left"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, key, "left").select(
        *key, "root", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")

    lengths = everyone.join(turns.groupBy("conv_id").agg(F.max("depth").alias("depth")), "conv_id", "left").select("conv_id", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"))
    ends = _end_digests(lengths.join(names.select("conv_id", *key), ["conv_id", "depth"]).select(*[F.col(c).cast("long") for c in (*key, "conv_id")]))
    return (nodes.drop("root", "n_leaves", "saved_tokens").join(_subtree_totals(nodes, names, levels), key).join(ends, key, "left")
            .select(F.col("name").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_NONE)).alias("ends_sha256")))
