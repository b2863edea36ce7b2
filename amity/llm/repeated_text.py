"""Removing passages that an earlier document already has, byte by byte.

A byte goes if it lies in a 50-byte string that also starts in a document with a
smaller id.  Equal strings are found by suffix sorting, which needs them in one
place.  Every string of 50 bytes has one least 24-byte gram by hash, its anchor,
and equal strings have equal anchors, so the text is sorted anchor by anchor:

1. A document whose whole text an earlier one has goes whole.
2. Every other document is reduced to its anchors.  Each stands for the 76 bytes
   around it, which hold all 50-byte strings with that anchor.
3. If the same 76 bytes occur in an earlier document, all of them go.  If no
   other text has the anchor, nothing does.  This settles most of the corpus.
4. The surroundings of the remaining anchors are suffix-sorted, bucket by
   bucket, and neighbours in that order that agree in 50 bytes are compared.
   An anchor with too many surroundings for one task has its strings grouped
   over the whole cluster instead.
5. The spans found are joined with the documents and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import written
from amity.llm.suffixes import same_prefix, suffix_order

LENGTH = 50
GRAM = 24
#: Bytes before an anchor, and after its start, that a string with this anchor can reach.
BEFORE = LENGTH - GRAM
#: A string with an anchor also holds this many bytes before or after it, whichever side is longer.
HALF = BEFORE // 2
#: Different surroundings of one anchor that one task compares.
CROWDED = 100_000
#: Bytes of documents for each bucket, and the least number of buckets.
BUCKET_BYTES, LEAST_BUCKETS = 4_000_000, 240
#: Documents are looked at in pieces of about so many bytes.
PIECE = 4_000_000
#: Up to so many ids are sent to every executor; more are joined by a shuffle.
SMALL_IDS = 2_000_000

_RANDOM = np.random.default_rng(20240301)
_LETTERS = _RANDOM.integers(0, 2**62, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Columns of the packed anchors: type, and how many of its bytes are kept. Of the hashes 48 bits are
#: enough, as surroundings are only compared where the anchor and its bucket agree too.
ANCHORS = {"anchor": ("<i8", 6), "around": ("<i8", 6), "doc": ("<i8", 8), "at": ("<i4", 4)}


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, sent to every executor in a join if they are few."""
    return F.broadcast(ids) if ids.count() <= SMALL_IDS else ids


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    def joined(left, left_width, right, right_width):
        count = max(0, len(data) - left_width - right_width + 1)
        return left[:count] * np.uint64(pow(_BASE, right_width, 2**64)) + right[left_width:left_width + count]

    power, power_width = _LETTERS[data], 1
    total, total_width = None, 0
    while True:
        if width & power_width:
            total = power if total is None else joined(total, total_width, power, power_width)
            total_width += power_width
        if total_width == width:
            return (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        power, power_width = joined(power, power_width, power, power_width), 2 * power_width


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    best, reach = values, 1
    while 2 * reach <= width:
        best, reach = choose(best[:-reach], best[reach:]), 2 * reach
    rest = width - reach
    return choose(best[:len(best) - rest], best[rest:]) if rest else best


def find_anchors(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the documents: hash, hash of the surroundings, which document, place in it."""
    # The gap keeps strings from crossing into the next document.
    gap = b"\0" * LENGTH
    data = np.frombuffer(gap + gap.join(documents) + gap, np.uint8)
    starts = LENGTH + np.cumsum([0, *(len(d) + LENGTH for d in documents)])
    grams = _window_hashes(data, GRAM)
    count = BEFORE + 1
    least = _sliding(grams, count, np.minimum)
    edge = np.zeros(count - 1, np.uint64)
    # A gram is an anchor if it is the least of one of the windows that hold it.
    places = np.flatnonzero(grams == _sliding(np.concatenate([edge, least, edge]), count, np.maximum))
    which = np.searchsorted(starts, places, "right") - 1
    lengths = np.array([*(len(d) for d in documents), 0])
    inside = (which >= 0) & (which < len(documents))
    places, which = places[inside], which[inside]
    at = places - starts[which]
    inside = (at + GRAM <= lengths[which]) & (lengths[which] >= LENGTH)
    places, which, at = places[inside], which[inside], at[inside]
    around = _window_hashes(data, BEFORE + LENGTH)[places - BEFORE]
    # Where the document ends or begins nearby, the gap is part of the surroundings and has to be told from null bytes.
    clipped = np.minimum(at, BEFORE) * 64 + np.minimum(lengths[which] - at, LENGTH)
    return grams[places].view(np.int64), (around + clipped.astype(np.uint64) * np.uint64(_BASE)).view(np.int64), which, at


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(key)
            texts.append(_bytes(text.as_py()))
            size += len(texts[-1])
            if size > PIECE:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _packed(columns: list[np.ndarray]) -> bytes:
    """The columns one after another, each as all its first bytes, all its second bytes and so on.

    Most of those bytes repeat, so they compress well.
    """
    parts = []
    for values, (kind, kept) in zip(columns, ANCHORS.values()):
        parts.append(values.astype(kind).view(np.uint8).reshape(len(values), -1)[:, :kept].T.tobytes())
    return b"".join(parts)


def _unpacked(packed: pd.Series) -> dict[str, np.ndarray]:
    columns: dict[str, list] = {name: [] for name in ANCHORS}
    for part in packed:
        count, at = len(part) // sum(kept for _, kept in ANCHORS.values()), 0
        for name, (kind, kept) in ANCHORS.items():
            values = np.zeros((count, np.dtype(kind).itemsize), np.uint8)
            values[:, :kept] = np.frombuffer(part, np.uint8, count * kept, at).reshape(kept, count).T
            columns[name].append(values.view(kind)[:, 0])
            at += count * kept
    return {name: np.concatenate(column) for name, column in columns.items()}


def _anchor_table(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``anchors``: packed anchors of a few documents that fall into one bucket."""
    def pack(batches):
        for ids, texts in _pieces(batches):
            anchor, around, which, at = find_anchors(texts)
            bucket = anchor.view(np.uint64) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            columns = [anchor, around, np.array(ids, np.int64)[which], at]
            packed = [_packed([column[rows] for column in columns]) for rows in np.split(order, first[1:])] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(packed, pa.binary())], ["bucket", "anchors"])

    return docs.select("doc_id", "text").mapInArrow(pack, "bucket long, anchors binary")


def _settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Anchors of one bucket whose surroundings an earlier document has (``open`` false), or that need sorting (true)."""
    rows = _unpacked(frame["anchors"])
    order = np.lexsort((rows["doc"], rows["around"], rows["anchor"]))
    anchor, around, doc, at = (rows[name][order] for name in ANCHORS)
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_text = new_anchor | np.concatenate([[True], around[1:] != around[:-1]])
    text = np.cumsum(new_text) - 1
    repeated = doc > doc[new_text][text]
    group = np.cumsum(new_anchor) - 1
    texts = np.bincount(group, new_text)[group]
    useful = repeated | (texts > 1)
    bucket = np.where(texts > CROWDED, -1, frame["bucket"].iloc[0])
    return pd.DataFrame({"doc_id": doc, "at": at, "open": ~repeated, "bucket": bucket})[useful]


def _may_repeat(frame: pd.DataFrame) -> np.ndarray:
    """Whether another document has the anchor of each text together with the bytes on one side of it."""
    data = np.frombuffer(b"\0".join([*frame["around"], bytes(LENGTH)]), np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in frame["around"])])[:-1]
    anchor = starts + np.minimum(frame["at"].to_numpy(), BEFORE)
    hashes = _window_hashes(data, GRAM + HALF)
    found = np.zeros(len(frame), bool)
    for place in (anchor, np.maximum(anchor - HALF, starts)):
        docs = frame["doc_id"].groupby(hashes[place])
        found |= (docs.transform("min") != docs.transform("max")).to_numpy()
    return found


def _compare_neighbours(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans of 50-byte strings that an earlier document has, from one bucket of texts."""
    frame = frame[_may_repeat(frame)]
    if frame.empty:
        return pd.DataFrame({"doc_id": [], "start": [], "end": []})
    texts = frame["around"].tolist()
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts), np.uint8).astype(np.int64) + 2
    starts = np.cumsum([0, *(lengths[:-1] + 1)])
    data[starts[1:] - 1] = 1
    order = suffix_order(data, LENGTH)
    which = np.searchsorted(starts, order, "right") - 1
    at = order - starts[which]
    whole = at + LENGTH <= lengths[which]
    order, which, at = order[whole], which[whole], at[whole]
    if len(order) == 0:
        return pd.DataFrame({"doc_id": [], "start": [], "end": []})
    group = np.cumsum(np.concatenate([[True], ~same_prefix(data, order, LENGTH)])) - 1
    doc = frame["doc_id"].to_numpy(np.int64)[which]
    first = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, doc)
    later = doc > first[group]
    # Strings that start next to each other in one text make one span.
    place = np.sort(order[later])
    breaks = np.flatnonzero(np.diff(place) != 1)
    begin, finish = place[np.concatenate([[0], breaks + 1])[:len(place)]], place[np.concatenate([breaks, [-1]])[:len(place)]]
    which = np.searchsorted(starts, begin, "right") - 1
    offset = np.maximum(0, frame["at"].to_numpy(np.int64) - BEFORE)[which] - starts[which]
    return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(np.int64)[which], "start": begin + offset, "end": finish + offset + LENGTH})


def _compare_everywhere(around: DataFrame) -> DataFrame:
    """The same spans as from ``_compare_neighbours``, for anchors with any number of surroundings."""
    begin = F.greatest(F.col("at") - BEFORE, F.lit(0)).cast("long")
    strings = (around.where(F.octet_length("around") >= LENGTH)
               .select("doc_id", begin.alias("begin"), "around", F.explode(F.sequence(F.lit(0), F.octet_length("around") - LENGTH)).alias("i"))
               .select("doc_id", (F.col("begin") + F.col("i")).alias("start"), F.col("around").substr(F.col("i") + 1, F.lit(LENGTH)).alias("string")))
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first"))
    return strings.join(first, "string").where("doc_id > first").select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``end`` (length in bytes) of documents whose whole text an earlier one has."""
    texts = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", F.octet_length("text").cast("long").alias("end"), F.md5(F.col("text").cast("binary")).alias("content"))
    return texts.select("doc_id", "end").join(texts.groupBy("content").agg(F.min("doc_id").alias("doc_id")), "doc_id", "left_anti").distinct()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of passages that an earlier document has; spans may overlap."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    copies = written(_whole_copies(docs), "copies")
    docs = docs.join(_few(copies.select("doc_id")), "doc_id", "left_anti")
    settled = written(_anchor_table(docs, buckets).groupBy("bucket").applyInPandas(_settle, "doc_id long, at int, open boolean, bucket long"), "anchors")

    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        def surroundings(data, found):
            return [{"bucket": p["bucket"], "at": p["at"], "around": data[max(0, p["at"] - BEFORE):p["at"] + LENGTH]} for p in found]
        return pd.Series([surroundings(_bytes(t), p) for t, p in zip(texts, places)])

    def around(anchors: DataFrame) -> DataFrame:
        places = anchors.groupBy("doc_id").agg(F.collect_set(F.struct("at", "bucket")).alias("places"))
        texts = F.pandas_udf(cut, "array<struct<bucket:long,at:int,around:binary>>")("text", "places")
        return docs.join(places, "doc_id").select("doc_id", F.explode(texts).alias("a")).select("doc_id", "a.*")

    spans = (around(settled.where("open and bucket >= 0")).groupBy("bucket")
             .applyInPandas(_compare_neighbours, "doc_id long, start long, end long"))
    crowded = settled.where("open and bucket < 0")
    if not crowded.isEmpty():
        spans = spans.union(_compare_everywhere(written(around(crowded), "crowded")))
    known = settled.where("not open").select("doc_id", F.greatest(F.col("at") - BEFORE, F.lit(0)).cast("long").alias("start"),
                                             (F.col("at") + LENGTH).cast("long").alias("end"))
    return known.union(spans).union(copies.select("doc_id", F.lit(0).cast("long"), "end"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the bytes left) of each row.

    Texts are UTF-8 bytes, and a null text is empty.  Repetition inside a
    document does not count, and neither does it between rows with the same
    doc_id.  Rows without doc_id are left whole.  Texts under 50 bytes cannot repeat.
    """
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data, kept, at, removed, runs = _bytes(text), [], 0, 0, 0
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in (found if found is not None else ())):
                if start > at or runs == 0:
                    kept.append(data[at:start])
                    runs += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            left = b"".join(kept) + data[at:]
            rows.append((len(data), removed, runs, hashlib.sha256(left).hexdigest(), left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    cut_out = F.pandas_udf(cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,kept:binary>")
    spans = written(repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    docs = docs.select("doc_id", "text")
    ids = _few(written(spans.select("doc_id"), "repeating"))
    nothing = F.lit(None).cast(spans.schema["spans"].dataType)
    # Only documents that lose something are shuffled to meet their spans.
    changed = docs.join(ids, "doc_id", "left_semi").join(spans, "doc_id")
    return changed.union(docs.join(ids, "doc_id", "left_anti").withColumn("spans", nothing)).select("doc_id", cut_out("text", "spans").alias("r")).select("doc_id", "r.*")
