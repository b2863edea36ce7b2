"""Clustering vectors around centroids, with Orchard's search for the nearest one.

Every centroid has a list of the others by distance.  A vector starts at one
centroid and walks down its list.  Whenever a closer centroid turns up, the walk
goes on in that one's list, without looking at any centroid twice.  It stops at the first
entry that is more than twice as far from the list's centroid as the vector is,
because by the triangle inequality no later one can be closer.

All vectors of a batch walk at the same time.  Components are whole numbers, so
sums, distances and ties are exact and reruns agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import written

#: Whole numbers for each unit of a component.
SCALE = 1024
#: Components are kept within this range, in which squared distances fit 64 bits.
LIMIT = 2**27 - 1
_BATCH = 8_192


def whole_vectors(vectors: DataFrame, key: str, vector: str, width: int) -> DataFrame:
    """``key`` and ``whole`` (``width`` 32-bit numbers) of the vectors with ``width`` finite components."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["v"].flatten().cast(pa.float64()))
            with np.errstate(over="ignore"):
                whole = np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int32)
            rows = [row.tobytes() for row in whole.reshape(-1, width)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(rows, pa.binary())], ["key", "whole"])

    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = vectors.where((F.size(vector) == width) & F.forall(vector, finite)).select(F.col(key).alias("key"), F.col(vector).alias("v"))
    return good.mapInArrow(convert, f"key {vectors.schema[key].dataType.simpleString()}, whole binary")


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance."""
    k = len(centroids)
    between = np.stack([_distances(centroids, c) for c in centroids])
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = _distances(vectors, centroids[best])
    seen = np.zeros((len(vectors), k), bool)
    seen[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        here = best[walking]
        entry = lists[here, place[walking]]
        # Halved distances compare as squares; the quotient cannot overflow.
        near = between[here, entry] // 4 <= distance[walking]
        walking, entry = walking[near], entry[near]
        fresh = ~seen[walking, entry]
        looked, other = walking[fresh], entry[fresh]
        seen[looked, other] = True
        found = _distances(vectors[looked], centroids[other])
        closer = (found < distance[looked]) | (found == distance[looked]) & (other < best[looked])
        place[walking] += 1
        moved = looked[closer]
        best[moved], distance[moved], place[moved] = other[closer], found[closer], 0
        walking = walking[place[walking] < k]
    return best, distance


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH):
            part = batch.slice(start, _BATCH)
            yield part["key"], np.frombuffer(b"".join(part["whole"].to_pylist()), np.int32).reshape(-1, width).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; empty ones stay."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, rows in _batches(batches, width):
            cluster, _ = nearest(rows, centroids)
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            total[present] += np.add.reduceat(rows[order], first)
            count += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.mapInArrow(sums, "cluster int, n long, total array<long>").where("n > 0")
    # One row per task and centroid is summed up; k rows come back.
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(width)]).collect()
    after = centroids.copy()
    for row in rows:
        after[row.cluster] = [total // row.n for total in row[2:]]
    return after


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, key: str = "vec_id",
                    vector: str = "embedding", width: int = 64) -> DataFrame:
    """``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    Centroids start as the ``k`` vectors whose key has the least hash with the
    seed.  Each round assigns all vectors to the nearest centroid and moves the
    centroids to the mean.  Distances are squared and in units of 1 / ``SCALE``;
    the inertias add them up over the cluster and over all.

    Null vectors and those of another length or with a null or non-finite
    component are left out.  Components beyond ``LIMIT / SCALE`` count as that.
    Fewer vectors than ``k`` give fewer clusters, an empty table an empty result.
    Repeated rows stay, and take two places if they are among the first ``k``.
    """
    vectors = written(whole_vectors(vectors, key, vector, width), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    start = vectors.orderBy(name, "whole").limit(k).collect()
    centroids = np.frombuffer(b"".join(bytes(r.whole) for r in start), np.int32).reshape(-1, width).astype(np.int64)
    for _ in range(rounds if len(start) else 0):
        before, centroids = centroids, _moved(vectors, centroids)
        if (before == centroids).all():
            break  # Later rounds would change nothing.
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _batches(batches, width):
            cluster, distance = nearest(rows, centroids)
            yield pa.RecordBatch.from_arrays([keys, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    kind = vectors.schema["key"].dataType.simpleString()
    assigned = written(vectors.mapInArrow(assign, f"key {kind}, cluster int, distance long") if names
                       else vectors.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), "assigned-vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    # Sums beyond 64 bits, which only the most extreme components reach, stay at the largest number.
    whole = lambda number: min(int(number), 2**63 - 1)
    about = [(i, whole(inertia.get(i, 0)), whole(sum(inertia.values())), n) for i, n in enumerate(names)]
    table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
