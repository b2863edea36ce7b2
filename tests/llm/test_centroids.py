"""Clustering against a plain k-means in whole numbers, and the search against looking at every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from amity.llm import centroids


@pytest.mark.parametrize("k", [1, 2, 9, 40])
def test_search_finds_the_nearest_centroid(k):
    rng = np.random.default_rng(k)
    # Small numbers give many ties, also between equal centroids.
    points, middles = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (k, 3))
    distances = ((points[:, None] - middles) ** 2).sum(2)
    cluster, distance = centroids.nearest(points, middles)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def _plain(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for i, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(middles)), key=lambda c: (apart(v, middles[c]), c))
    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v) == c] for c in range(len(middles))]
        middles = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, middles)]
    found = [(i, near(v), apart(v, middles[near(v)])) for i, v in kept]
    inertia = lambda c: sum(d for _, cluster, d in found if c in (None, cluster))
    return sorted((i, c, d, inertia(c), inertia(None), hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest()) for i, c, d in found)


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() / 4 for _ in range(4)]) for i in range(150)]
    rows += rows[:3] + [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 1.0, 1.0]),
                        (905, [1.0, float("-inf"), 1.0, 1.0]), (906, [-0.0001, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = centroids.cluster_vectors(table, k=5, rounds=4, width=4)
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 5, 4)


def test_extreme_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema), width=2).isEmpty()
    two = centroids.cluster_vectors(spark.createDataFrame([(1, [3e38, 0.0]), (None, [-3e38, 0.0])], schema), width=2).collect()
    assert {(r.vec_id, r.distance) for r in two} == {(1, 0), (None, 0)} and len({r.cluster for r in two}) == 2
