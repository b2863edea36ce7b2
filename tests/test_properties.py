"""Properties and brute-force checks on seeded random graphs (made-up ids)."""

from __future__ import annotations

import collections
import itertools
import random

import pytest
from amity.plans import  reports
from tests.conftest import write_tables


def _random_graph(seed: int, n: int = 60, p: float = 0.12, one_way: float = 0.1):
    rng = random.Random(seed)
    ids = [1000 + 7 * i for i in range(n)]
    lists = collections.defaultdict(set)
    for a, b in itertools.combinations(ids, 2):
        if rng.random() < p:
            lists[a].add(b)
            if rng.random() > one_way:
                lists[b].add(a)
    hub = ids[0]
    for b in ids[1:]:
        if rng.random() < 0.6:
            lists[hub].add(b)
            lists[b].add(hub)
    lines = [f"{u}\t" + ",".join(str(v) for v in sorted(vs, key=lambda _: rng.random()))
             for u, vs in lists.items()]
    rng.shuffle(lines)
    return lists, lines


@pytest.fixture(scope="module", params=[1, 2])
def rand(request, tmp_path_factory):
    lists, lines = _random_graph(request.param)
    folder = write_tables(str(tmp_path_factory.mktemp("rand")), lines)
    return lists, folder


def _mutual(lists):
    return {(a, b) for a in lists for b in lists[a] if a < b and a in lists.get(b, ())}


def test_mutual_counts_brute_force(spark, rand):
    lists, folder = rand
    want = {(a, b): sorted(lists[a] & lists[b]) for a, b in _mutual(lists) if lists[a] & lists[b]}
    got = {(r.user_a, r.user_b): list(r.mutual_friends) for r in reports.all_mutual_counts(spark, folder).collect()}
    assert got == want
