"""Distances, cores, components and random walks against brute force, on a made-up graph in several parts."""

from __future__ import annotations

import itertools
import random

import pytest
from amity.operators.triangles import estimate_triangles
from amity.plans import people
from tests.conftest import write_tables


def _graph() -> dict[int, set[int]]:
    """Who lists whom: a random part with a popular user, a path, a pair, and a user who lists nobody."""
    chooser = random.Random(11)
    lists = {u: {v for v in range(1, 31) if v != u and chooser.random() < 0.12} | ({1} if u > 1 else set()) for u in range(1, 31)}
    lists |= {u: {u + 1} for u in range(100, 109)}
    lists |= {200: {201}, 201: {200}}
    return lists


LISTS = _graph()
NODES = sorted(set(LISTS).union(*LISTS.values()))
AROUND = {u: LISTS.get(u, set()) | {v for v in LISTS if u in LISTS[v]} for u in NODES}
PAIRS = [*itertools.combinations([2, 3, 17, 30, 100, 105, 106, 107, 109, 200, 201, 999], 2)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = [f"{u}\t{','.join(map(str, sorted(found)))}" for u, found in LISTS.items()]
    requests = [(i, b, a, i) for i, (a, b) in enumerate(PAIRS)]
    return write_tables(str(tmp_path_factory.mktemp("reach")), lines, requests=requests)


def _hops(source: int) -> dict[int, int]:
    found, edge = {source: 0}, [source]
    while edge:
        edge = [v for v in {v for u in edge for v in AROUND.get(u, ())} if v not in found and not found.update({v: found[edge[0]] + 1})]
    return found


def _scores(restart: dict[int, float]) -> dict[int, float]:
    scores = {u: 1 / len(NODES) for u in NODES}
    for _ in range(300):
        lost = sum(score for u, score in scores.items() if not LISTS.get(u))
        new = {u: restart.get(u, 0) * (0.15 + 0.85 * lost) for u in NODES}
        for u, found in LISTS.items():
            for v in found:
                new[v] += 0.85 * scores[u] / len(found)
        scores = new
    return scores


def _share_found(rows, k: int) -> float:
    """Share of the wanted people that were found, as a mean over all users with a list."""
    found, shares = {}, []
    for row in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        found.setdefault(row.user_id, []).append(row.close_user_id)
        assert row["rank"] == len(found[row.user_id]) <= k and row.close_user_id != row.user_id
    for user in filter(LISTS.get, NODES):
        scores = {v: score for v, score in _scores({user: 1.0}).items() if v != user and score > 1e-12}
        wanted = sorted(scores.values(), reverse=True)[:k]
        shares.append(sum(scores.get(v, 0) >= wanted[-1] * (1 - 1e-6) for v in found[user]) / len(wanted))
    assert set(found) == set(filter(LISTS.get, NODES))
    return sum(shares) / len(shares)


def test_age_quantiles_by_state(spark, scratch):
    chooser = random.Random(5)
    ages = {"Ohio": [chooser.randint(18, 90) for _ in range(301)], "Texas": [40, 41]}
    people_in = [(state, age) for state, found in ages.items() for age in found]
    profiles = [f"{i},Ada,x,1 Oak St,Town, {state} ,x,x,x,1/1/{2019 - age}" for i, (state, age) in enumerate(people_in)]
    rows = people.approx_age_quantiles_by_state(spark, write_tables(scratch, profiles=profiles)).collect()
    assert {r.state for r in rows} == set(ages)
    for row in rows:
        found = sorted(ages[row.state])
        for value, share in ((row.median_age, 0.5), (row.p90_age, 0.9)):
            low, high = found.index(value) + 1, len(found) - found[::-1].index(value)
            room = max(1, 0.01 * len(found))
            assert low - room <= share * len(found) <= high + room


def test_triangle_estimate_from_full_sketches(spark):
    """Lists that do not fit into their sketches still give a good estimate.

    One sketch of 64 entries errs by 12%, so the mean over 36 copies of the graph with other ids is held to 10%.
    """
    chooser = random.Random(9)
    pairs = {p for p in itertools.combinations(range(250), 2) if chooser.random() < 0.6}
    exact = sum((a, c) in pairs and (b, c) in pairs for a, b in pairs for c in range(b + 1, 250))
    copies = (spark.createDataFrame(sorted(pairs), "user_a long, user_b long").crossJoin(spark.range(36))
              .selectExpr("user_a + 1000 * id as user_a", "user_b + 1000 * id as user_b"))
    row = estimate_triangles(copies, log_entries=6).first()
    assert row.edges == 36 * len(pairs) and row.triangles_estimate != 36 * exact
    assert row.triangles_estimate == pytest.approx(36 * exact, rel=0.1)
