"""Triangles and common friends on a graph with a user whom everybody knows."""

from __future__ import annotations

import random
from itertools import combinations

from amity.operators.edges import friend_pairs, one_way_edges
from amity.operators.triangles import common_of_friends, count_common_of_friends, later_friends, list_triangles


def _graph() -> set[tuple[int, int]]:
    """User 0 is everybody's friend; every ninth other listing is one-sided."""
    chance = random.Random(5)
    links = [(0, v) for v in range(1, 120)] + [tuple(sorted(chance.sample(range(1, 120), 2))) for _ in range(500)]
    return {edge for i, (u, v) in enumerate(dict.fromkeys(links)) for edge in ([(u, v), (v, u)] if i % 9 else [(u, v)])}


def test_friends_in_common_with_a_user_whom_everybody_knows(spark):
    listed = _graph()
    lists = {u: {v for w, v in listed if w == u} for u in range(120)}
    friends = {(u, v) for u, v in listed if u < v and (v, u) in listed}
    edges = spark.createDataFrame(sorted(listed), "user_id bigint, friend_id bigint")
    pairs = friend_pairs(edges)

    common = {(u, v, w) for u, v in friends for w in lists[u] & lists[v]}
    found = [tuple(r) for r in common_of_friends(pairs, edges).collect()]
    assert len(found) == len(set(found)) and set(found) == common
    assert {tuple(r) for r in count_common_of_friends(pairs, edges).collect()} == {(u, v, len(lists[u] & lists[v])) for u, v in friends}
    triangles = {c for c in combinations(range(120), 3) if all(p in friends for p in combinations(c, 2))}
    assert sorted(tuple(r) for r in list_triangles(pairs).collect()) == sorted(triangles)

    # What is sent for a friend pair is part of one list, and no list grows with the number of friends.
    longest = max(len(r.later) for r in later_friends(pairs.selectExpr("*", "0 as side")).collect())
    assert longest <= (2 * len(friends)) ** 0.5


def test_only_popular_users_are_looked_up(spark):
    """The lists are made with one shuffle of the links, and listings between friends are not needed."""
    edges = spark.createDataFrame(sorted(_graph()), "user_id bigint, friend_id bigint")
    pairs = friend_pairs(edges)
    counts = lambda listed: {tuple(r) for r in count_common_of_friends(pairs, listed).collect()}
    assert counts(one_way_edges(edges)) == counts(edges)
    links = spark.createDataFrame(pairs.selectExpr("*", "0 as side").collect(), "user_a bigint, user_b bigint, side int")
    plan = later_friends(links)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_ids_of_more_than_four_bytes(spark):
    far = 2 ** 40
    pairs = spark.createDataFrame([(1, 2), (1, far), (2, far), (far, far + 1)], "user_a bigint, user_b bigint")
    assert [tuple(r) for r in list_triangles(pairs).collect()] == [(1, 2, far)]
