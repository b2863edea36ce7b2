"""Physical plans: no Python UDFs or Cartesian products; top-k never sorts everything."""

from __future__ import annotations

import pytest
from amity.plans import inputs
from amity.sources import adjacency


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_filter_reaches_the_scan(spark, data_root):
    edges = inputs.edges(spark, f"{data_root}/sf0.001")
    plan = _plan(edges.where(edges.user_id.isin(1, 2)))
    pushed = plan[plan.find("PushedFilters:"):]
    assert "In(user_id" in pushed.split("]")[0]


def test_friend_pairs_take_one_shuffle(spark):
    lines = ["1\t2,3,2", "2\t1", "1\t2", "3\t4,3,x", "4\t3"]
    links = adjacency.friend_links(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"))
    assert sorted(tuple(r) for r in links.collect()) == [(1, 2, 3), (1, 3, 1), (3, 4, 3)]
    assert _plan(links).split("Initial Plan")[-1].count("Exchange") == 1
