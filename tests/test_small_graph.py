"""Hand-computed results on a six-user graph.

Id 10 separates numeric from text order, users 0 and 3 share a label, and
user 4 has no friends.  Names, streets and dates are made up for the test.
"""

from __future__ import annotations

import pytest

from amity.plans import reports
from tests.conftest import write_tables

ADJACENCY = ["0\t1,2,10", "1\t10,0,2", "2\t0,1,3", "3\t2", "4\t", "10\t0,1"]
PROFILES = [
    "0,Ada,x,1 Oak St,Austin,Texas,x,x,x,1/15/1990",
    "1,Ben,x,2 Elm St,Reno,Nevada,x,x,x,12/31/1980",
    "2,Cy,x,3 Ash St,Akron,Ohio,x,x,x,06/01/1970",
    "3,Ada,x,4 Fir St,Waco,Texas,x,x,x,11/5/2000",
    "4,Eve,x,5 Yew St,Miami,Florida,x,x,x,3/3/1960",
    "10,Flo,x,6 Bay St,Salem,Oregon,x,x,x,10/20/1950",
]
REQUESTS = [(1, 1, 0, 0), (2, 2, 3, 1), (3, 2, 10, 2)]


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    return write_tables(folder, ADJACENCY, PROFILES, REQUESTS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_mutual_counts(spark, small):
    assert _rows(reports.all_mutual_counts(spark, small)) == [
        (0, 1, 2, [2, 10]), (0, 2, 1, [1]), (0, 10, 1, [1]), (1, 2, 1, [0]), (1, 10, 1, [0])]


def test_top_pairs_cut_inside_a_tie(spark, small, scratch):
    out = reports.top_mutual_pairs_report(spark, small, k=2, out_dir=f"{scratch}/q2")
    assert [tuple(r) for r in out.collect()] == [(0, 1, 2, [2, 10]), (0, 2, 1, [1])]
    lines = spark.read.text(f"{scratch}/q2/top").collect()
    assert [r.value for r in lines] == ["0,1\t2\t2,10", "0,2\t1\t1"]
    all_counts = spark.read.text(f"{scratch}/q2/pair_counts").count()
    assert all_counts == 5


def test_requested_pairs_need_friendship_both_ways(spark, small, scratch):
    out = reports.mutual_friends_report(spark, small, out_dir=f"{scratch}/q1")
    assert _rows(out) == [(0, 1, [2, 10])]


@pytest.mark.parametrize("pair,expected", [
    ((0, 1), ["Cy:Ohio", "Flo:Oregon"]),
    ((2, 1), ["Ada:Texas"]),
    ((2, 3), None),
])
def test_states_by_id(spark, small, scratch, pair, expected):
    out = reports.mutual_friend_states_report(spark, small, *pair, out_dir=f"{scratch}/q3")
    rows = out.collect()
    if expected is None:
        assert rows == []
    else:
        assert [list(r.labels) for r in rows] == [expected]


@pytest.mark.parametrize("pair,expected", [
    ((0, 1), ["Cy:Ohio", "Flo:Oregon"]),
    ((1, 2), ["Ada:Texas", "Ada:Texas"]),
    ((2, 3), ["Ada:Texas"]),
])
def test_states_by_label(spark, small, scratch, pair, expected):
    out = reports.mutual_friend_states_by_label(spark, small, *pair, out_dir=f"{scratch}/q3l")
    assert [list(r.labels) for r in out.collect()] == [expected]


def test_ages_and_averages(spark, small):
    ages = dict((r.user_id, (r.age, r.age_month_ignored)) for r in reports.user_ages(spark, small).collect())
    assert ages == {0: (29, 29), 1: (38, 39), 2: (49, 49), 3: (18, 19), 4: (59, 59), 10: (68, 69)}
    joined = {r.user_id: r.avg_friend_age for r in reports.address_average_join(spark, small).collect()}
    assert joined == {0: 51, 1: 48, 2: 28, 3: 49, 4: None, 10: 33}


def test_top_average_age_order(spark, small, scratch):
    top = reports.top_avg_friend_age_report(spark, small, out_dir=f"{scratch}/q4")
    lines = [r.value for r in spark.read.text(f"{scratch}/q4/top").collect()]
    assert [ln.split(",")[0] for ln in lines] == ["0", "3", "1", "10", "2"]
    assert lines[0] == "0,1 Oak St,Austin,Texas\t51"
    assert top.count() == 5
    ignored = reports.top_avg_friend_age_month_ignored(spark, small, out_dir=f"{scratch}/q4m")
    order = [r.value.split(",")[0] for r in spark.read.text(f"{scratch}/q4m/top").collect()]
    assert order == ["0", "1", "3", "10", "2"]
    assert ignored.count() == 5
