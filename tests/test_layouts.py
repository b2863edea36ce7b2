"""Text layouts: exact round trips, text-key order, and refusing to overwrite."""

from __future__ import annotations

import pytest

from amity.plans import reports
from amity.sources import layouts
from tests.conftest import write_tables

# Made-up graph built from four report rows: each pair is joined, and each of
# the two users is joined to every listed common friend.  The ids are chosen
# so that numeric and text order of the keys differ.
GOLDEN = {(0, 1): [5, 20], (20, 28193): [1], (28041, 28056): [6245, 28054, 28061],
          (6222, 19272): [19263, 19280, 19281, 19282]}


def _golden_lines():
    adj: dict[int, set[int]] = {}
    for (a, b), common in GOLDEN.items():
        for x, y in [(a, b)] + [(a, c) for c in common] + [(b, c) for c in common]:
            adj.setdefault(x, set()).add(y)
            adj.setdefault(y, set()).add(x)
    return [f"{u}\t" + ",".join(str(v) for v in sorted(vs)) for u, vs in sorted(adj.items())]


def test_report_lines_in_text_key_order(spark, scratch):
    requests = [(i, a, b, i) for i, (a, b) in enumerate(list(GOLDEN) + [(1, 29826)])]
    folder = write_tables(f"{scratch}/t", _golden_lines(), requests=requests)
    reports.mutual_friends_report(spark, folder, out_dir=f"{scratch}/out")
    lines = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    assert lines == ["0,1\t5,20", "20,28193\t1", "28041,28056\t6245,28054,28061",
                     "6222,19272\t19263,19280,19281,19282"]
    with pytest.raises(Exception):
        reports.mutual_friends_report(spark, folder, out_dir=f"{scratch}/out")


@pytest.mark.parametrize("layout,rows,schema", [
    ("pair_counts", [(1, 2, 2, [3, 4]), (5, 6, 1, [7])],
     "user_a bigint, user_b bigint, mutual_count bigint, mutual_friends array<bigint>"),
    ("pair_list", [(1, 2, [3, 4])], "user_a bigint, user_b bigint, mutual_friends array<bigint>"),
    ("pair_labels", [(1, 2, ["Ann:Nevada", "null"])], "user_a bigint, user_b bigint, labels array<string>"),
    ("address_average", [(1, "1 Main St,Reno,Nevada", 40), (2, None, 33), (3, ",,", None)],
     "user_id bigint, address string, avg_friend_age bigint"),
    ("ranked_users", [(1, "1 Main St,Reno,Nevada", 40), (2, None, 33)],
     "user_id bigint, address string, avg_friend_age bigint"),
])
def test_round_trip(spark, scratch, layout, rows, schema):
    df = spark.createDataFrame(rows, schema)
    layouts.write_layout(df, f"{scratch}/{layout}", layout)
    back = layouts.read_layout(spark, f"{scratch}/{layout}", layout)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


# Addresses made up for the test: a TAB, line separators that are no line feeds, and separators at the ends.
ODD_ADDRESSES = ["1 Main\tSt,Reno,Nevada", "2 Main\u0085St,Reno,Nevada", "3 Main\u2028St,Reno,Nevada", "\t,Reno,\t", "5 \x0b\x0cSt,,", "6 Main\rSt,Reno,Nevada\r"]


@pytest.mark.parametrize("layout", ["address_average", "ranked_users"])
def test_odd_addresses_survive(spark, scratch, layout):
    rows = [(i, address, 40 if i else None) for i, address in enumerate(ODD_ADDRESSES)]
    layouts.write_layout(spark.createDataFrame(rows, "user_id long, address string, avg_friend_age long"), f"{scratch}/t", layout)
    assert sorted(tuple(r) for r in layouts.read_layout(spark, f"{scratch}/t", layout).collect()) == rows


def test_user_with_odd_address_keeps_their_rank(spark, scratch):
    """Profiles made up for the test; user 2 has the older friend and a line separator in the street."""
    profiles = ["1,A,x,1 Oak St,Austin,Texas,x,x,x,1/1/1950", "2,B,x,2\u2028Elm\tSt,Reno,Nevada,x,x,x,1/1/1990", "3,C,x,3 Fir St,Waco,Texas,x,x,x,1/1/2000"]
    folder = write_tables(f"{scratch}/t", ["1\t2,3", "2\t1", "3\t2"], profiles)
    top = reports.top_avg_friend_age_report(spark, folder, out_dir=f"{scratch}/out").collect()
    assert top[0].user_id == 2 and top[0].address == "2\u2028Elm\tSt,Reno,Nevada"


def test_round_trip_jobs_equal_their_sources(spark, data_root):
    folder = f"{data_root}/sf0.001"
    a = sorted(tuple(r) for r in reports.pair_counts_roundtrip(spark, folder).collect())
    b = sorted(tuple(r) for r in reports.all_mutual_counts(spark, folder).collect())
    assert a == b
    c = sorted(reports.address_average_roundtrip(spark, folder).collect(), key=lambda r: r.user_id)
    d = sorted(reports.address_average_join(spark, folder).collect(), key=lambda r: r.user_id)
    assert [tuple(r) for r in c] == [tuple(r) for r in d]
