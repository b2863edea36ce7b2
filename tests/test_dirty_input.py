"""Parsing rules on dirty lines; each case is a small made-up input."""

from __future__ import annotations

from amity.plans import ingest, reports
from tests.conftest import write_tables


def _mutuals(spark, folder):
    return sorted(tuple(r) for r in reports.all_mutual_counts(spark, folder).collect())


def _lists(spark, folder, scratch):
    return {r.user_id: list(r.friends) for r in
            ingest.adjacency_ingest(spark, folder, out_dir=f"{scratch}/adj").collect()}


def test_one_way_listing_is_not_a_pair(spark, scratch):
    folder = write_tables(f"{scratch}/t", ["0\t1,2", "1\t2", "2\t0,1"])
    assert (0, 1) not in [r[:2] for r in _mutuals(spark, folder)]


def test_repeated_ids_count_once(spark, scratch):
    folder = write_tables(f"{scratch}/t", ["0\t1,2,2", "1\t0"])
    assert _mutuals(spark, folder) == []


def test_lines_of_one_user_merge(spark, scratch):
    folder = write_tables(f"{scratch}/t", ["0\t1", "0\t2", "1\t0,2"])
    assert _mutuals(spark, folder) == [(0, 1, 1, [2])]


def test_self_listing_is_dropped(spark, scratch):
    folder = write_tables(f"{scratch}/t", ["0\t0,1", "1\t0"])
    assert _mutuals(spark, folder) == []


def test_line_shapes(spark, scratch):
    lines = ["5", "5\t", "5\t1\t2", "", "  ", "6\t1,2,", "7\t1,2\t", "8\t1,x, 2,NaN,12a,,3",
             " 9 \t 4", "x\t1"]
    folder = write_tables(f"{scratch}/t", lines)
    assert _lists(spark, folder, scratch) == {6: [1, 2], 7: [1, 2], 8: [1, 2, 3], 9: [4]}
    reasons = {r.reason: r.lines for r in ingest.adjacency_line_rejections(spark, folder).collect()}
    assert reasons == {"no_tab": 2, "extra_fields": 1, "blank": 2, "bad_user_id": 1}
    quarantine = spark.read.parquet(f"{scratch}/adj/quarantine")
    assert quarantine.count() == 6


def test_profile_rules(spark, scratch):
    profiles = [
        ("u/a.txt", 1, "id,first_name,last_name,street,city,state,zip,country,username,dob"),
        ("u/a.txt", 2, "1,Ann,Lee,1 Main St,Reno,Nevada,1,US,ann,2/30/1990"),
        ("u/a.txt", 3, "2,Bo,Ray,2 Main St,Reno,Nevada,1,US,bo,7/4/1990"),
        ("u/b.txt", 1, "2,Bo,Ray,9 New St,Elko,Nevada ,1,US,bo,07/04/1991"),
        ("u/a.txt", 4, "3,Cy,Fox,3 Main St, Apt 4,Reno,Nevada,1,US,cy,1/1/1990"),
        ("u/a.txt", 5, "4,Di,Fox,4 Main St,Reno,Nevada,1,US,di,"),
        ("u/a.txt", 6, ""),
        ("u/a.txt", 7, "5,Ed,Fox,5 Main St,Reno,Nevada,1,di,1/1/1990"),
    ]
    folder = write_tables(f"{scratch}/t", ["1\t2"], profiles)
    people = {r.user_id: r for r in ingest.profile_ingest(spark, folder, out_dir=f"{scratch}/p").collect()}
    assert sorted(people) == [1, 2]
    assert people[1].dob is None
    assert people[2].street == "9 New St" and people[2].state == "Nevada " and str(people[2].dob) == "1991-07-04"
    reasons = {r.reason: r.lines for r in ingest.profile_line_rejections(spark, folder).collect()}
    assert reasons == {"bad_user_id": 1, "field_count": 3, "blank": 1, "superseded": 1, "invalid_date": 1}
    dups = [tuple(r) for r in ingest.duplicate_profiles(spark, folder).collect()]
    assert dups == [(2, 2, "u/b.txt", 1)]


def test_requests_are_canonical_and_counted(spark, scratch):
    requests = [(1, 5, 3, 10), (1, 5, 3, 10), (2, 3, 5, 5), (3, 4, None, 1), (4, 6, 6, 1)]
    folder = write_tables(f"{scratch}/t", ["3\t5"], requests=requests)
    rows = [tuple(r)[:3] for r in ingest.pair_request_ingest(spark, folder, out_dir=f"{scratch}/r").collect()]
    assert rows == [(3, 5, 2)]
    assert spark.read.parquet(f"{scratch}/r/quarantine").count() == 2
