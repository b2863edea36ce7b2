"""Small building blocks on hand-made rows (made-up ids and names)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from amity.operators.edges import graph_nodes, one_way_edges
from amity.operators.ranking import order_by_text_key, top_k_per_group
from amity.sources import adjacency, profiles
from amity.sources.tables import read_text_lines


def test_text_key_order(spark):
    df = spark.createDataFrame([(6222, 19272), (28041, 28056), (0, 1), (20, 28193)], "user_a bigint, user_b bigint")
    assert [tuple(r) for r in order_by_text_key(df, ["user_a", "user_b"]).collect()] == [
        (0, 1), (20, 28193), (28041, 28056), (6222, 19272)]


def test_lists_and_edges_round_trip(spark):
    edges = spark.createDataFrame([(1, 3), (1, 2), (2, 1), (4, 1)], "user_id bigint, friend_id bigint")
    lists = adjacency.friend_lists(edges)
    assert sorted(tuple(r) for r in lists.collect()) == [(1, [2, 3]), (2, [1]), (4, [1])]
    back = adjacency.edges_from_lists(lists)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in edges.collect())
    assert sorted(r.user_id for r in graph_nodes(edges).collect()) == [1, 2, 3, 4]
    assert sorted(tuple(r) for r in one_way_edges(edges).collect()) == [(1, 3), (4, 1)]
    lines = [r.line for r in adjacency.list_lines(lists).orderBy("user_id").collect()]
    assert lines == ["1\t2,3", "2\t1", "4\t1"]


def test_read_text_files_keeps_line_order(spark, scratch):
    folder = f"{scratch}/userdata"
    os.makedirs(folder)
    with open(f"{folder}/part-0.txt", "w") as fh:
        fh.write("7,Ann,Lee,1 Main St,Reno,Nevada,1,US,ann,1/2/1990\n")
        fh.write("7,Ann,Lee,9 New St,Elko,Nevada,1,US,ann,1/2/1990\n")
    lines = read_text_lines(spark, folder)
    current = profiles.current_profiles(lines).collect()
    assert [r.street for r in current] == ["9 New St"]


def test_top_k_per_group_handles_a_large_group(spark):
    rows = [(1, i, i % 7) for i in range(500)] + [(2, 5, 1), (2, 6, 3)]
    df = spark.createDataFrame(rows, "g bigint, item bigint, score bigint")
    top = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("item")], 3)
    got = sorted((r.g, r.rank, r.item) for r in top.collect())
    assert got == [(1, 1, 6), (1, 2, 13), (1, 3, 20), (2, 1, 6), (2, 2, 5)]


def test_read_adjacency_and_profiles_from_text(spark, scratch):
    from amity.sources.tables import read_adjacency, read_profiles
    os.makedirs(f"{scratch}/friends")
    with open(f"{scratch}/friends/a.txt", "w") as fh:
        fh.write("1\t2,3\n2\t1\n\n3\t1, 1,x\n")
    with open(f"{scratch}/friends/b.txt", "w") as fh:
        fh.write("1\t4\n")
    lists = {r.user_id: list(r.friends) for r in read_adjacency(spark, f"{scratch}/friends").collect()}
    assert lists == {1: [2, 3, 4], 2: [1], 3: [1]}
    os.makedirs(f"{scratch}/people")
    with open(f"{scratch}/people/a.txt", "w") as fh:
        fh.write("1,Ann,Lee,1 Main St,Reno,Nevada,1,US,ann,7/4/1990\n2,Bo,Ray,bad\n")
    people = read_profiles(spark, f"{scratch}/people").collect()
    assert [(r.user_id, str(r.dob)) for r in people] == [(1, "1990-07-04")]
