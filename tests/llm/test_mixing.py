"""Mixing sources whose documents are few and of very uneven length.  All texts are made up for the test."""

from __future__ import annotations

from itertools import product

import pytest

from amity.llm import mixing

SIZES = {"a": [1000, 300, 300, 7], "b": [5000, 40, 30, 3, 1], "c": [90, 80, 70], None: [600] * 5 + [1]}


def test_few_uneven_documents_come_as_near_as_whole_documents_allow(spark):
    rows = [(i, source, " ".join(["w"] * size)) for i, (source, size) in enumerate((s, n) for s, sizes in SIZES.items() for n in sizes)]
    taken, targets = {}, {}
    for r in mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        assert 0 <= r.copies <= 3
        taken[r.row.source] = taken.get(r.row.source, 0) + r.copies * r.size
        targets[r.row.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(map(sum, SIZES.values())))
    for source, sizes in SIZES.items():
        nearest = min(abs(sum(c * s for c, s in zip(copies, sizes)) - targets[source]) for copies in product(range(4), repeat=len(sizes)))
        assert abs(taken[source] - targets[source]) <= nearest + max(1, 0.01 * targets[source])


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_every_source_meets_its_target(spark, data_root, sample):
    docs = spark.read.parquet(f"{data_root}/{sample}/documents.parquet")
    plan = mixing.plan_mix(docs).selectExpr("row.source", "target", "size * copies as taken").groupBy("source", "target").sum("taken").collect()
    for source, target, taken in plan:
        assert taken == pytest.approx(target, rel=0.02), source
