"""Parts of items and very short items in documents.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from amity.llm import contamination


def _found(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): (r.edits, r.whole) for r in contamination.find_benchmark_items(docs, table, **options).collect()}


def test_short_items_stand_between_other_words(spark):
    texts = ["It is Mount  Etna.", "mount etnas", "amount etna", "etna mount", "x 42, y", None, "142"]
    items = ["mount etna", "42", None, " ", "42"]
    assert _found(spark, texts, items) == {(0, 0): (0, True), (4, 1): (0, True), (4, 4): (0, True)}
    assert _found(spark, texts, items, shortest=3) == {(0, 0): (0, True)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert contamination.drop_contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).count() == len(texts)
