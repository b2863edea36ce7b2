"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the cluster's shared folder and starts the next stage
from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.llm import contamination, mixing, near_duplicates, quality_rules, secret_scan
from amity.llm.common import table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_low_quality(docs, table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but one of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secret_scan.mask_secrets(docs, secret_scan.train_random_model(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that the sources reach their target sizes; one row for each copy."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
