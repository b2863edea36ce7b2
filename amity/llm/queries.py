"""The text jobs: each reads the tables of a folder and returns one result table."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import centroids, chat, classifier, contamination, licences, main_text, mixing, near_duplicates, quality_rules, repeated_text, secret_scan
from amity.llm.common import table, words


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    return repeated_text.remove_repeated_text(table(spark, folder, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    return contamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    return (mixing.plan_mix(docs, size=F.col("size"))
            .select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_random_model(docs))
    count = lambda kind: F.size(F.filter("found_secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("found_secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("found_secrets")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from heuristics that vote."""
    return classifier.classify_quality(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    slim = quality_rules.judge(docs, table(spark, folder, "labels"))
    return slim.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, with their places."""
    return licences.find_licences(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "found_licences")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector, with its distance and what describes the cluster."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its formatted string.

    ``conversations`` has one row for each turn: conv_id, turn, role and text.
    """
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    @F.pandas_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
    def digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss):
            turns = chat.read_back(text)
            learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in spans)
            rows.append((len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit(None).cast("string").alias("message"),
                                  F.lit("message").alias("kind"), "role", "text")
    return chat.format_conversations(events).select("conv_id", digests("formatted", "loss").alias("d")).select("conv_id", "d.*")
