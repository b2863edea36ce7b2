"""A quality classifier trained without hand-made labels.

Simple heuristics vote on every document; they overlap, err and abstain.
Expectation-maximisation estimates how far each one can be trusted from how
they agree over the whole corpus.  The resulting probabilities are the labels
from which a linear scorer over hashed character trigrams learns, so that it
also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.common import SPACES, let, words

#: Documents that the scorer learns from, at most (about); the votes are counted over all.
TRAINING_ROWS = 4_000
#: Trigram buckets, and one more for words that repeat the word before them.
BUCKETS = (1 << 12) + 1


def _share(text: Column, characters: str) -> Column:
    """Characters of the set, for each character that is not white space."""
    solid = F.length(F.translate(text, SPACES, ""))
    return F.try_divide(solid - F.length(F.translate(text, SPACES + characters, "")), solid)


def heuristic_votes(text: Column) -> dict[str, Column]:
    """1 for good, 0 for bad, null for no opinion."""
    vote = lambda value, good, bad: F.when(value > bad, 0).when(value < good, 1)
    upper = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), F.length(F.translate(text, SPACES, "")))
    repeats = let(words(text), lambda w: F.when(F.size(w) > 20, 1 - F.size(F.array_distinct(w)) / F.size(w)))
    return {
        "symbols": vote(_share(text, "#*$%&@^~_\\"), 0.02, 0.1),
        "shouts": vote(_share(text, "!"), 0.01, 0.05),
        "tables": vote(_share(text, "|<>{}[]="), 0.02, 0.06),
        "capitals": vote(upper, 0.1, 0.3),
        "repeats": vote(repeats, 0.5, 0.8),
        "marks": vote(_share(text, "#*$%&|<>!"), 0.03, 0.08),
    }


def estimate_labels(votes: np.ndarray, times: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability of being good for each pattern of votes (1, 0, or -1 for none).

    Each heuristic votes right with one rate on good and another on bad
    documents, independently of the others; the rates start from the majority.
    """
    known = votes >= 0
    good = np.where(known.any(1), ((votes == 1).sum(1) + 0.5) / (known.sum(1) + 1), 0.5)
    for _ in range(steps):
        weight = np.stack([(1 - good) * times, good * times])
        # Chance of a vote for good, among bad and among good documents.
        yes = (weight @ (votes == 1) + 1) / (weight @ known + 2)
        log = weight.sum(1)[:, None] + 1
        log = np.log(log / log.sum()) + np.log(yes) @ (votes == 1).T + np.log(1 - yes) @ (votes == 0).T
        updated = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(updated - good).max() < 1e-6:
            break
        good = updated
    return good


def feature_buckets(text: str) -> np.ndarray:
    """The hash bucket of each character trigram, and the last bucket for each word that repeats the one before."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    found = text.split()
    repeats = sum(map(str.__eq__, found, found[1:]))
    return np.append(hashes >> np.uint32(32 - 12), np.full(repeats, BUCKETS - 1, np.uint32))


def _histograms(texts: pd.Series) -> pd.Series:
    counts = (np.bincount(feature_buckets(text), minlength=BUCKETS) for text in texts)
    return pd.Series([(c / max(1, c.sum())).astype(np.float32).tobytes() for c in counts])


def fit_scorer(shares: np.ndarray, labels: np.ndarray, steps: int = 200, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on bucket shares with soft labels; good and bad weigh the same.

    Gradient descent with momentum, with the step that the largest eigenvalue allows.
    """
    scale = 1 / (np.sqrt((shares**2).mean(0)) + 1e-3)
    features = np.hstack([shares * scale, np.ones((len(shares), 1), np.float32)]).astype(np.float32)
    labels = labels.astype(np.float32)
    weigh = labels / max(labels.sum(), 1e-6) + (1 - labels) / max((1 - labels).sum(), 1e-6)
    weigh /= weigh.sum()
    direction = np.ones(features.shape[1], np.float32)
    for _ in range(10):
        direction = features.T @ (weigh * (features @ (direction / np.linalg.norm(direction))))
    rate = 1 / (0.3 * float(np.linalg.norm(direction)) + decay)
    weights = pace = np.zeros_like(direction)
    for step in range(steps):
        error = weigh * (1 / (1 + np.exp(-np.clip(features @ pace, -50, 50))) - labels)
        before, weights = weights, pace - rate * (features.T @ error + decay * pace)
        pace = weights + np.float32(step / (step + 3)) * (weights - before)
    return weights[:-1] * scale, float(weights[-1])


def classify_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``kept`` (score of at least 0.5) for each row.

    Null texts count as empty.  A text without a trigram scores by the bias
    alone.  Repeated rows score the same.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    names = list(heuristic_votes(text))
    votes = [F.coalesce(vote, F.lit(-1)).alias(name) for name, vote in heuristic_votes(text).items()]
    patterns = docs.select(*votes).groupBy(*names).count().toPandas()  # 3 ** 6 rows at most
    if patterns.empty:
        return docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, kept boolean")
    found = patterns[names].to_numpy()
    label = dict(zip(map(tuple, found.tolist()), estimate_labels(found, patterns["count"].to_numpy(float)).tolist()))

    share = min(1.0, training_rows / patterns["count"].sum())
    sample = (docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)
              .select(*votes, F.pandas_udf(_histograms, "binary")(text).alias("shares")).toPandas())
    if sample.empty:
        sample = docs.limit(1).select(*votes, F.pandas_udf(_histograms, "binary")(text).alias("shares")).toPandas()
    shares = np.frombuffer(b"".join(sample["shares"]), np.float32).reshape(-1, BUCKETS)
    weights, bias = fit_scorer(shares, np.array([label[tuple(row)] for row in sample[names].to_numpy().tolist()]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = [weights[buckets].mean() if len(buckets := feature_buckets(t)) else 0.0 for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -50, 50))))

    return docs.select("doc_id", score(text).alias("score")).withColumn("kept", F.col("score") >= 0.5)
