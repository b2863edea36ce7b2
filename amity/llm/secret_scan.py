"""Finding credentials in text: fixed patterns, and strings that look random.

The patterns find keys and passwords that are written as such.  For the rest,
two character Markov models are compared: one of random strings and one of
ordinary identifiers.  A long string that is far more likely under the first is
reported as ``random``.  The models are trained on the corpus itself, where the
patterns label the random strings and all other words are ordinary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.  In the order in which kinds are listed.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]
_ASSIGNED = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_VALUE = re.compile(r"""[:=]\x20*["']?""")
#: Rows whose strings train the two models, at most (about).
TRAINING_ROWS = 50_000
#: A token is reported if this many times likelier, as a natural logarithm for each character.
LEAST_RATIO = 0.5
SPANS = "array<struct<kind:string,start:long,end:long>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each pattern that do not overlap; short ones are dropped."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        # Looking for the bare words first is several times faster in the usual text without any.
        if kind != "assign" or _ASSIGNED.search(text):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often one character follows another, in random (1) and in ordinary (0) strings."""
    counts = np.zeros((2, 128, 128), np.int64)

    def count(label: int, text: str) -> None:
        codes = np.frombuffer(b"".join(b"\0" + word.encode() for word in _WORD.findall(text)), np.uint8)
        np.add.at(counts[label], (codes[:-1], codes[1:]), 1)

    for frame in batches:
        for text in frame["text"]:
            at = 0
            for _, start, end in pattern_spans(text):
                count(0, text[at:max(at, start)])
                count(1, _VALUE.split(text[start:end], maxsplit=1)[-1])
                at = max(at, end)
            count(0, text[at:])
    label, before, after = np.nonzero(counts)
    yield pd.DataFrame({"label": label, "before": before, "after": after, "times": counts[label, before, after]})


def train_random_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each pair of characters (128 x 128).

    Learns from about ``rows`` documents, chosen by hash.  Without any example
    of a kind, all characters count as equally likely in it.
    """
    total = max(1, docs.count())
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < min(1.0, rows / total) * 1_000_000
    pairs = (docs.where("text is not null").where(share).select("text")
             .mapInPandas(_count_pairs, "label int, before int, after int, times long")
             .groupBy("label", "before", "after").agg(F.sum("times").alias("times")))
    counts = np.zeros((2, 128, 128))
    for row in pairs.collect():  # 2 * 128 * 128 rows at most
        counts[row.label, row.before, row.after] = row.times
    used = [ord(c) for c in "+/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz-"]
    # Pairs that were seen rarely fall back on how frequent the second character is. A random
    # string may hold any character, whatever the examples were written in.
    counts = counts[:, :, used]
    frequent = (counts.sum(1) + 0.5) / (counts.sum(1) + 0.5).sum(1, keepdims=True)
    frequent[1] = (frequent[1] + 1 / len(used)) / 2
    chance = np.log((counts + 10 * frequent[:, None]) / (counts.sum(2, keepdims=True) + 10))
    ratio = np.zeros((128, 128))
    ratio[:, used] = chance[1] - chance[0]
    return ratio


def secret_spans(text: str, ratio: np.ndarray) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then by kind; a null text has none."""
    if not text:
        return []
    found = pattern_spans(text)
    if max(map(len, text.split()), default=0) >= 20:
        known = list(found)
        for m in _TOKEN.finditer(text):
            codes = np.frombuffer(b"\0" + m[0].encode("ascii"), np.uint8)
            if ratio[codes[:-1], codes[1:]].mean() >= LEAST_RATIO and not any(s < m.end() and m.start() < e for _, s, e in known):
                found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """The input with ``found_secrets``: kind, start and end (code points) of each secret, in order.

    Patterns are searched for in the whole text.  Strings of 20 or more
    characters that no pattern covers are judged by the models.  Null and empty
    texts have none; every row is returned.
    """
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text, ratio)])

    return docs.withColumn("found_secrets", scan(F.coalesce("text", F.lit(""))))


def mask_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """The documents with every secret replaced by ``[kind]``; of overlapping ones the first is named.

    All other text and columns stay as they are, and null texts stay null.
    """
    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for kind, start, end in secret_spans(text, ratio):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(parts) + text[at:] if at else text

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(text) for text in texts], dtype=object)

    return docs.withColumn("text", mask("text"))
