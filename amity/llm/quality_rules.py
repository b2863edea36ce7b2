"""Quality rules whose cutoffs are chosen to reject few good documents.

Each rule compares one ratio with a cutoff of the document's stratum (its
language).  Labelled documents are the holdout: a cutoff is allowed only if an
exact binomial bound says that the rule rejects at most the agreed share of
good documents.  Cutoffs of one rule are tried from lenient to strict and the
first that fails ends the search, so they need no further correction; the
rules and strata share the error probability evenly (Bonferroni).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.common import SPACES, let, words, written

SYMBOLS = "#*$%&|<>"
#: Ratios that the learned rules look at, in hundredths; higher is worse.
RULES = {
    "marks": "100 * (n_symbols + n_shouts) / n_words",
    "repeats": "100 * n_repeat_words / n_words",
}
TOP_LEVEL = 400


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(found: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more."""
    def covered(w):
        window = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("window"), i.alias("at"))
        return let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)), repeated)

    def repeated(s):
        same = lambda x, i: F.coalesce(F.get(s, i)["window"] == x["window"], F.lit(False))
        places = F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
        # Each window adds the words that the one before it did not cover.
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
        add = lambda sofar, at: F.struct(at.alias("last"), (sofar["words"] + F.least(F.lit(3), at - sofar["last"])).alias("words"))
        return F.aggregate(places, start, add, lambda sofar: sofar["words"])

    return let(found, lambda w: F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(covered(w)))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(_without(text, SPACES)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_shouts": (F.length(text) - F.length(_without(text, "!"))).cast("long"),
        "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": _repeated_words(words(text)),
    }


def _allowed_rejections(good: Column, share: float, error: float) -> Column:
    """The most good documents, of ``good`` tried, that a rule may reject.

    With that many or fewer, the exact upper bound on its share of rejected good
    documents, at confidence ``1 - error``, is at most ``share``.  -1 if the
    holdout is too small to show it.
    """
    def next_count(sofar, i):
        total = sofar["total"] + F.exp(sofar["log_chance"])
        return F.struct((sofar["log_chance"] + F.log((good - i) / (i + 1)) + F.log(F.lit(share / (1 - share)))).alias("log_chance"),
                        total.alias("total"), F.when(total <= error, i).otherwise(sofar["most"]).alias("most"))

    start = F.struct((good * F.log(F.lit(1 - share))).alias("log_chance"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("most"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(good * share)), start, next_count, lambda sofar: sofar["most"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row for each ``stratum`` and ``rule`` that has a useful, proven ``cutoff``.

    Together the rules reject at most ``max_rejected`` of the good documents of
    a stratum, except with probability ``error`` over all strata.  A document
    labelled twice counts as good only if every label says so.
    """
    label = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ratios = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.least(F.floor(F.expr(ratio)), F.lit(TOP_LEVEL)).alias("level"))
                                 for name, ratio in RULES.items()])).alias("r")
    counts = written(measured.where("not base_failed").join(label, "doc_id").select("stratum", "quality", ratios)
                     .groupBy("stratum", "r.rule", "r.level")
                     .agg(F.sum(F.expr("int(quality = 1)")).alias("good"), F.sum(F.expr("int(quality = 0)")).alias("bad")), "rule-counts")
    strata = max(1, counts.select("stratum").distinct().count())
    one_rule = Window.partitionBy("stratum", "rule")
    from_top = one_rule.orderBy(F.desc("level"))
    allowed = _allowed_rejections(F.col("good_tried"), max_rejected / len(RULES), error / (len(RULES) * strata))
    return (counts.withColumns({"good_tried": F.sum("good").over(one_rule), "good_lost": F.sum("good").over(from_top),
                                "bad_lost": F.sum("bad").over(from_top)})
            .where((F.col("good_lost") <= allowed) & (F.col("bad_lost") > F.col("good_lost")) & (F.col("level") > 0))
            .groupBy("stratum", "rule")
            .agg(F.max_by("level", F.struct(F.col("bad_lost") - F.col("good_lost"), "level")).alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """The text measures, ``base_failed`` and ``kept`` of each document (doc_id, lang, text).

    A document fails the base rules with fewer than 50 words, or with more than
    half of them in repeated 3-word windows; null and empty texts do.  The
    learned rules judge the rest, by language; a null language is a stratum of
    its own, and a stratum with too few labels has no learned rule.  Repeated
    rows get the same verdict.  Without labels, only the base rules apply.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    measured = written(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
                                   *[value.alias(name) for name, value in text_measures(F.col("text")).items()])
                       .withColumn("base_failed", failed), "measured")
    cutoffs = written(choose_cutoffs(measured, labels, max_rejected, error)
                      .groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")), "cutoffs")
    kept = ~F.col("base_failed")
    for name, ratio in RULES.items():
        kept = kept & F.coalesce(F.floor(F.expr(ratio)) < F.col(name), F.lit(True))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", kept).drop("stratum", *RULES)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The documents that the rules keep, with the columns of the input.

    Of rows that share a doc_id, all go if the rules reject one; rows without a
    doc_id stay, as no verdict can be tied to them.
    """
    rejected = judge(docs.select("doc_id", "lang", "text"), labels, **limits).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
