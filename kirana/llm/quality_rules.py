"""Document quality rules whose cutoffs carry a guarantee.

Every document gets plain counts (words, symbols, repeated lines, repeated
five-word windows) and one badness score: the largest of a few ratios, each
divided by the value at which it is usually called bad.  A labelled holdout then
selects, per stratum (language), the score above which documents are rejected:

* candidate cutoffs form a fixed ladder, tested from the most lenient down;
* a cutoff passes if the exact binomial tail shows that it rejects at most
  ``max_false_rejection`` of acceptable documents, with the error probability
  ``error`` split evenly over the strata (Bonferroni); testing stops at the first
  failure, so the steps of the ladder need no further correction;
* of the cutoffs that pass, the most lenient one that catches the most labelled
  poor documents is taken, so nothing is rejected without a gain.

A stratum without enough labels to prove any cutoff rejects nothing by score.

Defined results for odd rows: a null or blank text has zero counts and fails the
base rule; a null stratum is a stratum of its own; labels that are null or match
no document are ignored; documents repeated in the table are judged separately.
Everything runs as DataFrame expressions; the texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.tables import WORD_PATTERN, offered, saved, words
from kirana.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# The ladder of cutoffs, from lenient to strict.
LADDER = [round(4 * 0.8 ** k, 4) for k in range(18)]


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS`` and ``n_exclamations`` to every document."""
    value = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumns({"_words": words(F.col(text)),
                           "_lines": F.filter(F.split(value, "\n"), lambda x: x.rlike(WORD_PATTERN))})
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    count = F.size("_words")
    # One 64-bit hash for each window of five consecutive words.
    df = df.withColumn("_windows", F.when(count >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(count - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_hashes", i + j) for j in range(WINDOW)]))))
    # Only documents that repeat a window pay for sorting their windows.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_starts", F.array_sort(F.transform(
        F.filter("_sorted", lambda x, k: F.coalesce(x["h"] == F.get("_sorted", k + 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get("_sorted", k - 1)["h"], F.lit(False))),
        lambda x: x["i"])))
    # A window covers five words, less those that the next repeated window covers.
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW),
                                                    F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return df.withColumns({
        "n_words": count.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(value) - F.length(F.regexp_replace(value, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_exclamations": (F.length(value) - F.length(F.replace(value, F.lit("!")))).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def badness() -> Column:
    """1.0 where some ratio reaches the value at which it is usually called bad."""
    n_words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.greatest(
        F.col("n_symbols") / chars / 0.05,
        F.col("n_exclamations") / n_words / 0.5,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / 0.3,
        F.col("n_repeat_words") / n_words / 0.2,
        F.col("word_chars") / n_words / 12.0,
    )


def log_factorial(x: Column) -> Column:
    """ln(x!): exact to 20, by Stirling's series (error under 1e-12) above."""
    y = F.greatest(x, F.lit(1)).cast("double")
    series = (y * F.log(y) - y + 0.5 * F.log(2 * math.pi * y) + 1 / (12 * y) - 1 / (360 * F.pow(y, 3))
              + 1 / (1260 * F.pow(y, 5)))
    return F.when(x <= 20, F.log(F.factorial(F.least(x, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term; 1 for k >= n * p,
    where no test with an error under one half can succeed."""
    at_k = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                 + k * math.log(p) + (n - k) * math.log1p(-p))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), start,
        lambda a, j: F.struct((a["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
                              (a["total"] + a["term"]).alias("total")),
        lambda a: a["total"])
    return F.when(k < n * p, at_k * total).otherwise(F.lit(1.0))


def choose_cutoffs(described: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                   max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row per stratum with ``cutoff`` (null: reject nothing) and the evidence for it."""
    good = labels.groupBy(key).agg(F.max("quality").alias("_quality")).where(F.col("_quality").isNotNull())
    held_out = (described.where(~base_failed()).select(key, F.col(stratum).alias("_stratum"), badness().alias("_score"))
                .join(good, key))
    beyond = [F.count(F.when(F.col("_score") > c, 1)).alias(f"_c{i}") for i, c in enumerate(LADDER)]
    counts = held_out.groupBy("_stratum", "_quality").agg(F.count(F.lit(1)).alias("_n"), *beyond)
    n_strata = F.greatest(F.count(F.lit(1)).over(Window.partitionBy()), F.lit(1))
    is_good = F.col("_quality") > 0
    strata = counts.groupBy("_stratum").agg(
        F.coalesce(F.sum(F.when(is_good, F.col("_n"))), F.lit(0)).alias("n_good"),
        *[F.coalesce(F.sum(F.when(is_good, F.col(f"_c{i}"))), F.lit(0)).alias(f"_g{i}") for i in range(len(LADDER))],
        *[F.coalesce(F.sum(F.when(~is_good, F.col(f"_c{i}"))), F.lit(0)).alias(f"_b{i}") for i in range(len(LADDER))])
    # One row per stratum and step; the number of strata is that of the languages.
    steps = strata.withColumn("_error", F.lit(error) / n_strata).select("_stratum", "n_good", "_error", F.posexplode(
        F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"_g{i}").alias("false_rejections"),
                           F.col(f"_b{i}").alias("caught")) for i, c in enumerate(LADDER)])).alias("_step", "_s"))
    steps = steps.select("_stratum", "n_good", "_error", "_step", "_s.*").withColumn(
        "p_value", binomial_tail(F.col("false_rejections"), F.col("n_good"), max_false_rejection))
    so_far = Window.partitionBy("_stratum").orderBy("_step")
    passed = steps.withColumn("_worst", F.max("p_value").over(so_far)).where(F.col("_worst") <= F.col("_error"))
    best = F.struct("caught", "cutoff", "false_rejections", "p_value")
    return passed.groupBy("_stratum", "n_good").agg(F.max(best).alias("_best")).select(
        F.col("_stratum").alias(stratum), "n_good", "_best.*")


def judge(described: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``score``, ``cutoff`` and ``kept``."""
    known = cutoffs.select(F.col(stratum).alias("_stratum"), "cutoff")
    df = described.join(known, F.col(stratum).eqNullSafe(F.col("_stratum")), "left").drop("_stratum")
    df = df.withColumns({"base_failed": base_failed(), "score": badness()})
    return df.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") <= F.col("cutoff"), F.lit(True)))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``, cutoffs learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    described = saved(describe(docs).drop("text"), "quality-counts")
    cutoffs = saved(choose_cutoffs(described, read_table(spark, folder, "labels")), "quality-cutoffs")
    return judge(described, cutoffs).select(
        "doc_id", *COUNTS, "base_failed", "kept", "lang", "score", "cutoff")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only.  The counts are taken once; the
    verdicts then find their documents by id and by a hash of text and language."""
    placed = docs.withColumns({"_id": F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)), "_hash": F.xxhash64("text", "lang")})
    described = saved(describe(placed.select("doc_id", "lang", "text", "_id", "_hash")).drop("text"), "quality-counts")
    cutoffs = saved(choose_cutoffs(described, labels), "quality-cutoffs")
    rejected = saved(judge(described, cutoffs).where("NOT kept").select("_id", "_hash").distinct(), "rejected-documents")
    return placed.join(offered(rejected), ["_id", "_hash"], "left_anti").select(docs.columns)
