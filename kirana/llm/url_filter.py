"""URL filtering by host rules and, where no rule fits, by character language models.

A rule names a host (its subdomains included) and the start of a path; the longest
fitting rule decides.  The URLs that rules decide are also the examples from which
the rest are judged: one character model is trained on allowed URLs, one on blocked
ones, and a URL is blocked if its log-likelihood difference per character falls
below a cutoff calibrated on held-out allowed URLs.

The models have variable order: each character is predicted from the longest
context, up to ``ORDER`` characters, whose continuation occurs often enough, with
probabilities smoothed towards the next shorter context.  The difference between
both models is stored as one weight per character sequence, as the change over the
sequence without its first character.  A URL's score is then the plain sum of the
weights of all sequences in it.

A sequence is kept if the examples hold it ``MIN_COUNT`` times, however many examples
there are, so the model grows with the input.  Weights are added up for each distinct
longest sequence first; those sums and the distinct URLs then meet in one join.

Defined results: a null url, or one without ``://``, has an empty host and path and
is allowed; so is every undecided url when either kind of example is missing.
Repeated rows and ids are judged row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import saved
from kirana.sources.tables import read_table

# (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
ORDER = 3
SMOOTHING = 4.0
ALPHABET = 256.0
MIN_COUNT = 2
MAX_FALSE_BLOCKS = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    value = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(value, pattern, 1), UPPER, LOWER), F.regexp_extract(value, pattern, 2)


def longest_rule(rules: tuple = RULES, host: str = "host", path: str = "path") -> Column:
    """A struct of the fitting rule's text and verdict, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == on) | F.endswith(F.col(host), F.lit("." + on))) & F.startswith(F.col(path), F.lit(start))
        chosen = F.when(fits, F.struct(F.lit(on + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _sequences(text: str, lengths: range) -> Column:
    """All character sequences of the given lengths, one of each ending at every character."""
    padded = F.concat(F.lit("\x02" * ORDER), F.col(text), F.lit("\x03"))
    return F.explode(F.transform(F.array(padded), lambda u: F.flatten(F.transform(
        F.sequence(F.lit(ORDER + 1), F.length(u)),
        lambda i: F.array(*[F.substring(u, i - n + 1, F.lit(n)) for n in lengths]))))[0])


def sequence_weights(examples: DataFrame, text: str = "text", accepted: str = "accepted",
                     min_count: int = MIN_COUNT) -> DataFrame:
    """``sequence`` and its ``weight``, positive where it speaks for acceptance."""
    full = saved(examples.select(accepted, _sequences(text, range(ORDER + 1, ORDER + 2)).alias("sequence"))
                 .groupBy("sequence").agg(F.count(F.when(F.col(accepted), 1)).alias("a"),
                                          F.count(F.when(~F.col(accepted), 1)).alias("r")), "url-sequences")
    levels, shorter = [], None
    for n in range(1, ORDER + 2):
        level = full.groupBy(F.right("sequence", F.lit(n)).alias("sequence")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = F.left("sequence", F.lit(n - 1))
        of = level.groupBy(context.alias("_context")).agg(F.sum("a").alias("of_a"), F.sum("r").alias("of_r"))
        level = level.where(F.col("a") + F.col("r") >= min_count).withColumn("_context", context).join(of, "_context")
        if shorter is None:
            level = level.withColumns({"low_a": F.lit(1 / ALPHABET), "low_r": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("_end", F.right("sequence", F.lit(n - 1))).join(
                shorter.select(F.col("sequence").alias("_end"), F.col("p_a").alias("low_a"), F.col("p_r").alias("low_r")), "_end")
        level = level.withColumns({f"p_{k}": (F.col(k) + SMOOTHING * F.col(f"low_{k}")) / (F.col(f"of_{k}") + SMOOTHING)
                                   for k in "ar"})
        change = F.log(F.col("p_a") / F.col("p_r")) - F.log(F.col("low_a") / F.col("low_r"))
        shorter = saved(level.select("sequence", "p_a", "p_r", change.alias("weight")), "url-model")
        levels.append(shorter.select("sequence", "weight"))
    return reduce(DataFrame.unionAll, levels)


def mean_difference(urls: DataFrame, weights: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key`` and ``score``: the log-likelihood difference per character."""
    each = saved(urls.select(text).distinct().withColumn("_url", F.monotonically_increasing_id()), "distinct-urls")
    found = each.select("_url", _sequences(text, range(ORDER + 1, ORDER + 2)).alias("_longest"))
    ends = found.select("_longest").distinct().withColumn(
        "sequence", F.explode(F.array(*[F.right("_longest", F.lit(n)) for n in range(1, ORDER + 2)])))
    # Saved, so that Spark can split the sequences that most urls have over tasks.
    summed = saved(ends.join(weights, "sequence").groupBy("_longest").agg(F.sum("weight").alias("weight")), "url-weights")
    sums = found.join(summed, "_longest").groupBy("_url").agg(F.sum("weight").alias("_sum"))
    scores = each.join(sums, "_url", "left").select(
        text, (F.coalesce("_sum", F.lit(0.0)) / (F.length(text) + 1)).alias("score"))
    return urls.join(scores, text, "left").select(key, "score")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple = RULES,
               max_false_blocks: float = MAX_FALSE_BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every row."""
    host, path = host_and_path(F.col(url))
    df = pages.withColumns({"host": host, "path": path})
    df = df.withColumns({"_rule": longest_rule(rules), "_row": F.monotonically_increasing_id(),
                         "_text": F.translate(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1), UPPER, LOWER)})
    df = saved(df, "urls")
    decided = df.where(F.col("_rule").isNotNull() & (F.col("_text") != "")).select(
        "_row", "_text", (F.col("_rule.verdict") == "allow").alias("accepted"), (F.pmod(F.xxhash64("_text"), F.lit(5)) == 0).alias("held_out"))
    weights = sequence_weights(decided.where(~F.col("held_out")), "_text")
    scored = saved(mean_difference(df.select("_row", "_text"), weights, "_row", "_text"), "url-scores")
    tested = decided.where("held_out").join(scored, "_row")
    # No cutoff (null) if either kind of example is missing; never above an even score.
    cutoff = tested.agg(F.when((F.count(F.when(F.col("accepted"), 1)) > 0) & (F.count(F.when(~F.col("accepted"), 1)) > 0),
                               F.least(F.lit(0.0), F.percentile_approx(F.when(F.col("accepted"), F.col("score")),
                                                                       max_false_blocks, 10_000))).alias("c")).first()["c"]
    own = F.when((F.col("_text") != "") & (F.col("score") < F.lit(cutoff).cast("double")), "block").otherwise("allow")
    return (df.join(scored, "_row").withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), own)})
            .drop("_row", "_text", "_rule"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the url of every row of ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
