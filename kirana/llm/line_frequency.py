"""Removal of boilerplate lines by their frequency on their own site.

A line is boilerplate on a site if more than ``max_ratio`` of the site's pages
contain it, and at least ``min_pages`` do (on a site of three pages, two say
little).  Pages with the same whole text count as one page, so that a page stored
many times does not turn its own lines into boilerplate.

Defined results: a null text stays null; lines without a word are neither counted
nor dropped; a null site is a site of its own; repeated rows are all cleaned alike;
a page that held boilerplate alone keeps its row with an empty text.

Lines are compared by 64-bit hash within a site.  Only hashes are shuffled: a
site's boilerplate is at most (its mean lines per page) / ``max_ratio`` hashes, so
the hashes of a site fit in one array however large the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import WORD_PATTERN, saved
from kirana.sources.tables import read_table

#: A site rotates its headers and footers, so each of them stands on a small part of its pages.
MAX_RATIO = 0.02
MIN_PAGES = 5


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def boilerplate(pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """``_site`` and the hashes of its boilerplate lines, for sites that have any."""
    with_line = F.filter(F.array_distinct(_lines(text)), lambda x: x.rlike(WORD_PATTERN))
    each = pages.where(F.col(text).isNotNull()).select(
        F.col(site).alias("_site"), F.xxhash64(text).alias("_page"),
        F.explode(F.transform(with_line, lambda x: F.xxhash64(x))).alias("_line"))
    # Two steps, each combined before its shuffle: pages that repeat a text merge
    # first, and a line on every page of a large site is counted by many tasks.
    holding = each.distinct().groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_holding"))
    totals = (pages.where(F.col(text).isNotNull()).select(F.col(site).alias("_of"), F.xxhash64(text).alias("_page"))
              .distinct().groupBy("_of").agg(F.count(F.lit(1)).alias("_pages")))
    frequent = holding.where(F.col("_holding") >= min_pages).join(
        totals, F.col("_site").eqNullSafe(F.col("_of"))).where(F.col("_holding") > max_ratio * F.col("_pages"))
    return frequent.groupBy("_site").agg(F.collect_list("_line").alias("_boilerplate"))


def drop_boilerplate(pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, plus ``lines_dropped``."""
    found = saved(boilerplate(pages, site, text, max_ratio, min_pages), "boilerplate-lines")
    df = pages.join(found, F.col(site).eqNullSafe(F.col("_site")), "left").drop("_site")
    df = df.withColumn("_split", _lines(text))
    df = df.withColumn("_hits", F.when(F.col("_boilerplate").isNotNull(), F.array_intersect(
        F.transform("_split", lambda x: F.xxhash64(x)), "_boilerplate")))
    hit = F.coalesce(F.size("_hits") > 0, F.lit(False))
    df = df.withColumn("_left", F.when(hit, F.filter("_split", lambda x: ~F.array_contains("_hits", F.xxhash64(x)))))
    return df.withColumns({
        text: F.when(hit, F.array_join("_left", "\n")).otherwise(F.col(text)),
        "lines_dropped": F.when(hit, F.size("_split") - F.size("_left")).otherwise(F.lit(0)).cast("long"),
    }).drop("_boilerplate", "_split", "_hits", "_left")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source puts on many of its pages."""
    cleaned = drop_boilerplate(read_table(spark, folder, "documents"), "source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))
