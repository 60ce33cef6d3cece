"""Which words go with good and which with poor ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans.catalog import CATALOG_TABLE, TYPED_CATALOG_SQL, WELL_RATED_AT_LEAST, type_catalog
from kirana.sources.tables import read_table

# Letters with their accents, and digits; all else separates words.
REVIEW_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_ratings(reviews: DataFrame) -> DataFrame:
    """Per ``category`` and word: how many ``good`` and ``poor`` rows of ``text`` have it, and their shares among all
    such rows of the category.  A word counts once per row, and common ones are added up before they are shuffled."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(REVIEW_WORD), F.lit(0)))
    counts = [F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("poor")]
    each = reviews.select("category", "is_good", F.explode(words).alias("word")).groupBy("category", "word").agg(*counts)
    totals = reviews.groupBy(F.col("category").alias("_of")).agg(*counts).withColumnsRenamed({"good": "_good", "poor": "_poor"})
    share = lambda c: F.when(F.col(f"_{c}") > 0, F.col(c) / F.col(f"_{c}")).alias(f"{c}_share")
    return each.join(totals, F.col("category").eqNullSafe(F.col("_of"))).select("category", "word", "good", "poor", share("good"), share("poor"))


def review_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of customer reviews with good (4 or more) and poor ratings, per category; repeated rows count once."""
    typed = type_catalog(read_table(spark, folder, CATALOG_TABLE).distinct()).where("what_customers_said IS NOT NULL AND rating IS NOT NULL")
    return word_ratings(typed.select("category", (F.col("rating") >= WELL_RATED_AT_LEAST).alias("is_good"), F.col("what_customers_said").alias("text")))


# The same result as DuckDB SQL.
REVIEW_WORDS_SQL = f"""
WITH t AS ({TYPED_CATALOG_SQL.replace('FROM fashion_listings', 'FROM (SELECT DISTINCT * FROM fashion_listings)')}),
r AS (SELECT category, rating >= 4 AS g, what_customers_said AS s FROM t WHERE rating IS NOT NULL AND what_customers_said IS NOT NULL),
a AS (SELECT category, count(*) FILTER (WHERE g) AS gs, count(*) FILTER (WHERE NOT g) AS ps FROM r GROUP BY category),
w AS (SELECT category, g, unnest(list_distinct(regexp_extract_all(lower(s), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word FROM r),
c AS (SELECT category, word, count(*) FILTER (WHERE g) AS good, count(*) FILTER (WHERE NOT g) AS poor FROM w GROUP BY ALL)
SELECT c.category, word, good, poor, CASE WHEN gs > 0 THEN good / gs END AS good_share, CASE WHEN ps > 0 THEN poor / ps END AS poor_share
FROM c JOIN a ON a.category IS NOT DISTINCT FROM c.category
"""
