"""The fashion-catalog cleaning job and the profiles and previews around it.

The raw catalog is scraped CSV text: every field is a string and a missing
value is either null or a missing token.  The job

1. types the listings (tokens become null, prices and rating double, the number
   of ratings bigint; all other text is kept byte for byte),
2. fills a missing discount with the exact median of the present discounts,
3. fills five descriptive text columns with 'Not Available',
4. derives ``total_amount = initial_price * ratings_count`` (last column),
5. exports the rows as CSV with a header and reports missing values before and
   after, the duplicate count, and the final shape.

No row is filtered or removed by the job; the rating filter and column
selections below are separate views, and removing repeated rows is an explicit
step (``dedupe_catalog``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.missing import MISSING_TOKENS, is_missing, null_if_missing, parse_bigint, parse_double
from kirana.operators import imputation, profiling
from kirana.operators.group_medians import fill_group_medians
from kirana.operators.staging import staged
from kirana.session import scratch_dir
from kirana.sources.csv import read_csv_text, write_csv
from kirana.sources.tables import read_table

CATALOG_TABLE = "fashion_listings"
DOUBLE_COLUMNS = ("initial_price", "final_price", "discount", "rating")
BIGINT_COLUMNS = ("ratings_count",)
# The descriptive text columns filled with a constant when missing.
TEXT_FILL_COLUMNS = ("what_customers_said", "seller_name", "videos", "seller_information", "variations")
TEXT_FILL_VALUE = "Not Available"
MEDIAN_COLUMN = "discount"
DERIVED_COLUMN = "total_amount"
WELL_RATED_AT_LEAST = 4.0


# ---------------------------------------------------------------- operators

def type_catalog(raw: DataFrame) -> DataFrame:
    """Null the missing tokens and type the numeric columns; order kept."""
    out = []
    for c in raw.columns:
        if c in DOUBLE_COLUMNS:
            out.append(parse_double(c).alias(c))
        elif c in BIGINT_COLUMNS:
            out.append(parse_bigint(c).alias(c))
        else:
            out.append(null_if_missing(c).alias(c))
    return raw.select(*out)


def with_total_amount(df: DataFrame) -> DataFrame:
    """Append total_amount = initial_price * ratings_count as double (null if either is)."""
    return df.withColumn(DERIVED_COLUMN,
                         F.col("initial_price") * F.col("ratings_count").cast("double"))


def fill_catalog(typed: DataFrame, median: float | None) -> DataFrame:
    """The fills of the cleaning job, given the discount median."""
    filled = imputation.fill_with_value(typed, MEDIAN_COLUMN, median)
    filled = imputation.fill_text(filled, [c for c in TEXT_FILL_COLUMNS if c in typed.columns],
                                  TEXT_FILL_VALUE)
    return with_total_amount(filled)


@dataclass
class CatalogCleaning:
    """Outcome of the cleaning job: the cleaned rows and what the job reports."""
    cleaned: DataFrame
    discount_median: float | None
    profile: DataFrame          # per column: type, rows, missing before and after
    duplicate_rows: int
    rows: int
    columns: int
    missing_cells: int
    output_path: str | None


def clean_catalog_job(raw: DataFrame, output_path: str | None = None,
                      approximate_median: bool = False) -> CatalogCleaning:
    """Run the cleaning job over a raw catalog and export it as CSV to ``output_path``.

    Beside it, ``<output_path>-report`` gets two small CSV tables: ``columns``, with the missing values
    of each before and after cleaning, and ``totals``, with the duplicate rows and the final shape.
    Passes over the data: one aggregation for every missing count, the median, the
    CSV write and the duplicate count.
    """
    typed = type_catalog(raw)
    if approximate_median:
        median = imputation.approx_median(typed, MEDIAN_COLUMN).first()[0]
    else:
        median = imputation.exact_median(typed, MEDIAN_COLUMN)
    cleaned = fill_catalog(typed, median)
    profile = staged(profile_report(typed, median).coalesce(1), "catalog-profile")
    counts = profile.agg(F.first("rows").alias("rows"), F.sum("missing_after").alias("m"),
                         F.count(F.lit(1)).alias("k")).first()
    if output_path is not None:
        write_csv(cleaned, output_path)
    duplicates = profiling.duplicate_count(cleaned).first()[0]
    if output_path is not None:
        report = f"{output_path.rstrip('/')}-report"
        write_csv(profile.orderBy("position").coalesce(1), f"{report}/columns")
        totals = {"rows": counts["rows"] or 0, "columns": len(cleaned.columns), "duplicate_rows": duplicates, "missing_cells": int(counts["m"] or 0)}
        write_csv(cleaned.sparkSession.range(1).select(*[F.lit(v).cast("bigint").alias(k) for k, v in totals.items()]).coalesce(1), f"{report}/totals")
    return CatalogCleaning(cleaned=cleaned, discount_median=median, profile=profile,
                           duplicate_rows=duplicates, rows=counts["rows"] or 0,
                           columns=len(cleaned.columns), missing_cells=int(counts["m"] or 0),
                           output_path=output_path)


def profile_report(typed: DataFrame, median: float | None) -> DataFrame:
    """Per column of the cleaned catalog, from one aggregation: missing values before and after
    cleaning, each counted where it stands (total_amount is missing where either factor is)."""
    before = {c: F.col(c).isNull() for c in typed.columns}
    before[DERIVED_COLUMN] = F.col("initial_price").isNull() | F.col("ratings_count").isNull()
    names = list(before)
    cleaned = fill_catalog(typed.withColumns({f"_gap{i}": before[n] for i, n in enumerate(names)}), median)
    types = dict(cleaned.dtypes)
    wide = cleaned.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(f"_gap{i}").alias(f"_b{i}") for i in range(len(names))],
                       *[F.count_if(F.col(n).isNull()).alias(f"_a{i}") for i, n in enumerate(names)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.lit(types[n]).alias("data_type"), F.col("_rows").alias("rows"),
                 F.col(f"_b{i}").alias("missing_before"), F.col(f"_a{i}").alias("missing_after"),
                 (F.col("_rows") - F.col(f"_a{i}")).alias("non_null_after")) for i, n in enumerate(names)])))


def preview(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows by listing_code, captured_at, then every other
    column in table order (ascending, nulls first), with their rank."""
    keys = ["listing_code", "captured_at"] + [c for c in cleaned.columns
                                              if c not in ("listing_code", "captured_at")]
    order = [F.col(c).asc_nulls_first() for c in keys]
    top = cleaned.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "listing_code", "title", "category", "initial_price", "final_price",
                         "discount", "rating", "ratings_count", DERIVED_COLUMN).orderBy("rank")


# ---------------------------------------------------------------- queries

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_TABLE)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return type_catalog(_raw(spark, folder))


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    return fill_catalog(typed, imputation.exact_median(typed, MEDIAN_COLUMN))


def clean_catalog(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The cleaning job: export the cleaned catalog as CSV and return its rows."""
    path = output_path or scratch_dir(spark, "clean-catalog")
    job = clean_catalog_job(_raw(spark, folder), path)
    return job.cleaned


def catalog_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder)


def catalog_csv_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the raw listings as a CSV folder and read them back, typed."""
    raw = _raw(spark, folder)
    target = path or scratch_dir(spark, "catalog-csv")
    write_csv(raw, target)
    return type_catalog(read_csv_text(spark, target, raw.columns))


def catalog_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.shape(_typed(spark, folder))


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_names(spark, _raw(spark, folder))


def catalog_dtypes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_types(spark, _typed(spark, folder))


def catalog_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_info(_typed(spark, folder))


def catalog_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_counts(_raw(spark, folder), is_missing)


def catalog_null_counts_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_counts(_cleaned(spark, folder))


def catalog_null_total(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_total(_cleaned(spark, folder))


def catalog_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_count(_cleaned(spark, folder))


def discount_median(spark: SparkSession, folder: str) -> DataFrame:
    value = imputation.exact_median(_typed(spark, folder), MEDIAN_COLUMN)
    return spark.range(1).select(F.lit(value).cast("double").alias("median_discount"))


def discount_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.approx_median(_typed(spark, folder), MEDIAN_COLUMN, relative_error=0.001)


def impute_discount_median(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder).select("listing_code", MEDIAN_COLUMN)
    return imputation.fill_median(typed, MEDIAN_COLUMN)


def fill_numbers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing number filled with the median of its category, as prices and ratings differ between kinds of goods."""
    return fill_group_medians(_typed(spark, folder).withColumn("ratings_count", F.col("ratings_count").cast("double")),
                              "category", [*DOUBLE_COLUMNS, *BIGINT_COLUMNS])


def fill_text_not_available(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["listing_code", *TEXT_FILL_COLUMNS]
    texts = _raw(spark, folder).select(*[null_if_missing(c).alias(c) for c in cols])
    return imputation.fill_text(texts, list(TEXT_FILL_COLUMNS), TEXT_FILL_VALUE)


def dedupe_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder).dropDuplicates()


def catalog_price_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select("title", "category", "initial_price", "final_price")


def well_rated_listings(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    return typed.where(F.col("rating") >= WELL_RATED_AT_LEAST).select("title", "rating")


def listing_total_amount(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder).select("initial_price", "ratings_count")
    return with_total_amount(typed)


def catalog_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview(_cleaned(spark, folder))


def catalog_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    return profile_report(typed, imputation.exact_median(typed, MEDIAN_COLUMN))


def seller_listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller (a missing seller is its own group): listing rows, distinct
    listing codes, mean present rating and rows without reviews.  Partial
    aggregation keeps a seller with a large share of the rows cheap."""
    typed = _typed(spark, folder)
    return typed.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("listing_code").alias("distinct_listings"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("what_customers_said").isNull()).alias("missing_reviews"))


def relisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings captured at more than one time: first and latest capture with the
    rating seen at each (exact repeated rows are one capture; where rows of one
    capture time disagree, a present rating wins over a missing one)."""
    typed = _typed(spark, folder)
    t, r = F.col("captured_at"), F.col("rating")
    first = F.struct(t.alias("t"), r.isNull().alias("gap"), r.alias("r"))
    last = F.struct(t.alias("t"), r.isNotNull().alias("has"), r.alias("r"))
    per_listing = typed.groupBy("listing_code").agg(
        F.countDistinct("captured_at").alias("captures"), F.min(first).alias("_first"), F.max(last).alias("_last"))
    return per_listing.where(F.col("captures") > 1).select(
        "listing_code", "captures", F.col("_first.t").alias("first_captured_at"), F.col("_first.r").alias("first_rating"),
        F.col("_last.t").alias("latest_captured_at"), F.col("_last.r").alias("latest_rating"))


# ---------------------------------------------------------------- the same results as DuckDB SQL
# DuckDB SQL over the raw table registered as the view fashion_listings.  It states
# the same results independently of the Spark code and is used by the tests.

_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_RAW_COLUMNS = ("listing_code", "title", "category", "initial_price", "final_price", "discount",
                "rating", "ratings_count", "what_customers_said", "seller_name", "videos",
                "seller_information", "variations", "currency", "captured_at")


def _typed_column_sql(c: str) -> str:
    text = f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"
    if c in DOUBLE_COLUMNS:
        d = f"TRY_CAST({text} AS DOUBLE)"
        return f"CASE WHEN isnan({d}) THEN NULL ELSE {d} END AS {c}"
    if c in BIGINT_COLUMNS:
        d = f"TRY_CAST({text} AS DOUBLE)"
        return (f"COALESCE(TRY_CAST({text} AS BIGINT), "
                f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END) AS {c}")
    return f"{text} AS {c}"


TYPED_CATALOG_SQL = ("SELECT " + ", ".join(_typed_column_sql(c) for c in _RAW_COLUMNS)
                     + " FROM fashion_listings")

DISCOUNT_MEDIAN_SQL = f"SELECT median(discount) AS median_discount FROM ({TYPED_CATALOG_SQL})"

CLEANED_CATALOG_SQL = (
    "SELECT listing_code, title, category, initial_price, final_price, "
    f"COALESCE(discount, ({DISCOUNT_MEDIAN_SQL})) AS discount, rating, ratings_count, "
    + ", ".join(f"COALESCE({c}, 'Not Available') AS {c}" for c in TEXT_FILL_COLUMNS)
    + ", currency, captured_at, initial_price * CAST(ratings_count AS DOUBLE) AS total_amount "
    f"FROM ({TYPED_CATALOG_SQL})")

CATALOG_SHAPE_SQL = (f"SELECT count(*)::BIGINT AS row_count, {len(_RAW_COLUMNS)}::INTEGER AS column_count "
                     "FROM fashion_listings")

CATALOG_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS_SQL}))::BIGINT "
    "AS missing FROM fashion_listings" for c in _RAW_COLUMNS)

CATALOG_NULL_COUNTS_AFTER_CLEANING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing "
    f"FROM ({CLEANED_CATALOG_SQL})" for c in (*_RAW_COLUMNS, DERIVED_COLUMN))

CATALOG_NULL_TOTAL_SQL = ("SELECT sum(missing)::BIGINT AS missing_cells FROM ("
                          + CATALOG_NULL_COUNTS_AFTER_CLEANING_SQL + ")")

CATALOG_DUPLICATE_COUNT_SQL = (f"SELECT (SELECT count(*) FROM ({CLEANED_CATALOG_SQL})) - "
                               f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEANED_CATALOG_SQL})))"
                               " AS duplicate_rows")

DEDUPED_CATALOG_SQL = f"SELECT DISTINCT * FROM ({CLEANED_CATALOG_SQL})"

IMPUTED_DISCOUNT_SQL = f"SELECT listing_code, discount FROM ({CLEANED_CATALOG_SQL})"

_NUMBERS = (*DOUBLE_COLUMNS, *BIGINT_COLUMNS)
NUMBERS_FILLED_BY_CATEGORY_SQL = (
    f"WITH t AS ({TYPED_CATALOG_SQL}), m AS (SELECT category, " + ", ".join(f"median({c}::DOUBLE) AS {c}" for c in _NUMBERS)
    + " FROM t WHERE category IS NOT NULL GROUP BY category), w AS (SELECT " + ", ".join(f"median({c}::DOUBLE) AS {c}" for c in _NUMBERS) + " FROM t) SELECT "
    + ", ".join(f"coalesce(t.{c}::DOUBLE, m.{c}, w.{c}) AS {c}" if c in _NUMBERS else f"t.{c}" for c in _RAW_COLUMNS)
    + " FROM t LEFT JOIN m ON t.category = m.category CROSS JOIN w")

FILLED_TEXT_SQL = ("SELECT listing_code, " + ", ".join(TEXT_FILL_COLUMNS)
                   + f" FROM ({CLEANED_CATALOG_SQL})")

CATALOG_PRICE_COLUMNS_SQL = f"SELECT title, category, initial_price, final_price FROM ({TYPED_CATALOG_SQL})"

WELL_RATED_LISTINGS_SQL = f"SELECT title, rating FROM ({TYPED_CATALOG_SQL}) WHERE rating >= 4.0"

LISTING_TOTAL_AMOUNT_SQL = ("SELECT initial_price, ratings_count, "
                            "initial_price * CAST(ratings_count AS DOUBLE) AS total_amount "
                            f"FROM ({TYPED_CATALOG_SQL})")

CATALOG_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, "
    f"'{'double' if c in DOUBLE_COLUMNS else 'bigint' if c in BIGINT_COLUMNS else 'string'}' AS data_type, "
    f"count({c})::BIGINT AS non_null FROM ({TYPED_CATALOG_SQL})" for i, c in enumerate(_RAW_COLUMNS))

CATALOG_PREVIEW_SQL = (
    "SELECT row_number() OVER (ORDER BY " + ", ".join(
        f"{c} ASC NULLS FIRST" for c in ("listing_code", "captured_at", *[x for x in (*_RAW_COLUMNS, DERIVED_COLUMN) if x not in ("listing_code", "captured_at")]))
    + ")::INTEGER AS rank, listing_code, title, category, initial_price, final_price, discount, rating, "
    f"ratings_count, total_amount FROM ({CLEANED_CATALOG_SQL}) ORDER BY rank LIMIT 5")

SELLER_LISTING_SUMMARY_SQL = (
    "SELECT seller_name, count(*)::BIGINT AS listings, count(DISTINCT listing_code)::BIGINT AS distinct_listings, "
    "avg(rating) AS mean_rating, count(*) FILTER (WHERE what_customers_said IS NULL)::BIGINT AS missing_reviews "
    f"FROM ({TYPED_CATALOG_SQL}) GROUP BY seller_name")

RELISTED_LISTINGS_SQL = f"""
WITH t AS ({TYPED_CATALOG_SQL}),
c AS (SELECT listing_code, count(DISTINCT captured_at)::BIGINT AS captures FROM t GROUP BY listing_code
      HAVING count(DISTINCT captured_at) > 1),
f AS (SELECT listing_code, captured_at, rating, row_number() OVER (PARTITION BY listing_code
        ORDER BY captured_at, rating IS NULL, rating) AS rn FROM t),
l AS (SELECT listing_code, captured_at, rating, row_number() OVER (PARTITION BY listing_code
        ORDER BY captured_at DESC, rating IS NOT NULL DESC, rating DESC) AS rn FROM t)
SELECT c.listing_code, c.captures, f.captured_at AS first_captured_at, f.rating AS first_rating,
       l.captured_at AS latest_captured_at, l.rating AS latest_rating
FROM c JOIN f ON f.listing_code = c.listing_code AND f.rn = 1 JOIN l ON l.listing_code = c.listing_code AND l.rn = 1
"""

CATALOG_COLUMNS_SQL = ("SELECT ordinal_position::INTEGER AS position, column_name FROM information_schema.columns "
                       "WHERE table_name = 'fashion_listings'")


def _type_name(c: str) -> str:
    return "double" if c in DOUBLE_COLUMNS else "bigint" if c in BIGINT_COLUMNS else "string"


CATALOG_DTYPES_SQL = " UNION ALL ".join(f"SELECT '{c}' AS column_name, '{_type_name(c)}' AS data_type"
                                        for c in _RAW_COLUMNS)


def _profile_sql() -> str:
    parts = []
    for i, c in enumerate((*_RAW_COLUMNS, DERIVED_COLUMN)):
        before = ("initial_price IS NULL OR ratings_count IS NULL" if c == DERIVED_COLUMN else f"{c} IS NULL")
        kind = "double" if c == DERIVED_COLUMN else _type_name(c)
        parts.append(
            f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{kind}' AS data_type, "
            f"(SELECT count(*) FROM ({TYPED_CATALOG_SQL}))::BIGINT AS rows, "
            f"(SELECT count(*) FILTER (WHERE {before}) FROM ({TYPED_CATALOG_SQL}))::BIGINT AS missing_before, "
            f"(SELECT count(*) FILTER (WHERE {c} IS NULL) FROM ({CLEANED_CATALOG_SQL}))::BIGINT AS missing_after, "
            f"(SELECT count({c}) FROM ({CLEANED_CATALOG_SQL}))::BIGINT AS non_null_after")
    return " UNION ALL ".join(parts)


CATALOG_PROFILE_REPORT_SQL = _profile_sql()
