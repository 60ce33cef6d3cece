"""Raw exports checked against their declared types.

Raw text that does not fit its column's type would turn into null when it is cast, and
then look like an ordinary gap.  The check counts such text per column, stores the rows
without any as a typed table, and sets the rest aside with its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.missing import is_missing
from kirana.session import scratch_dir
from kirana.sources.tables import read_table

# Key and declared column types of each export; "number" is any decimal number.
EXPORT_TYPES = {
    "fashion_listings": ("listing_code", {
        "initial_price": "number", "final_price": "number", "discount": "number", "rating": "number",
        "ratings_count": "bigint", "captured_at": "timestamp"}),
    "partner_lines": ("row_id", {
        "order_id": "bigint", "order_date": "date", "product_id": "bigint", "quantity": "int",
        "unit_price": "decimal(10,2)", "discount_pct": "decimal(5,2)"}),
}
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def typed_value(column: str, data_type: str) -> Column:
    """The field as its declared type; null if it is missing or does not fit.

    Spaces around a value don't matter, whole numbers may be written as 2.0 or 1.2E+04,
    and decimals are rounded half away from zero."""
    text = F.trim(F.col(column))
    if data_type in ("date", "timestamp"):
        shape = DAY + (TIME_OF_DAY if data_type == "timestamp" else "") + r"\z"
        real_day = F.left(text, F.lit(10)).try_cast("date").isNotNull()
        value = F.when(text.rlike(shape) & real_day, text.try_cast("timestamp_ntz" if data_type == "timestamp" else "date"))
    elif data_type == "number":
        value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    elif data_type.startswith("decimal"):
        value = F.when(text.rlike(NUMBER), text.try_cast(data_type))
    else:
        exact, near = text.try_cast("decimal(38,18)"), text.try_cast("double")
        whole = (exact == F.floor(exact)) & (near == F.floor(near))
        value = F.when(text.rlike(NUMBER) & whole, exact.try_cast(data_type))
    return F.when(~is_missing(column), value)


def misfit(column: str, data_type: str) -> Column:
    """True where text is present but does not fit the type; never null."""
    return ~is_missing(column) & typed_value(column, data_type).isNull()


def count_misfits(raw: DataFrame, table: str, types: dict[str, str]) -> DataFrame:
    """``table_name``, ``column_name``, ``present`` and ``misfits`` per column, from one scan."""
    counts = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                       F.count_if(~is_missing(c)).alias("present"), F.count_if(misfit(c, t)).alias("misfits"))
              for c, t in types.items()]
    return raw.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def list_misfits(raw: DataFrame, table: str, key: str, types: dict[str, str]) -> DataFrame:
    """One row per misfit: its table, the key of its row, its column and its text."""
    found = F.array(*[F.when(misfit(c, t), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")))
                      for c, t in types.items()])
    return raw.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                      F.inline(F.filter(found, lambda x: x.isNotNull())))


def typed_rows(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows without a misfit, with their declared types."""
    fits = reduce(lambda a, b: a & b, [~misfit(c, t) for c, t in types.items()])
    return raw.where(fits).select(*[typed_value(c, types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])


def check_declared_types(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Counts of present and misfitting text per column of both exports.

    Writes under ``out_dir`` the typed ``partner_lines`` and, as ``misfits``, what was set aside."""
    out = (out_dir or scratch_dir(spark, "declared-types")).rstrip("/")
    raw = {table: read_table(spark, folder, table) for table in EXPORT_TYPES}
    typed_rows(raw["partner_lines"], EXPORT_TYPES["partner_lines"][1]).write.parquet(f"{out}/partner_lines")
    aside = [list_misfits(raw[table], table, key, types) for table, (key, types) in EXPORT_TYPES.items()]
    reduce(DataFrame.unionByName, aside).write.parquet(f"{out}/misfits")
    return reduce(DataFrame.unionByName, [count_misfits(raw[table], table, types)
                                          for table, (_, types) in EXPORT_TYPES.items()])
