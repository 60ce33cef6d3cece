"""Helpers shared by the operators: intermediate tables and word splitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.session import scratch_dir

# A word is a run of anything but the six ASCII white-space characters.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and lets Spark plan later joins
    from the measured file size."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def packed(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one, ``_others``, so that none can clash with an
    operator's own columns."""
    return df.select(*used, F.struct(F.lit(0).alias("_"), *[F.col(c) for c in df.columns if c not in used]).alias("_others"))


def unpacked(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The original ``columns`` of a packed table, with those that ``changed`` names set anew."""
    inside = set(df.schema["_others"].dataType.names)
    return df.select(*[changed[c].alias(c) if c in changed else F.col(f"_others.`{c}`") if c in inside else F.col(c) for c in columns])


def offered(table: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """A saved table of a few numbers per row, marked for broadcasting if it has at most
    ``most_rows`` rows; beyond that Spark shuffles both sides of the join.  The other side, often
    whole texts, then stays where it is while the table is small."""
    return F.broadcast(table) if table.count() <= most_rows else table


def joined_in_turns(rows: DataFrame, table: DataFrame, key: str, columns: list[str], most_rows: int = 2_000_000) -> DataFrame:
    """The distinct ``columns`` of ``rows`` joined with a saved table of a few numbers per row.

    The table is broadcast in parts of about ``most_rows`` rows, one after the other, so the far
    more numerous ``rows`` are read again for each part but never shuffled."""
    turns = -(-table.count() // most_rows) or 1
    if turns == 1:
        return rows.join(F.broadcast(table), key).select(*columns).distinct()
    part = F.pmod(F.hash(key), F.lit(turns))
    found = [saved(rows.where(part == i).join(F.broadcast(table.where(part == i)), key).select(*columns).distinct(), "joined-part")
             for i in range(turns)]
    return reduce(DataFrame.unionByName, found)


def given_back(rows: DataFrame, table: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each ``key`` among them and in
    ``copies`` how many rows share it.

    Keys on over a thousandth of the rows are fewer than a thousand whatever the input, so they are
    broadcast and their rows stay where they are; only the others are shuffled."""
    often = F.col(copies) > (table.agg(F.sum(copies)).first()[0] or 0) / 1000
    common, rare = F.broadcast(table.where(often)), table.where(~often)
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(others.join(rare, key))
