"""CSV in and out, faithful to free text.

Review text carries commas, doubled quotes, line breaks, edge spaces and any
Unicode.  The writer quotes where needed and doubles inner quotes; it keeps
leading and trailing spaces (Spark's writer trims them unless told not to).
The reader parses quoted line breaks as part of the field (multi-line mode),
so a record is never split.  Every field is read as text: missing-token
handling and typing are done afterwards by the catalog typing step, since a
CSV reader knows only one null marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row and no row-number column.

    Nulls become empty fields; empty strings are written as ``""`` so they stay
    distinguishable in the file.
    """
    (df.write.mode(mode)
       .options(**_CSV_OPTIONS)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("lineSep", "\n")
       .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV folder written with a header, every column as text.

    Empty and quoted-empty fields both read back as null; callers treat those as
    missing anyway.  When ``columns`` is given the schema is fixed up front so
    the reader needs no extra pass over the files to discover it.
    """
    reader = (spark.read.options(**_CSV_OPTIONS)
              .option("multiLine", "true")
              .option("mode", "FAILFAST"))
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)
