"""Missing-value tokens and parsing of raw text fields.

A scraped CSV marks a missing field either by leaving it empty or by one of the
tokens a spreadsheet or pandas writes for "no value".  Comparison is exact:
case and surrounding spaces as written, so ' NA' is text, not a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field values that mean "missing", compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "-NaN", "n/a", "None", "#N/A", "<NA>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the text field is null or one of the missing tokens; never null."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c) -> Column:
    """The field's text, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def parse_double(c) -> Column:
    """Text to double; missing tokens, unparseable text and NaN become null."""
    value = null_if_missing(c).try_cast("double")
    return F.when(~F.isnan(value), value)


def parse_bigint(c) -> Column:
    """Text to bigint, accepting '1299', '1299.0' and other whole numbers written as decimals."""
    text = null_if_missing(c)
    as_double = parse_double(c)
    whole = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
    return F.coalesce(text.try_cast("bigint"), whole)
