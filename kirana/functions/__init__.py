"""Column expressions shared by the operators and reports."""

from kirana.functions.missing import (MISSING_TOKENS, is_missing, null_if_missing,
                                      parse_bigint, parse_double)
from kirana.functions.pricing import line_value, price_tier

__all__ = ["MISSING_TOKENS", "is_missing", "null_if_missing", "parse_bigint",
           "parse_double", "line_value", "price_tier"]
