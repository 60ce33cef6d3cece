"""Money expressions: price tiers and order-line values.

Money stays decimal throughout; nothing here goes through a float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier bounds in rupees: below the first is Budget, up to and including
# the second is Mid-Range, anything else (including a missing price) Premium.
BUDGET_BELOW = 1000
MID_RANGE_UP_TO = 3000


def price_tier(price: Column | str = "unit_price") -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p < BUDGET_BELOW, F.lit("Budget"))
            .when(p.between(BUDGET_BELOW, MID_RANGE_UP_TO), F.lit("Mid-Range"))
            .otherwise(F.lit("Premium")))


def line_value(quantity: str = "quantity", unit_price: str = "unit_price",
               discount_pct: str = "discount_pct") -> Column:
    """quantity * unit_price * (100 - discount) / 100, a null discount counting as 0,
    rounded half up to whole paise per line."""
    discount = F.coalesce(F.col(discount_pct), F.lit(0).cast("decimal(5,2)"))
    gross = F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)
    return F.round(gross * (F.lit(100) - discount) / F.lit(100), 2)
