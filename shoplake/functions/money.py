"""Exact money arithmetic.

Line prices and discounted prices are computed in decimal, never in floating
point: ``quantity × price × (100 − percent) × 0.01`` is exact at scale 4, and a
line total is that value rounded once to cents, halves away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = Decimal("0.01")


def discounted(amount: Column, percent: Column) -> Column:
    """``amount × (100 − percent) / 100`` as an exact decimal; NULL when the percent is NULL.

    Percentages outside 0–100 are used as given.
    """
    return (amount * (F.lit(100) - percent) * F.lit(CENT)).cast("decimal(38,4)")


def stock_value(stock: Column, unit_price: Column, percent: Column) -> Column:
    """Remaining stock valued at the discounted unit price, exact and unrounded."""
    return discounted(stock.cast("decimal(10,0)") * unit_price, percent)


def line_total(quantity: Column, unit_price: Column, percent: Column) -> Column:
    """A priced order line: rounded once to cents; NULL when an input is missing or it overflows decimal(18,2)."""
    return discounted(quantity.cast("decimal(10,0)") * unit_price, percent).try_cast("decimal(18,2)")
