"""Exact money arithmetic.

Shelf prices arrive as doubles with at most a few decimals.  Summing
``units * price`` in floating point makes the last digits depend on how rows
are partitioned, which can split a true tie in a ranking.  Revenue is
therefore computed in fixed point and only turned into a double for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four decimals hold every price in the data (at most three are used).
PRICE = "decimal(18,4)"
# Units are whole numbers; 18 digits keep the product within decimal(37,4).
UNITS = "decimal(18,0)"
MONEY = "decimal(38,4)"


def money(units: Column, price: Column) -> Column:
    """Exact ``units * price``; null when either side is null."""
    return units.cast(UNITS) * price.cast(PRICE)


def money_sum(units: Column, price: Column) -> Column:
    """Exact sum of ``units * price``, skipping null products."""
    return F.sum(money(units, price))


def to_double(value: Column) -> Column:
    """Final conversion of an exact amount for output."""
    return value.cast("double")
