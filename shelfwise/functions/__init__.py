"""Column-level helpers shared by the operators."""

from shelfwise.functions.days import (
    DAY_PREFIX,
    day_columns,
    day_label,
    day_number,
)
from shelfwise.functions.money import MONEY, PRICE, money, money_sum, to_double
from shelfwise.functions.text import normalise_store

__all__ = [
    "DAY_PREFIX",
    "day_columns",
    "day_label",
    "day_number",
    "MONEY",
    "PRICE",
    "money",
    "money_sum",
    "to_double",
    "normalise_store",
]
