"""Sale lines, shelf prices and revenue.

A *sale line* is one wide row (copies included) on one day with units > 0.
Its week comes from the calendar and its price from the weekly shelf price
of the same store, item and week; an earlier price is never carried
forward.  Text keys are compared exactly.

Revenue per store, week or product group is exact: because a price is
constant within a store, item and week, the lines are first summed to
``(store, item, week)`` before the price join (about seven times fewer rows
than lines), and ``units * price`` is summed in fixed point.

Price files compress so well that Spark takes a table of many millions of rows for
one it can broadcast.  Joins with prices therefore ask for a merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import money, money_sum
from shelfwise.operators.calendar import day_calendar
from shelfwise.operators.wide import unpivot_days

PAIR = ["store_id", "item_id"]
WEEK_KEY = ["store_id", "item_id", "wm_yr_wk"]


def positive_sales(df: DataFrame, units: str = "unit_sales") -> DataFrame:
    """Keep rows with units greater than zero (drops zeros, returns and nulls)."""
    return df.where(F.col(units) > 0)


def weekly_prices(prices: DataFrame) -> DataFrame:
    """The price table with ``wm_yr_wk`` renamed to ``week``."""
    return prices.withColumnsRenamed({"wm_yr_wk": "week"})


def attach_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join sales to every price row of equal store, item and week.

    A repeated price key repeats the sale; no match leaves a null price.
    Emits ``store_id, item_id, week``, the other sales columns, then
    ``sell_price``.
    """
    return sales.join(prices.hint("merge"), on=["store_id", "item_id", "week"], how="left")


def line_revenue(df: DataFrame) -> DataFrame:
    """Append ``total_price = unit_sales * sell_price``, unrounded."""
    return df.withColumn("total_price", F.col("unit_sales") * F.col("sell_price"))


def store_revenue(lines: DataFrame) -> DataFrame:
    """Sum ``total_price`` per store as ``store_revenue``."""
    return lines.groupBy("store_id").agg(F.sum("total_price").alias("store_revenue"))


def week_prices(prices: DataFrame) -> DataFrame:
    """One price per store, item and week: the smallest non-null price.

    Keys with only null prices are left out.
    """
    return (
        prices.where(F.col("sell_price").isNotNull())
        .groupBy(*WEEK_KEY)
        .agg(F.min("sell_price").alias("sell_price"))
        .hint("merge")
    )


def sale_lines(
    daily_units: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = PAIR,
    first: int = 1,
    last: int | None = None,
    calendar_columns: Sequence[str] = ("wm_yr_wk",),
) -> DataFrame:
    """Every positive day value of the wide rows with its calendar columns.

    One row per wide row (copies included) and day with units > 0:
    ``keys``, ``day_no``, ``unit_sales`` and the requested calendar columns
    (null when the day is not in the calendar).
    """
    lines = unpivot_days(
        daily_units, keys, first, last, value="unit_sales", label=None, number="day_no"
    ).where(F.col("unit_sales") > 0)
    cal = day_calendar(calendar, *calendar_columns)
    # The calendar holds one row per trading day: a bounded broadcast.
    return lines.join(F.broadcast(cal), on="day_no", how="left")


def weekly_sale_units(
    daily_units: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = PAIR,
    first: int = 1,
    last: int | None = None,
    calendar_columns: Sequence[str] = ("wm_yr_wk",),
) -> DataFrame:
    """Sale lines summed per ``keys`` and calendar columns.

    ``units`` is the sum of positive units, ``lines`` the number of lines.
    Partial aggregation runs before the shuffle.
    """
    lines = sale_lines(daily_units, calendar, keys, first, last, calendar_columns)
    return lines.groupBy(*keys, *calendar_columns).agg(
        F.sum("unit_sales").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def priced_weekly_sales(
    daily_units: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    attributes: Sequence[str] = (),
    calendar_columns: Sequence[str] = ("wm_yr_wk",),
    first: int = 1,
    last: int | None = None,
) -> DataFrame:
    """Weekly sale units per store and item with the week's shelf price.

    Price = smallest non-null price of the store, item and week.  Adds
    ``revenue`` (exact decimal, null when unpriced) and ``priced``.  Extra
    ``attributes`` of the wide rows (state, department, ...) are carried.
    """
    cols = list(dict.fromkeys(["wm_yr_wk", *calendar_columns]))
    weekly = weekly_sale_units(
        daily_units, calendar, [*PAIR, *attributes], first, last, cols
    )
    priced = weekly.join(week_prices(prices), on=WEEK_KEY, how="left")
    return priced.withColumns(
        {
            "revenue": money(F.col("units"), F.col("sell_price")),
            "priced": F.col("sell_price").isNotNull(),
        }
    )


def revenue_by(priced: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Units, unpriced units and exact revenue per group of priced weekly sales.

    ``revenue`` stays decimal (null when nothing in the group is priced).
    """
    return priced.groupBy(*groups).agg(
        F.sum("units").alias("units"),
        F.sum(F.when(~F.col("priced"), F.col("units")).otherwise(F.lit(0))).alias(
            "unpriced_units"
        ),
        F.sum("revenue").alias("revenue"),
    )


def all_price_revenue(weekly: DataFrame, prices: DataFrame) -> DataFrame:
    """Join weekly units to every price row of the key and sum per store.

    A repeated price key repeats the units; unmatched or null prices add
    nothing.  Returns ``store_id, revenue`` with revenue exact (decimal).
    """
    joined = weekly.join(
        prices.select(*WEEK_KEY, "sell_price").hint("merge"), on=WEEK_KEY, how="left"
    )
    return joined.groupBy("store_id").agg(
        money_sum(F.col("units"), F.col("sell_price")).alias("revenue")
    )
