"""The project's two questions and the batch job that answers them.

1. Which stores earned the most revenue over the first N trading days?
2. Which items sold the most units in each store over those days?

Both keep ties (a tie can return more rows than asked for).  The first
ignores zero, negative and null days; the second nets returns off and lets
one null day make a row's total null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.days import day_number
from shelfwise.functions.money import to_double
from shelfwise.operators.calendar import calendar_day_week, cutoff_week, cutoff_week_table
from shelfwise.operators.ranking import top_n
from shelfwise.operators.revenue import all_price_revenue, weekly_sale_units
from shelfwise.operators.wide import first_n_days, row_unit_totals, unpivot_days
from shelfwise.sources.tables import RetailTables

N_DAYS = 100
N_STORES = 5
N_ITEMS = 2

# DuckDB statement of question 1 over the same tables (views named after them).
TOP_STORES_BY_REVENUE_SQL = """
WITH wide AS (
  SELECT store_id, item_id, COLUMNS('^d_([1-9]|[1-9][0-9]|100)$') FROM daily_units
), lines AS (
  SELECT store_id, item_id, d, unit_sales
  FROM wide UNPIVOT INCLUDE NULLS (unit_sales FOR d IN (COLUMNS('^d_')))
  WHERE unit_sales > 0
), stores AS (
  SELECT l.store_id, sum(l.unit_sales * CAST(p.sell_price AS DECIMAL(18, 4))) AS rev
  FROM lines l
  LEFT JOIN trade_calendar c ON c.d = l.d
  LEFT JOIN sell_prices p
    ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
  GROUP BY l.store_id
)
SELECT store_id, CAST(rev AS DOUBLE) AS store_revenue, CAST(store_rank AS INT) AS store_rank
FROM (SELECT *, rank() OVER (ORDER BY rev DESC NULLS LAST) AS store_rank FROM stores)
WHERE store_rank <= 5
"""

# The same report over days d_1814 .. d_1913.
TOP_STORES_FOR_DAY_RANGE_SQL = TOP_STORES_BY_REVENUE_SQL.replace(
    "'^d_([1-9]|[1-9][0-9]|100)$'", "'^d_(181[4-9]|18[2-9][0-9]|190[0-9]|191[0-3])$'"
)

# Row-wise 64-bit sum of d_1 .. d_100; one null day makes the total null.
_ROW_TOTAL = " + ".join(f"CAST(d_{i} AS BIGINT)" for i in range(1, N_DAYS + 1))

ITEM_UNIT_TOTALS_SQL = f"""
SELECT store_id, item_id, {_ROW_TOTAL} AS sum_n_days_item_sales FROM daily_units
"""

TOP_ITEMS_PER_STORE_SQL = f"""
SELECT store_id, item_id, sum_n_days_item_sales, CAST(item_rank AS INT) AS item_rank
FROM (
  SELECT *, rank() OVER (PARTITION BY store_id
                         ORDER BY sum_n_days_item_sales DESC NULLS LAST) AS item_rank
  FROM ({ITEM_UNIT_TOTALS_SQL})
) WHERE item_rank <= 2
"""

CUTOFF_WEEK_SQL = """
SELECT 'd_100' AS day, CAST(max(wm_yr_wk) AS INT) AS week FROM trade_calendar WHERE d = 'd_100'
"""

PRICED_DAILY_SALES_SQL = """
WITH lines AS (
  SELECT store_id, item_id, d, unit_sales
  FROM daily_units UNPIVOT INCLUDE NULLS (unit_sales FOR d IN (COLUMNS('^d_[0-9]+$')))
  WHERE unit_sales > 0
)
SELECT l.store_id, l.item_id, c.wm_yr_wk AS week, l.d AS day, l.unit_sales, p.sell_price,
       l.unit_sales * p.sell_price AS total_price
FROM lines l
LEFT JOIN trade_calendar c ON c.d = l.d
LEFT JOIN sell_prices p
  ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
"""

UNPIVOT_DAYS_SQL = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, unit_sales
FROM daily_units UNPIVOT INCLUDE NULLS (unit_sales FOR day IN (COLUMNS('^d_[0-9]+$')))
"""


def store_revenue_ranking(
    daily_units: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    first: int,
    last: int,
    n_stores: int,
) -> DataFrame:
    """Top stores by exact revenue over days ``d_first`` .. ``d_last``.

    The calendar is cut to those days, and the price table to the weeks they
    lie in, so the price scan only reads what the window touches.  A missing
    first or last day raises, naming it.
    """
    for day in {first, last}:
        cutoff_week(calendar_day_week(calendar), day)
    cal_window = calendar.where(day_number(F.col("d")).between(first, last))
    low, high = cal_window.agg(F.min("wm_yr_wk"), F.max("wm_yr_wk")).first()
    price_window = prices.where(F.col("wm_yr_wk").between(low, high))
    weekly = weekly_sale_units(
        daily_units, cal_window, ["store_id", "item_id"], first, last
    )
    revenue = all_price_revenue(weekly, price_window)
    ranked = top_n(revenue, "revenue", n_stores, rank="store_rank")
    return ranked.select(
        "store_id",
        to_double(F.col("revenue")).alias("store_revenue"),
        F.col("store_rank").cast("int").alias("store_rank"),
    )


def top_stores_report(
    daily_units: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    n_days: int = N_DAYS,
    n_stores: int = N_STORES,
) -> DataFrame:
    """Question 1 over the first ``n_days`` trading days."""
    return store_revenue_ranking(daily_units, calendar, prices, 1, n_days, n_stores)


def top_items_report(daily_units: DataFrame, n_days: int = N_DAYS, n_items: int = N_ITEMS) -> DataFrame:
    """Question 2: each store's best sellers by units over the first ``n_days``.

    One total per wide row (repeated rows are ranked separately).
    """
    narrow = first_n_days(daily_units, n_days, keys=["store_id", "item_id"])
    totals = row_unit_totals(narrow, n_days)
    ranked = top_n(totals, "sum_n_days_item_sales", n_items, rank="item_rank", groups=["store_id"])
    return ranked.select(
        "store_id",
        "item_id",
        "sum_n_days_item_sales",
        F.col("item_rank").cast("int").alias("item_rank"),
    )


def top_stores_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 stores by revenue over the first 100 days, ties kept."""
    t = RetailTables(spark, folder)
    return top_stores_report(t.daily_units, t.calendar, t.prices)


def top_stores_for_day_range(
    spark: SparkSession, folder: str, first: int = 1814, last: int = 1913, n_stores: int = N_STORES
) -> DataFrame:
    """Top stores by revenue for any window of trading days (default: last 100)."""
    if not 1 <= first <= last:
        raise ValueError(f"invalid day range d_{first}..d_{last}")
    t = RetailTables(spark, folder)
    return store_revenue_ranking(t.daily_units, t.calendar, t.prices, first, last, n_stores)


def top_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 items per store by units over the first 100 days, ties kept."""
    return top_items_report(RetailTables(spark, folder).daily_units)


def item_unit_totals(spark: SparkSession, folder: str, n_days: int = N_DAYS) -> DataFrame:
    """Units of each wide row summed over its first ``n_days`` day columns."""
    du = RetailTables(spark, folder).daily_units
    return row_unit_totals(first_n_days(du, n_days, keys=["store_id", "item_id"]), n_days)


def cutoff_week_of_day(spark: SparkSession, folder: str, n_days: int = N_DAYS) -> DataFrame:
    """One row: day ``d_N`` and its calendar week code."""
    return cutoff_week_table(RetailTables(spark, folder).calendar, n_days)


def long_history(daily_units: DataFrame) -> DataFrame:
    """The whole wide history as one row per wide row and day."""
    keys = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
    return unpivot_days(daily_units, keys, value="unit_sales", label="day")


def unpivot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long form of the wide history and return it read back."""
    from shelfwise.sources.workspace import work_dir

    out = work_dir(spark, "long_history")
    long_history(RetailTables(spark, folder).daily_units).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def priced_lines(daily_units: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Every positive daily sale with its week, each matching price and revenue.

    A repeated price key repeats the line; no match leaves price and
    revenue null.
    """
    lines = unpivot_days(
        daily_units, ["store_id", "item_id"], value="unit_sales", label="day", number="day_no"
    ).where(F.col("unit_sales") > 0)
    cal = calendar.select(F.col("d").alias("day"), F.col("wm_yr_wk").alias("week"))
    with_week = lines.join(F.broadcast(cal), on="day", how="left")
    p = prices.select(
        "store_id", "item_id", F.col("wm_yr_wk").alias("week"), "sell_price"
    )
    joined = with_week.join(p.hint("merge"), on=["store_id", "item_id", "week"], how="left")
    return joined.select(
        "store_id",
        "item_id",
        "week",
        "day",
        "unit_sales",
        "sell_price",
        (F.col("unit_sales") * F.col("sell_price")).alias("total_price"),
    )


def priced_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every positive daily sale of the whole history with week, price and revenue."""
    t = RetailTables(spark, folder)
    return priced_lines(t.daily_units, t.calendar, t.prices)
