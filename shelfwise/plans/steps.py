"""The single steps of the first-100-days reports, each run over the whole tables.

Each job applies one operator of the reports to the full input, so every
step can be inspected and checked on its own: scans and sinks, projections,
the unpivot, the filters, the two joins, revenue and the rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import money_sum, to_double
from shelfwise.operators.calendar import attach_week as attach_week_op
from shelfwise.operators.calendar import calendar_day_week as calendar_day_week_op
from shelfwise.operators.calendar import cutoff_week, until_week as until_week_op
from shelfwise.operators.ranking import top_n
from shelfwise.operators.revenue import attach_price as attach_price_op
from shelfwise.operators.revenue import line_revenue as line_revenue_op
from shelfwise.operators.revenue import positive_sales as positive_sales_op
from shelfwise.operators.revenue import store_revenue as store_revenue_op
from shelfwise.operators.revenue import weekly_prices as weekly_prices_op
from shelfwise.operators.wide import drop_columns as drop_columns_op
from shelfwise.operators.wide import first_n_days as first_n_days_op
from shelfwise.operators.wide import unpivot_days
from shelfwise.plans.reports import N_DAYS, N_STORES, top_items_report
from shelfwise.sources.csv import overwrite_csv_with_header, read_csv_with_header
from shelfwise.sources.tables import RetailTables
from shelfwise.sources.workspace import work_dir


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price table as CSV with a header and read it back with inferred types."""
    out = work_dir(spark, "csv_scan")
    RetailTables(spark, folder).prices.write.csv(out, header=True)
    return read_csv_with_header(spark, out)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the item report twice to one folder (the second replaces the first) and read it back."""
    out = work_dir(spark, "csv_sink")
    report = top_items_report(RetailTables(spark, folder).daily_units)
    overwrite_csv_with_header(report, out)
    overwrite_csv_with_header(report, out, sort_by=["store_id", "item_rank", "item_id"])
    return spark.read.schema(
        "store_id string, item_id string, sum_n_days_item_sales bigint, item_rank int"
    ).csv(out, header=True)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The wide history without its descriptive columns and days after the first 100."""
    du = RetailTables(spark, folder).daily_units
    later = [c for c in du.columns if c.startswith("d_") and int(c[2:]) > N_DAYS]
    return drop_columns_op(du, ["id", "dept_id", "cat_id", "state_id", "no_such_column", *later])


def first_n_days(spark: SparkSession, folder: str) -> DataFrame:
    """Item, store and the first 100 day columns."""
    return first_n_days_op(RetailTables(spark, folder).daily_units, N_DAYS)


def calendar_day_week(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar reduced to (week, day)."""
    return calendar_day_week_op(RetailTables(spark, folder).calendar)


def weekly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table with its week column named ``week``."""
    return weekly_prices_op(RetailTables(spark, folder).prices)


def _positive_lines(t: RetailTables) -> DataFrame:
    return positive_sales_op(unpivot_days(t.daily_units, ["item_id", "store_id"]))


def positive_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of the whole history with units above zero."""
    return _positive_lines(RetailTables(spark, folder))


def until_week(spark: SparkSession, folder: str) -> DataFrame:
    """Prices up to the week of day 100, inclusive."""
    t = RetailTables(spark, folder)
    cal = calendar_day_week_op(t.calendar)
    return until_week_op(weekly_prices_op(t.prices), cutoff_week(cal, N_DAYS))


def attach_week(spark: SparkSession, folder: str) -> DataFrame:
    """Positive sales of the whole history with their calendar week."""
    t = RetailTables(spark, folder)
    return attach_week_op(_positive_lines(t), calendar_day_week_op(t.calendar))


def attach_price(spark: SparkSession, folder: str) -> DataFrame:
    """Positive sales of the whole history with week and every matching price."""
    t = RetailTables(spark, folder)
    with_week = attach_week_op(_positive_lines(t), calendar_day_week_op(t.calendar))
    return attach_price_op(with_week, weekly_prices_op(t.prices))


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales of the whole history with units times price."""
    return line_revenue_op(attach_price(spark, folder))


def store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store over the whole history, summed as doubles."""
    return store_revenue_op(line_revenue(spark, folder))


def top_n_global(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by their summed line revenue over the whole history; top 5 with ties.

    The sums that are ranked are exact, so rounding never splits a tie.
    """
    lines = attach_price(spark, folder)
    exact = lines.groupBy("store_id").agg(money_sum(F.col("unit_sales"), F.col("sell_price")).alias("store_revenue"))
    ranked = top_n(exact, "store_revenue", N_STORES, rank="store_rank")
    return ranked.select("store_id", to_double(F.col("store_revenue")).alias("store_revenue"), F.col("store_rank").cast("int").alias("store_rank"))


def top_n_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Items ranked within each store by units over the first 100 days; top 2 with ties."""
    return top_items_report(RetailTables(spark, folder).daily_units)


_LINES = """
WITH lines AS (
  SELECT item_id, store_id, d AS day, unit_sales
  FROM (SELECT item_id, store_id, COLUMNS('^d_[0-9]+$') FROM daily_units)
       UNPIVOT INCLUDE NULLS (unit_sales FOR d IN (COLUMNS('^d_')))
  WHERE unit_sales > 0
)
"""

# DuckDB statements of the steps over the same tables.
POSITIVE_SALES_SQL = _LINES + "SELECT * FROM lines"
CALENDAR_DAY_WEEK_SQL = "SELECT wm_yr_wk AS week, d AS day FROM trade_calendar"
WEEKLY_PRICES_SQL = "SELECT store_id, item_id, wm_yr_wk AS week, sell_price FROM sell_prices"
UNTIL_WEEK_SQL = WEEKLY_PRICES_SQL + " WHERE wm_yr_wk <= (SELECT max(wm_yr_wk) FROM trade_calendar WHERE d = 'd_100')"
FIRST_N_DAYS_SQL = "SELECT item_id, store_id, COLUMNS('^d_([1-9]|[1-9][0-9]|100)$') FROM daily_units"
DROP_COLUMNS_SQL = FIRST_N_DAYS_SQL
ATTACH_WEEK_SQL = _LINES + """
SELECT l.day, l.item_id, l.store_id, l.unit_sales, c.wm_yr_wk AS week
FROM lines l LEFT JOIN trade_calendar c ON c.d = l.day
"""
ATTACH_PRICE_SQL = _LINES + """
SELECT l.store_id, l.item_id, c.wm_yr_wk AS week, l.day, l.unit_sales, p.sell_price
FROM lines l LEFT JOIN trade_calendar c ON c.d = l.day
LEFT JOIN sell_prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
"""
LINE_REVENUE_SQL = "SELECT *, unit_sales * sell_price AS total_price FROM (" + ATTACH_PRICE_SQL + ")"
STORE_REVENUE_SQL = "SELECT store_id, sum(total_price) AS store_revenue FROM (" + LINE_REVENUE_SQL + ") GROUP BY store_id"
