"""Whole-history revenue reports.

All of them start from the same sale lines (every wide row and day with
units > 0, copies included) priced with the smallest non-null shelf price
of their store, item and week.  Lines are summed to store, item and week
before the price join, and revenue is summed exactly in fixed point; it is
converted to a double only for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import money, to_double
from shelfwise.operators.ranking import top_n
from shelfwise.operators.revenue import PAIR, priced_weekly_sales, revenue_by, week_prices, weekly_sale_units
from shelfwise.sources.tables import STATES, RetailTables


def weekly_store_revenue(daily_units: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Units, unpriced units and exact revenue (decimal) per store and week."""
    priced = priced_weekly_sales(daily_units, calendar, prices)
    return revenue_by(priced, ["store_id", "wm_yr_wk"])


def _doubles(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: to_double(F.col(c)) for c in columns})


def store_revenue_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per store and trading week over the whole history."""
    t = RetailTables(spark, folder)
    weekly = weekly_store_revenue(t.daily_units, t.calendar, t.prices)
    return _doubles(weekly, "revenue").select(
        "store_id", "wm_yr_wk", "units", "unpriced_units", "revenue"
    )


ROLLUP_LEVELS = [
    ("total", []),
    ("state", ["state_id"]),
    ("store", ["state_id", "store_id"]),
    ("category", ["cat_id"]),
    ("department", ["cat_id", "dept_id"]),
    ("store_category", ["store_id", "cat_id"]),
]
ROLLUP_COLUMNS = ["state_id", "store_id", "cat_id", "dept_id"]


def revenue_rollup_table(daily_units: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Units and revenue at six levels of the store and product hierarchy.

    The finest grouping is computed once; each level re-aggregates it, and
    Spark reuses the shared exchange instead of re-reading the history.
    """
    priced = priced_weekly_sales(daily_units, calendar, prices, attributes=["state_id", "cat_id", "dept_id"])
    base = revenue_by(priced, ROLLUP_COLUMNS)
    parts = []
    for level, cols in ROLLUP_LEVELS:
        agg = base.groupBy(*cols).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        parts.append(
            agg.select(
                F.lit(level).alias("level"),
                *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in ROLLUP_COLUMNS],
                F.col("units").cast("bigint").alias("units"),
                to_double(F.col("revenue")).alias("revenue"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return revenue_rollup_table(t.daily_units, t.calendar, t.prices)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its store's whole-history revenue."""
    t = RetailTables(spark, folder)
    priced = priced_weekly_sales(t.daily_units, t.calendar, t.prices, attributes=["cat_id"])
    per_cat = revenue_by(priced, ["store_id", "cat_id"]).where(F.col("revenue").isNotNull())
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per_cat.select(
        "store_id",
        "cat_id",
        to_double(F.col("revenue")).alias("revenue"),
        (to_double(F.col("revenue")) / to_double(store_total)).alias("share"),
    )


def top_departments_per_store(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The ``k`` departments with the most revenue in each store, ties kept."""
    t = RetailTables(spark, folder)
    priced = priced_weekly_sales(t.daily_units, t.calendar, t.prices, attributes=["dept_id"])
    per_dept = revenue_by(priced, ["store_id", "dept_id"]).where(F.col("revenue").isNotNull())
    ranked = top_n(per_dept, "revenue", k, rank="dept_rank", groups=["store_id"])
    return ranked.select(
        "store_id", "dept_id", to_double(F.col("revenue")).alias("revenue"),
        F.col("dept_rank").cast("int").alias("dept_rank"),
    )


def store_rank_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every store by exact revenue within each week, null revenue last."""
    t = RetailTables(spark, folder)
    weekly = weekly_store_revenue(t.daily_units, t.calendar, t.prices)
    rank = F.rank().over(Window.partitionBy("wm_yr_wk").orderBy(F.col("revenue").desc_nulls_last()))
    return weekly.select(
        "wm_yr_wk", "store_id", to_double(F.col("revenue")).alias("revenue"),
        rank.cast("int").alias("store_rank"),
    )


def running_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative exact revenue of each store, week by week."""
    t = RetailTables(spark, folder)
    weekly = weekly_store_revenue(t.daily_units, t.calendar, t.prices)
    w = Window.partitionBy("store_id").orderBy("wm_yr_wk").rowsBetween(Window.unboundedPreceding, 0)
    running = F.coalesce(F.sum("revenue").over(w), F.lit(0).cast("decimal(38,4)"))
    return weekly.select(
        "store_id", "wm_yr_wk", to_double(F.col("revenue")).alias("revenue"),
        to_double(running).alias("running_revenue"),
    )


def year_over_year_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's weekly revenue against the same fiscal week a year earlier.

    Week codes are ``1YYWW``, so a year earlier is the code minus 100.
    """
    t = RetailTables(spark, folder)
    weekly = weekly_store_revenue(t.daily_units, t.calendar, t.prices).select(
        "store_id", "wm_yr_wk", "revenue"
    )
    prior = weekly.select(
        "store_id",
        (F.col("wm_yr_wk") + 100).alias("wm_yr_wk"),
        F.col("revenue").alias("prior_revenue"),
    )
    joined = weekly.join(prior, on=["store_id", "wm_yr_wk"], how="left")
    growth = F.when(
        F.col("prior_revenue") != 0, to_double(F.col("revenue")) / to_double(F.col("prior_revenue")) - 1
    )
    return joined.select(
        "store_id", "wm_yr_wk", to_double(F.col("revenue")).alias("revenue"),
        to_double(F.col("prior_revenue")).alias("prior_revenue"), growth.alias("growth"),
    )


def monthly_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month with one column per state and their total.

    A week can span two months, so lines are summed per calendar month as
    well as week before pricing.  Rows without a state are left out.
    """
    t = RetailTables(spark, folder)
    priced = priced_weekly_sales(
        t.daily_units.where(F.col("state_id").isNotNull()), t.calendar, t.prices,
        attributes=["state_id"], calendar_columns=["wm_yr_wk", "year", "month"],
    ).where(F.col("priced"))
    per_month = priced.groupBy("year", "month").pivot("state_id", STATES).agg(F.sum("revenue"))
    total = F.aggregate(
        F.array(*[F.col(s) for s in STATES]), F.lit(0).cast("decimal(38,4)"),
        lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("decimal(38,4)")),
    )
    return per_month.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        *[to_double(F.col(s)).alias(s) for s in STATES], to_double(total).alias("total"),
    )


# Bands of revenue that an item passes through while its revenue doubles.
BANDS_PER_DOUBLING = 16


def abc_revenue_class(spark: SparkSession, folder: str) -> DataFrame:
    """Pareto class of each item within its store by whole-history revenue.

    Items are ordered by revenue descending, then item id; ``share_before``
    is the revenue of the items before it over the store total: A below
    0.80, B below 0.95, else C.
    """
    t = RetailTables(spark, folder)
    priced = priced_weekly_sales(t.daily_units, t.calendar, t.prices)
    per_item = revenue_by(priced, PAIR).where(F.col("revenue").isNotNull())
    # A store's items are ranked in bands of similar revenue: a band's items follow all
    # those of higher bands, so no task has to sort a whole store.
    band = F.when(F.col("revenue") > 0, F.floor(F.log2(to_double(F.col("revenue"))) * BANDS_PER_DOUBLING)).otherwise(F.lit(-1000))
    banded = per_item.withColumn("band", band)
    sums = banded.groupBy("store_id", "band").agg(F.sum("revenue").alias("band_revenue"))
    higher = Window.partitionBy("store_id").orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("decimal(38,4)")
    sums = sums.select(
        "store_id", "band", F.coalesce(F.sum("band_revenue").over(higher), nothing).alias("higher_bands"),
        F.sum("band_revenue").over(Window.partitionBy("store_id")).alias("total"),
    )
    order = Window.partitionBy("store_id", "band").orderBy(F.col("revenue").desc(), F.col("item_id"))
    before = F.col("higher_bands") + F.coalesce(F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, -1)), nothing)
    total = F.col("total")
    per_item = banded.join(sums, ["store_id", "band"])
    share = to_double(before) / to_double(total)
    return per_item.select(
        "store_id", "item_id", to_double(F.col("revenue")).alias("revenue"), share.alias("share_before")
    ).withColumn(
        "abc_class",
        F.when(F.col("share_before") < 0.80, "A").when(F.col("share_before") < 0.95, "B").otherwise("C"),
    )


def unpriced_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, how many positive sale lines have no shelf price for their week."""
    t = RetailTables(spark, folder)
    priced = priced_weekly_sales(t.daily_units, t.calendar, t.prices)
    per_store = priced.groupBy("store_id").agg(
        F.sum("lines").alias("sale_lines"),
        F.sum(F.when(~F.col("priced"), F.col("lines")).otherwise(0)).alias("unpriced_lines"),
        F.sum(F.when(~F.col("priced"), F.col("units")).otherwise(0)).alias("unpriced_units"),
    )
    return per_store.select(
        "store_id",
        F.col("sale_lines").cast("bigint").alias("sale_lines"),
        F.col("unpriced_lines").cast("bigint").alias("unpriced_lines"),
        F.col("unpriced_units").cast("bigint").alias("unpriced_units"),
        (F.col("unpriced_lines") / F.col("sale_lines")).alias("unpriced_share"),
    )


def revenue_with_carried_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Store revenue where an unpriced week takes the pair's latest earlier price.

    An as-of lookup expressed as a join plus a window: weekly sales and
    week prices are outer-joined per store, item and week, and the latest
    non-null price up to each week is carried forward within the pair.  A
    pair holds at most one row per week, so its window is bounded.
    """
    t = RetailTables(spark, folder)
    weekly = weekly_sale_units(t.daily_units, t.calendar)
    prices = week_prices(t.prices)
    both = weekly.join(prices, on=["store_id", "item_id", "wm_yr_wk"], how="full")
    w = Window.partitionBy(*PAIR).orderBy("wm_yr_wk").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("used_price", F.last("sell_price", ignorenulls=True).over(w)).where(
        F.col("lines").isNotNull()
    )
    per_store = carried.groupBy("store_id").agg(
        F.sum(money(F.col("units"), F.col("used_price"))).alias("revenue"),
        F.sum(F.when(F.col("sell_price").isNull() & F.col("used_price").isNotNull(), F.col("lines")).otherwise(0)).alias("carried_lines"),
        F.sum(F.when(F.col("used_price").isNull(), F.col("lines")).otherwise(0)).alias("unpriced_lines"),
    )
    return per_store.select(
        "store_id", to_double(F.col("revenue")).alias("revenue"),
        F.col("carried_lines").cast("bigint").alias("carried_lines"),
        F.col("unpriced_lines").cast("bigint").alias("unpriced_lines"),
    )


# DuckDB statements of these reports over the same tables (views named after
# them).  The shared part: positive sale lines with their calendar week and
# month, priced with the smallest non-null price of the week.
_PRICED_LINES = """
WITH lines AS (
  SELECT l.store_id, l.item_id, l.state_id, l.cat_id, l.dept_id, l.u, c.wm_yr_wk, c.year, c.month
  FROM (SELECT store_id, item_id, state_id, cat_id, dept_id, d, u
        FROM daily_units UNPIVOT INCLUDE NULLS (u FOR d IN (COLUMNS('^d_[0-9]+$')))) l
  LEFT JOIN trade_calendar c ON c.d = l.d
  WHERE l.u > 0
), wp AS (
  SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price
  FROM sell_prices WHERE sell_price IS NOT NULL GROUP BY store_id, item_id, wm_yr_wk
), priced AS (
  SELECT lines.*, wp.price, lines.u * CAST(wp.price AS DECIMAL(18, 4)) AS rev
  FROM lines LEFT JOIN wp USING (store_id, item_id, wm_yr_wk)
), weekly AS (
  SELECT store_id, wm_yr_wk, CAST(sum(u) AS BIGINT) AS units,
         CAST(sum(CASE WHEN price IS NULL THEN u ELSE 0 END) AS BIGINT) AS unpriced_units,
         sum(rev) AS rev
  FROM priced GROUP BY store_id, wm_yr_wk
)
"""

STORE_REVENUE_BY_WEEK_SQL = _PRICED_LINES + """
SELECT store_id, wm_yr_wk, units, unpriced_units, CAST(rev AS DOUBLE) AS revenue FROM weekly
"""

REVENUE_ROLLUP_SQL = _PRICED_LINES + """
SELECT 'total' AS level, NULL AS state_id, NULL AS store_id, NULL AS cat_id, NULL AS dept_id,
       CAST(sum(u) AS BIGINT) AS units, CAST(sum(rev) AS DOUBLE) AS revenue FROM priced
UNION ALL SELECT 'state', state_id, NULL, NULL, NULL, CAST(sum(u) AS BIGINT), CAST(sum(rev) AS DOUBLE)
  FROM priced GROUP BY state_id
UNION ALL SELECT 'store', state_id, store_id, NULL, NULL, CAST(sum(u) AS BIGINT), CAST(sum(rev) AS DOUBLE)
  FROM priced GROUP BY state_id, store_id
UNION ALL SELECT 'category', NULL, NULL, cat_id, NULL, CAST(sum(u) AS BIGINT), CAST(sum(rev) AS DOUBLE)
  FROM priced GROUP BY cat_id
UNION ALL SELECT 'department', NULL, NULL, cat_id, dept_id, CAST(sum(u) AS BIGINT), CAST(sum(rev) AS DOUBLE)
  FROM priced GROUP BY cat_id, dept_id
UNION ALL SELECT 'store_category', NULL, store_id, cat_id, NULL, CAST(sum(u) AS BIGINT), CAST(sum(rev) AS DOUBLE)
  FROM priced GROUP BY store_id, cat_id
"""

CATEGORY_REVENUE_SHARE_SQL = _PRICED_LINES + """
, per AS (SELECT store_id, cat_id, sum(rev) AS rev FROM priced GROUP BY ALL HAVING sum(rev) IS NOT NULL)
SELECT store_id, cat_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY store_id) AS DOUBLE) AS share
FROM per
"""

TOP_DEPARTMENTS_PER_STORE_SQL = _PRICED_LINES + """
, per AS (SELECT store_id, dept_id, sum(rev) AS rev FROM priced GROUP BY ALL HAVING sum(rev) IS NOT NULL)
SELECT store_id, dept_id, CAST(rev AS DOUBLE) AS revenue, CAST(r AS INT) AS dept_rank
FROM (SELECT *, rank() OVER (PARTITION BY store_id ORDER BY rev DESC) AS r FROM per) WHERE r <= 2
"""

STORE_RANK_BY_WEEK_SQL = _PRICED_LINES + """
SELECT wm_yr_wk, store_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY wm_yr_wk ORDER BY rev DESC NULLS LAST) AS INT) AS store_rank
FROM weekly
"""

RUNNING_STORE_REVENUE_SQL = _PRICED_LINES + """
SELECT store_id, wm_yr_wk, CAST(rev AS DOUBLE) AS revenue,
       CAST(coalesce(sum(rev) OVER (PARTITION BY store_id ORDER BY wm_yr_wk), 0) AS DOUBLE) AS running_revenue
FROM weekly
"""

YEAR_OVER_YEAR_STORE_REVENUE_SQL = _PRICED_LINES + """
SELECT w.store_id, w.wm_yr_wk, CAST(w.rev AS DOUBLE) AS revenue, CAST(p.rev AS DOUBLE) AS prior_revenue,
       CASE WHEN p.rev <> 0 THEN CAST(w.rev AS DOUBLE) / CAST(p.rev AS DOUBLE) - 1 END AS growth
FROM weekly w LEFT JOIN weekly p ON p.store_id = w.store_id AND p.wm_yr_wk = w.wm_yr_wk - 100
"""

MONTHLY_REVENUE_BY_STATE_SQL = _PRICED_LINES + """
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month,
       CAST(sum(rev) FILTER (WHERE state_id = 'AZ') AS DOUBLE) AS AZ,
       CAST(sum(rev) FILTER (WHERE state_id = 'CO') AS DOUBLE) AS CO,
       CAST(sum(rev) FILTER (WHERE state_id = 'NM') AS DOUBLE) AS NM,
       CAST(sum(rev) FILTER (WHERE state_id = 'UT') AS DOUBLE) AS UT,
       CAST(sum(rev) FILTER (WHERE state_id = 'NE') AS DOUBLE) AS NE,
       CAST(sum(rev) FILTER (WHERE state_id IN ('AZ', 'CO', 'NM', 'UT', 'NE')) AS DOUBLE) AS total
FROM priced WHERE state_id IS NOT NULL AND price IS NOT NULL
GROUP BY year, month
"""

ABC_REVENUE_CLASS_SQL = _PRICED_LINES + """
, per AS (SELECT store_id, item_id, sum(rev) AS rev FROM priced GROUP BY ALL HAVING sum(rev) IS NOT NULL)
, cum AS (
  SELECT *, coalesce(sum(rev) OVER (PARTITION BY store_id ORDER BY rev DESC, item_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(rev) OVER (PARTITION BY store_id) AS total
  FROM per)
SELECT store_id, item_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(before AS DOUBLE) / CAST(total AS DOUBLE) AS share_before,
       CASE WHEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM cum
"""

UNPRICED_SALES_REPORT_SQL = _PRICED_LINES + """
SELECT store_id, count(*) AS sale_lines, count(*) FILTER (WHERE price IS NULL) AS unpriced_lines,
       CAST(coalesce(sum(u) FILTER (WHERE price IS NULL), 0) AS BIGINT) AS unpriced_units,
       count(*) FILTER (WHERE price IS NULL) / count(*) AS unpriced_share
FROM priced GROUP BY store_id
"""

REVENUE_WITH_CARRIED_PRICES_SQL = _PRICED_LINES + """
, carried AS (
  SELECT p.*, e.price AS earlier
  FROM priced p ASOF LEFT JOIN wp e
    ON e.store_id = p.store_id AND e.item_id = p.item_id AND p.wm_yr_wk > e.wm_yr_wk)
SELECT store_id,
       CAST(sum(u * CAST(coalesce(price, earlier) AS DECIMAL(18, 4))) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE price IS NULL AND earlier IS NOT NULL) AS carried_lines,
       count(*) FILTER (WHERE price IS NULL AND earlier IS NULL) AS unpriced_lines
FROM carried GROUP BY store_id
"""
