"""Reports on the wide unit history: daily and weekly series, profiles, runs.

The wide history is unpivoted once per report and reduced with partial
aggregation; the calendar (one row per trading day) is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.days import day_columns
from shelfwise.operators.calendar import day_calendar
from shelfwise.operators.ranking import top_n
from shelfwise.operators.series import PAIR, croston, first_positive, net_units, pair_series, smoothed_level
from shelfwise.operators.wide import daily_units_by, packed_days, sum_series, unpivot_days, with_trailing_sums
from shelfwise.sources.tables import STATES, RetailTables


def _last_day(daily_units: DataFrame) -> int:
    return len(day_columns(daily_units))


def store_daily_units(daily_units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net units per store and day with the day's label and date."""
    per_day = daily_units_by(daily_units, ["store_id"])
    cal = F.broadcast(day_calendar(calendar, "d", "date"))
    return per_day.join(cal, on="day_no", how="left").select("store_id", "d", "date", "units", "day_no")


def daily_store_units(spark: SparkSession, folder: str) -> DataFrame:
    """Net units sold per store and calendar date over the whole history."""
    t = RetailTables(spark, folder)
    return store_daily_units(t.daily_units, t.calendar).drop("day_no")


HIERARCHY_LEVELS = [
    (1, []),
    (2, ["state_id"]),
    (3, ["store_id"]),
    (4, ["cat_id"]),
    (5, ["dept_id"]),
    (6, ["state_id", "cat_id"]),
    (7, ["state_id", "dept_id"]),
    (8, ["store_id", "cat_id"]),
    (9, ["store_id", "dept_id"]),
    (10, ["item_id"]),
    (11, ["item_id", "state_id"]),
    (12, ["item_id", "store_id"]),
]
HIERARCHY_COLUMNS = ["state_id", "store_id", "cat_id", "dept_id", "item_id"]


def hierarchy_series(daily_units: DataFrame, first: int = 1) -> DataFrame:
    """Every series of the twelve aggregation levels as an array of daily units from day ``first`` on."""
    return summed_levels(packed_days(daily_units, HIERARCHY_COLUMNS, first))


def summed_levels(rows: DataFrame) -> DataFrame:
    """Sum the arrays ``series`` of ``rows`` to the twelve aggregation levels; columns outside a level are null.

    Levels without items start from sums per store and department, which are few.
    """
    ranges = sum_series(rows, [c for c in HIERARCHY_COLUMNS if c != "item_id"], few=True)
    out = None
    for level, cols in HIERARCHY_LEVELS:
        found = sum_series(rows if "item_id" in cols else ranges, cols).select(
            F.lit(level).alias("level"), *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in HIERARCHY_COLUMNS], "series"
        )
        out = found if out is None else out.unionByName(found)
    return out


def hierarchy_units(daily_units: DataFrame, first: int = 1) -> DataFrame:
    """Daily units from day ``first`` on for the twelve aggregation levels of the retail hierarchy."""
    long = hierarchy_series(daily_units, first).select("level", *HIERARCHY_COLUMNS, F.posexplode("series").alias("pos", "units"))
    day_no = (F.col("pos") + first).cast("int")
    return long.select("level", *HIERARCHY_COLUMNS, F.concat(F.lit("d_"), day_no.cast("string")).alias("d"), day_no.alias("day_no"), "units")


def hierarchy_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy_units(RetailTables(spark, folder).daily_units)


def weekly_pair_units(daily_units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net weekly units per store and item, with the number of history days in the week."""
    long = unpivot_days(daily_units, PAIR, value="units", label=None, number="day_no")
    cal = day_calendar(calendar, "wm_yr_wk").where(F.col("day_no") <= _last_day(daily_units))
    weeks = F.broadcast(cal)
    week_days = cal.groupBy("wm_yr_wk").agg(F.count(F.lit(1)).cast("int").alias("days"))
    weekly = long.join(weeks, on="day_no", how="inner").groupBy(*PAIR, "wm_yr_wk").agg(
        F.sum("units").alias("units")
    )
    return weekly.join(F.broadcast(week_days), on="wm_yr_wk", how="left").select(
        *PAIR, "wm_yr_wk", "units", "days"
    )


def weekly_item_store_units(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return weekly_pair_units(t.daily_units, t.calendar)


def top_items_per_store_weekly(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each store's ``k`` best-selling items in every week, ties kept."""
    t = RetailTables(spark, folder)
    weekly = weekly_pair_units(t.daily_units, t.calendar).where(F.col("units") > 0)
    ranked = top_n(weekly, "units", k, rank="item_rank", groups=["store_id", "wm_yr_wk"])
    return ranked.select("store_id", "wm_yr_wk", "item_id", "units", F.col("item_rank").cast("int").alias("item_rank"))


def _row_net_total(daily_units: DataFrame) -> DataFrame:
    """Row-wise net sum of all day columns, nulls skipped (null if all null)."""
    days = day_columns(daily_units)
    folded = F.aggregate(
        F.array(*[F.col(c).cast("bigint") for c in days]),
        F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(False).alias("any")),
        lambda acc, x: F.struct(
            (acc["s"] + F.coalesce(x, F.lit(0).cast("bigint"))).alias("s"),
            (acc["any"] | x.isNotNull()).alias("any"),
        ),
        lambda acc: F.when(acc["any"], acc["s"]),
    )
    return daily_units.select("state_id", "store_id", "item_id", folded.alias("units"))


def top_items_per_state(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` items with the most net units in each state, ties kept.

    Each wide row is summed across its days in place (no unpivot), then
    rows are summed per state and item.
    """
    du = RetailTables(spark, folder).daily_units.where(F.col("state_id").isNotNull())
    per_item = _row_net_total(du).groupBy("state_id", "item_id").agg(F.sum("units").alias("units"))
    ranked = top_n(per_item, "units", k, rank="item_rank", groups=["state_id"])
    return ranked.select("state_id", "item_id", "units", F.col("item_rank").cast("int").alias("item_rank"))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each store's net units sold on each weekday."""
    t = RetailTables(spark, folder)
    long = unpivot_days(t.daily_units, ["store_id"], value="units", label=None, number="day_no")
    cal = F.broadcast(day_calendar(t.calendar, "weekday"))
    per_day = long.join(cal, on="day_no", how="inner").groupBy("store_id", "weekday").agg(
        F.sum("units").alias("units")
    )
    total = F.sum("units").over(Window.partitionBy("store_id"))
    return per_day.select(
        "store_id", "weekday", F.col("units").cast("bigint").alias("units"),
        F.when(total != 0, F.col("units") / total).alias("share"),
    )


def event_day_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily store units on calendar event days against other days."""
    t = RetailTables(spark, folder)
    per_day = daily_units_by(t.daily_units, ["store_id"]).where(F.col("units").isNotNull())
    cal = F.broadcast(day_calendar(t.calendar, F.col("event_name_1").isNotNull().alias("event")))
    joined = per_day.join(cal, on="day_no", how="inner")
    stats = joined.groupBy("store_id").agg(
        F.count_if(F.col("event")).cast("int").alias("event_days"),
        F.avg(F.when(F.col("event"), F.col("units"))).alias("event_mean"),
        F.avg(F.when(~F.col("event"), F.col("units"))).alias("other_mean"),
    )
    return stats.withColumn(
        "uplift", F.when(F.col("other_mean") != 0, F.col("event_mean") / F.col("other_mean") - 1)
    )


def snap_day_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, mean daily units on its benefit-payment days against other days."""
    t = RetailTables(spark, folder)
    du = t.daily_units.where(F.col("state_id").isin(*STATES))
    per_day = daily_units_by(du, ["state_id"]).where(F.col("units").isNotNull())
    cal = F.broadcast(day_calendar(t.calendar, *[f"snap_{s}" for s in STATES]))
    joined = per_day.join(cal, on="day_no", how="inner")
    snap = F.coalesce(*[F.when(F.col("state_id") == s, F.col(f"snap_{s}")) for s in STATES]) == 1
    flagged = joined.select("state_id", "units", snap.alias("snap"))
    stats = flagged.groupBy("state_id").agg(
        F.count_if(F.col("snap")).cast("int").alias("snap_days"),
        F.avg(F.when(F.col("snap"), F.col("units"))).alias("snap_mean"),
        F.avg(F.when(~F.col("snap"), F.col("units"))).alias("other_mean"),
    )
    return stats.withColumn(
        "uplift", F.when(F.col("other_mean") != 0, F.col("snap_mean") / F.col("other_mean") - 1)
    )


def rolling_28_day_units(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-day net units of every pair on every day.

    Whole series are summed; a row for each day is made last.
    """
    series = with_trailing_sums(pair_series(RetailTables(spark, folder).daily_units), 28)
    daily = series.select(*PAIR, F.posexplode("series").alias("pos", "units"), "trailing")
    day_no = F.col("pos") + 1
    return daily.select(
        *PAIR, day_no.alias("day_no"), "units",
        F.get("trailing", F.col("pos")).alias("units_28d"),
        F.least(day_no, F.lit(28)).alias("days_in_window"),
    )


def item_first_sale_day(spark: SparkSession, folder: str) -> DataFrame:
    """First and last selling day of each item in each store."""
    t = RetailTables(spark, folder)
    first, from_end = first_positive(F.col("series")), first_positive(F.reverse("series"))
    span = pair_series(t.daily_units).select(
        *PAIR, first.alias("first_sale_day"), (F.size("series") - from_end + 1).alias("last_sale_day")
    )
    dates = F.broadcast(day_calendar(t.calendar, F.col("date").alias("first_sale_date")))
    joined = span.join(dates, span["first_sale_day"] == dates["day_no"], how="left")
    return joined.select(
        *PAIR,
        F.col("first_sale_day").cast("int").alias("first_sale_day"),
        F.col("last_sale_day").cast("int").alias("last_sale_day"),
        "first_sale_date",
        (F.col("last_sale_day") - F.col("first_sale_day") + 1).cast("int").alias("active_days"),
    )


def _zero_runs_of():
    """The step of :func:`_zero_run_table` in a task, built as a closure so it ships by value to workers."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("series").flatten()
            # A null day ends a run, like one with units.
            units = values.fill_null(-1).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            sold = (units > 0).any(axis=1)
            units, rows = units[sold], batch.filter(pa.array(sold))
            first = (units > 0).argmax(axis=1)
            zero = np.zeros((len(units), units.shape[1] + 2), np.int8)
            zero[:, 1:-1] = (units == 0) & (np.arange(units.shape[1]) > first[:, None])
            change = np.diff(zero, axis=1)
            (row, start), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(units)))])
            runs = pa.StructArray.from_arrays([pa.array(start + 1, pa.int32()), pa.array(end - start, pa.int32())], ["start", "len"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(first + 1, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)],
                [*rows.schema.names[:-1], "first", "runs"])

    return found


def _zero_run_table(daily_units: DataFrame) -> DataFrame:
    """Pairs that sold, with their ``first`` such day and the maximal ``runs`` of exact zeros after it."""
    return sum_series(packed_days(daily_units, PAIR), PAIR, then=_zero_runs_of(), found="first int, runs array<struct<start:int,len:int>>")


def longest_zero_run(spark: SparkSession, folder: str) -> DataFrame:
    """Longest stretch of zero-sale days after each pair's first sale."""
    runs = _zero_run_table(RetailTables(spark, folder).daily_units)
    # The longest run wins; among equals the earliest (largest negated start).
    best = F.array_max(F.transform(F.col("runs"), lambda r: F.struct(r["len"].alias("len"), (-r["start"]).alias("neg"))))
    zero_days = F.aggregate(F.col("runs"), F.lit(0), lambda acc, r: acc + r["len"])
    return runs.select(
        *PAIR,
        F.coalesce(best["len"], F.lit(0)).cast("int").alias("longest_run"),
        (-best["neg"]).cast("int").alias("run_start"),
        zero_days.cast("int").alias("zero_days"),
    )


def stockout_periods(spark: SparkSession, folder: str, min_days: int = 28) -> DataFrame:
    """Every stretch of at least ``min_days`` zero-sale days after the first sale."""
    runs = _zero_run_table(RetailTables(spark, folder).daily_units)
    long_runs = runs.select(*PAIR, F.explode(F.filter(F.col("runs"), lambda r: r["len"] >= min_days)).alias("r"))
    return long_runs.select(
        *PAIR,
        F.col("r.start").cast("int").alias("start_day"),
        (F.col("r.start") + F.col("r.len") - 1).cast("int").alias("end_day"),
        F.col("r.len").cast("int").alias("length"),
    )


def intermittency_class(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy demand per pair (ADI and CV²)."""
    du = RetailTables(spark, folder).daily_units
    last = _last_day(du)
    exact = lambda x: x.cast("decimal(38,0)")
    sold = pair_series(du).select(
        *PAIR, first_positive(F.col("series")).alias("first"), F.filter("series", lambda x: x > 0).alias("sold")
    ).where(F.col("first").isNotNull())
    stats = sold.select(
        *PAIR, "first", F.size("sold").cast("bigint").alias("n"), exact(net_units(F.col("sold"))).alias("s"),
        F.aggregate("sold", exact(F.lit(0)), lambda total, x: exact(total + exact(x) * x)).alias("ss"),
    )
    # Class thresholds are decided on exact integers: cv2 = (n*ss - s^2) / s^2
    # and adi = span / n, so a value exactly on 0.49 or 1.32 never flips.
    span = F.lit(last) - F.col("first") + 1
    var_num = F.col("n") * F.col("ss") - F.col("s") * F.col("s")
    low_cv = var_num * 100 < F.col("s") * F.col("s") * 49
    short_adi = span * 100 < F.col("n") * 132
    out = stats.select(
        *PAIR,
        F.col("n").cast("int").alias("demand_days"),
        (span / F.col("n")).cast("double").alias("adi"),
        (var_num.cast("double") / (F.col("s").cast("double") ** 2)).alias("cv2"),
        F.when(short_adi & low_cv, "smooth")
        .when(~short_adi & low_cv, "intermittent")
        .when(short_adi & ~low_cv, "erratic")
        .otherwise("lumpy").alias("demand_class"),
    )
    return out


def demand_spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a pair sold far above its trailing 28-day level."""
    # Only days that sold enough are compared with the 28 days before them.
    sold = F.filter(F.sequence(F.lit(29), F.size("series")), lambda day: F.col("series")[day - 1] >= 5)
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    before = lambda day: F.slice("series", day - 28, 28)
    days = F.transform(sold, lambda day: F.struct(
        day.alias("day_no"), F.col("series")[day - 1].alias("units"),
        total(before(day)).alias("s"), total(F.transform(before(day), lambda x: x * x)).alias("ss"),
    ))
    series = pair_series(RetailTables(spark, folder).daily_units).where(F.size("series") >= 29)
    flagged = series.select(*PAIR, F.inline(days)).select(
        *PAIR, "day_no", "units", (F.col("s") / 28).alias("baseline_mean"),
        (F.sqrt(28 * F.col("ss") - F.col("s") * F.col("s")) / 28).alias("baseline_std"),
    )
    return flagged.where(F.col("units") > F.col("baseline_mean") + 4 * F.col("baseline_std"))


def new_item_ramp_up(spark: SparkSession, folder: str) -> DataFrame:
    """Units in the first four weeks after a newly stocked pair's first sale."""
    du = RetailTables(spark, folder).daily_units
    last = _last_day(du)
    f = F.col("first_sale_day")
    new = pair_series(du).withColumn("first_sale_day", first_positive(F.col("series"))).where((f > 1) & (f + 27 <= last))
    return new.select(
        *PAIR, "first_sale_day", *[net_units(F.slice("series", f + 7 * k, 7)).alias(f"units_week_{k + 1}") for k in range(4)]
    )


def exponential_smoothing_forecast(spark: SparkSession, folder: str, alpha: float = 0.1) -> DataFrame:
    """Smoothed level of every pair at the end of the history (flat forecast)."""
    series = pair_series(RetailTables(spark, folder).daily_units)
    s = smoothed_level(F.col("series"), alpha)
    return series.select(*PAIR, s["first"].cast("int").alias("first_sale_day"), s["level"].alias("level"))


def croston_forecast(spark: SparkSession, folder: str, alpha: float = 0.1) -> DataFrame:
    """Croston's intermittent-demand forecast per pair that ever sold."""
    series = pair_series(RetailTables(spark, folder).daily_units)
    c = croston(F.col("series"), alpha)
    return series.select(*PAIR, c.alias("c")).where(F.col("c").isNotNull()).select(
        *PAIR, F.col("c.size").alias("size"), F.col("c.interval").alias("interval"),
        (F.col("c.size") / F.col("c.interval")).alias("rate"),
    )


def item_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per item and store: units, revenue, selling days, price range."""
    from shelfwise.functions.money import to_double
    from shelfwise.operators.revenue import priced_weekly_sales, revenue_by

    t = RetailTables(spark, folder)
    units = pair_series(t.daily_units).select(
        *PAIR, net_units(F.col("series")).alias("units"), F.size(F.filter("series", lambda x: x > 0)).alias("selling_days")
    )
    attrs = t.daily_units.groupBy(*PAIR).agg(F.min("dept_id").alias("dept_id"), F.min("cat_id").alias("cat_id"))
    revenue = revenue_by(priced_weekly_sales(t.daily_units, t.calendar, t.prices), PAIR).select(*PAIR, "revenue")
    price_range = t.prices.groupBy(*PAIR).agg(
        F.min("sell_price").alias("min_price"), F.max("sell_price").alias("max_price")
    )
    out = units.join(attrs, PAIR).join(revenue, PAIR, "left").join(price_range, PAIR, "left")
    return out.select(
        *PAIR, "dept_id", "cat_id", F.col("units").cast("bigint").alias("units"), "selling_days",
        to_double(F.col("revenue")).alias("revenue"), "min_price", "max_price",
    )


# DuckDB statements of these reports over the same tables.  The shared part:
# daily units per pair (copies summed, nulls skipped) on every day.
_PAIR_DAYS = """
WITH long AS (
  SELECT store_id, item_id, state_id, cat_id, dept_id, CAST(substr(d, 3) AS INT) AS day_no, d, u
  FROM daily_units UNPIVOT INCLUDE NULLS (u FOR d IN (COLUMNS('^d_[0-9]+$')))
), pair_days AS (
  SELECT store_id, item_id, day_no, CAST(sum(u) AS BIGINT) AS units FROM long GROUP BY ALL
), firsts AS (
  SELECT store_id, item_id, min(day_no) FILTER (WHERE units > 0) AS f, max(day_no) AS last_day
  FROM pair_days GROUP BY ALL
)
"""

DAILY_STORE_UNITS_SQL = _PAIR_DAYS + """
SELECT l.store_id, l.d, c.date, CAST(sum(l.u) AS BIGINT) AS units
FROM long l LEFT JOIN trade_calendar c ON c.d = l.d GROUP BY l.store_id, l.d, c.date
"""

WEEKLY_ITEM_STORE_UNITS_SQL = _PAIR_DAYS + """
, weeks AS (SELECT wm_yr_wk, CAST(count(*) AS INT) AS days FROM trade_calendar
            WHERE CAST(substr(d, 3) AS INT) <= (SELECT max(day_no) FROM long) GROUP BY wm_yr_wk)
SELECT l.store_id, l.item_id, c.wm_yr_wk, CAST(sum(l.u) AS BIGINT) AS units, w.days
FROM long l JOIN trade_calendar c ON c.d = l.d JOIN weeks w ON w.wm_yr_wk = c.wm_yr_wk
GROUP BY l.store_id, l.item_id, c.wm_yr_wk, w.days
"""

TOP_ITEMS_PER_STORE_WEEKLY_SQL = WEEKLY_ITEM_STORE_UNITS_SQL.replace(
    "GROUP BY l.store_id, l.item_id, c.wm_yr_wk, w.days",
    "GROUP BY l.store_id, l.item_id, c.wm_yr_wk, w.days HAVING sum(l.u) > 0",
)
TOP_ITEMS_PER_STORE_WEEKLY_SQL = (
    "SELECT store_id, wm_yr_wk, item_id, units, CAST(r AS INT) AS item_rank FROM ("
    " SELECT *, rank() OVER (PARTITION BY store_id, wm_yr_wk ORDER BY units DESC) AS r FROM ("
    + TOP_ITEMS_PER_STORE_WEEKLY_SQL + "))  WHERE r <= 3"
)

TOP_ITEMS_PER_STATE_SQL = _PAIR_DAYS + """
SELECT state_id, item_id, units, CAST(r AS INT) AS item_rank FROM (
  SELECT state_id, item_id, CAST(sum(u) AS BIGINT) AS units,
         rank() OVER (PARTITION BY state_id ORDER BY sum(u) DESC NULLS LAST) AS r
  FROM long WHERE state_id IS NOT NULL GROUP BY state_id, item_id
) WHERE r <= 3
"""

WEEKDAY_PROFILE_SQL = _PAIR_DAYS + """
, per AS (SELECT l.store_id, c.weekday, sum(l.u) AS units FROM long l JOIN trade_calendar c ON c.d = l.d
          GROUP BY ALL)
SELECT store_id, weekday, CAST(units AS BIGINT) AS units,
       CASE WHEN sum(units) OVER (PARTITION BY store_id) <> 0
            THEN units / sum(units) OVER (PARTITION BY store_id) END AS share
FROM per
"""

EVENT_DAY_UPLIFT_SQL = _PAIR_DAYS + """
, per AS (SELECT store_id, d, sum(u) AS units FROM long GROUP BY ALL HAVING sum(u) IS NOT NULL)
, s AS (SELECT p.store_id, CAST(count(*) FILTER (WHERE c.event_name_1 IS NOT NULL) AS INT) AS event_days,
               avg(units) FILTER (WHERE c.event_name_1 IS NOT NULL) AS event_mean,
               avg(units) FILTER (WHERE c.event_name_1 IS NULL) AS other_mean
        FROM per p JOIN trade_calendar c ON c.d = p.d GROUP BY p.store_id)
SELECT *, CASE WHEN other_mean <> 0 THEN event_mean / other_mean - 1 END AS uplift FROM s
"""

SNAP_DAY_UPLIFT_SQL = _PAIR_DAYS + """
, per AS (SELECT state_id, d, sum(u) AS units FROM long
          WHERE state_id IN ('AZ', 'CO', 'NM', 'UT', 'NE') GROUP BY ALL HAVING sum(u) IS NOT NULL)
, f AS (SELECT p.state_id, p.units,
               CASE p.state_id WHEN 'AZ' THEN c.snap_AZ WHEN 'CO' THEN c.snap_CO WHEN 'NM' THEN c.snap_NM
                               WHEN 'UT' THEN c.snap_UT ELSE c.snap_NE END = 1 AS snap
        FROM per p JOIN trade_calendar c ON c.d = p.d)
, s AS (SELECT state_id, CAST(count(*) FILTER (WHERE snap) AS INT) AS snap_days,
               avg(units) FILTER (WHERE snap) AS snap_mean, avg(units) FILTER (WHERE NOT snap) AS other_mean
        FROM f GROUP BY state_id)
SELECT *, CASE WHEN other_mean <> 0 THEN snap_mean / other_mean - 1 END AS uplift FROM s
"""

ROLLING_28_DAY_UNITS_SQL = _PAIR_DAYS + """
SELECT store_id, item_id, day_no, units,
       CAST(sum(units) OVER (PARTITION BY store_id, item_id ORDER BY day_no
                             RANGE BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS units_28d,
       CAST(least(day_no, 28) AS INT) AS days_in_window
FROM pair_days
"""

ITEM_FIRST_SALE_DAY_SQL = _PAIR_DAYS + """
, s AS (SELECT store_id, item_id, min(day_no) FILTER (WHERE units > 0) AS f,
               max(day_no) FILTER (WHERE units > 0) AS l FROM pair_days GROUP BY ALL)
SELECT s.store_id, s.item_id, CAST(f AS INT) AS first_sale_day, CAST(l AS INT) AS last_sale_day,
       c.date AS first_sale_date, CAST(l - f + 1 AS INT) AS active_days
FROM s LEFT JOIN trade_calendar c ON c.d = 'd_' || s.f
"""

_ZERO_RUNS = _PAIR_DAYS + """
, zeros AS (
  SELECT p.store_id, p.item_id, p.day_no,
         p.day_no - row_number() OVER (PARTITION BY p.store_id, p.item_id ORDER BY p.day_no) AS grp
  FROM pair_days p JOIN firsts f USING (store_id, item_id)
  WHERE f.f IS NOT NULL AND p.day_no > f.f AND p.units = 0
), runs AS (
  SELECT store_id, item_id, min(day_no) AS s, max(day_no) AS e, count(*) AS len FROM zeros GROUP BY store_id, item_id, grp
)
"""

LONGEST_ZERO_RUN_SQL = _ZERO_RUNS + """
, best AS (SELECT store_id, item_id, max(len) AS longest, arg_min(s, struct_pack(neg := -len, s := s)) AS run_start,
                  sum(len) AS zero_days FROM runs GROUP BY ALL)
SELECT f.store_id, f.item_id, CAST(coalesce(b.longest, 0) AS INT) AS longest_run,
       CAST(b.run_start AS INT) AS run_start, CAST(coalesce(b.zero_days, 0) AS INT) AS zero_days
FROM firsts f LEFT JOIN best b USING (store_id, item_id) WHERE f.f IS NOT NULL
"""

STOCKOUT_PERIODS_SQL = _ZERO_RUNS + """
SELECT store_id, item_id, CAST(s AS INT) AS start_day, CAST(e AS INT) AS end_day, CAST(len AS INT) AS length
FROM runs WHERE len >= 28
"""

INTERMITTENCY_CLASS_SQL = _PAIR_DAYS + """
, s AS (SELECT p.store_id, p.item_id, count(*) AS n, min(f.f) AS f, max(f.last_day) AS last_day,
               avg(units) AS m, stddev_pop(units) AS sd
        FROM pair_days p JOIN firsts f USING (store_id, item_id)
        WHERE f.f IS NOT NULL AND p.day_no >= f.f AND p.units > 0 GROUP BY ALL)
, c AS (SELECT store_id, item_id, CAST(n AS INT) AS demand_days, (last_day - f + 1) / n AS adi,
               power(sd / m, 2) AS cv2 FROM s)
SELECT *, CASE WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi >= 1.32 AND cv2 < 0.49 THEN 'intermittent'
               WHEN adi < 1.32 AND cv2 >= 0.49 THEN 'erratic' ELSE 'lumpy' END AS demand_class
FROM c
"""

DEMAND_SPIKE_FLAGS_SQL = _PAIR_DAYS + """
, w AS (SELECT *, avg(coalesce(units, 0)) OVER win AS baseline_mean,
               stddev_pop(coalesce(units, 0)) OVER win AS baseline_std
        FROM pair_days
        WINDOW win AS (PARTITION BY store_id, item_id ORDER BY day_no ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store_id, item_id, day_no, units, baseline_mean, baseline_std FROM w
WHERE day_no >= 29 AND units IS NOT NULL AND units >= 5 AND units > baseline_mean + 4 * baseline_std
"""

NEW_ITEM_RAMP_UP_SQL = _PAIR_DAYS + """
SELECT p.store_id, p.item_id, CAST(f.f AS INT) AS first_sale_day,
       CAST(sum(units) FILTER (WHERE p.day_no BETWEEN f.f AND f.f + 6) AS BIGINT) AS units_week_1,
       CAST(sum(units) FILTER (WHERE p.day_no BETWEEN f.f + 7 AND f.f + 13) AS BIGINT) AS units_week_2,
       CAST(sum(units) FILTER (WHERE p.day_no BETWEEN f.f + 14 AND f.f + 20) AS BIGINT) AS units_week_3,
       CAST(sum(units) FILTER (WHERE p.day_no BETWEEN f.f + 21 AND f.f + 27) AS BIGINT) AS units_week_4
FROM pair_days p JOIN firsts f USING (store_id, item_id)
WHERE f.f > 1 AND f.f + 27 <= f.last_day
GROUP BY p.store_id, p.item_id, f.f
"""

ITEM_STORE_SUMMARY_SQL = _PAIR_DAYS + """
, lines AS (SELECT l.store_id, l.item_id, l.u, c.wm_yr_wk FROM long l
            LEFT JOIN trade_calendar c ON c.d = l.d WHERE l.u > 0)
, wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
         WHERE sell_price IS NOT NULL GROUP BY ALL)
, rev AS (SELECT store_id, item_id, sum(u * CAST(price AS DECIMAL(18, 4))) AS revenue
          FROM lines LEFT JOIN wp USING (store_id, item_id, wm_yr_wk) GROUP BY ALL)
, pr AS (SELECT store_id, item_id, min(sell_price) AS min_price, max(sell_price) AS max_price
         FROM sell_prices GROUP BY ALL)
, u AS (SELECT store_id, item_id, CAST(sum(units) AS BIGINT) AS units,
               CAST(count(*) FILTER (WHERE units > 0) AS INT) AS selling_days FROM pair_days GROUP BY ALL)
, a AS (SELECT store_id, item_id, min(dept_id) AS dept_id, min(cat_id) AS cat_id FROM daily_units GROUP BY ALL)
SELECT u.store_id, u.item_id, a.dept_id, a.cat_id, u.units, u.selling_days,
       CAST(rev.revenue AS DOUBLE) AS revenue, pr.min_price, pr.max_price
FROM u JOIN a USING (store_id, item_id) LEFT JOIN rev USING (store_id, item_id) LEFT JOIN pr USING (store_id, item_id)
"""

EXPONENTIAL_SMOOTHING_FORECAST_SQL = _PAIR_DAYS + """
SELECT p.store_id, p.item_id, CAST(f.f AS INT) AS first_sale_day,
       coalesce(sum(CASE WHEN p.day_no = f.f THEN power(0.9, f.last_day - p.day_no)
                         WHEN p.day_no > f.f THEN 0.1 * power(0.9, f.last_day - p.day_no) END
                    * coalesce(p.units, 0)), 0) AS level
FROM pair_days p JOIN firsts f USING (store_id, item_id)
GROUP BY p.store_id, p.item_id, f.f
"""

# Each level is told by the columns it leaves out: state 16, store 8, category 4, department 2, item 1.
HIERARCHY_DAILY_UNITS_SQL = _PAIR_DAYS + """
SELECT CAST(list_position([31, 15, 23, 27, 29, 11, 13, 19, 21, 30, 14, 22],
                          grouping(state_id, store_id, cat_id, dept_id, item_id)) AS INT) AS level,
       state_id, store_id, cat_id, dept_id, item_id, d, day_no, CAST(sum(u) AS BIGINT) AS units
FROM long GROUP BY GROUPING SETS (
  (d, day_no), (d, day_no, state_id), (d, day_no, store_id), (d, day_no, cat_id), (d, day_no, dept_id),
  (d, day_no, state_id, cat_id), (d, day_no, state_id, dept_id), (d, day_no, store_id, cat_id),
  (d, day_no, store_id, dept_id), (d, day_no, item_id), (d, day_no, item_id, state_id), (d, day_no, item_id, store_id))
"""
