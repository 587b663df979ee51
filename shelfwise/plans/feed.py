"""Batch jobs over the daily sales feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.days import day_label, day_number
from shelfwise.functions.money import money_sum, to_double
from shelfwise.operators.feed import FEED_KEY, current_records, distinct_records, latest_per_key, normalised
from shelfwise.operators.revenue import week_prices
from shelfwise.sources.tables import RetailTables
from shelfwise.sources.workspace import work_dir


# Days of arrivals that a feed merge commits at once.
DAYS_PER_COMMIT = 14
RECORD_SCHEMA = "item_id string, store_id string, d string, unit_sales int, record_id bigint, received_at timestamp_ntz"


def feed_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every item, store and day after redeliveries and corrections."""
    return current_records(RetailTables(spark, folder).feed)


class FeedMerger:
    """Upserts feed batches into a persistent daily table keyed by item, store and day.

    A batch is the records of one ``source`` file.  Merging it adds one
    partition, its latest record of every key, and then lists the batch as
    merged; partitions of earlier batches are never touched.  Reading the
    table picks the latest record of each key (by received time, then record
    id), so an older record never replaces a newer one and merging a batch
    again changes nothing.  A stopped run goes on with the first batch not listed.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.records = f"{target.rstrip('/')}/records"
        self.merged = f"{target.rstrip('/')}/merged_batches"
        self.spark = spark
        # Empty tables at first, so that there is always something to read.
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(f"{self.records}/batch=none")
        spark.createDataFrame([], "source string, first_received timestamp_ntz").write.mode("ignore").parquet(self.merged)

    def current(self) -> DataFrame:
        """The table: the latest record of every item, store and day merged so far."""
        return latest_per_key(self.spark.read.parquet(self.records))

    def pending(self, feed: DataFrame) -> DataFrame:
        """Records of the batches that are not merged yet."""
        done = self.spark.read.parquet(self.merged).select(F.col("source").alias("done"))
        # One row per delivered file: broadcast, so that the records stay where they are.
        return feed.join(F.broadcast(done), F.col("source").eqNullSafe(F.col("done")), "left_anti")

    def merge(self, feed: DataFrame) -> None:
        """Merge every batch of ``feed``, each into a partition of its own."""
        latest = latest_per_key(normalised(feed), [*FEED_KEY, "source"])
        # Rebalancing gives a batch few files, and splits one that is far larger than the others.
        dealt = latest.hint("rebalance", "source")
        # File names can be too long for a folder's name; their digests never are.
        named = dealt.withColumn("batch", F.sha2("source", 256)).drop("source")
        named.write.mode("append").partitionBy("batch").parquet(self.records)
        feed.groupBy("source").agg(F.min("received_at").alias("first_received")).write.mode("append").parquet(self.merged)

    def run(self, feed: DataFrame) -> DataFrame:
        """Merge every batch not merged yet, in order of arrival, and return the table.

        Batches that began to arrive in the same ``DAYS_PER_COMMIT`` days are merged and
        listed together, so a stopped run repeats one such group at most.
        """
        waiting = self.pending(feed)
        began = waiting.groupBy(F.col("source").alias("batch_source")).agg(F.min("received_at").alias("first_received"))
        batches = began.select("batch_source", F.floor(F.unix_date(F.col("first_received").cast("date")) / DAYS_PER_COMMIT).alias("period"))
        for (period,) in batches.select("period").distinct().orderBy("period").collect():
            group = batches.where(F.col("period").eqNullSafe(F.lit(period)))
            self.merge(feed.join(F.broadcast(group), F.col("source").eqNullSafe(F.col("batch_source")), "left_semi"))
        return self.current()


def feed_merge_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed batch by batch into a persistent daily table; return the final table."""
    feed = RetailTables(spark, folder).feed
    return FeedMerger(spark, work_dir(spark, "feed_daily_table")).run(feed)


# Parts that the records of one store are dealt to when its name is looked up.
STORE_PARTS = 64
QUARANTINE_REASONS = ["null_units", "negative_units", "unknown_day", "unknown_store", "unknown_item"]


def split_feed(feed: DataFrame, calendar: DataFrame, daily_units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct feed records into accepted and rejected ones with a reason."""
    rec = distinct_records(feed)
    days = F.broadcast(calendar.select("d").distinct().withColumn("known_day", F.lit(True)))
    pairs = daily_units.select("item_id", "store_id").distinct().withColumn("known_item", F.lit(True))
    flagged = rec.join(days, on="d", how="left").join(pairs, on=["item_id", "store_id"], how="left")
    # A known pair has a known store.  Only the rest look theirs up, dealt to several parts of the
    # store's name; the others get parts that match nothing, so no store's records meet in one task.
    part = F.pmod(F.xxhash64("record_id"), F.lit(STORE_PARTS)).cast("int")
    stores = daily_units.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.lit(0), F.lit(STORE_PARTS - 1))).alias("part"), F.lit(True).alias("listed_store")
    )
    flagged = (
        flagged.withColumn("part", F.when(F.col("known_item").isNull(), part).otherwise(-1 - part))
        .join(stores, on=["store_id", "part"], how="left")
        .withColumn("known_store", F.coalesce("known_item", "listed_store"))
    )
    reason = (
        F.when(F.col("unit_sales").isNull(), "null_units")
        .when(F.col("unit_sales") < 0, "negative_units")
        .when(F.col("known_day").isNull(), "unknown_day")
        .when(F.col("known_store").isNull(), "unknown_store")
        .when(F.col("known_item").isNull(), "unknown_item")
    )
    out = flagged.withColumn("reason", reason).drop("known_day", "known_store", "known_item", "listed_store", "part")
    accepted = out.where(F.col("reason").isNull()).drop("reason")
    rejected = out.where(F.col("reason").isNotNull())
    return accepted, rejected


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and rejected feed records; return the rejected ones with their reason."""
    t = RetailTables(spark, folder)
    accepted, rejected = split_feed(t.feed, t.calendar, t.daily_units)
    out = work_dir(spark, "feed_quarantine")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected").select(
        "record_id", "item_id", "store_id", "d", "unit_sales", "reason"
    )


def feed_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late records arrive per trading day: hours after the end of the day."""
    t = RetailTables(spark, folder)
    rec = distinct_records(t.feed)
    cal = F.broadcast(t.calendar.select("d", "date"))
    hours = F.expr("timestampdiff(MICROSECOND, cast(date_add(date, 1) AS timestamp_ntz), received_at)") / 3.6e9
    # A day that the calendar lacks is listed too, without a lateness.
    late = rec.join(cal, on="d", how="left").select("d", hours.alias("lateness"))
    return late.groupBy("d").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness") > 24).alias("late_records"),
        F.max("lateness").alias("max_lateness_hours"),
    )


FEED_FIRST_DAY = 1914
FEED_LAST_DAY = 1969


def extend_wide(daily_units: DataFrame, feed: DataFrame, first: int = FEED_FIRST_DAY, last: int = FEED_LAST_DAY) -> DataFrame:
    """Wide rows per distinct pair with one column per feed day.

    The current feed value of the day, 0 when the feed has no record (it
    reports sales only) and null when the current value is null.  The pivot
    is given its value list, so days without any record still get columns.
    """
    cur = current_records(feed, with_versions=False)
    pairs = daily_units.select("item_id", "store_id").distinct()
    days = [day_label(n) for n in range(first, last + 1)]
    known = cur.join(pairs, on=["item_id", "store_id"], how="left_semi").where(F.col("d").isin(*days))
    # One current record per key and day, so ``first`` is that record; the
    # struct tells "no record" (null) from "current value is null".
    wide = known.groupBy("item_id", "store_id").pivot("d", days).agg(
        F.first(F.struct(F.col("unit_sales").alias("u")))
    )
    joined = pairs.join(wide, on=["item_id", "store_id"], how="left")
    return joined.select(
        "item_id", "store_id",
        *[F.when(F.col(d).isNull(), F.lit(0)).otherwise(F.col(d)["u"]).cast("int").alias(d) for d in days],
    )


def extend_wide_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed days to the wide history as new day columns."""
    t = RetailTables(spark, folder)
    return extend_wide(t.daily_units, t.feed)


def seasonal_naive_errors(daily_units: DataFrame, feed: DataFrame, history_last: int = 1913) -> DataFrame:
    """Per pair and feed day: the same-weekday-last-week forecast and the actual."""
    from shelfwise.operators.wide import pair_daily_units

    last_week = pair_daily_units(daily_units, first=history_last - 6, last=history_last).select(
        "store_id", "item_id", "day_no", F.coalesce(F.col("units"), F.lit(0)).alias("hist")
    )
    offsets = last_week.sparkSession.range(FEED_LAST_DAY - FEED_FIRST_DAY + 1).select(
        (F.col("id") + FEED_FIRST_DAY).cast("int").alias("feed_day")
    )
    # Day n of the feed repeats day (last - 6) + ((n - first) mod 7) of the history.
    src = (F.lit(history_last - 6) + (F.col("feed_day") - F.lit(FEED_FIRST_DAY)) % 7).cast("int")
    forecast = last_week.join(
        F.broadcast(offsets.withColumn("day_no", src)), on="day_no", how="inner"
    ).select("store_id", "item_id", "feed_day", F.col("hist").cast("double").alias("forecast"))
    cur = current_records(feed, with_versions=False).select(
        "store_id", "item_id", day_number(F.col("d")).alias("feed_day"),
        F.coalesce(F.col("unit_sales"), F.lit(0)).alias("actual_units"),
    )
    joined = forecast.join(cur, on=["store_id", "item_id", "feed_day"], how="left")
    return joined.withColumn("actual", F.coalesce(F.col("actual_units"), F.lit(0)).cast("double")).drop("actual_units")


def seasonal_naive_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and RMSE per store of the same-weekday-last-week forecast of the feed days."""
    t = RetailTables(spark, folder)
    err = seasonal_naive_errors(t.daily_units, t.feed)
    diff = F.col("forecast") - F.col("actual")
    return err.groupBy("store_id").agg(
        F.count_distinct("item_id").alias("pairs"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )


# Hours after the end of its last day at which a week is reported.
REPORT_DELAY_HOURS = 12


def restatements(feed: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Each store's weekly sales as reported after the week, and as they stand now.

    Both states of a key come from one pass over the feed: its latest record
    of all, and its latest record received by the week's report time.
    """
    week_end = calendar.groupBy("wm_yr_wk").agg(F.max("date").alias("last_date"))
    report_time = F.expr(f"cast(date_add(last_date, 1) AS timestamp_ntz) + INTERVAL {REPORT_DELAY_HOURS} HOURS")
    days = calendar.select("d", "wm_yr_wk").join(week_end, "wm_yr_wk").select("d", "wm_yr_wk", report_time.alias("report_time"))
    record = F.struct("received_at", "record_id", "unit_sales")
    keys = normalised(feed).join(F.broadcast(days), "d").groupBy(*FEED_KEY, "wm_yr_wk").agg(
        F.max(record).alias("final"),
        F.max(F.when(F.col("received_at") <= F.col("report_time"), record)).alias("reported"),
    )

    def sold(state: str) -> Column:
        return F.when(F.col(f"{state}.unit_sales") > 0, F.col(f"{state}.unit_sales"))

    # A price holds for the whole week, so items are summed to weeks before they are priced.
    items = keys.groupBy("store_id", "item_id", "wm_yr_wk").agg(
        F.sum(sold("reported")).alias("reported_units"),
        F.sum(sold("final")).alias("final_units"),
        F.count_if(F.col("reported").isNull()).alias("late_keys"),
        F.count_if(F.col("reported.record_id") != F.col("final.record_id")).alias("corrected_keys"),
    )
    priced = items.join(week_prices(prices), ["store_id", "item_id", "wm_yr_wk"], "left")
    return priced.groupBy("store_id", "wm_yr_wk").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reported_units", "final_units")],
        *[to_double(money_sum(F.col(f"{s}_units"), F.col("sell_price"))).alias(f"{s}_revenue") for s in ("reported", "final")],
        *[F.sum(c).alias(c) for c in ("late_keys", "corrected_keys")],
    )


def sales_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each store's weekly sales changed after they were first reported."""
    t = RetailTables(spark, folder)
    return restatements(t.feed, t.calendar, t.prices)


# DuckDB statements of these reports over the same tables.
_CURRENT = """
WITH rec AS (
  SELECT DISTINCT record_id, item_id, upper(trim(store_id, ' ')) AS store_id, d, unit_sales, received_at, source
  FROM unit_sales_feed
), cur AS (
  SELECT item_id, store_id, d,
         arg_max(unit_sales, struct_pack(r := received_at, i := record_id)) AS unit_sales,
         arg_max(record_id, struct_pack(r := received_at, i := record_id)) AS record_id,
         max(received_at) AS received_at, CAST(count(*) AS INT) AS versions
  FROM rec GROUP BY item_id, store_id, d
)
"""

FEED_CURRENT_RECORDS_SQL = _CURRENT + "SELECT * FROM cur"

FEED_MERGE_DAILY_TABLE_SQL = _CURRENT + (
    "SELECT item_id, store_id, d, unit_sales, record_id, received_at FROM cur"
)

FEED_QUARANTINE_SQL = _CURRENT + """
SELECT record_id, item_id, store_id, d, unit_sales, reason FROM (
  SELECT r.*, CASE
    WHEN unit_sales IS NULL THEN 'null_units'
    WHEN unit_sales < 0 THEN 'negative_units'
    WHEN NOT EXISTS (SELECT 1 FROM trade_calendar c WHERE c.d = r.d) THEN 'unknown_day'
    WHEN NOT EXISTS (SELECT 1 FROM daily_units w WHERE w.store_id = r.store_id) THEN 'unknown_store'
    WHEN NOT EXISTS (SELECT 1 FROM daily_units w WHERE w.store_id = r.store_id AND w.item_id = r.item_id)
      THEN 'unknown_item' END AS reason
  FROM rec r) WHERE reason IS NOT NULL
"""

FEED_LATENESS_REPORT_SQL = _CURRENT + """
SELECT r.d, count(*) AS records,
       count(*) FILTER (WHERE epoch(r.received_at) - epoch(CAST(c.date + 1 AS TIMESTAMP)) > 24 * 3600) AS late_records,
       max((epoch(r.received_at) - epoch(CAST(c.date + 1 AS TIMESTAMP))) / 3600.0) AS max_lateness_hours
FROM rec r LEFT JOIN trade_calendar c ON c.d = r.d GROUP BY r.d
"""

# One column per feed day d_1914 .. d_1969, in day order.
_FEED_DAY_COLUMNS = ",\n".join(
    f"  CAST(coalesce(max(c.unit_sales) FILTER (WHERE c.d = 'd_{n}'),"
    f" CASE WHEN count(c.d) FILTER (WHERE c.d = 'd_{n}') > 0 THEN NULL ELSE 0 END) AS INT) AS d_{n}"
    for n in range(FEED_FIRST_DAY, FEED_LAST_DAY + 1)
)

EXTEND_WIDE_WITH_FEED_SQL = _CURRENT + f"""
, pairs AS (SELECT DISTINCT item_id, store_id FROM daily_units)
SELECT p.item_id, p.store_id,
{_FEED_DAY_COLUMNS}
FROM pairs p LEFT JOIN cur c ON c.item_id = p.item_id AND c.store_id = p.store_id
GROUP BY p.item_id, p.store_id
"""

SEASONAL_NAIVE_FORECAST_ERROR_SQL = _CURRENT + """
, pairs AS (SELECT DISTINCT store_id, item_id FROM daily_units)
, hist AS (
  SELECT store_id, item_id, CAST(substr(d, 3) AS INT) AS day_no, coalesce(sum(u), 0) AS units
  FROM (SELECT store_id, item_id, d_1907, d_1908, d_1909, d_1910, d_1911, d_1912, d_1913 FROM daily_units)
       UNPIVOT INCLUDE NULLS (u FOR d IN (COLUMNS('^d_')))
  GROUP BY ALL)
, days AS (SELECT range AS n FROM range(1914, 1970))
, err AS (
  SELECT p.store_id, p.item_id, days.n, CAST(h.units AS DOUBLE) AS fc,
         CAST(coalesce(c.unit_sales, 0) AS DOUBLE) AS act
  FROM pairs p CROSS JOIN days
  JOIN hist h ON h.store_id = p.store_id AND h.item_id = p.item_id AND h.day_no = 1906 + ((days.n - 1914) % 7) + 1
  LEFT JOIN cur c ON c.store_id = p.store_id AND c.item_id = p.item_id AND c.d = 'd_' || days.n)
SELECT store_id, count(DISTINCT item_id) AS pairs, avg(abs(fc - act)) AS mae, sqrt(avg((fc - act) ^ 2)) AS rmse
FROM err GROUP BY store_id
"""

SALES_RESTATEMENT_SQL = """
WITH weeks AS (
  SELECT wm_yr_wk, CAST(max(date) + 1 AS TIMESTAMP) + INTERVAL 12 HOURS AS report_time FROM trade_calendar GROUP BY ALL
), rec AS (
  SELECT f.item_id, upper(trim(f.store_id, ' ')) AS store_id, f.d, c.wm_yr_wk, f.record_id, f.unit_sales,
         struct_pack(r := f.received_at, i := f.record_id) AS version, f.received_at <= w.report_time AS in_time
  FROM unit_sales_feed f JOIN trade_calendar c USING (d) JOIN weeks w USING (wm_yr_wk)
), now AS (
  SELECT store_id, item_id, d, wm_yr_wk, max(version).i AS record_id FROM rec GROUP BY ALL
), reported AS (
  SELECT store_id, item_id, d, max(version).i AS record_id FROM rec WHERE in_time GROUP BY ALL
), records AS (
  SELECT DISTINCT record_id, greatest(unit_sales, 0) AS units FROM rec
), wp AS (
  SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices WHERE sell_price IS NOT NULL GROUP BY ALL
)
SELECT n.store_id, n.wm_yr_wk,
       CAST(coalesce(sum(b.units), 0) AS BIGINT) AS reported_units, CAST(coalesce(sum(a.units), 0) AS BIGINT) AS final_units,
       CAST(sum(CAST(p.price AS DECIMAL(18, 4)) * b.units) FILTER (WHERE b.units > 0) AS DOUBLE) AS reported_revenue,
       CAST(sum(CAST(p.price AS DECIMAL(18, 4)) * a.units) FILTER (WHERE a.units > 0) AS DOUBLE) AS final_revenue,
       count(*) FILTER (WHERE r.record_id IS NULL) AS late_keys,
       count(*) FILTER (WHERE r.record_id <> n.record_id) AS corrected_keys
FROM now n LEFT JOIN reported r USING (store_id, item_id, d)
JOIN records a ON a.record_id = n.record_id LEFT JOIN records b ON b.record_id = r.record_id
LEFT JOIN wp p ON p.store_id = n.store_id AND p.item_id = n.item_id AND p.wm_yr_wk = n.wm_yr_wk
GROUP BY n.store_id, n.wm_yr_wk
"""
