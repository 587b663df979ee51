"""The daily sales feed read as a stream.

Every job keeps its progress in checkpoints under one folder, so stopping
it at any point and starting it again with the same folder resumes where
it stopped: file sinks commit each micro-batch exactly once, and state
(seen record ids, running aggregates) lives in the state store of the
checkpoint.

Corrections are handled by keeping records, not sums: a table holds the latest
record of every (item, store, day), dealt into buckets by the group it counts for.
A micro-batch merges its records into the buckets it touches and computes their
groups anew; it reads no other bucket and no older version.

State that streams keep themselves, such as the record ids seen so far, lies in
RocksDB on the executors' disks and need not fit into their memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.functions.money import money
from shelfwise.functions.text import normalise_store
from shelfwise.operators.feed import latest_per_key, normalised
from shelfwise.operators.ranking import top_n
from shelfwise.operators.revenue import week_prices
from shelfwise.sources.tables import CALENDAR, FEED, PRICES, FEED_COLUMNS
from shelfwise.sources.workspace import work_dir

FEED_SCHEMA = ", ".join(f"{c} {t}" for c, t in FEED_COLUMNS.items())
CURRENT_SCHEMA = "item_id string, store_id string, d string, unit_sales int, record_id bigint, received_at timestamp_ntz"

# Buckets of a view's records: more of them mean less to read for a few groups, and more files.
BUCKETS = 64

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_source(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed files at ``path`` (a folder, a glob, or one file) in file order."""
    if os.path.basename(path.rstrip("/")).endswith(".parquet") and "*" not in path and "[" not in path:
        # A file stream source lists a folder or a glob; one file becomes a glob matching itself.
        head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
        path = f"{head}[{last}]"
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start the stream that ``writer`` describes and wait until it has caught up."""
    with state_on_disk(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class FeedStreamJob:
    """Runs the feed streams of one job under ``folder`` until they catch up.

    Call :meth:`run` again with the same folder after a stop: every query
    resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, feed_path: str, folder: str):
        self.spark = spark
        self.feed_path = feed_path
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # -- ingest -----------------------------------------------------------
    def ingest(self) -> DataFrame:
        """Append each distinct record once to the ``records`` table."""
        stream = feed_source(self.spark, self.feed_path)
        records = stream.withColumn("store_id", normalise_store(F.col("store_id"))).dropDuplicates(
            ["record_id"]
        ).select("record_id", "item_id", "store_id", "d", "unit_sales", "received_at")
        _run(
            self.spark,
            records.writeStream.format("parquet")
            .option("path", self.path("records"))
            .option("checkpointLocation", self.path("_checkpoints/records"))
        )
        return self.spark.read.parquet(self.path("records"))

    # -- views that honour corrections --------------------------------------
    def maintain(
        self, name: str, groups: Sequence[str], summarise: Callable[[DataFrame], DataFrame],
        files_per_batch: int | None = None, buckets: int = BUCKETS,
    ) -> DataFrame:
        """Keep ``summarise`` of the current records up to date, one row per ``groups``.

        Every micro-batch writes new versions of the buckets it touches, and a list of
        which version of each bucket is valid.  A retried batch starts from the list
        before it and writes the same again, so nothing counts twice.  Older versions
        stay until the job's folder is cleared.
        """
        records, versions, view = self.path(f"{name}_records"), self.path(f"{name}_versions"), self.path(name)
        bucket = F.pmod(F.xxhash64(*groups), F.lit(buckets)).cast("int")

        def apply(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            received = latest_per_key(normalised(batch)).withColumn("bucket", bucket).persist()
            touched = {r.bucket for r in received.select("bucket").distinct().collect()}  # one number for each bucket
            valid = {r.bucket: r.version for r in spark.read.parquet(f"{versions}/{batch_id - 1}").collect()} if batch_id else {}
            kept = [f"{records}/{valid[b]}/bucket={b}" for b in sorted(touched & valid.keys())]
            merged = received.drop("bucket")
            if kept:
                merged = latest_per_key(merged.unionByName(spark.read.schema(CURRENT_SCHEMA).parquet(*kept)))
            merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{records}/{batch_id}")
            received.unpersist()
            current = spark.read.schema(f"{CURRENT_SCHEMA}, bucket int").parquet(f"{records}/{batch_id}").drop("bucket")
            summarise(current).write.mode("overwrite").parquet(f"{view}/batch={batch_id}")
            valid |= dict.fromkeys(touched, batch_id)
            spark.createDataFrame(list(valid.items()), "bucket int, version bigint").coalesce(1).write.mode("overwrite").parquet(f"{versions}/{batch_id}")

        _run(
            self.spark,
            feed_source(self.spark, self.feed_path, files_per_batch).writeStream
            .foreachBatch(apply)
            .option("checkpointLocation", self.path(f"_checkpoints/{name}"))
        )
        rows = self.spark.read.parquet(view)
        values = [c for c in rows.columns if c not in {*groups, "batch"}]
        return rows.groupBy(*groups).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*groups, "last.*")


def _job(spark: SparkSession, folder: str, name: str) -> FeedStreamJob:
    return FeedStreamJob(spark, f"{folder.rstrip('/')}/{FEED}.parquet", work_dir(spark, name))


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed stream: each record id written once, restart-safe."""
    return _job(spark, folder, "stream_feed_ingest").ingest()


def store_day_units(current: DataFrame) -> DataFrame:
    """Net units and selling items per store and day of current records."""
    return current.groupBy("store_id", "d").agg(
        F.sum("unit_sales").alias("units"), F.count_if(F.col("unit_sales") > 0).alias("items")
    )


def stream_store_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Running net units and selling items per store and day, honouring corrections."""
    return _job(spark, folder, "stream_store_daily_units").maintain("store_daily_units", ["store_id", "d"], store_day_units)


def stream_top_items_per_store(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Each store's best-selling items over the feed days, maintained per item as records stream in."""

    def item_units(current: DataFrame) -> DataFrame:
        return current.groupBy("store_id", "item_id").agg(F.sum("unit_sales").alias("units"))

    table = _job(spark, folder, "stream_top_items_per_store").maintain("item_units", ["store_id", "item_id"], item_units)
    ranked = top_n(table.where(F.col("units").isNotNull()), "units", k, rank="item_rank", groups=["store_id"])
    return ranked.select("store_id", "item_id", "units", F.col("item_rank").cast("int").alias("item_rank"))


def stream_store_week_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store and week of the feed days, priced from weekly shelf prices.

    Revenue is maintained per store and day and summed to weeks on reading.
    The week prices are worked out once, before the stream starts; they are
    matched on the exact text of the price table.
    """
    base = folder.rstrip("/")
    job = _job(spark, folder, "stream_store_week_revenue")
    # One row per trading day: a bounded broadcast.
    weeks = F.broadcast(spark.read.parquet(f"{base}/{CALENDAR}.parquet").select("d", "wm_yr_wk"))
    week_prices(spark.read.parquet(f"{base}/{PRICES}.parquet")).write.parquet(job.path("week_prices"))
    prices = spark.read.parquet(job.path("week_prices"))

    def day_revenue(current: DataFrame) -> DataFrame:
        priced = current.join(weeks, on="d", how="left").join(prices, on=["store_id", "item_id", "wm_yr_wk"], how="left")
        sold = F.when(F.col("unit_sales") > 0, F.col("unit_sales"))
        return priced.groupBy("store_id", "d").agg(
            F.sum(sold).alias("units"),
            F.sum(F.when(F.col("sell_price").isNull(), sold)).alias("unpriced_units"),
            F.sum(money(sold, F.col("sell_price"))).alias("revenue"),
        )

    days = job.maintain("store_day_revenue", ["store_id", "d"], day_revenue).where(F.col("units").isNotNull())
    return days.join(weeks, on="d", how="left").groupBy("store_id", "wm_yr_wk").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum("unpriced_units"), F.lit(0)).cast("bigint").alias("unpriced_units"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def stream_hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records and units per clock hour of arrival; nothing is dropped as late."""
    job = _job(spark, folder, "stream_hourly_arrivals")
    stream = feed_source(spark, job.feed_path).dropDuplicates(["record_id"])
    hourly = stream.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("unit_sales").alias("units")
    )
    target = job.path("hourly")

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(
        spark,
        hourly.writeStream.outputMode("complete").foreachBatch(snapshot)
        .option("checkpointLocation", job.path("_checkpoints/hourly"))
    )
    return spark.read.parquet(target).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("records").cast("bigint").alias("records"), F.col("units").cast("bigint").alias("units"),
    )


def stream_watermarked_day_totals(spark: SparkSession, folder: str, lateness_hours: int = 48) -> DataFrame:
    """Store-day totals that close ``lateness_hours`` after the day ends.

    A record received after its day closed is dropped.  Of several records of
    an item on a day, the latest received in time counts, so a correction
    replaces the value before it; ``records`` is the number of items.  The
    watermark trails the latest day's end by the same bound, so each store-day
    is emitted once, in append mode, and its state is freed.
    """
    base = folder.rstrip("/")
    job = _job(spark, folder, "stream_watermarked_day_totals")
    calendar = spark.read.parquet(f"{base}/{CALENDAR}.parquet").select("d", "date")
    stream = feed_source(spark, job.feed_path)
    day_end = F.date_add(F.col("date"), 1).cast("timestamp_ntz")
    bound = F.expr(f"INTERVAL {lateness_hours} HOURS")
    timed = (
        stream.join(F.broadcast(calendar), on="d", how="inner")
        .where(F.col("received_at") <= day_end + bound)
        # Watermarks need a session-zone timestamp; the output converts back.
        .withColumn("day_end", day_end.cast("timestamp"))
        .withColumn("store_id", normalise_store(F.col("store_id")))
        .withWatermark("day_end", f"{lateness_hours} hours")
    )
    current = timed.groupBy("store_id", "item_id", "d", "day_end").agg(
        F.max(F.struct("received_at", "record_id", "unit_sales")).alias("latest")
    )
    totals = current.groupBy("store_id", "d", "day_end").agg(
        F.count(F.lit(1)).alias("records"), F.sum("latest.unit_sales").alias("units")
    )
    target = job.path("day_totals")
    _run(
        spark,
        totals.writeStream.outputMode("append").format("parquet")
        .option("path", target)
        .option("checkpointLocation", job.path("_checkpoints/day_totals"))
    )
    return spark.read.parquet(target).select(
        "store_id", "d", (F.col("day_end").cast("timestamp_ntz") + bound).alias("closes_at"), F.col("records").cast("bigint").alias("records"),
        F.col("units").cast("bigint").alias("units"),
    )


# DuckDB statements of the final results over the whole feed.
_CURRENT = """
WITH rec AS (
  SELECT DISTINCT record_id, item_id, upper(trim(store_id, ' ')) AS store_id, d, unit_sales, received_at
  FROM unit_sales_feed
), cur AS (
  SELECT item_id, store_id, d, arg_max(unit_sales, struct_pack(r := received_at, i := record_id)) AS unit_sales
  FROM rec GROUP BY item_id, store_id, d
)
"""

STREAM_FEED_INGEST_SQL = _CURRENT + "SELECT record_id, item_id, store_id, d, unit_sales, received_at FROM rec"

STREAM_STORE_DAILY_UNITS_SQL = _CURRENT + """
SELECT store_id, d, CAST(sum(unit_sales) AS BIGINT) AS units, count(*) FILTER (WHERE unit_sales > 0) AS items
FROM cur GROUP BY store_id, d
"""

STREAM_HOURLY_ARRIVALS_SQL = _CURRENT + """
SELECT date_trunc('hour', received_at) AS window_start,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS records, CAST(sum(unit_sales) AS BIGINT) AS units
FROM rec GROUP BY 1, 2
"""

STREAM_STORE_WEEK_REVENUE_SQL = _CURRENT + """
, wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
         WHERE sell_price IS NOT NULL GROUP BY ALL)
SELECT c.store_id, k.wm_yr_wk, CAST(sum(c.unit_sales) AS BIGINT) AS units,
       CAST(coalesce(sum(c.unit_sales) FILTER (WHERE p.price IS NULL), 0) AS BIGINT) AS unpriced_units,
       CAST(sum(c.unit_sales * CAST(p.price AS DECIMAL(18, 4))) AS DOUBLE) AS revenue
FROM cur c LEFT JOIN trade_calendar k ON k.d = c.d
LEFT JOIN wp p ON p.store_id = c.store_id AND p.item_id = c.item_id AND p.wm_yr_wk = k.wm_yr_wk
WHERE c.unit_sales > 0 GROUP BY c.store_id, k.wm_yr_wk
"""

STREAM_TOP_ITEMS_PER_STORE_SQL = _CURRENT + """
SELECT store_id, item_id, units, CAST(r AS INT) AS item_rank FROM (
  SELECT store_id, item_id, CAST(sum(unit_sales) AS BIGINT) AS units,
         rank() OVER (PARTITION BY store_id ORDER BY sum(unit_sales) DESC) AS r
  FROM cur GROUP BY store_id, item_id HAVING count(unit_sales) > 0
) WHERE r <= 2
"""
