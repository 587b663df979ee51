"""The daily sales feed: redeliveries, corrections and the current record.

Deliveries with the same ``record_id`` are copies of one record.  A key is
``(item_id, normalised store_id, d)``; its current record is the one with
the latest ``received_at``, ties to the larger ``record_id``.  Picking the
maximum of a ``(received_at, record_id, ...)`` struct is associative, so
Spark combines it map-side and a hot key never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalise_store

FEED_KEY = ["item_id", "store_id", "d"]


def normalised(feed: DataFrame) -> DataFrame:
    """The feed with ``store_id`` trimmed and upper-cased."""
    return feed.withColumn("store_id", normalise_store(F.col("store_id")))


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``record_id`` (copies are identical), store normalised."""
    return normalised(feed).dropDuplicates(["record_id"])


def current_records(feed: DataFrame, with_versions: bool = True) -> DataFrame:
    """The current record of every key, with the number of its distinct records."""
    rec = normalised(feed)
    latest = F.max(F.struct("received_at", "record_id", "unit_sales")).alias("cur")
    aggs = [latest]
    if with_versions:
        aggs.append(F.count_distinct("record_id").cast("int").alias("versions"))
    cur = rec.groupBy(*FEED_KEY).agg(*aggs)
    cols = [
        *FEED_KEY,
        F.col("cur.unit_sales").alias("unit_sales"),
        F.col("cur.record_id").alias("record_id"),
        F.col("cur.received_at").alias("received_at"),
    ]
    if with_versions:
        cols.append("versions")
    return cur.select(*cols)


def latest_per_key(records: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Reduce rows of ``(keys, unit_sales, record_id, received_at)`` to the latest per key."""
    latest = F.max(F.struct("received_at", "record_id", "unit_sales")).alias("cur")
    return records.groupBy(*keys).agg(latest).select(
        *keys,
        F.col("cur.unit_sales").alias("unit_sales"),
        F.col("cur.record_id").alias("record_id"),
        F.col("cur.received_at").alias("received_at"),
    )
