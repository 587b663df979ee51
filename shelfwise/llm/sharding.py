"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import stored

N_SHARDS = 8


def balanced_shards(df: DataFrame, order_by: list[str], size: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (place in the shard, from 0).

    Rows are laid out in the order of ``order_by``.  Each range of rows knows
    its total, the totals of the ranges before it give its offset, and a row
    falls into the shard in whose equal part of all bytes its middle lies.  So
    shards are contiguous, and differ from the equal size by at most one row at
    each end.

    Sizes that are null count as zero; if all are zero, every row goes to shard
    0.  Null keys sort first, and rows equal in all of ``order_by`` take
    neighbouring slots in any order.  Columns named ``shard`` and ``slot`` are
    replaced.  The table is shuffled, so pass the columns that are needed.
    """
    spark = df.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = df.drop("shard", "slot")
    ranges = stored(
        kept.select(F.struct("*").alias("row"), *[F.col(c).alias(f"key{i}") for i, c in enumerate(order_by)],
                    F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("bytes"))
        .repartitionByRange(n_ranges, *[f"key{i}" for i in range(len(order_by))])
        .withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    # One row per range: a few thousand at most, as many as shuffle partitions.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("range").agg(F.sum("bytes").alias("sum"), F.count("*").alias("n"))
        .select("range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                F.sum("sum").over(Window.partitionBy()).alias("total"))
    )
    within = Window.partitionBy("range").orderBy(*[f"key{i}" for i in range(len(order_by))], "bytes")
    placed = (
        ranges.withColumn("end", F.sum("bytes").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "range")
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.col("bytes") / 2)
        .select("row", (F.col("rows_before") + F.col("nth")).alias("nth"),
                F.when(F.col("total") > 0, F.least(F.lit(n_shards - 1), F.floor(F.col("middle") * n_shards / F.col("total"))))
                .otherwise(0).cast("int").alias("shard"))
    )
    starts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select("row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among eight of equal bytes, in the order of ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    sized = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = balanced_shards(sized, ["doc_id", "text_crc32"], "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
