"""Draw the documents most like a target text collection: importance weights, random keys and an exact distributed ranking.

Word features are hashed into buckets, and each bucket's gain tells how much more
frequent it is in the target than in the corpus.  A document's score is the sum of
its gains plus Gumbel noise fixed by its id, so the highest scores are a sample
without replacement that follows the target's distribution.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import stored

N_BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Runs and segments of the ranking; each run gives as many samples as there are segments.
MAX_SEGMENTS = 1000

# ASCII letters in lower case, digits and all bytes beyond ASCII make up words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text`` in UTF-8; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def feature_buckets(own: list[bytes], max_run: int = 1, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to ``max_run`` consecutive words, repeats included."""
    runs = chain(own, *(map(b" ".join, zip(*(own[i:] for i in range(n)))) for n in range(2, max_run + 1)))
    return np.fromiter(map(crc32, runs), np.uint32) % np.uint32(n_buckets)


def bucket_counts(texts: DataFrame, text_col: str = "text", max_run: int = 1, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; only these ``n_buckets`` sums reach the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = feature_buckets(words(text.as_py()), max_run, n_buckets)
                if len(found) < n_buckets:
                    np.add.at(total, found, 1)
                else:
                    total += np.bincount(found, minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    in_target, in_corpus, n = float(target.sum()) + len(target), float(corpus.sum()) + len(corpus), len(corpus)
    return np.fromiter((math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for t, s in zip(target.tolist(), corpus.tolist())), np.int64, n)


def with_scores(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", max_run: int = 1, seed: int = SEED) -> DataFrame:
    """``(id, n_words, n_features, weight, score)`` of every row.

    Rows of equal ids have equal noise; a null id counts as an empty one.
    """
    fields = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                own = words(text.as_py())
                buckets = feature_buckets(own, max_run, len(gains))
                found.append((len(own), len(buckets), int(gains[buckets].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighted = fields.mapInArrow(weighed, f"id {fields.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    return weighted.withColumn("score", F.col("weight") + noise)


def with_ranks(scored: DataFrame, min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """Add ``rank`` to ``scored (id, n_words, score, ...)``: 1, 2, 3 ... for the drawn rows, null for all others.

    Of the rows with ``min_words`` at least, ``percent`` in a hundred are drawn,
    highest scores first, ties to the smaller id, rows without an id last.

    The order comes from parallel sorting by regular sampling.  Rows are sorted
    in runs; samples at regular places of all runs give splitters, which cut every
    run into segments.  Equal segments of all runs are exchanged and merged, and
    the sizes of the segments before give the first rank of each.  A row's place in
    its run is part of its sort key, so any number of equal rows is split too.
    Segments past the last drawn row aren't exchanged.
    """
    spark = scored.sparkSession
    n_segments = min(MAX_SEGMENTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col("late"), F.desc("score"), F.asc_nulls_last("id")]
    runs = stored(scored.withColumn("late", F.col("n_words") < min_words).repartition(n_segments).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "sorted_runs")

    # monotonically_increasing_id holds the run above bit 33 and the place in it below.
    run, nth = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = runs.groupBy(run.alias("run")).agg(F.count("*").alias("size"), F.count_if(~F.col("late")).alias("eligible"))
    regular = (nth * n_segments) % F.col("size") < n_segments
    samples = runs.withColumn("run", run).join(F.broadcast(sizes), "run").where(regular & (nth > 0))
    in_order = samples.withColumn("nth", F.row_number().over(Window.orderBy(*order, "place")))  # n_segments squared rows at most
    splitters = [_sort_key(*row) for row in in_order.where(F.col("nth") % n_segments == 0).orderBy("nth").select("late", "score", "id", "place").collect()]

    @F.arrow_udf("int")
    def segment_of(late: pa.Array, score: pa.Array, ids: pa.Array, place: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (late, score, ids, place)))
        return pa.array([bisect_right(splitters, _sort_key(*row)) for row in rows], pa.int32())

    cut = runs.withColumn("segment", segment_of("late", "score", "id", "place"))
    before, starts, eligible = 0, [], 0
    for segment, size, wanted in cut.groupBy("segment").agg(F.count("*"), F.count_if(~F.col("late"))).orderBy("segment").collect():
        starts.append((segment, before))
        before, eligible = before + size, eligible + wanted
    n_drawn = percent * eligible // 100
    first_ranks = spark.createDataFrame(starts, "segment int, before long")
    placed = cut.join(F.broadcast(first_ranks), "segment")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order, "place"))
    merged = placed.where(F.col("before") < n_drawn).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = placed.where(F.col("before") >= n_drawn).withColumn("rank", F.lit(None).cast("long"))
    return merged.unionByName(rest).select(*scored.columns, "rank")


def _sort_key(late: bool, score: int, own_id: object, place: int) -> tuple:
    return late, -score, own_id is None, own_id if own_id is not None else 0, place


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text", max_run: int = 1,
             n_buckets: int = N_BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``(id, n_words, n_features, weight, score, rank)`` of every row of ``docs``; rows with a rank are the sample.

    Null and empty texts have no features, weight 0 and no rank.  Repeated rows
    are ranked one by one.  Empty tables give no rows, and an empty target
    prefers words that the corpus seldom has.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(target, target_text_col, max_run, n_buckets), bucket_counts(docs, text_col, max_run, n_buckets))
    return with_ranks(with_scores(docs, gains, id_col, text_col, max_run, seed), min_words, percent).withColumnRenamed("id", id_col)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of the tenth that is drawn."""
    found = resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
