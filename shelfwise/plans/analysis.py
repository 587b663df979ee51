"""Cross-series analysis: store correlations, conflicting ids, demand profiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.days import day_columns
from shelfwise.operators.calendar import day_calendar
from shelfwise.operators.wide import daily_units_by, unpivot_days
from shelfwise.plans.quality import with_row_digest
from shelfwise.sources.tables import RetailTables
from shelfwise.sources.workspace import work_dir

_MOMENTS = "a int, b int, n long, sx long, sy long, sxx long, syy long, sxy long"


def _pair_moments_fn():
    """The per-partition co-moment step, built as a closure so it ships by value to workers."""

    def _pair_moments(batches):
        """Per partition of days: co-moments of every store pair over days both report.

        Each input row is one day with the store values (missing ones as 0)
        and the marks of those present; the output is one row per store pair
        for the whole partition, so the rows emitted are bounded by stores
        squared, not by days.
        """
        acc = None
        size = None
        for pdf in batches:
            if pdf.empty:
                continue
            vals = np.stack(pdf["values"])
            mask = np.stack(pdf["present"])
            if acc is None:
                size = vals.shape[1]
                acc = {k: np.zeros((size, size), dtype=np.int64) for k in ("n", "sx", "sy", "sxx", "syy", "sxy")}
            acc["n"] += mask.T @ mask
            acc["sx"] += (vals).T @ mask
            acc["sy"] += mask.T @ vals
            acc["sxx"] += (vals * vals).T @ mask
            acc["syy"] += mask.T @ (vals * vals)
            acc["sxy"] += vals.T @ vals
        if acc is None:
            return
        a, b = np.triu_indices(size, k=1)
        yield pd.DataFrame({"a": a.astype(np.int32), "b": b.astype(np.int32), **{k: acc[k][a, b] for k in acc}})

    return _pair_moments


def store_daily_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the daily unit series of every pair of stores.

    Store-day sums are reduced with partial aggregation; each day then
    becomes one vector of store values, and co-moments of all store pairs
    are accumulated per partition of days (exact integer sums) and merged
    per pair.  Only days on which both stores have a value count.
    """
    du = RetailTables(spark, folder).daily_units
    daily = daily_units_by(du, ["store_id"])
    # One row per store: small enough to number in one task and to broadcast.
    stores = du.select("store_id").distinct()
    index = stores.withColumn("idx", (F.row_number().over(Window.orderBy("store_id")) - 1).cast("int"))
    indexed = daily.join(F.broadcast(index), on="store_id", how="inner")
    # Vector of store values per day, position = store index.
    vectors = indexed.groupBy("day_no").agg(F.map_from_entries(F.collect_list(F.struct("idx", "units"))).alias("m"))
    # The number of stores (fixed for the chain) is the one value read back.
    size = index.count()
    units = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.col("m")[i])
    dense = vectors.select(
        F.transform(units, lambda u: F.coalesce(u, F.lit(0)).cast("bigint")).alias("values"),
        F.transform(units, lambda u: u.isNotNull().cast("bigint")).alias("present"),
    )
    moments = dense.mapInPandas(_pair_moments_fn(), _MOMENTS).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )
    a_name = index.select(F.col("idx").alias("a"), F.col("store_id").alias("store_a"))
    b_name = index.select(F.col("idx").alias("b"), F.col("store_id").alias("store_b"))
    named = moments.join(F.broadcast(a_name), "a").join(F.broadcast(b_name), "b")
    n = F.col("n").cast("double")
    cov = n * F.col("sxy").cast("double") - F.col("sx").cast("double") * F.col("sy").cast("double")
    vx = n * F.col("sxx").cast("double") - F.col("sx").cast("double") ** 2
    vy = n * F.col("syy").cast("double") - F.col("sy").cast("double") ** 2
    corr = F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return named.select("store_a", "store_b", F.col("n").cast("int").alias("days"), corr.alias("correlation"))


def conflicting_ids_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids issued on two or more distinct rows, and on how many days the rows differ.

    The conflicts are found on row digests and written first, so Spark knows
    their size when it plans to fetch the full rows: a short list goes to the
    history, and only the rows of those ids are ever shuffled at full width.
    """
    du = RetailTables(spark, folder).daily_units
    versions = with_row_digest(du).groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n"))
    target = work_dir(spark, "conflicting_ids")
    versions.groupBy("id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")).where(
        F.col("versions") >= 2
    ).write.parquet(target)
    conflicted = spark.read.parquet(target)
    rows = du.select("id", F.array(*day_columns(du)).alias("days")).join(conflicted.select("id"), on="id", how="left_semi")
    long = rows.select("id", F.posexplode("days").alias("pos", "v"))
    per_day = long.groupBy("id", "pos").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.count_if(F.col("v").isNull()).alias("nulls"), F.count(F.lit(1)).alias("k"),
    )
    differs = (F.col("lo") != F.col("hi")) | ((F.col("nulls") > 0) & (F.col("nulls") < F.col("k")))
    diff_days = per_day.groupBy("id").agg(F.count_if(differs).cast("int").alias("differing_days"))
    return conflicted.join(diff_days, on="id", how="left").select(
        "id", F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"),
        F.coalesce(F.col("differing_days"), F.lit(0)).alias("differing_days"),
    )


WEEKDAYS = 7


def weekday_profiles(daily_units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per pair with positive net units: share of units on each weekday (Saturday first)."""
    long = unpivot_days(daily_units, ["store_id", "item_id"], value="u", label=None, number="day_no")
    cal = F.broadcast(day_calendar(calendar, "wday"))
    per = long.join(cal, on="day_no", how="inner").groupBy("store_id", "item_id").agg(
        *[F.sum(F.when(F.col("wday") == w, F.col("u"))).alias(f"w{w}") for w in range(1, WEEKDAYS + 1)]
    )
    parts = [F.coalesce(F.col(f"w{w}"), F.lit(0)).cast("double") for w in range(1, WEEKDAYS + 1)]
    total = sum(parts[1:], parts[0])
    return per.select("store_id", "item_id", F.array(*parts).alias("raw"), total.alias("total")).where(
        F.col("total") > 0
    ).select("store_id", "item_id", F.transform("raw", lambda x: x / F.col("total")).alias("profile"))


def _nearest(centers: list[list[float]]):
    """Column expression: index of the nearest center to ``profile``."""
    dists = []
    for k, c in enumerate(centers):
        d = None
        for j, cj in enumerate(c):
            term = (F.col("profile")[j] - F.lit(float(cj))) ** 2
            d = term if d is None else d + term
        dists.append(F.struct(d.alias("d"), F.lit(k).alias("k")))
    return F.least(*dists)["k"]


def kmeans_profiles(profiles: DataFrame, k: int = 8, seed: int = 7, fit_rounds: int = 10_000) -> DataFrame:
    """Lloyd's algorithm until the assignment is a fixed point.

    Spark ML's k-means picks the centers and moves them until they rest, which
    takes more rounds the more points there are.  As it rounds distances, Lloyd
    rounds then run as DataFrame jobs until no point changes cluster, with each
    center the mean of its members.  Every round brings the points nearer to
    their centers, so the rounds end.  Only the ``k`` centers reach the driver.
    Points are checkpointed once so every round reads them without recomputation.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    points = profiles.checkpoint()
    vec = points.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=fit_rounds, tol=1e-12, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = points.withColumn("cluster", _nearest(centers).cast("int"))
        means = assigned.groupBy("cluster").agg(
            *[F.avg(F.col("profile")[j]).alias(f"c{j}") for j in range(WEEKDAYS)]
        ).collect()
        new = [list(c) for c in centers]
        for row in means:
            new[row["cluster"]] = [row[f"c{j}"] for j in range(WEEKDAYS)]
        if len(means) < k:
            # Re-seed an empty cluster with a randomly drawn point.
            pick = assigned.select("profile").orderBy(F.rand(seed)).first()["profile"]
            for c in range(k):
                if c not in {r["cluster"] for r in means}:
                    new[c] = list(pick)
        moved = max(abs(a - b) for ca, cb in zip(new, centers) for a, b in zip(ca, cb))
        if moved < 1e-12 and len(means) == k:
            return assigned.select("store_id", "item_id", "cluster")
        centers = new


def kmeans_demand_profiles(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Eight clusters of item-store series by their weekday sales shape."""
    t = RetailTables(spark, folder)
    work_dir(spark, "kmeans")
    return kmeans_profiles(weekday_profiles(t.daily_units, t.calendar), k)


# DuckDB statements of these reports over the same tables.
STORE_DAILY_CORRELATION_SQL = """
WITH s AS (
  SELECT store_id, d, sum(u) AS units
  FROM daily_units UNPIVOT INCLUDE NULLS (u FOR d IN (COLUMNS('^d_[0-9]+$'))) GROUP BY ALL
), j AS (
  SELECT a.store_id AS store_a, b.store_id AS store_b, a.units AS x, b.units AS y
  FROM s a JOIN s b ON a.d = b.d AND a.store_id < b.store_id
  WHERE a.units IS NOT NULL AND b.units IS NOT NULL
)
SELECT store_a, store_b, CAST(count(*) AS INT) AS days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM j GROUP BY store_a, store_b
"""

CONFLICTING_IDS_REPORT_SQL = """
WITH rows_per AS (SELECT id, count(*) AS n FROM daily_units GROUP BY id),
dist AS (SELECT DISTINCT * FROM daily_units),
versions AS (SELECT id, count(*) AS v FROM dist GROUP BY id HAVING count(*) >= 2),
cells AS (
  SELECT id, d, u FROM (SELECT * FROM dist WHERE id IN (SELECT id FROM versions))
  UNPIVOT INCLUDE NULLS (u FOR d IN (COLUMNS('^d_[0-9]+$')))
),
diff AS (
  SELECT id, count(*) FILTER (WHERE min_u <> max_u OR (nulls > 0 AND nulls < k)) AS differing
  FROM (SELECT id, d, min(u) AS min_u, max(u) AS max_u, count(*) - count(u) AS nulls, count(*) AS k
        FROM cells GROUP BY id, d) GROUP BY id
)
SELECT v.id, r.n AS rows, v.v AS versions, CAST(coalesce(diff.differing, 0) AS INT) AS differing_days
FROM versions v JOIN rows_per r USING (id) LEFT JOIN diff USING (id)
"""
