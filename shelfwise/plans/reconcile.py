"""Forecasts of the chain, its stores, their departments and items that add up.

Each level has a forecast of its own, and these disagree.  The reconciled values
add up and stray as little as possible from all of them: the squared difference of
every series counts in inverse proportion to its usual demand.  As series nest and
their usual demands add up, the best values follow from sums up the hierarchy and
shares down again, without solving one large system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.days import day_columns
from shelfwise.operators.series import croston, pair_series
from shelfwise.operators.wide import PAIR
from shelfwise.sources.tables import RetailTables
from shelfwise.sources.workspace import work_dir

HORIZON = 28
# Same weekdays that the forecast of a store, a department or the chain averages.
WEEKS = 4


def coherent_forecast(daily_units: DataFrame, horizon: int = HORIZON, alpha: float = 0.1) -> DataFrame:
    """``base`` and reconciled ``forecast`` per series and day after the history.

    An item's own forecast in a store is its Croston rate, 0 if it never sold; that of
    the levels above is the mean of the last ``WEEKS`` equal weekdays.  Both repeat weekly,
    so one week is reconciled.  Series without a usual demand get 0.
    """
    last = len(day_columns(daily_units))
    demand = croston(F.col("series"), alpha)
    departments = daily_units.groupBy(*PAIR).agg(F.min("dept_id").alias("dept_id"))
    recent = F.slice("series", last - 7 * WEEKS + 1, 7 * WEEKS)
    on_weekday = lambda r: F.array(*[F.coalesce(F.col("recent")[r + 7 * week], F.lit(0)) for week in range(WEEKS)])
    mean = lambda r: F.aggregate(on_weekday(r), F.lit(0).cast("bigint"), lambda total, y: total + y) / WEEKS
    pairs = (
        pair_series(daily_units).select(*PAIR, recent.alias("recent"), F.coalesce(demand["size"] / demand["interval"], F.lit(0.0)).alias("usual"))
        .join(departments, PAIR).select(*PAIR, "dept_id", "usual", F.array(*[mean(r) for r in range(7)]).alias("week"))
    )
    out = work_dir(daily_units.sparkSession, "coherent_forecast")
    pairs.write.parquet(out)  # every level starts from it
    items = daily_units.sparkSession.read.parquet(out).select(*PAIR, "dept_id", "usual", F.posexplode("week").alias("weekday", "units"))

    # Up: ``best`` is what a series and all below it would choose, ``below`` the sum of that over the parts of a series.
    summed = [F.sum("base").alias("base"), F.sum("usual").alias("usual"), F.sum(F.when(F.col("usual") > 0, F.col("best"))).alias("below")]
    chosen = lambda levels: (levels * F.col("below") + F.col("base")) / (levels + 1)
    ranges = items.groupBy("store_id", "dept_id", "weekday").agg(F.sum("units").alias("base"), F.sum("usual").alias("usual")).withColumn("below", F.col("usual")).withColumn("best", chosen(1))
    stores = ranges.groupBy("store_id", "weekday").agg(*summed).withColumn("best", chosen(2))
    chain = stores.groupBy("weekday").agg(*summed).withColumn("forecast", chosen(3))

    # Down: what a series has more than its parts would choose is shared out by their usual demand.
    def shared(parts: DataFrame, whole: DataFrame, keys: list[str]) -> DataFrame:
        above = whole.select(*keys, (F.col("forecast") - F.col("below")).alias("more"), F.col("usual").alias("all_usual"))
        # One row for each weekday and store or department at most.
        return parts.join(F.broadcast(above), keys).withColumn("forecast", F.when(F.col("usual") > 0, F.col("best") + F.col("more") * F.col("usual") / F.col("all_usual"))).drop("more", "all_usual")

    stores = shared(stores, chain, ["weekday"])
    ranges = shared(ranges, stores, ["store_id", "weekday"])
    items = shared(items.withColumn("best", F.col("usual")).withColumn("base", F.col("usual")), ranges, ["store_id", "dept_id", "weekday"])

    levels = {1: (chain, []), 3: (stores, ["store_id"]), 9: (ranges, ["store_id", "dept_id"]), 12: (items, ["store_id", "item_id"])}
    found = None
    for level, (series, own) in levels.items():
        rows = series.select(
            F.lit(level).alias("level"), *[(F.col(c) if c in own else F.lit(None).cast("string")).alias(c) for c in ("store_id", "dept_id", "item_id")],
            F.explode(F.sequence(F.col("weekday") + last + 1, F.lit(last + horizon), F.lit(7))).alias("day_no"), "base",
            F.when(F.col("usual") > 0, F.col("forecast")).otherwise(0.0).alias("forecast"))
        found = rows if found is None else found.unionByName(rows)
    return found.select("level", "store_id", "dept_id", "item_id", F.concat(F.lit("d_"), "day_no").alias("d"), F.col("base").cast("double").alias("base"), "forecast")


def coherent_forecast_28_days(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the 28 days after the history that add up from items to the chain."""
    return coherent_forecast(RetailTables(spark, folder).daily_units)
