"""Demand quantiles: their order, a plain computation, and how many held-out days stay below them."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.days import day_columns
from shelfwise.plans.history import HIERARCHY_COLUMNS, hierarchy_units
from shelfwise.plans.quantiles import QUANTILES, demand_quantiles
from shelfwise.sources.tables import RetailTables
from tests.helpers import data_folder


def test_quantiles_cover_held_out_days(spark):
    daily_units = RetailTables(spark, data_folder("sf0.01")).daily_units
    last = len(day_columns(daily_units))
    found = demand_quantiles(daily_units.drop(*day_columns(daily_units, last - 27)))
    actual = hierarchy_units(daily_units, last - 27).withColumn("units", F.coalesce("units", F.lit(0)))
    same = F.col("a.d") == F.col("f.d")
    for c in ("level", *HIERARCHY_COLUMNS):
        same &= F.col(f"a.{c}").eqNullSafe(F.col(f"f.{c}"))
    joined = found.alias("f").join(actual.alias("a"), same)
    ordered = F.forall(F.sequence(F.lit(1), F.lit(8)), lambda i: F.array(*QUANTILES)[i] >= F.array(*QUANTILES)[i - 1])
    row = joined.agg(F.count("*").alias("n"), F.count_if(ordered & (F.col("q005") >= 0)).alias("ordered"),
                     *[F.avg((F.col("units") <= F.col(q)).cast("double")).alias(q) for q in QUANTILES]).first()
    assert row.n == row.ordered == found.count()
    # Many rare series stand at zero, so the lower quantiles cover more than their share.
    for q, p in QUANTILES.items():
        assert row[q] >= p - 0.04, (q, row[q])
    large = joined.where("f.level <= 5").agg(*[F.avg((F.col("units") <= F.col(q)).cast("double")).alias(q) for q in QUANTILES]).first()
    assert all(abs(large[q] - p) <= 0.12 for q, p in QUANTILES.items()), large


def test_quantiles_equal_a_plain_computation(spark):
    ys = [(7 * n * n) % 23 + (9 if n % 7 == 3 else 0) for n in range(90)]  # made-up units of one item
    columns = ", ".join(f"d_{n} int" for n in range(1, 91))
    wide = spark.createDataFrame([("AZ", "AZ_1", "C", "D", "i", *ys)], f"state_id string, store_id string, cat_id string, dept_id string, item_id string, {columns}")
    mean = lambda t: sum(ys[t - 28 - 7 * w] for w in range(4)) / 4
    errors = sorted((ys[t] - mean(t)) / math.sqrt(mean(t) + 1) for t in range(49, 90))
    rows = demand_quantiles(wide).where("level = 12").collect()
    assert len(rows) == 28
    for row in rows:
        m = mean(int(row.d[2:]) - 1)
        for q, p in QUANTILES.items():
            assert row[q] == pytest.approx(max(0.0, m + errors[math.ceil(p * len(errors)) - 1] * math.sqrt(m + 1)))
