"""How far demand may stray from its forecast: nine quantiles for every series of the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.days import day_columns
from shelfwise.plans.history import HIERARCHY_COLUMNS, hierarchy_series
from shelfwise.sources.tables import RetailTables

# The median and four central intervals of 50, 67, 95 and 99 percent, by column.
QUANTILES = {"q005": 0.005, "q025": 0.025, "q165": 0.165, "q250": 0.25, "q500": 0.5, "q750": 0.75, "q835": 0.835, "q975": 0.975, "q995": 0.995}
HORIZON = 28
# Same weekdays that the expected demand of a day averages.
WEEKS = 4
# Days of the history whose errors are learned from: a year of whole weeks.
SAMPLE_DAYS = 364


def demand_quantiles(daily_units: DataFrame, horizon: int = HORIZON, sample_days: int = SAMPLE_DAYS) -> DataFrame:
    """Quantiles of daily units for the ``horizon`` days after the history, one row per series and day.

    A day's expected demand is the mean of ``WEEKS`` equal weekdays, the latest of them
    ``horizon`` days earlier, so it is known in time for every day ahead.  The same rule is
    applied to the last ``sample_days`` days, or as many as the history allows.  Of their
    errors, scaled by the root of the expected demand, the one at a quantile's place has
    the least quantile loss there; it is added to the days ahead.  Quantiles never cross
    or fall below zero.  ``horizon`` is a whole number of weeks.

    A day whose values are all null counts as one without sales.
    """
    reach, last = horizon + 7 * (WEEKS - 1), len(day_columns(daily_units))
    if horizon % 7 or last <= reach:
        raise ValueError(f"quantiles need a horizon of whole weeks and more than {reach} days of history")
    first = max(1, last - sample_days - reach + 1)
    # At most sample_days + reach values for each series.
    series = hierarchy_series(daily_units, first).select(
        "level", *HIERARCHY_COLUMNS, F.transform("series", lambda y: F.coalesce(y, F.lit(0)).cast("double")).alias("y"))

    def expected(day):
        """The expected demand at a place in the series, counted from 0, which may lie up to ``horizon`` days after its end."""
        return F.greatest(sum(F.col("y")[day - horizon - 7 * week] for week in range(WEEKS)) / WEEKS, F.lit(0.0))

    n = last - first + 1
    scaled_error = lambda day: (F.col("y")[day] - expected(day)) / F.sqrt(expected(day) + 1)
    errors = series.withColumn("errors", F.sort_array(F.transform(F.sequence(F.lit(reach), F.lit(n - 1)), scaled_error)))
    ahead = errors.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))).withColumn("mean", expected(F.col("ahead") + n))
    place = lambda p: max(0, -int(-p * (n - reach) // 1) - 1)
    return ahead.select(
        "level", *HIERARCHY_COLUMNS, F.concat(F.lit("d_"), F.col("ahead") + last + 1).alias("d"),
        *[F.greatest(F.col("mean") + F.col("errors")[place(p)] * F.sqrt(F.col("mean") + 1), F.lit(0.0)).alias(name) for name, p in QUANTILES.items()],
    )


def forecast_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nine demand quantiles for every series of the hierarchy over the 28 days after the history."""
    return demand_quantiles(RetailTables(spark, folder).daily_units)
