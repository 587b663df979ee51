"""Trading calendar operators.

Week codes come from the calendar, never from day arithmetic: weeks run
Saturday to Friday and the code ``1YYWW`` is opaque apart from its order.
The calendar has one row per trading day, so it is small and bounded by
the number of days; joins broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.days import day_label, day_number


def calendar_day_week(calendar: DataFrame) -> DataFrame:
    """Reduce the calendar to ``(week, day)``; rows are not deduplicated."""
    return calendar.select(F.col("wm_yr_wk").alias("week"), F.col("d").alias("day"))


def day_calendar(calendar: DataFrame, *columns: str) -> DataFrame:
    """Calendar keyed by day number, with the requested calendar columns.

    Labels that are not canonical ``d_N`` get no number and drop out.
    """
    return calendar.select(day_number(F.col("d")).alias("day_no"), *columns).where(
        F.col("day_no").isNotNull()
    )


def cutoff_week(calendar_day_week: DataFrame, n: int) -> int:
    """Week code of day ``n`` (the bound that prunes a first-N-days report).

    An equality lookup on the label, not a maximum over days.  If the label
    occurs more than once, the largest week wins; if it is missing, a
    ``ValueError`` names the day.  Only one number reaches the driver.
    """
    if n < 1:
        raise ValueError(f"the number of days must be at least 1, got {n}")
    label = day_label(n)
    week = (
        calendar_day_week.where(F.col("day") == F.lit(label))
        .agg(F.max("week").alias("week"))
        .first()["week"]
    )
    if week is None:
        raise ValueError(f"day {label} is not in the calendar")
    return int(week)


def cutoff_week_table(calendar: DataFrame, n: int) -> DataFrame:
    """One row ``(day, week)`` for day ``n``; fails naming a missing day."""
    cal = calendar_day_week(calendar)
    week = cutoff_week(cal, n)
    spark = calendar.sparkSession
    return spark.createDataFrame([(day_label(n), week)], "day string, week int")


def until_week(df: DataFrame, max_week: int, column: str = "week") -> DataFrame:
    """Keep rows whose week is at or before ``max_week`` (inclusive)."""
    return df.where(F.col(column) <= F.lit(max_week))


def attach_week(sales: DataFrame, calendar_day_week: DataFrame) -> DataFrame:
    """Left join long sales to the calendar on ``day``; unmatched get a null week.

    Emits ``day`` first, then the sales columns, then ``week``.
    """
    return sales.join(F.broadcast(calendar_day_week), on="day", how="left")
