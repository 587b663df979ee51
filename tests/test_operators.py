"""Unit tests of the operators on small tables built here."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.calendar import attach_week, calendar_day_week, cutoff_week, until_week
from shelfwise.operators.revenue import attach_price, line_revenue, positive_sales, store_revenue, weekly_prices
from shelfwise.operators.wide import drop_columns, first_n_days, row_unit_totals, unpivot_days
from shelfwise.sources.csv import overwrite_csv_with_header, read_csv_with_header, read_typed


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_unpivot_keeps_repeated_rows_returns_and_nulls(spark):
    rope = ("ROPE_7", "NE_4", -6, None, 0)
    wide = spark.createDataFrame([rope, rope], "item_id string, store_id string, d_1 int, d_2 int, d_3 int")
    long = unpivot_days(wide)
    assert long.columns == ["item_id", "store_id", "day", "unit_sales"]
    seen = [(r.day, r.unit_sales) for r in long.collect()]
    assert sorted(seen, key=str) == sorted(2 * [("d_1", -6), ("d_2", None), ("d_3", 0)], key=str)


def test_unpivot_keeps_every_day_in_number_order(spark):
    cols = ", ".join(f"d_{i} int" for i in range(1, 12))
    wide = spark.createDataFrame([tuple(range(11))], cols)
    long = unpivot_days(wide, keys=[], label="day", number="day_no")
    assert [r["day_no"] for r in long.collect()] == list(range(1, 12))
    assert long.where(F.col("day") == "d_10").first()["unit_sales"] == 9


def test_missing_day_column_is_named(spark):
    wide = spark.createDataFrame([("A", "S1", 1, 2)], "item_id string, store_id string, d_1 int, d_3 int")
    with pytest.raises(ValueError, match="d_2"):
        first_n_days(wide, 3)
    with pytest.raises(ValueError):
        first_n_days(wide, 0)


def test_dropped_columns_leave_order_and_rows_alone(spark):
    wide = spark.createDataFrame([("x_validation", "SNACK_1", None, "AZ_2", 7), ("x_validation", "SNACK_1", None, "AZ_2", 7)],
                                 "id string, item_id string, state_id string, store_id string, d_1 int")
    kept = drop_columns(wide, ["state_id", "id", "dept_id"])
    assert kept.columns == ["item_id", "store_id", "d_1"] and rows(kept) == [("SNACK_1", "AZ_2", 7)] * 2


def test_returns_and_missing_days_are_no_sales(spark):
    lines = spark.createDataFrame([("tea", "d_3", -6), ("tea", "d_4", 1), ("rice", "d_3", None), ("rice", "d_5", 0), ("rice", "d_6", 2_000_000_000)],
                                  "item_id string, day string, unit_sales int")
    assert {r[:2] for r in rows(positive_sales(lines))} == {("tea", "d_4"), ("rice", "d_6")}


def test_cutoff_follows_the_day_number_and_keeps_its_whole_week(spark):
    # d_10 sorts before d_9 as text; d_8 to d_10 share a week.
    days = [(11552 if i < 8 else 11601, f"d_{i}") for i in range(10, 6, -1)]
    weeks = calendar_day_week(spark.createDataFrame(days, "wm_yr_wk int, d string"))
    assert weeks.columns == ["week", "day"]
    assert (cutoff_week(weeks, 7), cutoff_week(weeks, 10)) == (11552, 11601)
    assert until_week(weeks, 11552).count() == 1 and until_week(weeks, 11601).count() == 4
    for unknown in (0, 11):
        with pytest.raises(ValueError):
            cutoff_week(weeks, unknown)


def test_cutoff_takes_largest_of_repeated_day(spark):
    cal = spark.createDataFrame([(11101, "d_1"), (11105, "d_1")], "week int, day string")
    assert cutoff_week(cal, 1) == 11105


def test_attach_week_keeps_copies_and_days_without_a_week(spark):
    lines = [("d_1900", "LAMP", "UT_2", 12)] * 2 + [(None, "LAMP", "UT_2", 5), ("d_1", "SOAP", "UT_2", 1)]
    sales = spark.createDataFrame(lines, "day string, item_id string, store_id string, unit_sales int")
    weeks = spark.createDataFrame([(12110, "d_1900"), (12110, "d_1901")], "week int, day string")
    found = attach_week(sales, weeks).groupBy("week").sum("unit_sales").collect()
    assert {tuple(r) for r in found} == {(12110, 24), (None, 6)}


def test_every_price_of_a_week_counts_and_missing_ones_leave_null(spark):
    lines = [("d_40", "TEA", "CO_1", 10, 11606), ("d_41", "TEA", "CO_1", 2, 11607), ("d_40", "TEA", "CO_9", 7, 11606)]
    sales = spark.createDataFrame(lines, "day string, item_id string, store_id string, unit_sales int, week int")
    prices = spark.createDataFrame([("CO_1", "TEA", 11606, 0.25), ("CO_1", "TEA", 11606, 0.75), ("CO_1", "TEA", 11607, None)],
                                   "store_id string, item_id string, wm_yr_wk int, sell_price double")
    priced = line_revenue(attach_price(sales, weekly_prices(prices)))
    assert sorted((r.store_id, r.week, r.total_price or 0) for r in priced.collect()) == [
        ("CO_1", 11606, 2.5), ("CO_1", 11606, 7.5), ("CO_1", 11607, 0), ("CO_9", 11606, 0)]
    assert {tuple(r) for r in store_revenue(priced).collect()} == {("CO_1", 10.0), ("CO_9", None)}


def test_row_totals_stop_at_n_and_do_not_overflow(spark):
    big = 2_000_000_000
    wide = spark.createDataFrame([("much", "AZ_1", big, big, -1), ("back", "AZ_1", -8, 3, 99), ("gap", "AZ_1", 6, None, 2)],
                                 "item_id string, store_id string, d_1 int, d_2 int, d_3 int")
    totals = {r.item_id: r.sum_n_days_item_sales for r in row_unit_totals(wide, 2).collect()}
    assert totals == {"much": 2 * big, "back": -5, "gap": None}


def test_csv_keeps_awkward_values(spark, tmp_path):
    # Quotes, commas, outer spaces, a null and an empty text, which comes back as a null.
    report = [(3, ' said "no", twice ', 0.5), (1, "a,b;c", None), (2, None, -1e-7), (4, "", 12.0)]
    path = str(tmp_path / "report")
    overwrite_csv_with_header(spark.createDataFrame([(9, "old", 9.0)], "rank int, note string, share double"), path)
    overwrite_csv_with_header(spark.createDataFrame(report, "rank int, note string, share double"), path, sort_by=["rank"])
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_typed(spark, path, {"share": "double", "note": "string", "rank": "int"})
    assert back.columns == ["share", "note", "rank"]
    assert [(r.rank, r.note, r.share) for r in back.collect()] == sorted((rank, note or None, share) for rank, note, share in report)
