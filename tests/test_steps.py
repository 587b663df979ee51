"""The single steps of the reports against SQL, over whole tables."""

import pytest

from shelfwise.plans import steps
from tests.helpers import data_folder, duck, rows_equal, spark_rows

STEPS = {
    steps.drop_columns: steps.DROP_COLUMNS_SQL,
    steps.first_n_days: steps.FIRST_N_DAYS_SQL,
    steps.positive_sales: steps.POSITIVE_SALES_SQL,
    steps.attach_week: steps.ATTACH_WEEK_SQL,
    steps.store_revenue: steps.STORE_REVENUE_SQL,
}


@pytest.mark.parametrize("step", STEPS, ids=lambda f: f.__name__)
def test_step_matches_sql(spark, step):
    folder = data_folder("sf0.001")
    found = step(spark, folder)
    expected = duck(folder).execute(f"SELECT {', '.join(found.columns)} FROM ({STEPS[step]})").fetchall()
    same, why = rows_equal(spark_rows(found), expected)
    assert same, why


def test_top_stores_rank_the_whole_history(spark):
    folder = data_folder("sf0.001")
    expected = duck(folder).execute(f"SELECT store_id, store_revenue, rank() OVER (ORDER BY store_revenue DESC NULLS LAST) AS r FROM ({steps.STORE_REVENUE_SQL}) QUALIFY r <= 5").fetchall()
    same, why = rows_equal(spark_rows(steps.top_n_global(spark, folder)), expected)
    assert same, why


def test_stores_with_equal_revenue_tie(spark, tmp_path):
    # As doubles, 0.1 + 0.2 is more than 0.3 and would take the first place alone.
    sales = [("a", "AZ_1", 1), ("b", "AZ_1", 1), ("c", "CO_1", 1), ("c", "NM_1", 2)]
    prices = [("AZ_1", "a", 11601, 0.1), ("AZ_1", "b", 11601, 0.2), ("CO_1", "c", 11601, 0.3), ("NM_1", "c", 11601, 0.05)]
    spark.createDataFrame(sales, "item_id string, store_id string, d_1 int").write.parquet(f"{tmp_path}/daily_units.parquet")
    spark.createDataFrame([("d_1", 11601)], "d string, wm_yr_wk int").write.parquet(f"{tmp_path}/trade_calendar.parquet")
    spark.createDataFrame(prices, "store_id string, item_id string, wm_yr_wk int, sell_price double").write.parquet(f"{tmp_path}/sell_prices.parquet")
    found = sorted(spark_rows(steps.top_n_global(spark, str(tmp_path))))
    assert found == [("AZ_1", 0.3, 1), ("CO_1", 0.3, 1), ("NM_1", 0.1, 3)]
