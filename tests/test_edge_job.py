"""End-to-end batch job on a small edge dataset written as CSV here.

The rows are made up for the test: two stores tie on revenue, one day is
negative, one is null, one sale has no price for its week, one store has no
prices, and one store sells only after the report window.
"""

import csv
import os

import pytest

from shelfwise.plans.job import ITEMS_REPORT, STORES_REPORT, SalesReportJob, typed_input_load
from shelfwise.plans.reports import top_stores_by_revenue
from tests.helpers import data_folder

WIDE = """id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2,d_3,d_4
A_S1,A,D,C,S1,X,2,0,1,9
B_S1,B,D,C,S1,X,1,1,1,0
C_S1,C,D,C,S1,X,0,1,0,0
A_S2,A,D,C,S2,X,4,-1,0,0
B_S2,B,D,C,S2,X,5,,1,0
A_S3,A,D,C,S3,X,1,0,0,0
B_S3,B,D,C,S3,X,0,0,3,0
A_S4,A,D,C,S4,X,7,0,0,0
A_S5,A,D,C,S5,X,0,0,0,8
"""
CALENDAR = """note,wm_yr_wk,d
x,11101,d_1
x,11101,d_2
x,11102,d_3
x,11103,d_4
"""
PRICES = """store_id,item_id,wm_yr_wk,sell_price
S1,A,11101,1.50
S1,A,11102,2.00
S1,A,11103,99.00
S1,B,11101,1.00
S1,B,11102,2.00
S1,C,11101,1.00
S2,A,11101,1.00
S2,B,11101,1.00
S2,B,11102,1.00
S3,A,11101,2.50
S3,B,11101,4.00
"""


def write_inputs(folder, calendar=CALENDAR):
    paths = {}
    for name, text in (("daily_units", WIDE), ("trade_calendar", calendar), ("sell_prices", PRICES)):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as fh:
            fh.write(text)
        paths[name] = path
    return paths


def read_report(folder):
    parts = [p for p in os.listdir(folder) if p.startswith("part-") and p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        return list(csv.reader(fh))


def test_edge_dataset_reports(spark, tmp_path):
    inputs = write_inputs(str(tmp_path))
    out = str(tmp_path / "out")
    job = SalesReportJob(spark, inputs, out, fmt="csv", n_days=3)
    job.run()
    stores = read_report(os.path.join(out, STORES_REPORT))
    assert stores[0] == ["store_id", "store_revenue", "store_rank"]
    parsed = [(s, float(r) if r else None, int(k)) for s, r, k in stores[1:]]
    assert parsed == [("S1", 10.0, 1), ("S2", 10.0, 1), ("S3", 2.5, 3), ("S4", None, 4)]
    items = read_report(os.path.join(out, ITEMS_REPORT))
    assert items[0] == ["store_id", "item_id", "sum_n_days_item_sales", "item_rank"]
    parsed = [(s, i, int(t) if t else None, int(k)) for s, i, t, k in items[1:]]
    assert parsed == [
        ("S1", "A", 3, 1), ("S1", "B", 3, 1), ("S2", "A", 3, 1), ("S2", "B", None, 2),
        ("S3", "B", 3, 1), ("S3", "A", 1, 2), ("S4", "A", 7, 1), ("S5", "A", 0, 1),
    ]
    # A rerun replaces both outputs.
    job.run()
    assert len(read_report(os.path.join(out, STORES_REPORT))) == 5
    back = job.read_reports()
    assert back.count() == 12


def test_top_one_returns_the_tie(spark, tmp_path):
    inputs = write_inputs(str(tmp_path))
    out = str(tmp_path / "out")
    SalesReportJob(spark, inputs, out, fmt="csv", n_days=3, n_stores=1).run()
    stores = read_report(os.path.join(out, STORES_REPORT))
    assert [r[0] for r in stores[1:]] == ["S1", "S2"]


def test_missing_day_fails_before_writing(spark, tmp_path):
    inputs = write_inputs(str(tmp_path), calendar="note,wm_yr_wk,d\nx,11101,d_1\n")
    out = str(tmp_path / "out")
    with pytest.raises(ValueError, match="d_3"):
        SalesReportJob(spark, inputs, out, fmt="csv", n_days=3).run()
    assert not os.path.exists(out)


def test_store_file_is_sorted_by_store_not_by_rank(spark, tmp_path):
    inputs = write_inputs(str(tmp_path))
    with open(inputs["sell_prices"], "a") as fh:
        fh.write("S4,A,11101,50.0\n")  # the last store by name now earns the most
    out = str(tmp_path / "out")
    SalesReportJob(spark, inputs, out, fmt="csv", n_days=3).run()
    stores = read_report(os.path.join(out, STORES_REPORT))[1:]
    assert [r[0] for r in stores] == ["S1", "S2", "S3", "S4"] and stores[-1][2] == "1"


def test_reports_run_on_the_typed_tables(spark):
    folder = data_folder("sf0.001")
    written = {r.table_name: r for r in typed_input_load(spark, folder).collect()}
    wide = spark.read.parquet(f"{folder}/daily_units.parquet")
    assert (written["daily_units"].rows, written["daily_units"].columns) == (wide.count(), len(wide.columns))
    typed = os.path.dirname(written["daily_units"].path)
    assert top_stores_by_revenue(spark, typed).collect() == top_stores_by_revenue(spark, folder).collect()
