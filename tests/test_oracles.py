"""Each query against its DuckDB statement over the same tables."""

import os

import pytest

from shelfwise.plans import feed, history
from tests.helpers import data_folder, duck

SCALES = ["sf0.001"]
if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
    SCALES.append("odd")


def test_hierarchy_levels_match_sql(spark, tmp_path):
    # Most of a million rows: compared in DuckDB, in both directions.
    folder, written = data_folder("sf0.001"), str(tmp_path / "levels")
    history.hierarchy_daily_units(spark, folder).write.parquet(written)
    con = duck(folder)
    con.execute(f"CREATE TABLE expected AS {history.HIERARCHY_DAILY_UNITS_SQL}")
    con.execute(f"CREATE TABLE actual AS SELECT * FROM read_parquet('{written}/*.parquet')")
    for one, other in [("actual", "expected"), ("expected", "actual")]:
        assert con.execute(f"SELECT * FROM {one} EXCEPT ALL SELECT * FROM {other} LIMIT 3").fetchall() == []
    assert con.execute("SELECT count(DISTINCT level) FROM actual").fetchone() == (12,)
