"""Shared helpers: a DuckDB view of the tables and a tolerant row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["daily_units", "trade_calendar", "sell_prices", "unit_sales_feed"]


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if v is not None and type(v).__name__ == "Decimal":
        return round(float(v), digits)
    return v


def rows_equal(actual, expected, rel=1e-9, digits=6):
    """Compare two lists of tuples as multisets, floats within a tolerance.

    Floats are first compared after rounding; rows left over are matched
    pairwise with a relative tolerance, so last-digit noise never fails.
    """
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    left_a = list((a - e).elements())
    left_e = list((e - a).elements())
    if not left_a and not left_e:
        return True, ""
    if len(left_a) != len(left_e):
        return False, f"row counts differ: {sum(a.values())} vs {sum(e.values())}; extra {left_a[:3]} missing {left_e[:3]}"

    # Rounding to ``digits`` moves each side by at most half a unit of the
    # last digit, so two rounded values of nearly equal floats differ by at
    # most one unit there.
    unit = 10.0 ** -digits

    def close(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=rel, abs_tol=unit * 1.01)
        return x == y

    def key(r):
        return tuple("" if isinstance(v, float) or v is None else str(v) for v in r)

    for x, y in zip(sorted(left_a, key=key), sorted(left_e, key=key)):
        if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
