"""Reconciled forecasts against a direct least-squares solution."""

import numpy as np
import pytest

from shelfwise.plans.reconcile import coherent_forecast


def test_forecasts_add_up_and_stray_least(spark):
    rng = np.random.default_rng(5)
    # Made-up sales of 60 days: one item never sells, one department has only that item.
    keys = [("AZ_1", "A", "a1"), ("AZ_1", "A", "a2"), ("AZ_1", "B", "b1"), ("NM_1", "A", "a1"), ("NM_1", "B", "b1"), ("NM_1", "B", "b2"), ("NM_1", "C", "c1")]
    sales = {k: [0] * 60 if k[2] == "c1" else rng.poisson(1 + i, 60).tolist() for i, k in enumerate(keys)}
    columns = ", ".join(f"d_{n} int" for n in range(1, 61))
    wide = spark.createDataFrame([(*k, *ys) for k, ys in sales.items()], f"store_id string, dept_id string, item_id string, {columns}")
    rows = {(r.level, r.store_id, r.dept_id, r.item_id, int(r.d[2:])): r for r in coherent_forecast(wide).collect()}

    series = [(1, None, None, None)] + sorted({(3, s, None, None) for s, _, _ in keys}) + sorted({(9, s, d, None) for s, d, _ in keys}) + [(12, s, None, i) for s, _, i in keys]
    assert len(rows) == 28 * len(series)
    holds = lambda own, k: own[1] in (None, k[0]) and own[2] in (None, k[1]) and own[3] in (None, k[2])
    within = np.array([[float(holds(own, k)) for k in keys] for own in series])
    usual = np.array([rows[12, s, None, i, 61].base for s, _, i in keys])
    for day in range(61, 89):
        base = np.array([rows[*own, day].base for own in series])
        same_weekday = [n for n in range(1, 61) if (day - n) % 7 == 0][-4:]
        assert base[0] == pytest.approx(np.mean([sum(ys[n - 1] for ys in sales.values()) for n in same_weekday]))
        sold, weight = usual > 0, within @ usual
        counts = weight > 0
        scale = 1 / np.sqrt(weight[counts])
        best = np.zeros(len(keys))
        best[sold] = np.linalg.lstsq(within[counts][:, sold] * scale[:, None], base[counts] * scale, rcond=None)[0]
        assert [rows[*own, day].forecast for own in series] == pytest.approx((within @ best).tolist(), abs=1e-9)
