"""Drift figures against a plain comparison of all values."""

from __future__ import annotations

import datetime as dt

import numpy as np

from barsmith.operators.drift import feature_drift


def test_drift_equals_plain_comparison(spark):
    draw, start = np.random.default_rng(3), dt.date(2024, 11, 1)
    days = [start + dt.timedelta(days=int(i)) for i in draw.integers(0, 120, 3000)]
    moved = np.array([d >= dt.date(2025, 2, 1) for d in days])
    values = {
        "smooth": draw.normal(size=3000) + 0.7 * moved,
        "few": draw.integers(0, 4, 3000) + 2.0 * moved,
        "constant": np.where(moved, 5.0, 3.0),
    }
    rows = list(zip(days, *[v.tolist() for v in values.values()]))
    table = spark.createDataFrame(rows, "trade_date date, smooth double, few double, constant double")
    got = {(r.month, r.feature): r for r in feature_drift(table, "2025-01-01", list(values)).collect()}
    old = np.array([d < dt.date(2025, 1, 1) for d in days])
    assert len(got) == 6
    for (month, feature), r in got.items():
        own = values[feature][[d.replace(day=1) == month for d in days]]
        trained, at = values[feature][old], np.sort(values[feature])
        gap = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (own, trained)]
        assert r.n == len(own)
        assert abs(r.drift - np.abs(gap[0] - gap[1]).max()) < 0.005
        assert np.isclose(r.below_range, (own < trained.min()).mean()) and np.isclose(r.above_range, (own > trained.max()).mean())
        assert np.isclose(r.mean_shift, (own.mean() - trained.mean()) / (trained.std() or 1.0))


def test_no_training_rows_no_result(spark):
    table = spark.createDataFrame([(dt.date(2025, 1, 2), 1.0)], "trade_date date, x double")
    assert feature_drift(table, "2025-01-01", ["x"]).collect() == []
