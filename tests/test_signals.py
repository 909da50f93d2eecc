"""Thresholds, ladders and small operators on handmade rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

import pytest
from pyspark.sql import functions as F

from barsmith.functions.dates import add_business_days
from barsmith.functions.histogram import histogram
from barsmith.operators import forecast as fc
from barsmith.operators import signals as sg
from barsmith.operators.features import minmax_fit, standard_fit, time_split


def test_trade_signal_edges(spark):
    df = spark.createDataFrame([(2.01,), (2.0,), (0.5,), (-0.5,), (-2.0,), (None,)], "x double")
    got = [r[0] for r in df.select(sg.trade_signal(F.col("x"))).collect()]
    assert got == ["STRONG BUY", "BUY", "HOLD", "SELL", "STRONG SELL", None]


def test_risk_and_rsi_edges(spark):
    df = spark.createDataFrame([(1000.0, 30.0), (500.0, 70.0), (1000.01, 29.99)], "s double, r double")
    rows = df.select(sg.risk_level(F.col("s")), sg.rsi_zone(F.col("r")), sg.market_condition(F.col("r"))).collect()
    assert [tuple(r) for r in rows] == [
        ("MEDIUM", "neutral", "cautious"),
        ("LOW", "neutral", "cautious"),
        ("HIGH", "oversold", "cautious"),
    ]


@pytest.mark.parametrize(
    "values,counts", [([0.0, 1.0, 1.0, 4.0], [1, 2, 0, 1]), ([7.0, 7.0, 7.0], [0, 0, 3, 0])]
)
def test_histogram(spark, values, counts):
    df = spark.createDataFrame([(1, v) for v in values], "k int, v double")
    got = [r["count"] for r in histogram(df, "v", ["k"], 4).orderBy("bin").collect()]
    assert got == counts


def test_business_days_skip_weekends(spark):
    fri, sat, sun, mon = dt.date(2025, 6, 27), dt.date(2025, 6, 28), dt.date(2025, 6, 29), dt.date(2025, 6, 30)
    df = spark.createDataFrame([(d,) for d in (fri, sat, sun, mon)], "d date")
    got = df.select(*[add_business_days(F.col("d"), F.lit(h)).alias(f"h{h}") for h in range(1, 6)]).collect()
    for row, d in zip(got, (fri, sat, sun, mon)):
        want, day = [], d
        while len(want) < 5:
            day += dt.timedelta(days=1)
            if day.weekday() < 5:
                want.append(day)
        assert list(row) == want


def test_feedback_forecast(spark):
    start = spark.createDataFrame([(1, 10.0, 10.0, 9.0, 8.0)], "instrument_id long, close double, sma_5 double, ema_12 double, ema_26 double")
    path = fc.recursive_forecast(start, lambda df: F.col("sma_5") + 1.0)
    got = [r["prediction"] for r in path.orderBy("step").collect()]
    assert got == [11.0, 11.0, 12.0, 13.0, 14.0]
    summary = sg.trend_summary(sg.forecast_change(path)).first()
    assert summary["consistency"] == "volatile" and summary["direction"] == "upward"


def test_time_split_sizes(spark):
    rows = [(1, dt.date(2000, 1, 1) + dt.timedelta(days=i)) for i in range(972)]
    rows += [(2, dt.date(2000, 1, 1) + dt.timedelta(days=i)) for i in range(11)]
    df = time_split(spark.createDataFrame(rows, "instrument_id long, trade_date date"))
    got = {(r[0], r[1]): r[2] for r in df.groupBy("instrument_id", "is_test").count().collect()}
    assert got == {(1, False): 777, (1, True): 195, (2, False): 8, (2, True): 3}


def test_scalers_ignore_test_rows(spark):
    rows = [([float(v)] + [0.0] * 45, v == 5) for v in (1, 2, 3, 5)]
    df = spark.createDataFrame(rows, "features array<double>, is_test boolean")
    mean, scale = standard_fit(df)
    assert (1.0 - mean[0]) / scale[0] == pytest.approx(-(1.5**0.5))
    assert scale[1] == 1.0
    lo, rng = minmax_fit(df)
    assert (5.0 - lo[0]) / rng[0] == pytest.approx(2.0)


def _expanding_signal(closes, smas, t, days=5):
    """Brute force: OLS of close on sma_5 over rows 0..t, then the five-step roll."""
    x, y = np.array(smas[: t + 1]), np.array(closes[: t + 1])
    if len(x) < 2 or np.all(x == x[0]):
        return None
    b = float(np.sum((x - x.mean()) * (y - y.mean())) / np.sum((x - x.mean()) ** 2))
    a = float(y.mean() - b * x.mean())
    p = a + b * smas[t]
    for _ in range(3, days + 1):
        p = a + b * p
    return p


def test_signal_history_matches_brute_force(spark):
    # Made-up series: instrument 1 wanders, instrument 2 starts with a flat
    # sma_5 (undefined slope) and is too short for any outcome.
    rng = np.random.default_rng(3)
    c1 = (100 + np.cumsum(rng.normal(0, 2, 40))).tolist()
    s1 = (100 + np.cumsum(rng.normal(0, 1, 40))).tolist()
    c2, s2 = [50.0, 51.0, 49.0, 52.0], [50.0, 50.0, 50.0, 51.0]
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), c1[i], s1[i]) for i in range(40)]
    rows += [(2, dt.date(2024, 1, 1) + dt.timedelta(days=i), c2[i], s2[i]) for i in range(4)]
    df = spark.createDataFrame(rows, "instrument_id long, trade_date date, close double, sma_5 double")
    got = {(r["instrument_id"], r["trade_date"]): r for r in sg.signal_history(df).collect()}
    assert len(got) == 44
    for inst, closes, smas in ((1, c1, s1), (2, c2, s2)):
        for t in range(len(closes)):
            r = got[(inst, dt.date(2024, 1, 1) + dt.timedelta(days=t))]
            want = _expanding_signal(closes, smas, t)
            if want is None:
                assert r["forecast_close"] is None and r["signal"] is None and r["hit"] is None
                continue
            assert r["forecast_close"] == pytest.approx(want, rel=1e-9)
            outcome = closes[t + 5] if t + 5 < len(closes) else None
            assert r["outcome_close"] == outcome
            if outcome is None:
                assert r["hit"] is None
            else:
                realized = 100 * (outcome - closes[t]) / closes[t]
                level = r["signal"]
                want_hit = realized > 0 if "BUY" in level else realized < 0 if "SELL" in level else -0.5 < realized <= 0.5
                assert r["hit"] == want_hit
    rates = {(r["instrument_id"], r["signal"]): r for r in sg.signal_hit_rates(sg.signal_history(df)).collect()}
    assert sum(r["signals"] for r in rates.values()) == sum(1 for r in got.values() if r["signal"] is not None)
    assert all(r["scored"] == 0 for k, r in rates.items() if k[0] == 2)
