"""Indicator windows on small series built here, including edge cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind


def _bars(spark, series: dict[int, list[float]], start=dt.date(2024, 1, 1)):
    """Made-up daily bars: one row per close, every day, constant volume."""
    rows = []
    for iid, closes in series.items():
        for k, c in enumerate(closes):
            rows.append((iid, "S%d" % iid, start + dt.timedelta(days=k), c - 0.5, c + 1.0, c - 1.0, float(c), 1000 + k, 10.0))
    return spark.createDataFrame(
        rows,
        "instrument_id long, symbol string, trade_date date, open double, high double, low double, close double, "
        "volume long, turnover double",
    )


def test_ramp_values(spark):
    df = ind.with_indicators(_bars(spark, {1: [float(i) for i in range(1, 21)]}))
    rows = {r["_pos"]: r for r in df.collect()}
    last = rows[19]
    assert last["sma_5"] == pytest.approx(18.0)
    assert last["sma_20"] == pytest.approx(10.5)
    assert last["close_std_20"] == pytest.approx(math.sqrt(35.0))
    assert last["rsi"] == pytest.approx(100.0)
    assert rows[12]["rsi"] is None and rows[13]["rsi"] == pytest.approx(100.0)
    assert rows[3]["sma_5"] is None and rows[4]["sma_5"] == pytest.approx(3.0)


def test_ema_small_case(spark):
    from barsmith.functions.ema import with_ema

    df = ind.with_position(_bars(spark, {1: [1.0, 2.0, 3.0]}))
    got = [r["e"] for r in with_ema(df, "close", 3, "e", ["instrument_id"], "_pos").orderBy("_pos").collect()]
    assert got == pytest.approx([1.0, 5.0 / 3.0, 17.0 / 7.0])


def test_ema_long_series_matches_pandas(spark):
    rng = np.random.default_rng(7)
    closes = [float(v) for v in 1000 + np.cumsum(rng.normal(0, 5, 20000))]
    df = ind.with_emas(ind.with_position(_bars(spark, {1: closes})), spans=(9, 12, 26))
    got = df.orderBy("_pos").select("ema_9", "ema_12", "ema_26").toPandas()
    s = pd.Series(closes)
    for span in (9, 12, 26):
        want = s.ewm(span=span, adjust=True).mean().to_numpy()
        assert np.all(np.isfinite(got[f"ema_{span}"]))
        assert np.allclose(got[f"ema_{span}"].to_numpy(), want, rtol=1e-12, atol=0)


def test_flat_series_has_no_feature_rows(spark):
    bars = _bars(spark, {1: [5.0] * 30})
    assert ind.feature_table(bars).count() == 0
    rsi = [r["rsi"] for r in ind.with_indicators(bars).collect()]
    assert all(v is None for v in rsi)


@pytest.mark.parametrize("n,expected", [(19, 0), (20, 1)])
def test_warm_up(spark, n, expected):
    assert ind.feature_table(_bars(spark, {1: [float(i) for i in range(1, n + 1)]})).count() == expected


def test_series_do_not_affect_each_other(spark):
    a = [float(i % 7 + i) for i in range(60)]
    b = [float(100 - i) for i in range(45)]
    both = ind.feature_table(_bars(spark, {1: a, 2: b})).where("instrument_id = 1").orderBy("trade_date").collect()
    alone = ind.feature_table(_bars(spark, {1: a})).orderBy("trade_date").collect()
    assert [tuple(r) for r in both] == [tuple(r) for r in alone]


def test_later_rows_do_not_change_earlier_ones(spark):
    a = [float((i * 37) % 23 + i) for i in range(80)]
    short = ind.feature_table(_bars(spark, {1: a[:50]})).orderBy("trade_date").collect()
    full = ind.feature_table(_bars(spark, {1: a})).orderBy("trade_date").limit(len(short)).collect()
    for x, y in zip(short, full):
        assert tuple(x) == pytest.approx(tuple(y))


def test_momentum_spans(spark):
    feats = ind.feature_table(_bars(spark, {1: [float(i) for i in range(1, 40)]}))
    m = ind.momentum(feats).first()
    assert m["momentum_5"] == pytest.approx(100.0 * (39 - 35) / 35)
    assert m["momentum_20"] == pytest.approx(100.0 * (39 - 20) / 20)


def test_one_exchange_and_no_python(spark):
    feats = ind.feature_table(_bars(spark, {1: [float(i) for i in range(1, 40)]}).repartition(3))
    plan = feats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_rsi_stays_in_range(spark):
    rng = np.random.default_rng(3)
    closes = [float(v) for v in 100 + np.cumsum(rng.normal(0, 1, 300))]
    r = ind.with_indicators(_bars(spark, {1: closes})).agg(F.min("rsi"), F.max("rsi")).first()
    assert 0.0 <= r[0] <= r[1] <= 100.0
