"""Edge cases of returns, feature rows, minute bars, calendars and scaling on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from barsmith.operators.features import FEATURE_NAMES, minmax_statistics, standard_statistics
from barsmith.operators.forecast import next_sessions
from barsmith.operators.indicators import daily_returns, feature_table


def test_row_after_a_zero_close_stays(spark):
    rows = [(1, dt.date(2024, 1, d), c) for d, c in ((1, 5.0), (2, 0.0), (3, 4.0))]
    found = daily_returns(spark.createDataFrame(rows, "instrument_id long, trade_date date, close double")).orderBy("trade_date").collect()
    assert [x.ret_pct for x in found] == [-100.0, None]


def test_infinite_turnover_drops_the_row(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), 5.0, 7.0, 4.0, 5.0 + i % 3, 100 + i, float("inf") if i == 25 else 1.0) for i in range(30)]
    bars = spark.createDataFrame(rows, "instrument_id long, trade_date date, open double, high double, low double, close double, volume long, turnover double")
    assert [x.trade_date.day for x in feature_table(bars).select("trade_date").orderBy("trade_date").collect()] == [*range(20, 26), *range(27, 31)]


def test_last_date_outside_the_calendar(spark):
    days = [("X", dt.date(2024, 1, d), d != 6) for d in (1, 2, 5, 6, 7)]
    calendar = spark.createDataFrame(days, "exchange string, cal_date date, is_session boolean")
    last = spark.createDataFrame([(1, "X", dt.date(2024, 1, 3))], "instrument_id long, exchange string, last_date date")
    assert [(x.step, x.session_date.day) for x in next_sessions(last, calendar, keys=("instrument_id",), days=2).collect()] == [(1, 5), (2, 7)]


def test_scaling_statistics_equal_numpy(spark):
    matrix = np.random.default_rng(0).standard_normal((50, len(FEATURE_NAMES)))
    matrix[:, 3] = 2.0
    frame = spark.createDataFrame([(x.tolist(), i >= 40) for i, x in enumerate(matrix)], "features array<double>, is_test boolean")
    train, flat = matrix[:40], np.arange(len(FEATURE_NAMES)) == 3
    found = np.array([x[2:] for x in standard_statistics(frame).orderBy("position").collect()])
    np.testing.assert_allclose(found, np.stack((train.mean(axis=0), np.where(flat, 1, train.std(axis=0))), axis=1), atol=1e-12)
    found = np.array([x[2:] for x in minmax_statistics(frame).orderBy("position").collect()])
    low, high = train.min(axis=0), train.max(axis=0)
    np.testing.assert_allclose(found, np.stack((low, high, np.where(flat, 1, high - low)), axis=1))
