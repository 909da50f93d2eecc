"""Model trainers: gradient checks and fit on small data built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators import forecast as fc
from barsmith.operators.features import FEATURE_NAMES
from barsmith.plans.common import shared_features
from barsmith.plans.models import advise, forecast_skill, save_models_before, score_with_saved, walk_forward


@pytest.fixture(scope="module")
def feats(spark, sf_dir):
    return shared_features(spark, sf_dir)


def _numeric_grad(fn, params, key, x, y, eps=1e-6):
    g = np.zeros_like(params[key])
    it = np.nditer(params[key], flags=["multi_index"])
    for _ in it:
        i = it.multi_index
        p1 = {k: v.copy() for k, v in params.items()}
        p2 = {k: v.copy() for k, v in params.items()}
        p1[key][i] += eps
        p2[key][i] -= eps
        g[i] = (fn(p1, x, y)[0] - fn(p2, x, y)[0]) / (2 * eps)
    return g


def _frame(spark, n=600):
    """Made-up design matrix: label is a smooth function of 46 features."""
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1, size=(n, 46))
    y = 3 * x[:, 0] + np.sin(3 * x[:, 1]) + 0.5 * x[:, 2]
    rows = [(i % 3, i, x[i].tolist(), float(y[i]), i % 5 == 0) for i in range(n)]
    return spark.createDataFrame(rows, "instrument_id long, trade_date long, features array<double>, label double, is_test boolean")


def _r2(df):
    return df.agg(1 - F.sum((F.col("actual") - F.col("prediction")) ** 2) / (F.var_pop("actual") * F.count("*"))).first()[0]


def _start(spark, n=3):
    """Made-up last feature rows: close plus the 46 model inputs per instrument."""
    rng = np.random.default_rng(9)
    x = rng.uniform(0, 1, size=(n, 46))
    rows = [(i, float(10 + i), *x[i].tolist()) for i in range(n)]
    cols = ", ".join(f"{c} double" for c in FEATURE_NAMES)
    return spark.createDataFrame(rows, f"instrument_id long, close double, {cols}"), x


def _brute_force_path(x0, f, days=5, feedback_from=2):
    fed = [FEATURE_NAMES.index(c) for c in fc.FEEDBACK]
    x, out = x0.copy(), []
    for step in range(1, days + 1):
        p = float(f(x[None, :])[0])
        out.append(p)
        if step >= feedback_from:
            x[fed] = p
    return out


def _check_path(path, x, f):
    got = {}
    for r in path.collect():
        got.setdefault(r["instrument_id"], {})[r["step"]] = r["prediction"]
    assert sorted(got) == list(range(len(x)))
    for i, steps in got.items():
        want = _brute_force_path(x[i], f)
        assert [steps[s] for s in range(1, 6)] == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert steps[1] == pytest.approx(steps[2])


def test_advice_from_trained_models(spark, feats, tmp_path):
    advice = {r["instrument_id"]: r for r in advise(feats, str(tmp_path), names=("linear", "neural_network")).collect()}
    board = spark.read.parquet(f"{tmp_path}/leaderboard").collect()
    path = {r["instrument_id"]: r for r in spark.read.parquet(f"{tmp_path}/forecast").where("step = 5").collect()}
    assert set(advice) == {r["instrument_id"] for r in feats.select("instrument_id").distinct().collect()}
    for i, row in advice.items():
        models = sorted((r for r in board if r["instrument_id"] == i), key=lambda r: (r["overfit"], r["rank"]))
        assert (row["model"], row["r2"], row["warning"]) == (models[0]["model"], models[0]["r2"], models[0]["overfit"])
        change = 100 * (path[i]["prediction"] - row["last_close"]) / row["last_close"]
        assert row["expected_return_pct"] == pytest.approx(change)
        level = "STRONG BUY" if change > 2 else "BUY" if change > 0.5 else "HOLD" if change > -0.5 else "SELL" if change > -2 else "STRONG SELL"
        assert row["signal"] == level


def test_saved_linear_model_scores_later_bars(spark, feats, tmp_path):
    assert save_models_before(feats, "2025-01-01", str(tmp_path), ("linear",))
    scored = score_with_saved(feats.where("trade_date >= '2025-01-01'"), str(tmp_path), ("linear",))
    assert scored.agg(F.max(F.abs(F.col("error") / F.col("actual")))).first()[0] < 1e-4
    assert not save_models_before(feats, "1990-01-01", str(tmp_path), ("linear",))


def test_forecast_skill_comes_from_the_written_predictions(spark, feats, tmp_path):
    found = forecast_skill(feats, str(tmp_path), names=("linear", "gradient_boosting")).toPandas().set_index(["instrument_id", "model"])
    rows = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    closes = {i: own.sort_values("trade_date").close.tolist() for i, own in feats.select("instrument_id", "trade_date", "close").toPandas().groupby("instrument_id")}
    assert len(found) == 2 * len(closes)
    for (instrument, model), own in rows.groupby(["instrument_id", "model"]):
        row, close = found.loc[instrument, model], closes[instrument]
        n, tests = len(close), -(-len(close) // 5)
        assert (row.n_train, row.n_test) == (n - tests - 5, tests - 5)
        own = own.sort_values("trade_date")
        train, test = own[~own.is_test], own[own.is_test]
        assert train.label.tolist() == close[5 : n - tests]
        assert test.label.tolist() == close[n - tests + 5 :]
        error = [float(np.sqrt(((x[c] - x.label) ** 2).mean())) for x in (train, test) for c in ("prediction", "close")]
        assert [row.train_rmse, row.naive_train_rmse, row.test_rmse, row.naive_test_rmse] == pytest.approx(error)
        assert row.skill == pytest.approx(1 - error[2] / error[3])
        if model == "linear":
            assert error[0] <= error[1] * 1.0001


def test_walk_forward_folds(spark, feats, tmp_path):
    some = feats.where("instrument_id in (1001, 1003)")
    found = walk_forward(some, str(tmp_path), names=("linear", "gradient_boosting")).collect()
    sizes = {r[0]: r[1] for r in some.groupBy("instrument_id").count().collect()}
    assert len(found) == 2 * 4 * 2
    for r in found:
        n = sizes[r.instrument_id]
        assert r.n_test == n * (r.fold + 4) // 8 - n * (r.fold + 3) // 8
        assert r.rank == (1 if r.model == "linear" else 2) == r.mean_rank
    assert walk_forward(some.limit(0), f"{tmp_path}/none").count() == 0
