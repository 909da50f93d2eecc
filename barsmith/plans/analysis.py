"""Jobs from the feature table to evaluation, forecasts, signals and reports.

Every job takes the Spark session and the folder holding the input tables
and returns a DataFrame; nothing is collected.  The per-instrument
aggregates (latest row, history profile, stand-in model) each group the
feature table by instrument, so joining them is co-partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import evaluation as ev
from barsmith.operators import forecast as fc
from barsmith.operators import reports as rp
from barsmith.operators import signals as sg
from barsmith.operators.features import TEST_SIZE
from barsmith.functions.dates import add_business_days
from barsmith.operators.indicators import daily_returns as returns_of
from barsmith.plans.common import features, output_dir, write_table
from barsmith.plans.features import DAILY_RETURNS_SQL, FEATURE_TABLE_SQL, MOMENTUM_SQL, TIME_SPLIT_SQL
from barsmith.sources.tables import read_table

KEYS = ("instrument_id",)
STAND_IN_MODEL = "sma5_linear"
TOP_K = 20


# --- evaluation on stand-in predictions -------------------------------------------------


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.stand_in_predictions(features(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.regression_metrics(_preds(spark, data_dir))


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.leaderboard(_metrics(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in models, written as the metrics table."""
    return write_table(_metrics(spark, data_dir), f"{output_dir(spark, 'metrics')}/metrics")


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in model metrics and ranks over four rolling-origin folds per instrument."""
    return ev.walk_forward_evaluation(features(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _board(spark, data_dir)


def best_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(_board(spark, data_dir))


def default_model_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_policies(_board(spark, data_dir), linear="leak")


def model_grade_and_ensemble_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.grade_and_hint(_board(spark, data_dir))


def test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.residuals(_preds(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.residual_histogram(_preds(spark, data_dir))


def even_sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.even_sample(_preds(spark, data_dir))


def fit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.fit_verdict(_metrics(spark, data_dir))


# --- latest state and forecasts ---------------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.latest_snapshot(features(spark, data_dir))


def future_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.future_business_dates(fc.latest_snapshot(features(spark, data_dir)))


def next_exchange_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    last = fc.latest_snapshot(features(spark, data_dir)).select("instrument_id", "last_date")
    exchange = read_table(spark, data_dir, "instruments").select("instrument_id", "exchange")
    return fc.next_sessions(last.join(exchange, "instrument_id"), read_table(spark, data_dir, "trading_calendar"))


def _forecast_start(feats: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per instrument: the stand-in line (a, b), the last row's inputs and the ``carry`` columns."""
    cols = ("trade_date", "close", *fc.FEEDBACK, *carry)
    last = F.max_by(F.struct(*cols), F.col("trade_date"))
    return (
        feats.groupBy("instrument_id")
        .agg(
            F.regr_intercept(F.col("close"), F.col("sma_5")).alias("a"),
            F.regr_slope(F.col("close"), F.col("sma_5")).alias("b"),
            last.alias("_r"),
        )
        .select("instrument_id", "a", "b", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def _forecast_from(start: DataFrame) -> DataFrame:
    """The five forecast steps of each start row; each step's business date is a column."""
    path = fc.recursive_forecast(start, fc.linear_predictor(), keys=("instrument_id", "trade_date"))
    return path.select(
        "instrument_id",
        F.col("step").cast("int"),
        add_business_days(F.col("trade_date"), F.col("step")).alias("forecast_date"),
        "last_close",
        "prediction",
    )


def _forecast(feats: DataFrame) -> DataFrame:
    """Five-step forecast of the per-instrument close-on-sma_5 stand-in model.

    The line and the last row come from one aggregation per instrument, and
    each step's business date is a column of the same row, so the forecast
    needs no join and reads the feature rows once.
    """
    return _forecast_from(_forecast_start(feats))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(features(spark, data_dir))


def forecast_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.forecast_change(_forecast(features(spark, data_dir)))


def forecast_timeline(spark: SparkSession, data_dir: str, history: int = 30) -> DataFrame:
    """The last ``history`` real closes followed by the forecast, numbered in date order.

    One window pass numbers each series from its end and attaches the
    stand-in line (a whole-series window aggregate); only the last
    ``history`` rows are kept and written (at most ``history`` rows per
    instrument), and both the history and the forecast are cut from them.
    """
    w = Window.partitionBy("instrument_id")
    recent = w.orderBy(F.col("trade_date").desc())
    tail = (
        features(spark, data_dir)
        .select(
            "instrument_id", "trade_date", "close", *fc.FEEDBACK,
            F.row_number().over(recent).alias("_r"),
            F.regr_intercept(F.col("close"), F.col("sma_5")).over(w).alias("a"),
            F.regr_slope(F.col("close"), F.col("sma_5")).over(w).alias("b"),
        )
        .where(F.col("_r") <= history)
    )
    tail = write_table(tail, f"{output_dir(spark, 'forecast_timeline')}/tail")
    actual = tail.select(
        "instrument_id", F.lit("actual").alias("kind"), F.col("trade_date").alias("day"), F.col("close").alias("value"), F.lit(0).alias("_o")
    )
    start = tail.where(F.col("_r") == 1).select("instrument_id", "a", "b", "trade_date", "close", *fc.FEEDBACK)
    ahead = _forecast_from(start).select(
        "instrument_id", F.lit("forecast").alias("kind"), F.col("forecast_date").alias("day"), F.col("prediction").alias("value"), F.lit(1).alias("_o")
    )
    seq = F.row_number().over(Window.partitionBy("instrument_id").orderBy("_o", "day"))
    return actual.unionByName(ahead).select("instrument_id", seq.cast("int").alias("seq"), "kind", "day", "value")


def _trend(feats: DataFrame) -> DataFrame:
    return sg.trend_summary(sg.forecast_change(_forecast(feats)))


def forecast_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trend(features(spark, data_dir))


def trade_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _trend(features(spark, data_dir))
    return t.select("instrument_id", "final_change_pct", sg.trade_signal(F.col("final_change_pct")).alias("signal"))


# --- signals and risk ---------------------------------------------------------------------


def risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.risk_assessment(sg.instrument_profile(features(spark, data_dir)))


def rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fc.latest_snapshot(features(spark, data_dir))
    return snap.select("instrument_id", "rsi", sg.rsi_zone(F.col("rsi")).alias("zone"))


def market_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fc.latest_snapshot(features(spark, data_dir))
    return snap.select("instrument_id", "rsi", sg.market_condition(F.col("rsi")).alias("condition"), "volatility")


def macd_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fc.latest_snapshot(features(spark, data_dir))
    return snap.select("instrument_id", "macd", "macd_signal", sg.macd_bias(F.col("macd"), F.col("macd_signal")).alias("bias"))


def band_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sg.instrument_profile(features(spark, data_dir))
    return p.select("instrument_id", "last_width", "mean_width", sg.band_regime(F.col("last_width"), F.col("mean_width")).alias("regime"))


def _plan_from(path: DataFrame, trend: DataFrame, snap: DataFrame) -> DataFrame:
    """Trade plan from one forecast path, its trend summary and the latest snapshot."""
    final = path.where(F.col("step") == 5).select("instrument_id", F.col("prediction").alias("forecast_price"), "last_close")
    sig = trend.select("instrument_id", sg.trade_signal(F.col("final_change_pct")).alias("signal"))
    return sg.trade_plan(sig.join(final, "instrument_id").join(snap.select("instrument_id", "rsi"), "instrument_id"))


def trade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position size and price levels per instrument.

    The plan reads the forecast path, its trend and the latest RSI.  All
    three come from one per-instrument row, which is written (one row per
    instrument) so the feature rows are read once.
    """
    start = _forecast_start(features(spark, data_dir), carry=("rsi",))
    start = write_table(start, f"{output_dir(spark, 'trade_plan')}/start")
    path = _forecast_from(start)
    return _plan_from(path, sg.trend_summary(sg.forecast_change(path)), start)


def _signal_report(feats: DataFrame) -> DataFrame:
    """The report in one window pass and one aggregation per instrument.

    The stand-in line (close on sma_5 over all rows) and the centred sums of
    the test rows are aggregated together with the history profile, so the
    test R² follows without a second pass:
    SSE = Syy - 2b·Sxy + b²·Sxx + n·(ȳ - a - b·x̄)² over the test rows, and
    SST = Syy.  The five-step forecast of a line is arithmetic on the last
    row: step 2 repeats step 1 and each later step applies the line again.
    """
    y, x = F.col("close"), F.col("sma_5")
    test = F.col("_back") < F.ceil(F.col("_n") * F.lit(TEST_SIZE))
    yt, xt = F.when(test, y), F.when(test, x)
    extra = {
        "a": F.regr_intercept(y, x),
        "b": F.regr_slope(y, x),
        "_tn": F.count(F.when(test, F.lit(1))),
        "_ty": F.regr_avgy(yt, xt),
        "_tx": F.regr_avgx(yt, xt),
        "_syy": F.regr_syy(yt, xt),
        "_sxx": F.regr_sxx(yt, xt),
        "_sxy": F.regr_sxy(yt, xt),
    }
    p = sg.instrument_profile(feats, carry=("symbol", "sma_5", "macd", "macd_signal"), extra=extra)
    a, b = F.col("a"), F.col("b")
    sse = (
        F.col("_syy") - F.lit(2.0) * b * F.col("_sxy") + b * b * F.col("_sxx")
        + F.col("_tn") * F.pow(F.col("_ty") - a - b * F.col("_tx"), 2)
    )
    sst = F.col("_syy")
    r2 = (
        F.when(F.col("_tn") < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(sse, sst))
    )
    forecast = a + b * F.col("sma_5")
    for _ in range(3, fc.HORIZON + 1):
        forecast = a + b * forecast
    final = F.lit(100.0) * F.try_divide(F.col("forecast_price") - F.col("last_close"), F.col("last_close"))
    sig = F.col("signal")
    return (
        p.withColumns({"r2": r2, "forecast_price": forecast})
        .withColumn("expected_return_pct", final)
        .withColumn("signal", sg.trade_signal(F.col("expected_return_pct")))
        .select(
            "instrument_id",
            "symbol",
            F.lit(STAND_IN_MODEL).alias("model"),
            "r2",
            "expected_return_pct",
            "momentum_5",
            "momentum_20",
            "signal",
            sg.risk_level(F.col("recent_std")).alias("risk"),
            F.try_divide(F.col("recent_std"), F.col("overall_std")).alias("relative_volatility"),
            sg.rsi_zone(F.col("last_rsi")).alias("rsi_zone"),
            sg.macd_bias(F.col("macd"), F.col("macd_signal")).alias("macd_bias"),
            sg.band_regime(F.col("last_width"), F.col("mean_width")).alias("band_regime"),
            sg.plan_rule(1, sig).alias("position_size"),
            (sg.plan_rule(2, sig) * F.col("forecast_price")).alias("target_price"),
            (sg.plan_rule(3, sig) * F.col("last_close")).alias("stop_loss"),
        )
    )


def signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One advisory record per instrument, written as the signal report table."""
    report = _signal_report(features(spark, data_dir))
    return write_table(report, f"{output_dir(spark, 'signal_report')}/report")


def overbought_oversold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which instruments are overbought or oversold now, and how risky; no model needed.

    The latest row and the recent deviation come from the same per-instrument
    aggregation, so the feature windows run once and nothing is written.
    """
    profile = sg.instrument_profile(features(spark, data_dir), carry=("symbol",))
    return profile.select(
        "instrument_id",
        "symbol",
        "last_date",
        F.col("last_close").alias("close"),
        F.col("last_rsi").alias("rsi"),
        sg.rsi_zone(F.col("last_rsi")).alias("zone"),
        "recent_std",
        sg.risk_level(F.col("recent_std")).alias("risk"),
    )


def top_signal_symbols(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k instruments with the highest expected five-day return.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only k rows per partition ever move.
    """
    report = _signal_report(features(spark, data_dir)).where(F.col("expected_return_pct").isNotNull())
    order = [F.col("expected_return_pct").desc(), F.col("instrument_id").asc()]
    top = report.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "instrument_id",
        "symbol",
        "expected_return_pct",
        "signal",
        "risk",
    )


# --- reports --------------------------------------------------------------------------------


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.dashboard_series(features(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.return_histogram(returns_of(features(spark, data_dir)))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sg.instrument_profile(features(spark, data_dir))
    return p.select(
        "instrument_id", "last_close", "max_close", "min_close", "mean_volume", "last_rsi", "ret_mean", "ret_std"
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_quantiles(returns_of(features(spark, data_dir)))


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in signal recomputed as of every feature row, with its outcome five rows later."""
    return sg.signal_history(features(spark, data_dir))


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each signal level would have been right, per instrument."""
    return sg.signal_hit_rates(sg.signal_history(features(spark, data_dir)))


# --- the same tables in plain SQL, for checking the Spark plans --------------------------

STAND_IN_PREDICTIONS_SQL = f"""
SELECT instrument_id, m.model, trade_date, close AS actual, m.prediction
FROM ({TIME_SPLIT_SQL}) t,
  (SELECT unnest([
     {{'model': 'lag1', 'prediction': t.close_lag_1}},
     {{'model': 'sma5', 'prediction': t.sma_5}},
     {{'model': 'sma20', 'prediction': t.sma_20}},
     {{'model': 'leak', 'prediction': t.open + t.price_change}}], recursive := true)) m
WHERE is_test
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS ({STAND_IN_PREDICTIONS_SQL}),
a AS (
  SELECT instrument_id, model, count(*) AS n, avg((actual - prediction) ^ 2) AS mse,
    avg(abs(actual - prediction)) AS mae, sum((actual - prediction) ^ 2) AS sse,
    var_pop(actual) * count(*) AS sst
  FROM p GROUP BY ALL)
SELECT instrument_id, model, n, mse, mae, sqrt(mse) AS rmse,
  CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1.0 - sse / sst END AS r2
FROM a
"""

MODEL_LEADERBOARD_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}),
s AS (
  SELECT *, CASE WHEN r2 IS NOT NULL THEN
      0.5 * r2
      + 0.3 * (1 - CASE WHEN max(rmse) OVER g = 0 THEN 0 ELSE rmse / max(rmse) OVER g END)
      + 0.2 * (1 - CASE WHEN max(mae) OVER g = 0 THEN 0 ELSE mae / max(mae) OVER g END) END AS score
  FROM m WINDOW g AS (PARTITION BY instrument_id))
SELECT instrument_id, model, r2, rmse, mae, score,
  CAST(row_number() OVER (PARTITION BY instrument_id ORDER BY score DESC NULLS LAST, model) AS INTEGER) AS rank,
  coalesce(r2 > 0.99, false) AS overfit
FROM s
"""

BEST_MODEL_CHOICE_SQL = f"""
SELECT instrument_id, arg_min(model, (overfit, rank)) AS chosen,
  arg_min(rank, (overfit, rank)) AS chosen_rank, bool_and(overfit) AS warning
FROM ({MODEL_LEADERBOARD_SQL}) GROUP BY instrument_id
"""

FIT_VERDICT_SQL = f"""
SELECT instrument_id, model, r2,
  CASE WHEN r2 > 0.7 THEN 'good' ELSE 'limited' END AS quality,
  CASE WHEN r2 > 0.8 THEN 'confident' ELSE 'caution' END AS confidence
FROM ({REGRESSION_METRICS_SQL})
"""

TEST_RESIDUALS_SQL = f"""
SELECT instrument_id, model, trade_date, actual, prediction, actual - prediction AS residual,
  least(min(actual) OVER g, min(prediction) OVER g) AS axis_lo,
  greatest(max(actual) OVER g, max(prediction) OVER g) AS axis_hi
FROM ({STAND_IN_PREDICTIONS_SQL}) WINDOW g AS (PARTITION BY instrument_id, model)
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT instrument_id, symbol, trade_date AS last_date, close, sma_5, ema_12, ema_26, rsi, macd,
  macd_signal, bb_width, volatility
FROM ({FEATURE_TABLE_SQL})
QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date DESC) = 1
"""

RSI_ZONE_SQL = f"""
SELECT instrument_id, rsi,
  CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
FROM ({LATEST_SNAPSHOT_SQL})
"""

MARKET_CONDITION_SQL = f"""
SELECT instrument_id, rsi, CASE WHEN rsi > 30 AND rsi < 70 THEN 'favorable' ELSE 'cautious' END AS condition,
  volatility
FROM ({LATEST_SNAPSHOT_SQL})
"""

MACD_BIAS_SQL = f"""
SELECT instrument_id, macd, macd_signal, CASE WHEN macd > macd_signal THEN 'bullish' ELSE 'bearish' END AS bias
FROM ({LATEST_SNAPSHOT_SQL})
"""

FUTURE_BUSINESS_DATES_SQL = f"""
SELECT instrument_id, CAST(step AS INTEGER) AS step, day AS forecast_date FROM (
  SELECT l.instrument_id, CAST(l.last_date + CAST(t.k AS INTEGER) AS DATE) AS day,
    row_number() OVER (PARTITION BY l.instrument_id ORDER BY t.k) AS step
  FROM ({LATEST_SNAPSHOT_SQL}) l, range(1, 15) t(k)
  WHERE isodow(CAST(l.last_date + CAST(t.k AS INTEGER) AS DATE)) <= 5)
WHERE step <= 5
"""

RISK_ASSESSMENT_SQL = f"""
WITH r AS (
  SELECT instrument_id, close,
    row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date DESC) AS back
  FROM ({FEATURE_TABLE_SQL})),
a AS (
  SELECT instrument_id, stddev_samp(close) FILTER (WHERE back <= 20) AS recent_std,
    stddev_samp(close) AS overall_std
  FROM r GROUP BY instrument_id)
SELECT instrument_id, recent_std, overall_std,
  CASE WHEN overall_std <> 0 THEN recent_std / overall_std END AS relative,
  CASE WHEN recent_std > 1000 THEN 'HIGH' WHEN recent_std > 500 THEN 'MEDIUM'
       WHEN recent_std IS NOT NULL THEN 'LOW' END AS risk
FROM a
"""

BAND_REGIME_SQL = f"""
WITH a AS (
  SELECT instrument_id, arg_max(bb_width, trade_date) AS last_width, avg(bb_width) AS mean_width
  FROM ({FEATURE_TABLE_SQL}) GROUP BY instrument_id)
SELECT *, CASE WHEN last_width > 1.5 * mean_width THEN 'wide'
               WHEN last_width < 0.5 * mean_width THEN 'narrow' ELSE 'normal' END AS regime
FROM a
"""

SUMMARY_STATS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
r AS ({DAILY_RETURNS_SQL}),
a AS (
  SELECT instrument_id, arg_max(close, trade_date) AS last_close, max(close) AS max_close,
    min(close) AS min_close, avg(volume) AS mean_volume, arg_max(rsi, trade_date) AS last_rsi
  FROM f GROUP BY instrument_id),
b AS (SELECT instrument_id, avg(ret_pct) AS ret_mean, stddev_samp(ret_pct) AS ret_std FROM r GROUP BY ALL)
SELECT a.*, b.ret_mean, b.ret_std FROM a LEFT JOIN b USING (instrument_id)
"""

RECURSIVE_FORECAST_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
m AS (SELECT instrument_id, regr_intercept(close, sma_5) AS a, regr_slope(close, sma_5) AS b,
             arg_max(close, trade_date) AS last_close, arg_max(sma_5, trade_date) AS sma
      FROM f GROUP BY instrument_id),
p AS (SELECT instrument_id, last_close, a + b * sma AS p1, a + b * sma AS p2 FROM m),
q AS (SELECT p.*, m.a + m.b * p2 AS p3 FROM p JOIN m USING (instrument_id)),
r AS (SELECT q.*, m.a + m.b * p3 AS p4 FROM q JOIN m USING (instrument_id)),
s AS (SELECT r.*, m.a + m.b * p4 AS p5 FROM r JOIN m USING (instrument_id)),
long AS (
  SELECT instrument_id, last_close, u.step, u.prediction FROM s,
    (SELECT unnest([{{'step': 1, 'prediction': p1}}, {{'step': 2, 'prediction': p2}},
                    {{'step': 3, 'prediction': p3}}, {{'step': 4, 'prediction': p4}},
                    {{'step': 5, 'prediction': p5}}], recursive := true)) u)
SELECT l.instrument_id, CAST(l.step AS INTEGER) AS step, d.forecast_date, l.last_close, l.prediction
FROM long l JOIN ({FUTURE_BUSINESS_DATES_SQL}) d ON d.instrument_id = l.instrument_id AND d.step = l.step
"""

FORECAST_CHANGE_SQL = f"""
SELECT instrument_id, step, prediction, prediction - last_close AS change,
  CASE WHEN last_close <> 0 THEN 100.0 * (prediction - last_close) / last_close END AS change_pct,
  prediction > last_close AS up
FROM ({RECURSIVE_FORECAST_SQL})
"""

TRADE_SIGNAL_SQL = f"""
SELECT instrument_id, change_pct AS final_change_pct,
  CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 2 THEN 'STRONG BUY' WHEN change_pct > 0.5 THEN 'BUY'
       WHEN change_pct > -0.5 THEN 'HOLD' WHEN change_pct > -2 THEN 'SELL' ELSE 'STRONG SELL' END AS signal
FROM ({FORECAST_CHANGE_SQL}) WHERE step = 5
"""

NEXT_EXCHANGE_SESSIONS_SQL = f"""
WITH l AS (
  SELECT s.instrument_id, s.last_date, i.exchange
  FROM ({LATEST_SNAPSHOT_SQL}) s JOIN instruments i USING (instrument_id)),
c AS (SELECT DISTINCT exchange, cal_date FROM trading_calendar WHERE is_session)
SELECT instrument_id, CAST(step AS INTEGER) AS step, cal_date AS session_date FROM (
  SELECT l.instrument_id, c.cal_date,
    row_number() OVER (PARTITION BY l.instrument_id ORDER BY c.cal_date) AS step
  FROM l JOIN c ON c.exchange = l.exchange AND c.cal_date > l.last_date)
WHERE step <= 5
"""

FORECAST_TREND_SUMMARY_SQL = f"""
WITH c AS ({FORECAST_CHANGE_SQL}),
d AS (SELECT *, prediction - lag(prediction) OVER (PARTITION BY instrument_id ORDER BY step) AS diff FROM c),
a AS (
  SELECT instrument_id, arg_max(change_pct, step) AS fc, arg_max(change, step) AS ch,
    count(*) FILTER (WHERE diff > 0) AS ups, count(*) FILTER (WHERE diff < 0) AS downs,
    count(diff) AS diffs, count(*) FILTER (WHERE prediction IS NULL) AS nulls
  FROM d GROUP BY instrument_id)
SELECT instrument_id,
  CASE WHEN nulls = 0 THEN fc END AS final_change_pct,
  CASE WHEN nulls = 0 AND ch IS NOT NULL THEN CASE WHEN ch > 0 THEN 'upward' ELSE 'downward' END END AS direction,
  CASE WHEN nulls = 0 AND fc IS NOT NULL THEN
    CASE WHEN abs(fc) < 1 THEN 'weak' WHEN abs(fc) < 3 THEN 'moderate' ELSE 'strong' END END AS strength,
  CASE WHEN nulls = 0 THEN CASE WHEN ups = diffs OR downs = diffs THEN 'consistent' ELSE 'volatile' END END
    AS consistency
FROM a
"""

TRADE_PLAN_SQL = f"""
WITH s AS ({TRADE_SIGNAL_SQL}),
f AS (SELECT instrument_id, prediction AS p, last_close AS c FROM ({RECURSIVE_FORECAST_SQL}) WHERE step = 5),
r AS (SELECT instrument_id, rsi FROM ({LATEST_SNAPSHOT_SQL}))
SELECT instrument_id, signal,
  CASE signal WHEN 'STRONG BUY' THEN '5-10% of capital' WHEN 'BUY' THEN '2-5% of capital'
    WHEN 'SELL' THEN '30-50% of holdings' WHEN 'STRONG SELL' THEN '70-100% of holdings' END AS position_size,
  p AS forecast_price,
  CASE signal WHEN 'STRONG BUY' THEN 1.02 * p WHEN 'BUY' THEN 1.01 * p END AS target_price,
  CASE signal WHEN 'STRONG BUY' THEN 0.98 * c WHEN 'BUY' THEN 0.97 * c END AS stop_loss,
  CASE signal WHEN 'SELL' THEN 0.97 * c WHEN 'STRONG SELL' THEN 0.95 * c END AS reentry_price,
  coalesce(signal = 'STRONG BUY' AND rsi > 60, false) AS caution,
  CASE WHEN signal = 'HOLD' THEN 'review in 3-5 days' END AS note
FROM s JOIN f USING (instrument_id) JOIN r USING (instrument_id)
"""

SIGNAL_REPORT_SQL = f"""
WITH s AS ({LATEST_SNAPSHOT_SQL}),
m AS (SELECT instrument_id, regr_intercept(close, sma_5) AS a, regr_slope(close, sma_5) AS b
      FROM ({FEATURE_TABLE_SQL}) GROUP BY instrument_id),
e AS (SELECT t.instrument_id, count(*) AS n, sum((t.close - (m.a + m.b * t.sma_5)) ^ 2) AS sse,
        var_pop(t.close) * count(*) AS sst
      FROM ({TIME_SPLIT_SQL}) t JOIN m USING (instrument_id) WHERE t.is_test GROUP BY t.instrument_id),
fit AS (SELECT instrument_id, CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
                                   ELSE 1.0 - sse / sst END AS r2 FROM e)
SELECT s.instrument_id, s.symbol, 'sma5_linear' AS model, fit.r2, tr.final_change_pct AS expected_return_pct,
  mo.momentum_5, mo.momentum_20, sig.signal, ra.risk, ra.relative AS relative_volatility,
  CASE WHEN s.rsi > 70 THEN 'overbought' WHEN s.rsi < 30 THEN 'oversold' ELSE 'neutral' END AS rsi_zone,
  CASE WHEN s.macd > s.macd_signal THEN 'bullish' ELSE 'bearish' END AS macd_bias,
  br.regime AS band_regime, tp.position_size, tp.target_price, tp.stop_loss
FROM s LEFT JOIN fit USING (instrument_id)
  LEFT JOIN ({FORECAST_TREND_SUMMARY_SQL}) tr USING (instrument_id)
  LEFT JOIN ({MOMENTUM_SQL}) mo USING (instrument_id)
  LEFT JOIN ({TRADE_SIGNAL_SQL}) sig USING (instrument_id)
  LEFT JOIN ({RISK_ASSESSMENT_SQL}) ra USING (instrument_id)
  LEFT JOIN ({BAND_REGIME_SQL}) br USING (instrument_id)
  LEFT JOIN ({TRADE_PLAN_SQL}) tp USING (instrument_id)
"""

OVERBOUGHT_OVERSOLD_SCAN_SQL = f"""
SELECT s.instrument_id, s.symbol, s.last_date, s.close, s.rsi,
  CASE WHEN s.rsi > 70 THEN 'overbought' WHEN s.rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone,
  r.recent_std, r.risk
FROM ({LATEST_SNAPSHOT_SQL}) s JOIN ({RISK_ASSESSMENT_SQL}) r USING (instrument_id)
"""

DEFAULT_MODEL_POLICY_SQL = f"""
WITH b AS ({MODEL_LEADERBOARD_SQL}),
a AS (
  SELECT instrument_id, max(model) FILTER (WHERE rank = 1) AS top, max(model) FILTER (WHERE rank = 2) AS second,
    max(r2) FILTER (WHERE rank = 1) AS r1, arg_min(model, (overfit, rank)) AS reliable
  FROM b GROUP BY instrument_id)
SELECT instrument_id, top, reliable,
  CASE WHEN reliable = 'leak' AND r1 > 0.99 THEN second ELSE reliable END AS avoid_linear
FROM a
"""

MODEL_GRADE_AND_ENSEMBLE_HINT_SQL = f"""
WITH b AS ({MODEL_LEADERBOARD_SQL}),
a AS (
  SELECT instrument_id, max(model) FILTER (WHERE rank = 1) AS m1, max(score) FILTER (WHERE rank = 1) AS s1,
    max(model) FILTER (WHERE rank = 2) AS m2, max(score) FILTER (WHERE rank = 2) AS s2, count(*) AS n
  FROM b GROUP BY instrument_id)
SELECT instrument_id, m1 AS top_model, s1 AS top_score,
  CASE WHEN s1 > 0.8 THEN 'good' WHEN s1 > 0.6 THEN 'acceptable' ELSE 'poor' END AS grade,
  CASE WHEN n >= 2 AND s1 - s2 < 0.05 THEN m1 || ',' || m2 END AS ensemble_hint
FROM a
"""

DASHBOARD_SERIES_SQL = f"""
SELECT instrument_id, trade_date, u.panel, u.series, u.value FROM ({FEATURE_TABLE_SQL}) f,
  (SELECT unnest([
    {{'panel': 'price', 'series': 'close', 'value': f.close}},
    {{'panel': 'volume', 'series': 'volume', 'value': f.volume::DOUBLE}},
    {{'panel': 'trend', 'series': 'close', 'value': f.close}},
    {{'panel': 'trend', 'series': 'sma_20', 'value': f.sma_20}},
    {{'panel': 'trend', 'series': 'ema_12', 'value': f.ema_12}},
    {{'panel': 'rsi', 'series': 'rsi', 'value': f.rsi}},
    {{'panel': 'macd', 'series': 'macd', 'value': f.macd}},
    {{'panel': 'macd', 'series': 'macd_signal', 'value': f.macd_signal}},
    {{'panel': 'bands', 'series': 'close', 'value': f.close}},
    {{'panel': 'bands', 'series': 'bb_upper', 'value': f.bb_upper}},
    {{'panel': 'bands', 'series': 'bb_lower', 'value': f.bb_lower}},
    {{'panel': 'volatility', 'series': 'volatility', 'value': f.volatility}},
    {{'panel': 'volume_close', 'series': 'volume', 'value': f.volume::DOUBLE}},
    {{'panel': 'volume_close', 'series': 'close', 'value': f.close}}], recursive := true)) u
"""


def _histogram_sql(values_sql: str, keys: str, value: str, bins: int) -> str:
    """Equal-width bins with edges lo + k*(hi-lo)/bins, last edge hi, last bin closed."""
    return f"""
WITH v AS (SELECT {keys}, {value} AS x FROM ({values_sql}) WHERE {value} IS NOT NULL),
b AS (
  SELECT {keys}, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY ALL),
e AS (
  SELECT b.*, k AS bin,
    b.lo + k * (b.hi - b.lo) / CAST({bins} AS DOUBLE) AS bin_lo,
    CASE WHEN k = {bins - 1} THEN b.hi ELSE b.lo + (k + 1) * (b.hi - b.lo) / CAST({bins} AS DOUBLE) END AS bin_hi
  FROM b, range(0, {bins}) t(k))
SELECT {", ".join("e." + k.strip() for k in keys.split(","))}, CAST(e.bin AS INTEGER) AS bin, e.bin_lo, e.bin_hi,
  (SELECT count(*) FROM v WHERE {" AND ".join(f"v.{k.strip()} = e.{k.strip()}" for k in keys.split(","))}
     AND v.x >= e.bin_lo AND (v.x < e.bin_hi OR (e.bin = {bins - 1} AND v.x <= e.bin_hi))) AS count
FROM e
"""


RETURN_HISTOGRAM_SQL = _histogram_sql(DAILY_RETURNS_SQL, "instrument_id", "ret_pct", 50)
RESIDUAL_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT *, actual - prediction AS residual FROM ({STAND_IN_PREDICTIONS_SQL})", "instrument_id, model", "residual", 30
)

SIGNAL_HISTORY_SQL = f"""
WITH h AS (
  SELECT instrument_id, trade_date, close, sma_5,
    regr_intercept(close, sma_5) OVER u AS a, regr_slope(close, sma_5) OVER u AS b,
    lead(close, 5) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS outcome_close
  FROM ({FEATURE_TABLE_SQL})
  WINDOW u AS (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, a + b * (a + b * (a + b * (a + b * sma_5))) AS forecast_close FROM h),
c AS (SELECT *,
    CASE WHEN close <> 0 THEN 100.0 * (forecast_close - close) / close END AS expected_pct,
    CASE WHEN close <> 0 THEN 100.0 * (outcome_close - close) / close END AS realized_pct FROM p),
s AS (SELECT *,
    CASE WHEN expected_pct IS NULL THEN NULL WHEN expected_pct > 2 THEN 'STRONG BUY' WHEN expected_pct > 0.5 THEN 'BUY'
         WHEN expected_pct > -0.5 THEN 'HOLD' WHEN expected_pct > -2 THEN 'SELL' ELSE 'STRONG SELL' END AS signal,
    CASE WHEN realized_pct IS NULL THEN NULL WHEN realized_pct > 2 THEN 'STRONG BUY' WHEN realized_pct > 0.5 THEN 'BUY'
         WHEN realized_pct > -0.5 THEN 'HOLD' WHEN realized_pct > -2 THEN 'SELL' ELSE 'STRONG SELL' END AS realized_signal
  FROM c)
SELECT instrument_id, trade_date, close, forecast_close, expected_pct, signal, outcome_close, realized_pct, realized_signal,
  CASE WHEN signal IS NULL OR realized_pct IS NULL THEN NULL
       WHEN signal IN ('STRONG BUY', 'BUY') THEN realized_pct > 0
       WHEN signal IN ('SELL', 'STRONG SELL') THEN realized_pct < 0
       ELSE realized_pct > -0.5 AND realized_pct <= 0.5 END AS hit
FROM s
"""

SIGNAL_HIT_RATE_SQL = f"""
SELECT instrument_id, signal, count(*) AS signals, count(hit) AS scored,
  count(*) FILTER (WHERE hit) AS hits,
  CASE WHEN count(hit) > 0 THEN (count(*) FILTER (WHERE hit))::DOUBLE / count(hit) END AS hit_rate,
  CASE WHEN count(hit) > 0
       THEN (count(*) FILTER (WHERE hit IS NOT NULL AND realized_signal = signal))::DOUBLE / count(hit) END AS exact_rate,
  avg(expected_pct) AS mean_expected_pct,
  avg(realized_pct) FILTER (WHERE hit IS NOT NULL) AS mean_realized_pct
FROM ({SIGNAL_HISTORY_SQL}) WHERE signal IS NOT NULL
GROUP BY instrument_id, signal
"""

WALK_FORWARD_EVALUATION_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS rn,
    count(*) OVER (PARTITION BY instrument_id) AS n
  FROM ({FEATURE_TABLE_SQL})),
s0 AS (SELECT *, CAST(floor(CAST(n AS DOUBLE) * 0.5) AS BIGINT) AS first_rn FROM f),
r AS (
  SELECT *, CAST(floor(CAST((rn - first_rn) * 4 AS DOUBLE) / CAST(n - first_rn AS DOUBLE)) + 1 AS INTEGER) AS fold
  FROM s0 WHERE rn >= first_rn),
p AS (
  SELECT instrument_id, fold, m.model, close AS actual, m.prediction
  FROM r, (SELECT unnest([
     {{'model': 'lag1', 'prediction': r.close_lag_1}},
     {{'model': 'sma5', 'prediction': r.sma_5}},
     {{'model': 'sma20', 'prediction': r.sma_20}},
     {{'model': 'leak', 'prediction': r.open + r.price_change}}], recursive := true)) m),
a AS (
  SELECT instrument_id, fold, model, count(*) AS n, avg((actual - prediction) ^ 2) AS mse,
    avg(abs(actual - prediction)) AS mae, sum((actual - prediction) ^ 2) AS sse,
    var_pop(actual) * count(*) AS sst
  FROM p GROUP BY ALL),
m AS (
  SELECT instrument_id, fold, model, n, mse, mae, sqrt(mse) AS rmse,
    CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - sse / sst END AS r2
  FROM a),
s AS (
  SELECT *, CASE WHEN r2 IS NOT NULL THEN
      0.5 * r2
      + 0.3 * (1 - CASE WHEN max(rmse) OVER g = 0 THEN 0 ELSE rmse / max(rmse) OVER g END)
      + 0.2 * (1 - CASE WHEN max(mae) OVER g = 0 THEN 0 ELSE mae / max(mae) OVER g END) END AS score
  FROM m WINDOW g AS (PARTITION BY instrument_id, fold)),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY instrument_id, fold ORDER BY score DESC NULLS LAST, model) AS INTEGER)
    AS rank
  FROM s)
SELECT instrument_id, fold, model, n, mse, mae, rmse, r2, score, rank,
  avg(rank) OVER (PARTITION BY instrument_id, model) AS mean_rank
FROM k
"""

FORECAST_TIMELINE_SQL = f"""
WITH a AS (
  SELECT instrument_id, 'actual' AS kind, trade_date AS day, close AS value, 0 AS o
  FROM ({FEATURE_TABLE_SQL})
  QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date DESC) <= 30),
b AS (
  SELECT instrument_id, 'forecast' AS kind, forecast_date AS day, prediction AS value, 1 AS o
  FROM ({RECURSIVE_FORECAST_SQL})),
u AS (SELECT * FROM a UNION ALL SELECT * FROM b)
SELECT instrument_id, CAST(row_number() OVER (PARTITION BY instrument_id ORDER BY o, day) AS INTEGER) AS seq,
  kind, day, value
FROM u
"""
