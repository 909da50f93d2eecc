"""Plain-SQL statements of what the jobs return, keyed by job name.

Each statement reads the input tables as views named after them (for
example in DuckDB) and states the job's result independently of the Spark
plan, which makes it a check of the Spark implementation.  Jobs whose result
cannot be stated exactly in SQL (model fits, approximate sketches, streams)
have no entry.
"""

from __future__ import annotations

from barsmith.plans import analysis as a
from barsmith.plans import feed as fd
from barsmith.plans import features as ft
from barsmith.plans import review as rv

ORACLE_SQL: dict[str, str] = {
    "ingest_daily_bars": fd.CLEAN_BAR_STORE_SQL,
    "daily_bar_rejects": fd.DAILY_BAR_REJECTS_SQL,
    "daily_bar_quality_report": fd.QUALITY_REPORT_SQL,
    "missing_sessions": fd.MISSING_SESSIONS_SQL,
    "build_feature_table": ft.FEATURE_TABLE_SQL,
    "sma_close": ft.SMA_CLOSE_SQL,
    "ema_close": ft.EMA_CLOSE_SQL,
    "macd_lines": ft.MACD_LINES_SQL,
    "rsi_14": ft.RSI_14_SQL,
    "bollinger_bands": ft.BOLLINGER_BANDS_SQL,
    "volume_ratio_10": ft.VOLUME_RATIO_10_SQL,
    "price_volatility_10": ft.PRICE_VOLATILITY_10_SQL,
    "lagged_close_volume": ft.LAGGED_CLOSE_VOLUME_SQL,
    "rolling_close_stats": ft.ROLLING_CLOSE_STATS_SQL,
    "price_features": ft.PRICE_FEATURES_SQL,
    "calendar_features": ft.CALENDAR_FEATURES_SQL,
    "daily_returns": ft.DAILY_RETURNS_SQL,
    "momentum_5_20": ft.MOMENTUM_SQL,
    "time_split_rows": ft.TIME_SPLIT_ROWS_SQL,
    "regression_metrics": a.REGRESSION_METRICS_SQL,
    "model_leaderboard": a.MODEL_LEADERBOARD_SQL,
    "best_model_choice": a.BEST_MODEL_CHOICE_SQL,
    "fit_verdict": a.FIT_VERDICT_SQL,
    "test_residuals": a.TEST_RESIDUALS_SQL,
    "latest_snapshot": a.LATEST_SNAPSHOT_SQL,
    "future_business_dates": a.FUTURE_BUSINESS_DATES_SQL,
    "recursive_forecast": a.RECURSIVE_FORECAST_SQL,
    "forecast_change": a.FORECAST_CHANGE_SQL,
    "forecast_timeline": a.FORECAST_TIMELINE_SQL,
    "trade_signal": a.TRADE_SIGNAL_SQL,
    "risk_assessment": a.RISK_ASSESSMENT_SQL,
    "rsi_zone": a.RSI_ZONE_SQL,
    "market_condition": a.MARKET_CONDITION_SQL,
    "macd_bias": a.MACD_BIAS_SQL,
    "band_regime": a.BAND_REGIME_SQL,
    "summary_stats": a.SUMMARY_STATS_SQL,
    "next_exchange_sessions": a.NEXT_EXCHANGE_SESSIONS_SQL,
    "forecast_trend_summary": a.FORECAST_TREND_SUMMARY_SQL,
    "trade_plan": a.TRADE_PLAN_SQL,
    "overbought_oversold_scan": a.OVERBOUGHT_OVERSOLD_SCAN_SQL,
    "signal_report": a.SIGNAL_REPORT_SQL,
    "default_model_policy": a.DEFAULT_MODEL_POLICY_SQL,
    "model_grade_and_ensemble_hint": a.MODEL_GRADE_AND_ENSEMBLE_HINT_SQL,
    "dashboard_series": a.DASHBOARD_SERIES_SQL,
    "return_histogram": a.RETURN_HISTOGRAM_SQL,
    "residual_histogram": a.RESIDUAL_HISTOGRAM_SQL,
    "signal_history": a.SIGNAL_HISTORY_SQL,
    "walk_forward_evaluation": a.WALK_FORWARD_EVALUATION_SQL,
    "signal_hit_rate": a.SIGNAL_HIT_RATE_SQL,
    "trade_plan_outcomes": rv.TRADE_PLAN_OUTCOMES_SQL,
    "forecast_range": rv.FORECAST_RANGE_SQL,
}
