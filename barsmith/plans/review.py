"""Jobs that look back: how plans ended, how far forecasts were off, and what has drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import drift, outcomes
from barsmith.operators.features import FEATURE_NAMES
from barsmith.plans.analysis import RECURSIVE_FORECAST_SQL, SIGNAL_HISTORY_SQL
from barsmith.plans.common import feature_version, features, shared_features
from barsmith.plans.features import FEATURE_TABLE_SQL
from barsmith.plans.market import SIGNAL_WARM_UP, tolerant_zone


def trade_plan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each past buy plan met its target or its stop first, when, and what it earned."""
    return outcomes.plan_outcomes(features(spark, data_dir), warm_up=SIGNAL_WARM_UP)


TRADE_PLAN_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT h.*, f.low, f.high, row_number() OVER (PARTITION BY h.instrument_id ORDER BY h.trade_date) AS rn
  FROM ({SIGNAL_HISTORY_SQL}) h JOIN ({FEATURE_TABLE_SQL}) f USING (instrument_id, trade_date)),
p AS (
  SELECT instrument_id, trade_date, rn, signal, close,
    CASE signal WHEN 'STRONG BUY' THEN 1.02 ELSE 1.01 END * forecast_close AS target_price,
    CASE signal WHEN 'STRONG BUY' THEN 0.98 ELSE 0.97 END * close AS stop_loss
  FROM s WHERE rn > 19 AND signal IN ('BUY', 'STRONG BUY')),
x AS (
  SELECT p.instrument_id, p.trade_date, min(s.rn) AS exit_rn
  FROM p JOIN s ON s.instrument_id = p.instrument_id AND s.rn > p.rn
    AND (s.low <= stop_loss + 1e-9 * abs(stop_loss) OR s.high >= target_price - 1e-9 * abs(target_price))
  GROUP BY ALL)
SELECT p.* EXCLUDE (rn),
  CASE WHEN e.rn IS NULL THEN 'open' WHEN e.low <= stop_loss + 1e-9 * abs(stop_loss) THEN 'stopped' ELSE 'target' END AS outcome,
  e.trade_date AS exit_date, e.rn - p.rn AS rows_held,
  100 * (CASE WHEN e.low <= stop_loss + 1e-9 * abs(stop_loss) THEN stop_loss WHEN e.rn IS NOT NULL THEN target_price END / nullif(p.close, 0) - 1)
    AS return_pct
FROM p LEFT JOIN x USING (instrument_id, trade_date) LEFT JOIN s e ON e.instrument_id = p.instrument_id AND e.rn = x.exit_rn
"""


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-day forecast with the range that most earlier forecasts would have kept."""
    return outcomes.forecast_range(features(spark, data_dir), warm_up=SIGNAL_WARM_UP)


FORECAST_RANGE_SQL = f"""
WITH h AS (
  SELECT instrument_id, close, sma_5, row_number() OVER u AS rn, regr_intercept(close, sma_5) OVER u AS a,
    regr_slope(close, sma_5) OVER u AS b,
    lead(close, 1) OVER u AS c1, lead(close, 2) OVER u AS c2, lead(close, 3) OVER u AS c3, lead(close, 4) OVER u AS c4,
    lead(close, 5) OVER u AS c5
  FROM ({FEATURE_TABLE_SQL}) WINDOW u AS (PARTITION BY instrument_id ORDER BY trade_date)),
p AS (SELECT *, a + b * sma_5 AS p1, a + b * p1 AS p3, a + b * p3 AS p4, a + b * p4 AS p5 FROM h WHERE rn >= 20),
m AS (
  SELECT instrument_id, unnest([1, 2, 3, 4, 5]) AS step,
    unnest([c1 - p1, c2 - p1, c3 - p3, c4 - p4, c5 - p5]) / nullif(close, 0) AS miss
  FROM p),
q AS (SELECT instrument_id, step, list_sort(list(miss)) AS sorted, len(sorted) AS n FROM m WHERE miss IS NOT NULL GROUP BY ALL)
SELECT r.instrument_id, r.step, forecast_date, prediction, coalesce(n, 0) AS misses,
  prediction + last_close * sorted[(n + 9) // 10] AS low, prediction + last_close * sorted[(9 * n + 9) // 10] AS high
FROM ({RECURSIVE_FORECAST_SQL}) r LEFT JOIN q ON q.instrument_id = r.instrument_id AND q.step = r.step
"""


def feature_drift(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Per month and feature, how far values have moved from those that saved models learned from."""
    return drift.feature_drift(shared_features(spark, data_dir), cutoff, FEATURE_NAMES)


def zone_report(feed: DataFrame, instruments: DataFrame, folder: str) -> DataFrame:
    """One row on the feature table of a vendor feed: its version, size, last date and stretched instruments.

    The table is taken from the versions in ``folder``, and built only for a feed that is new there.
    """
    version = feature_version(feed, instruments, folder)
    last = version.table.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("trade_date").alias("trade_date"), F.max_by("rsi", "trade_date").alias("rsi")
    )
    zone = tolerant_zone(F.col("rsi"))
    return last.agg(
        F.lit(version.number).alias("version"), F.lit(version.built).alias("built"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("feature_rows"), F.max("trade_date").alias("last_date"),
        F.count_if(zone == "overbought").alias("overbought"), F.count_if(zone == "oversold").alias("oversold"),
    )
