"""Jobs that build the feature table and its single-indicator views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import indicators as ind
from barsmith.operators.features import feature_matrix, minmax_statistics, standard_statistics, time_split
from barsmith.plans.common import FEATURE_BAR_COLUMNS, bar_store, features, output_dir, shared_features, write_table
from barsmith.plans.feed import CLEAN_BAR_STORE_SQL

KEY = ("instrument_id", "trade_date")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with their series position, ready for indicator windows."""
    return ind.with_position(bar_store(spark, data_dir).select(*FEATURE_BAR_COLUMNS))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48-column feature table, written clustered by instrument."""
    table = features(spark, data_dir).sortWithinPartitions("instrument_id", "trade_date")
    return write_table(table, f"{output_dir(spark, 'feature_table')}/features")


def sma_close(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    return df.select(*KEY, "close", *[c.alias(n) for n, c in ind.sma().items()])


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.with_emas(_series(spark, data_dir))
    return df.select(*KEY, "close", "ema_12", "ema_26")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.with_macd(ind.with_emas(_series(spark, data_dir)))
    return df.select(*KEY, "macd", "macd_signal")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    parts = {**ind.gain_loss(), **ind.rsi()}
    return df.select(*KEY, *[c.alias(n) for n, c in parts.items()])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    return df.select(*KEY, *[c.alias(n) for n, c in ind.bollinger().items()])


def volume_ratio_10(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    return df.select(*KEY, "volume", *[c.alias(n) for n, c in ind.volume_ratio().items()])


def price_volatility_10(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    return df.select(*KEY, *[c.alias(n) for n, c in ind.volatility().items()])


def lagged_close_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    return df.select(*KEY, *[c.alias(n) for n, c in ind.lags().items()])


def rolling_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _series(spark, data_dir)
    return df.select(*KEY, *[c.alias(n) for n, c in ind.rolling_stats().items()])


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bar_store(spark, data_dir)
    return df.select(*KEY, *[c.alias(n) for n, c in ind.price_features().items()])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bar_store(spark, data_dir)
    return df.select(*KEY, *[c.alias(n) for n, c in ind.calendar_features().items()])


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.daily_returns(features(spark, data_dir))


def momentum_5_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.momentum(features(spark, data_dir))


def feature_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(features(spark, data_dir))


def time_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split(features(spark, data_dir)).select(*KEY, "rn", "n", "is_test")


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_statistics(feature_matrix(time_split(shared_features(spark, data_dir)), keep=["is_test"]))


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return minmax_statistics(feature_matrix(time_split(shared_features(spark, data_dir)), keep=["is_test"]))



# --- the same tables in plain SQL, for checking the Spark plans --------------------------

_SERIES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS pos
FROM ({CLEAN_BAR_STORE_SQL})
"""

SMA_CLOSE_SQL = f"""
SELECT instrument_id, trade_date, close,
  CASE WHEN pos >= 4 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS sma_5,
  CASE WHEN pos >= 9 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS sma_10,
  CASE WHEN pos >= 19 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_20
FROM ({_SERIES_SQL})
WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
"""

# EMA by the adjusted recursion num = x + r·num', den = 1 + r·den', walked
# row by row; the MACD signal line is the same recursion over the MACD.
EMA_MACD_SQL = f"""
WITH RECURSIVE s AS ({_SERIES_SQL}),
e(instrument_id, pos, n12, d12, n26, d26, n9, d9) AS (
  SELECT instrument_id, pos, close::DOUBLE, 1.0::DOUBLE, close::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE
  FROM s WHERE pos = 0
  UNION ALL
  SELECT s.instrument_id, s.pos,
    s.close + (11.0 / 13.0) * e.n12, 1.0 + (11.0 / 13.0) * e.d12,
    s.close + (25.0 / 27.0) * e.n26, 1.0 + (25.0 / 27.0) * e.d26,
    ((s.close + (11.0 / 13.0) * e.n12) / (1.0 + (11.0 / 13.0) * e.d12)
      - (s.close + (25.0 / 27.0) * e.n26) / (1.0 + (25.0 / 27.0) * e.d26)) + 0.8 * e.n9,
    1.0 + 0.8 * e.d9
  FROM e JOIN s ON s.instrument_id = e.instrument_id AND s.pos = e.pos + 1)
SELECT s.instrument_id, s.trade_date, s.close, n12 / d12 AS ema_12, n26 / d26 AS ema_26,
  n12 / d12 - n26 / d26 AS macd, n9 / d9 AS macd_signal
FROM e JOIN s USING (instrument_id, pos)
"""

EMA_CLOSE_SQL = f"SELECT instrument_id, trade_date, close, ema_12, ema_26 FROM ({EMA_MACD_SQL})"
MACD_LINES_SQL = f"SELECT instrument_id, trade_date, macd, macd_signal FROM ({EMA_MACD_SQL})"

RSI_14_SQL = f"""
WITH g AS (
  SELECT *, coalesce(close - lag(close) OVER w, 0.0) AS d FROM ({_SERIES_SQL})
  WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)),
m AS (
  SELECT instrument_id, trade_date, pos, greatest(d, 0.0) AS gain, greatest(-d, 0.0) AS loss,
    avg(greatest(d, 0.0)) OVER (w ROWS 13 PRECEDING) AS gm,
    avg(greatest(-d, 0.0)) OVER (w ROWS 13 PRECEDING) AS lm
  FROM g WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date))
SELECT instrument_id, trade_date, gain, loss,
  CASE WHEN pos >= 13 AND gm + lm <> 0 THEN 100.0 * gm / (gm + lm) END AS rsi
FROM m
"""

BOLLINGER_BANDS_SQL = f"""
WITH b AS (
  SELECT instrument_id, trade_date,
    CASE WHEN pos >= 19 THEN avg(close) OVER w END AS mid,
    CASE WHEN pos >= 19 THEN stddev_samp(close) OVER w END AS sd
  FROM ({_SERIES_SQL})
  WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 19 PRECEDING))
SELECT instrument_id, trade_date, mid AS bb_middle, mid + 2.0 * sd AS bb_upper, mid - 2.0 * sd AS bb_lower,
  (mid + 2.0 * sd) - (mid - 2.0 * sd) AS bb_width
FROM b
"""

VOLUME_RATIO_10_SQL = f"""
WITH v AS (
  SELECT instrument_id, trade_date, volume,
    CASE WHEN pos >= 9 THEN avg(volume) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS 9 PRECEDING) END AS volume_sma
  FROM ({_SERIES_SQL}))
SELECT *, CASE WHEN volume_sma <> 0 THEN volume / volume_sma END AS volume_ratio FROM v
"""

PRICE_VOLATILITY_10_SQL = f"""
SELECT instrument_id, trade_date,
  CASE WHEN pos >= 9 THEN stddev_samp(close) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS 9 PRECEDING) END AS volatility
FROM ({_SERIES_SQL})
"""

LAGGED_CLOSE_VOLUME_SQL = f"""
SELECT instrument_id, trade_date,
  lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
  lag(close, 3) OVER w AS close_lag_3, lag(close, 5) OVER w AS close_lag_5,
  lag(volume, 1) OVER w AS volume_lag_1, lag(volume, 2) OVER w AS volume_lag_2,
  lag(volume, 3) OVER w AS volume_lag_3, lag(volume, 5) OVER w AS volume_lag_5
FROM ({CLEAN_BAR_STORE_SQL})
WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
"""

ROLLING_CLOSE_STATS_SQL = f"""
SELECT instrument_id, trade_date,
  {", ".join(
      f"CASE WHEN pos >= {n - 1} THEN {fn}(close) OVER (w ROWS {n - 1} PRECEDING) END AS close_{name}_{n}"
      for n in (5, 10, 20)
      for fn, name in (("avg", "mean"), ("stddev_samp", "std"), ("max", "max"), ("min", "min"))
  )}
FROM ({_SERIES_SQL})
WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
"""

PRICE_FEATURES_SQL = f"""
SELECT instrument_id, trade_date, high - low AS price_range, close - open AS price_change,
  CASE WHEN open <> 0 THEN 100.0 * (close - open) / open END AS price_change_pct
FROM ({CLEAN_BAR_STORE_SQL})
"""

CALENDAR_FEATURES_SQL = f"""
SELECT instrument_id, trade_date, CAST(isodow(trade_date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(trade_date) AS INTEGER) AS month, CAST(quarter(trade_date) AS INTEGER) AS quarter
FROM ({CLEAN_BAR_STORE_SQL})
"""

_INDICATORS = (
    "sma_5", "sma_10", "sma_20", "ema_12", "ema_26", "macd", "macd_signal", "rsi",
    "bb_middle", "bb_upper", "bb_lower", "bb_width", "price_range", "price_change", "price_change_pct",
    "volume_sma", "volume_ratio", "volatility",
    "close_lag_1", "close_lag_2", "close_lag_3", "close_lag_5",
    "volume_lag_1", "volume_lag_2", "volume_lag_3", "volume_lag_5",
    "close_mean_5", "close_std_5", "close_max_5", "close_min_5",
    "close_mean_10", "close_std_10", "close_max_10", "close_min_10",
    "close_mean_20", "close_std_20", "close_max_20", "close_min_20",
    "day_of_week", "month", "quarter",
)
_INT_COLUMNS = {"volume_lag_1", "volume_lag_2", "volume_lag_3", "volume_lag_5", "day_of_week", "month", "quarter"}

FEATURE_TABLE_SQL = f"""
WITH b AS ({CLEAN_BAR_STORE_SQL}),
j AS (
  SELECT b.instrument_id, b.symbol, b.trade_date, b.open, b.high, b.low, b.close, b.volume, b.turnover,
    {", ".join(_INDICATORS)}
  FROM b
  JOIN ({SMA_CLOSE_SQL}) USING (instrument_id, trade_date)
  JOIN ({EMA_MACD_SQL}) USING (instrument_id, trade_date)
  JOIN ({RSI_14_SQL}) USING (instrument_id, trade_date)
  JOIN ({BOLLINGER_BANDS_SQL}) USING (instrument_id, trade_date)
  JOIN ({PRICE_FEATURES_SQL}) USING (instrument_id, trade_date)
  JOIN ({VOLUME_RATIO_10_SQL}) USING (instrument_id, trade_date)
  JOIN ({PRICE_VOLATILITY_10_SQL}) USING (instrument_id, trade_date)
  JOIN ({LAGGED_CLOSE_VOLUME_SQL}) USING (instrument_id, trade_date)
  JOIN ({ROLLING_CLOSE_STATS_SQL}) USING (instrument_id, trade_date)
  JOIN ({CALENDAR_FEATURES_SQL}) USING (instrument_id, trade_date))
SELECT * FROM j WHERE {" AND ".join(
    f"{c} IS NOT NULL" if c in _INT_COLUMNS else f"isfinite({c})" for c in _INDICATORS
)}
"""

DAILY_RETURNS_SQL = f"""
SELECT * FROM (
  SELECT instrument_id, trade_date,
    100.0 * (close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1.0) AS ret_pct
  FROM ({FEATURE_TABLE_SQL}))
WHERE ret_pct IS NOT NULL
"""

TIME_SPLIT_SQL = f"""
SELECT *, rn >= n - CAST(ceil(0.2 * n) AS BIGINT) AS is_test FROM (
  SELECT f.*, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS rn,
    count(*) OVER (PARTITION BY instrument_id) AS n
  FROM ({FEATURE_TABLE_SQL}) f)
"""

TIME_SPLIT_ROWS_SQL = f"SELECT instrument_id, trade_date, rn, n, is_test FROM ({TIME_SPLIT_SQL})"

MOMENTUM_SQL = f"""
WITH r AS (
  SELECT instrument_id, trade_date, close,
    row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date DESC) - 1 AS back
  FROM ({FEATURE_TABLE_SQL}))
SELECT instrument_id, max(trade_date) AS last_date,
  max(close) FILTER (WHERE back = 0) AS last_close,
  100.0 * (max(close) FILTER (WHERE back = 0) - max(close) FILTER (WHERE back = 4))
    / nullif(max(close) FILTER (WHERE back = 4), 0) AS momentum_5,
  100.0 * (max(close) FILTER (WHERE back = 0) - max(close) FILTER (WHERE back = 19))
    / nullif(max(close) FILTER (WHERE back = 19), 0) AS momentum_20
FROM r GROUP BY instrument_id
"""
