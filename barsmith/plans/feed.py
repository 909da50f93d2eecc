"""Jobs over the vendor feed: the bar store, its rejects and its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.quality import missing_sessions
from barsmith.plans.common import bar_store, output_dir, write_table
from barsmith.sources.tables import read_table
from barsmith.sources.vendor_feed import quality_report, rejected_bars

# The current record per pair, in plain SQL, for checking the Spark plan.
CURRENT_RECORDS_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY instrument_id, trade_date
    ORDER BY revision DESC, published_at DESC, bar_id DESC) AS k
  FROM daily_bars)
WHERE k = 1
"""

CLEAN_BAR_STORE_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL})
SELECT c.instrument_id, i.symbol, c.trade_date, c.open, c.high, c.low, c.close,
       c.volume, c.turnover, c.revision, c.bar_id
FROM cur c LEFT JOIN instruments i USING (instrument_id)
WHERE c.open IS NOT NULL AND NOT isnan(c.open)
  AND c.high IS NOT NULL AND NOT isnan(c.high)
  AND c.low IS NOT NULL AND NOT isnan(c.low)
  AND c.close IS NOT NULL AND NOT isnan(c.close)
  AND c.volume IS NOT NULL
  AND c.turnover IS NOT NULL AND NOT isnan(c.turnover)
"""

DAILY_BAR_REJECTS_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}),
flags AS (
  SELECT instrument_id, trade_date, bar_id, revision,
    list_filter([
      CASE WHEN open IS NULL OR isnan(open) THEN 'open' END,
      CASE WHEN high IS NULL OR isnan(high) THEN 'high' END,
      CASE WHEN low IS NULL OR isnan(low) THEN 'low' END,
      CASE WHEN close IS NULL OR isnan(close) THEN 'close' END,
      CASE WHEN volume IS NULL THEN 'volume' END,
      CASE WHEN turnover IS NULL OR isnan(turnover) THEN 'turnover' END], lambda x: x IS NOT NULL) AS m
  FROM cur)
SELECT instrument_id, trade_date, bar_id, revision, array_to_string(m, ',') AS missing
FROM flags WHERE len(m) > 0
"""

QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM daily_bars),
cur AS ({CURRENT_RECORDS_SQL}),
per_date AS (
  SELECT instrument_id, trade_date, count(DISTINCT revision) AS revs FROM d GROUP BY ALL),
cur_ok AS (
  SELECT instrument_id,
    count(*) FILTER (WHERE open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
      OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close) OR volume IS NULL
      OR turnover IS NULL OR isnan(turnover)) AS incomplete_dates,
    count(*) FILTER (WHERE NOT (open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
      OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close) OR volume IS NULL
      OR turnover IS NULL OR isnan(turnover))) AS clean_dates
  FROM cur GROUP BY ALL)
SELECT a.instrument_id,
  (SELECT count(*) FROM daily_bars b WHERE b.instrument_id = a.instrument_id) AS records,
  (SELECT count(*) FROM daily_bars b WHERE b.instrument_id = a.instrument_id) - count(*) AS replays,
  (SELECT count(*) FROM per_date p WHERE p.instrument_id = a.instrument_id AND revs > 1) AS revised_dates,
  count(*) FILTER (WHERE CAST(published_at AS DATE) - trade_date >= 2) AS late_records,
  any_value(c.incomplete_dates) AS incomplete_dates,
  any_value(c.clean_dates) AS clean_dates,
  min(trade_date) AS first_date, max(trade_date) AS last_date
FROM d a JOIN cur_ok c USING (instrument_id)
GROUP BY a.instrument_id
"""


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clean bar per instrument and date, written as the bar store.

    The store is clustered by instrument and sorted by date within each file,
    which is the order the indicator jobs read it in.
    """
    store = bar_store(spark, data_dir).sortWithinPartitions("instrument_id", "trade_date")
    return write_table(store, f"{output_dir(spark, 'bar_store')}/bars")


def daily_bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records refused for a missing value, with the missing names."""
    return rejected_bars(read_table(spark, data_dir, "daily_bars"))


def daily_bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What feed cleaning fixed, per instrument."""
    return quality_report(read_table(spark, data_dir, "daily_bars"))


def missing_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions without a clean bar, and clean bars outside any session."""
    return missing_sessions(
        bar_store(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "trading_calendar"),
    )


MISSING_SESSIONS_SQL = f"""
WITH bars AS ({CLEAN_BAR_STORE_SQL}),
win AS (
  SELECT b.instrument_id, i.exchange, min(trade_date) AS lo, max(trade_date) AS hi
  FROM bars b JOIN instruments i USING (instrument_id) GROUP BY ALL),
missing AS (
  SELECT w.instrument_id, c.cal_date AS day, 'missing' AS issue
  FROM win w JOIN trading_calendar c
    ON c.exchange = w.exchange AND c.cal_date BETWEEN w.lo AND w.hi AND c.is_session
  WHERE NOT EXISTS (SELECT 1 FROM bars b
                    WHERE b.instrument_id = w.instrument_id AND b.trade_date = c.cal_date)),
off AS (
  SELECT b.instrument_id, b.trade_date AS day, 'off_calendar' AS issue
  FROM bars b JOIN instruments i USING (instrument_id)
  WHERE NOT EXISTS (SELECT 1 FROM trading_calendar c
                    WHERE c.exchange = i.exchange AND c.cal_date = b.trade_date AND c.is_session))
SELECT * FROM missing UNION ALL SELECT * FROM off
"""

__all__ = [
    "ingest_daily_bars",
    "daily_bar_rejects",
    "daily_bar_quality_report",
    "missing_sessions_report",
]
