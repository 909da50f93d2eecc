"""Technical indicators over per-instrument daily series.

Every indicator is a window over ``Window.partitionBy(*keys).orderBy(order)``
whose frames count rows, not days, so windows run straight across gaps in
the calendar.  The functions return dicts of ``Column``s so that callers can
put many indicators into one projection; Spark then evaluates all frames of
one window spec in a single window operator over a single sort.

All expressions assume a 0-based series position in the column named by
``index`` (see ``with_position``).  Rolling values are NULL until the frame
is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import finite, pct_change, safe_div, series_window, trailing, when_full
from barsmith.functions.dates import weekday0
from barsmith.functions.ema import with_ema
from barsmith.functions.ema import with_emas as ema_columns

KEYS = ("instrument_id",)
ORDER = "trade_date"
POS = "_pos"

SMA_WINDOWS = (5, 10, 20)
EMA_SPANS = (12, 26)
MACD_SIGNAL_SPAN = 9
RSI_PERIOD = 14
BAND_PERIOD = 20
BAND_WIDTH_K = 2.0
VOLUME_PERIOD = 10
VOLATILITY_PERIOD = 10
LAG_OFFSETS = (1, 2, 3, 5)
ROLLING_WINDOWS = (5, 10, 20)

# Indicator columns of the feature table, in table order.
INDICATOR_COLUMNS = (
    "sma_5", "sma_10", "sma_20",
    "ema_12", "ema_26", "macd", "macd_signal",
    "rsi",
    "bb_middle", "bb_upper", "bb_lower", "bb_width",
    "price_range", "price_change", "price_change_pct",
    "volume_sma", "volume_ratio", "volatility",
    "close_lag_1", "close_lag_2", "close_lag_3", "close_lag_5",
    "volume_lag_1", "volume_lag_2", "volume_lag_3", "volume_lag_5",
    "close_mean_5", "close_std_5", "close_max_5", "close_min_5",
    "close_mean_10", "close_std_10", "close_max_10", "close_min_10",
    "close_mean_20", "close_std_20", "close_max_20", "close_min_20",
    "day_of_week", "month", "quarter",
)


def with_position(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER, name: str = POS) -> DataFrame:
    """Add the 0-based position of each row in its series."""
    return df.withColumn(name, (F.row_number().over(series_window(keys, order)) - 1).cast("bigint"))


def sma(keys=KEYS, order=ORDER, source="close", windows=SMA_WINDOWS, index=POS) -> dict[str, Column]:
    return {
        f"sma_{n}": when_full(index, n, F.avg(source).over(trailing(keys, order, n))) for n in windows
    }


def gain_loss(keys=KEYS, order=ORDER, source="close") -> dict[str, Column]:
    """First difference split into its rise and fall; both 0 on the first row."""
    d = F.coalesce(F.col(source) - F.lag(source).over(series_window(keys, order)), F.lit(0.0))
    return {
        "gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
        "loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
    }


def rsi(keys=KEYS, order=ORDER, source="close", n=RSI_PERIOD, index=POS) -> dict[str, Column]:
    """RSI from simple means of gains and losses: 100 * G / (G + L).

    100 when there are only gains, NULL when the window is flat.
    """
    gl = gain_loss(keys, order, source)
    w = trailing(keys, order, n)
    g = F.avg(gl["gain"]).over(w)
    l_ = F.avg(gl["loss"]).over(w)
    return {"rsi": when_full(index, n, F.lit(100.0) * safe_div(g, g + l_))}


def bollinger(keys=KEYS, order=ORDER, source="close", n=BAND_PERIOD, k=BAND_WIDTH_K, index=POS) -> dict[str, Column]:
    w = trailing(keys, order, n)
    mid = when_full(index, n, F.avg(source).over(w))
    sd = when_full(index, n, F.stddev_samp(source).over(w))
    upper, lower = mid + F.lit(k) * sd, mid - F.lit(k) * sd
    return {"bb_middle": mid, "bb_upper": upper, "bb_lower": lower, "bb_width": upper - lower}


def price_features() -> dict[str, Column]:
    change = F.col("close") - F.col("open")
    return {
        "price_range": F.col("high") - F.col("low"),
        "price_change": change,
        "price_change_pct": F.lit(100.0) * safe_div(change, F.col("open")),
    }


def volume_ratio(keys=KEYS, order=ORDER, n=VOLUME_PERIOD, index=POS) -> dict[str, Column]:
    vs = when_full(index, n, F.avg("volume").over(trailing(keys, order, n)))
    return {"volume_sma": vs, "volume_ratio": safe_div(F.col("volume").cast("double"), vs)}


def volatility(keys=KEYS, order=ORDER, source="close", n=VOLATILITY_PERIOD, index=POS) -> dict[str, Column]:
    """Sample deviation of price levels (not returns), not annualised."""
    return {"volatility": when_full(index, n, F.stddev_samp(source).over(trailing(keys, order, n)))}


def lags(keys=KEYS, order=ORDER, offsets=LAG_OFFSETS) -> dict[str, Column]:
    w = series_window(keys, order)
    out = {f"close_lag_{k}": F.lag("close", k).over(w) for k in offsets}
    out.update({f"volume_lag_{k}": F.lag("volume", k).over(w) for k in offsets})
    return out


def rolling_stats(keys=KEYS, order=ORDER, source="close", windows=ROLLING_WINDOWS, index=POS) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for n in windows:
        w = trailing(keys, order, n)
        out[f"close_mean_{n}"] = when_full(index, n, F.avg(source).over(w))
        out[f"close_std_{n}"] = when_full(index, n, F.stddev_samp(source).over(w))
        out[f"close_max_{n}"] = when_full(index, n, F.max(source).over(w))
        out[f"close_min_{n}"] = when_full(index, n, F.min(source).over(w))
    return out


def calendar_features(date_col: str = ORDER) -> dict[str, Column]:
    d = F.col(date_col)
    return {"day_of_week": weekday0(d), "month": F.month(d), "quarter": F.quarter(d)}


def with_emas(df: DataFrame, keys=KEYS, index=POS, source="close", spans=EMA_SPANS) -> DataFrame:
    """``ema_<span>`` of ``source`` for each span, computed together."""
    return ema_columns(df, [(source, s, f"ema_{s}") for s in spans], keys, index)


def with_macd(df: DataFrame, keys=KEYS, index=POS, fast=12, slow=26, signal=MACD_SIGNAL_SPAN) -> DataFrame:
    """MACD line and its signal line; needs ``ema_<fast>`` and ``ema_<slow>``."""
    df = df.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
    return with_ema(df, "macd", signal, "macd_signal", keys, index)


def with_indicators(bars: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """All indicator columns on every bar, warm-up rows included.

    Bars must be one row per (keys, order) with no missing values.  The
    result keeps the series position in ``_pos``.

    Each distinct window statistic is evaluated once: the trailing mean,
    deviation, maximum and minimum of close for 5, 10 and 20 rows, the
    10-row volume mean, the lags and the 14-row gain and loss means.  The
    moving averages, bands and volatility that repeat them are plain
    projections of those columns, so one window operator over one sort
    feeds the whole table.
    """
    keys = tuple(keys)
    df = with_position(bars, keys, order)
    df = with_emas(df, keys)
    df = with_macd(df, keys)
    w = series_window(keys, order)
    base: dict[str, Column] = {}
    for n in sorted(set(SMA_WINDOWS) | set(ROLLING_WINDOWS) | {BAND_PERIOD, VOLATILITY_PERIOD}):
        t = trailing(keys, order, n)
        base[f"_mean{n}"] = F.avg("close").over(t)
        base[f"_std{n}"] = F.stddev_samp("close").over(t)
        base[f"_max{n}"] = F.max("close").over(t)
        base[f"_min{n}"] = F.min("close").over(t)
    base["_vol_mean"] = F.avg("volume").over(trailing(keys, order, VOLUME_PERIOD))
    base["_d"] = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    base.update(lags(keys, order))
    df = df.withColumns(base)
    t14 = trailing(keys, order, RSI_PERIOD)
    df = df.withColumns(
        {
            "_g": F.avg(F.when(F.col("_d") > 0, F.col("_d")).otherwise(F.lit(0.0))).over(t14),
            "_l": F.avg(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(F.lit(0.0))).over(t14),
        }
    )

    def full(n: int, c: str) -> Column:
        return when_full(POS, n, F.col(c))

    mid, sd = full(BAND_PERIOD, f"_mean{BAND_PERIOD}"), full(BAND_PERIOD, f"_std{BAND_PERIOD}")
    upper, lower = mid + F.lit(BAND_WIDTH_K) * sd, mid - F.lit(BAND_WIDTH_K) * sd
    vs = full(VOLUME_PERIOD, "_vol_mean")
    cols: dict[str, Column] = {f"sma_{n}": full(n, f"_mean{n}") for n in SMA_WINDOWS}
    cols["rsi"] = when_full(POS, RSI_PERIOD, F.lit(100.0) * safe_div(F.col("_g"), F.col("_g") + F.col("_l")))
    cols.update({"bb_middle": mid, "bb_upper": upper, "bb_lower": lower, "bb_width": upper - lower})
    cols.update(price_features())
    cols.update({"volume_sma": vs, "volume_ratio": safe_div(F.col("volume").cast("double"), vs)})
    cols["volatility"] = full(VOLATILITY_PERIOD, f"_std{VOLATILITY_PERIOD}")
    for n in ROLLING_WINDOWS:
        for stat, name in (("mean", "mean"), ("std", "std"), ("max", "max"), ("min", "min")):
            cols[f"close_{name}_{n}"] = full(n, f"_{stat}{n}")
    cols.update(calendar_features(order))
    df = df.withColumns(cols)
    return df.drop(*[c for c in df.columns if c.startswith("_") and c != POS])


def feature_rows(with_ind: DataFrame, bar_columns: Sequence[str]) -> DataFrame:
    """Keep only rows where every column is defined and finite.

    Drops each series' first 19 rows (the longest warm-up) and any row with
    an undefined value such as a flat RSI window.
    """
    doubles = {c for c, t in with_ind.dtypes if t == "double"}
    out = [finite(c).alias(c) if c in doubles else F.col(c) for c in (*bar_columns, *INDICATOR_COLUMNS)]
    return with_ind.select(*out).dropna(how="any")


def feature_table(bars: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """The technical feature table: the columns of ``bars`` followed by 41 indicators.

    ``bars`` must be complete (no missing prices, volume or turnover); the
    clean bar store guarantees that.
    """
    return feature_rows(with_indicators(bars, keys, order), bars.columns)


def daily_returns(features: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Percent change of close from the previous retained row.

    The first row of each series has no previous row and is dropped.  The change
    from a close of zero is undefined, and NULL.
    """
    w = series_window(keys, order)
    prev = F.lag("close").over(w)
    return (
        features.select(*keys, order, F.lit(100.0) * (safe_div(F.col("close"), prev) - F.lit(1.0)), F.lag(order).over(w))
        .toDF(*keys, order, "ret_pct", "_previous")
        .where(F.col("_previous").isNotNull()).drop("_previous")
    )


def momentum(features: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER, periods=(5, 20)) -> DataFrame:
    """Latest percent change of close over ``p - 1`` rows for each period p.

    The spans are one shorter than the names: "5-day" momentum compares the
    last close with the one 4 rows earlier, so the window holds 5 closes.
    """
    w = series_window(keys, order)
    last = F.lead(order).over(w).isNull()
    cols = {f"momentum_{p}": pct_change(F.col("close"), F.lag("close", p - 1).over(w)) for p in periods}
    return (
        features.select(*keys, order, "close", *cols.values(), last.alias("_last"))
        .toDF(*keys, order, "close", *cols.keys(), "_last")
        .where("_last")
        .select(*keys, F.col(order).alias("last_date"), F.col("close").alias("last_close"), *cols.keys())
    )
