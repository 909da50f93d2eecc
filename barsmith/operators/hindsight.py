"""Indicators as they stood when each session ended, before later corrections."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import BAND_PERIOD, RSI_PERIOD
from barsmith.sources.tables import ship_package
from barsmith.sources.vendor_feed import complete

KNOWN = "instrument_id long, trade_date date, known_date date, known_close double, known_sma_20 double, known_rsi double"


def last_rsi(closes: list[float], n: int = RSI_PERIOD) -> float | None:
    """RSI at the last of ``closes``; the first close of a series counts as no change."""
    if len(closes) < n:
        return None
    recent = closes[-n - 1 :]
    changes = [b - a for a, b in zip(recent, recent[1:])]
    rise, fall = sum(d for d in changes if d > 0), -sum(d for d in changes if d < 0)
    return 100.0 * rise / (rise + fall) if rise + fall else None


def _replay(versions: pd.DataFrame) -> pd.DataFrame:
    """Walk one instrument's sessions in date order, applying what each day made known."""
    versions = versions.sort_values(["since", "trade_date", "known_on"])
    rows = list(zip(versions["since"], versions["trade_date"], versions["ok"], versions["close"]))
    final = {date: ok for _, date, ok, _ in rows}
    news = {day: list(group) for day, group in groupby(rows, key=lambda r: r[0])}
    dates: list = []
    close_on: dict = {}
    out = []
    for day in sorted(set(news) | set(final)):
        for _, date, ok, close in news.get(day, ()):
            if ok and date not in close_on:
                insort(dates, date)
            elif not ok and date in close_on:
                del dates[bisect_left(dates, date)]
                del close_on[date]
            if ok:
                close_on[date] = close
        if final.get(day):
            closes = [close_on[d] for d in dates[-BAND_PERIOD:]]
            mean = sum(closes) / BAND_PERIOD if len(closes) == BAND_PERIOD else None
            out.append((day, dates[-1] if dates else None, closes[-1] if closes else None, mean, last_rsi(closes)))
    found = pd.DataFrame(out, columns=["trade_date", "known_date", "known_close", "known_sma_20", "known_rsi"], dtype=object)
    found.insert(0, "instrument_id", versions["instrument_id"].iloc[0])
    return found


def known_indicators(feed: DataFrame) -> DataFrame:
    """Per clean bar: the last known bar, its 20-row mean and its RSI at the end of that day.

    A record counts from the day it was published.  Records of one day collapse to the
    best one before they move, so a task holds one instrument's sessions and revisions,
    never its replays.  A bar that nobody knew yet leaves the older ones in place; all
    four columns are NULL when no bar was known.
    """
    ship_package(feed.sparkSession)
    best = F.max(F.struct("revision", "published_at", "bar_id", complete().alias("ok"), "close")).alias("best")
    daily = feed.groupBy("instrument_id", "trade_date", F.to_date("published_at").alias("known_on")).agg(best)
    so_far = F.max("best").over(Window.partitionBy("instrument_id", "trade_date").orderBy("known_on"))
    versions = daily.withColumn("best", so_far).select(
        "instrument_id", "trade_date", "known_on", F.greatest("known_on", "trade_date").alias("since"), "best.ok", "best.close"
    )
    return versions.groupBy("instrument_id").applyInPandas(_replay, KNOWN)
