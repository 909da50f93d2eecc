"""The vendor's end-of-day feed: replays, revisions and incomplete bars.

The feed holds every published record.  Per (instrument_id, trade_date) the
current record is the greatest by (revision, published_at, bar_id); exact
replays repeat a bar_id and so change nothing.  A current record with a
missing price, volume or turnover leaves its pair without a bar, even if an
older revision was complete.

``current_records`` is a partial aggregation per (instrument_id,
trade_date): each map task first collapses the replays and revisions it
holds, so a pair or an instrument with a flood of records moves only one
row per map task.  Only the current bars (one per pair) are then
hash-partitioned by instrument for the indicator windows.  A daily series
is bounded by the number of sessions, so one instrument's clean history
always fits one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import is_missing

KEY = ("instrument_id", "trade_date")
# The values a bar must carry, in the order rejects list them.
REQUIRED = ("open", "high", "low", "close", "volume", "turnover")
BAR_COLUMNS = (
    "instrument_id",
    "symbol",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "turnover",
    "revision",
    "bar_id",
)
VERSION = ("revision", "published_at", "bar_id")


def version_order() -> Column:
    """Ordering of records of one pair: later revisions and arrivals win."""
    return F.struct(*[F.col(c) for c in VERSION])


def complete() -> Column:
    cond = None
    for c in REQUIRED:
        ok = ~is_missing(c) if c != "volume" else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


def current_records(feed: DataFrame) -> DataFrame:
    """The current record of every (instrument_id, trade_date) pair."""
    payload = [c for c in feed.columns if c not in KEY]
    return (
        feed.groupBy(*KEY)
        .agg(F.max_by(F.struct(*payload), version_order()).alias("r"))
        .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in payload])
    )


def attach_symbol(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Replace the feed's ticker text by the instrument master's symbol."""
    master = instruments.select("instrument_id", F.col("symbol").alias("_master_symbol"))
    return bars.join(master, "instrument_id", "left").withColumn("symbol", F.col("_master_symbol"))


def clean_bars(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """The clean bar store: one complete current bar per pair.

    Swapped high and low, zero volume and non-session dates pass unchanged;
    only missing values are refused.
    """
    cur = current_records(feed).where(complete())
    return attach_symbol(cur, instruments).select(*BAR_COLUMNS)


def rejected_bars(feed: DataFrame) -> DataFrame:
    """Pairs whose current record misses a required value, with the names."""
    cur = current_records(feed)
    names = F.concat_ws(
        ",",
        *[
            F.when(is_missing(c) if c != "volume" else F.col(c).isNull(), F.lit(c))
            for c in REQUIRED
        ],
    )
    return cur.where(~complete()).select(
        "instrument_id", "trade_date", "bar_id", "revision", names.alias("missing")
    )


def quality_report(feed: DataFrame) -> DataFrame:
    """Per instrument, what cleaning the feed had to fix.

    Distinct records (with their copy counts), per-date figures and
    per-instrument totals are partial aggregations, so copies collapse on
    the map side before any shuffle; the two per-instrument results are
    joined on instrument_id.
    """
    distinct = feed.groupBy(*feed.columns).agg(F.count("*").alias("_copies"))
    per_date = distinct.groupBy(*KEY).agg(
        F.countDistinct("revision").alias("_revs"),
        F.max_by(F.struct(*[F.col(c) for c in REQUIRED]), version_order()).alias("_cur"),
    )
    cur_ok = None
    for c in REQUIRED:
        v = F.col(f"_cur.{c}")
        ok = (v.isNotNull() & ~F.isnan(v)) if c != "volume" else v.isNotNull()
        cur_ok = ok if cur_ok is None else cur_ok & ok
    dates = per_date.groupBy("instrument_id").agg(
        F.count_if(F.col("_revs") > 1).alias("revised_dates"),
        F.count_if(~cur_ok).alias("incomplete_dates"),
        F.count_if(cur_ok).alias("clean_dates"),
    )
    late = F.datediff(F.to_date("published_at"), F.col("trade_date")) >= 2
    records = distinct.groupBy("instrument_id").agg(
        F.sum("_copies").alias("records"),
        F.count("*").alias("_distinct"),
        F.count_if(late).alias("late_records"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return (
        records.join(dates, "instrument_id")
        .select(
            "instrument_id",
            "records",
            (F.col("records") - F.col("_distinct")).alias("replays"),
            "revised_dates",
            "late_records",
            "incomplete_dates",
            "clean_dates",
            "first_date",
            "last_date",
        )
    )
