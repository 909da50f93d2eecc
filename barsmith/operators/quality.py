"""Checks of bar coverage against the exchange calendar, and source merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_sessions(bars: DataFrame, instruments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions without a bar inside each instrument's bar window, and bars off calendar.

    Each instrument's window runs from its first to its last bar.  The days
    of the window are generated per instrument (``explode(sequence(...))``)
    and matched to the calendar and to the bars with equi-joins, so no
    instrument is ever paired with another instrument's days or with the
    whole calendar.  Returns ``instrument_id, day, issue`` with issue
    'missing' or 'off_calendar'.
    """
    span = bars.groupBy("instrument_id").agg(
        F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi")
    )
    days = span.join(instruments.select("instrument_id", "exchange"), "instrument_id").select(
        "instrument_id", "exchange", F.explode(F.sequence("_lo", "_hi")).alias("day")
    )
    sessions = calendar.where(F.col("is_session")).select(
        "exchange", F.col("cal_date").alias("day"), F.lit(True).alias("_session")
    ).dropDuplicates(["exchange", "day"])
    have = bars.select("instrument_id", F.col("trade_date").alias("day"), F.lit(True).alias("_bar"))
    marked = days.join(sessions, ["exchange", "day"], "left").join(have, ["instrument_id", "day"], "left")
    is_session = F.coalesce(F.col("_session"), F.lit(False))
    has_bar = F.coalesce(F.col("_bar"), F.lit(False))
    issue = F.when(is_session & ~has_bar, F.lit("missing")).when(has_bar & ~is_session, F.lit("off_calendar"))
    return marked.select("instrument_id", "day", issue.alias("issue")).where(F.col("issue").isNotNull())


def merge_sources(
    frames: Sequence[tuple[str, DataFrame]],
    keys: Sequence[str] = ("symbol",),
    order: str = "trade_date",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Union bar tables by column name; per (keys, order) the first listed source wins.

    ``frames`` are (source name, DataFrame) pairs in priority order; ``ties`` are
    columns that order equal rows of one source.  The
    result has a ``source`` column and ``rn``, the 0-based position of each
    row in its series.
    """
    ranked = None
    for rank, (name, df) in enumerate(frames):
        tagged = df.withColumn("source", F.lit(name)).withColumn("_rank", F.lit(rank))
        ranked = tagged if ranked is None else ranked.unionByName(tagged, allowMissingColumns=True)
    ranked = ranked.repartition(*keys)
    pick = Window.partitionBy(*keys, order).orderBy("_rank", *ties)
    series = Window.partitionBy(*keys).orderBy(order)
    return (
        ranked.withColumn("_k", F.row_number().over(pick))
        .where(F.col("_k") == 1)
        .withColumn("rn", (F.row_number().over(series) - 1).cast("bigint"))
        .drop("_k", "_rank")
    )
