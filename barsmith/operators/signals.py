"""Trading signals, risk levels and trade plans.

Ladders are first-match with strict comparisons.  The per-instrument history
figures (recent and overall deviation, band width history, momentum, return
statistics) come from ``instrument_profile``: one window pass over the
feature table followed by one partial aggregation per instrument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import first_match, pct_change, safe_div
from barsmith.operators.indicators import KEYS, ORDER

RISK_WINDOW = 20
RISK_HIGH, RISK_MEDIUM = 1000.0, 500.0
RSI_LOW, RSI_HIGH = 30.0, 70.0
BAND_WIDE, BAND_NARROW = 1.5, 0.5
MOMENTUM_PERIODS = (5, 20)


def instrument_profile(
    features: DataFrame,
    keys: Sequence[str] = KEYS,
    order: str = ORDER,
    recent: int = RISK_WINDOW,
    carry: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """History figures per instrument from its feature rows.

    Columns: last_date, last_close, last_rsi, last_width, recent_std,
    overall_std, mean_width, max_close, min_close, mean_volume, ret_mean,
    ret_std, momentum_5, momentum_20, n_rows, then the ``carry`` columns
    taken from the last row, then the ``extra`` aggregates by name.  The
    extra aggregates see every row's columns plus ``_n`` (the series
    length) and ``_back`` (rows after this one).
    """
    extra = extra or {}
    w = Window.partitionBy(*keys).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = features.select(
        *keys,
        order,
        "close",
        "rsi",
        "bb_width",
        "volume",
        *[c for c in carry if c not in ("close", "rsi", "bb_width", "volume")],
        F.count(F.lit(1)).over(whole).alias("_n"),
        (F.count(F.lit(1)).over(whole) - F.row_number().over(w)).alias("_back"),
        (F.lit(100.0) * (safe_div(F.col("close"), F.lag("close").over(w)) - F.lit(1.0))).alias("_ret"),
    )
    close_back = {p: F.max(F.when(F.col("_back") == p - 1, F.col("close"))) for p in MOMENTUM_PERIODS}
    last = F.max_by(F.struct("close", "rsi", "bb_width", *carry), F.col(order))
    agg = rows.groupBy(*keys).agg(
        F.max(order).alias("last_date"),
        last.alias("_last"),
        F.stddev_samp(F.when(F.col("_back") < recent, F.col("close"))).alias("recent_std"),
        F.stddev_samp("close").alias("overall_std"),
        F.avg("bb_width").alias("mean_width"),
        F.max("close").alias("max_close"),
        F.min("close").alias("min_close"),
        F.avg("volume").alias("mean_volume"),
        F.avg("_ret").alias("ret_mean"),
        F.stddev_samp("_ret").alias("ret_std"),
        F.count(F.lit(1)).alias("n_rows"),
        *[c.alias(f"_c{p}") for p, c in close_back.items()],
        *[c.alias(name) for name, c in extra.items()],
    )
    return agg.select(
        *keys,
        "last_date",
        F.col("_last.close").alias("last_close"),
        F.col("_last.rsi").alias("last_rsi"),
        F.col("_last.bb_width").alias("last_width"),
        "recent_std",
        "overall_std",
        "mean_width",
        "max_close",
        "min_close",
        "mean_volume",
        "ret_mean",
        "ret_std",
        *[pct_change(F.col("_last.close"), F.col(f"_c{p}")).alias(f"momentum_{p}") for p in MOMENTUM_PERIODS],
        "n_rows",
        *[F.col(f"_last.{c}").alias(c) for c in carry],
        *extra,
    )


def risk_level(recent_std: Column) -> Column:
    return first_match([(recent_std > RISK_HIGH, "HIGH"), (recent_std > RISK_MEDIUM, "MEDIUM"), (recent_std.isNotNull(), "LOW")])


def risk_assessment(profile: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return profile.select(
        *keys,
        "recent_std",
        "overall_std",
        safe_div(F.col("recent_std"), F.col("overall_std")).alias("relative"),
        risk_level(F.col("recent_std")).alias("risk"),
    )


def rsi_zone(rsi: Column) -> Column:
    """'overbought' above 70, 'oversold' below 30, else 'neutral' (30 and 70 included)."""
    return F.when(rsi.isNull(), F.lit(None)).otherwise(
        first_match([(rsi > RSI_HIGH, "overbought"), (rsi < RSI_LOW, "oversold")], "neutral")
    )


def market_condition(rsi: Column) -> Column:
    """'favorable' strictly between 30 and 70, else 'cautious'."""
    return F.when((rsi > RSI_LOW) & (rsi < RSI_HIGH), F.lit("favorable")).otherwise(F.lit("cautious"))


def macd_bias(macd: Column, signal: Column) -> Column:
    """A level test on the last row: 'bullish' when MACD is above its signal line."""
    return F.when(macd > signal, F.lit("bullish")).otherwise(F.lit("bearish"))


def band_regime(last_width: Column, mean_width: Column) -> Column:
    return first_match(
        [(last_width > F.lit(BAND_WIDE) * mean_width, "wide"), (last_width < F.lit(BAND_NARROW) * mean_width, "narrow")],
        "normal",
    )


def forecast_change(forecast: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Change of each step from the last real close; up only if strictly higher."""
    change = F.col("prediction") - F.col("last_close")
    return forecast.select(
        *keys,
        "step",
        "prediction",
        change.alias("change"),
        (F.lit(100.0) * safe_div(change, F.col("last_close"))).alias("change_pct"),
        (F.col("prediction") > F.col("last_close")).alias("up"),
    )


def trend_summary(changes: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Direction, strength and consistency of each forecast path.

    Consistent when every step-to-step difference is > 0 or every one is
    < 0; a zero difference is volatile.  NULL predictions give NULL outputs.
    """
    w = Window.partitionBy(*keys).orderBy("step")
    d = changes.withColumn("_d", F.col("prediction") - F.lag("prediction").over(w))
    agg = d.groupBy(*keys).agg(
        F.max_by("change_pct", "step").alias("final_change_pct"),
        F.max_by("change", "step").alias("_final_change"),
        F.count_if(F.col("_d") > 0).alias("_ups"),
        F.count_if(F.col("_d") < 0).alias("_downs"),
        F.count("_d").alias("_diffs"),
        F.count_if(F.col("prediction").isNull()).alias("_nulls"),
    )
    ok = F.col("_nulls") == 0
    fc = F.col("final_change_pct")
    direction = F.when(ok & F.col("_final_change").isNotNull(), F.when(F.col("_final_change") > 0, "upward").otherwise("downward"))
    strength = F.when(ok & fc.isNotNull(), first_match([(F.abs(fc) < 1, "weak"), (F.abs(fc) < 3, "moderate")], "strong"))
    consistency = F.when(
        ok,
        F.when((F.col("_ups") == F.col("_diffs")) | (F.col("_downs") == F.col("_diffs")), F.lit("consistent")).otherwise(
            F.lit("volatile")
        ),
    )
    return agg.select(
        *keys,
        F.when(ok, fc).alias("final_change_pct"),
        direction.alias("direction"),
        strength.alias("strength"),
        consistency.alias("consistency"),
    )


def trade_signal(change_pct: Column) -> Column:
    """Five levels from the final percent change; NULL stays NULL."""
    return F.when(change_pct.isNull(), F.lit(None)).otherwise(
        first_match(
            [
                (change_pct > 2, "STRONG BUY"),
                (change_pct > 0.5, "BUY"),
                (change_pct > -0.5, "HOLD"),
                (change_pct > -2, "SELL"),
            ],
            "STRONG SELL",
        )
    )


# Trade plan per signal: position size, target and stop multipliers of the
# forecast price P and current close C, re-entry multiplier of C, and note.
PLAN_RULES = (
    ("STRONG BUY", "5-10% of capital", 1.02, 0.98, None, None),
    ("BUY", "2-5% of capital", 1.01, 0.97, None, None),
    ("HOLD", None, None, None, None, "review in 3-5 days"),
    ("SELL", "30-50% of holdings", None, None, 0.97, None),
    ("STRONG SELL", "70-100% of holdings", None, None, 0.95, None),
)
CAUTION_RSI = 60.0


def plan_rule(field: int, signal: Column) -> Column:
    """Value of rule field ``field`` (an index into PLAN_RULES rows) for each signal."""
    expr = None
    for rule in PLAN_RULES:
        v = rule[field]
        if v is None:
            continue
        expr = F.when(signal == rule[0], F.lit(v)) if expr is None else expr.when(signal == rule[0], F.lit(v))
    return expr


def trade_plan(signals: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Position size and price levels for each signal.

    ``signals`` carries ``signal``, ``forecast_price`` (P), ``last_close`` (C)
    and ``rsi``.  The five rules are literal expressions evaluated per row,
    so there is no join at all.
    """
    sig = F.col("signal")
    p, c = F.col("forecast_price"), F.col("last_close")
    return signals.select(
        *keys,
        "signal",
        plan_rule(1, sig).alias("position_size"),
        p.alias("forecast_price"),
        (plan_rule(2, sig) * p).alias("target_price"),
        (plan_rule(3, sig) * c).alias("stop_loss"),
        (plan_rule(4, sig) * c).alias("reentry_price"),
        ((sig == "STRONG BUY") & F.coalesce(F.col("rsi") > CAUTION_RSI, F.lit(False))).alias("caution"),
        plan_rule(5, sig).alias("note"),
    ).withColumn("caution", F.coalesce(F.col("caution"), F.lit(False)))


# --- the signal as of every past session -------------------------------------------------------

BUY_LEVELS = ("STRONG BUY", "BUY")
SELL_LEVELS = ("SELL", "STRONG SELL")
HOLD_BAND = 0.5


def signal_history(
    features: DataFrame,
    keys: Sequence[str] = KEYS,
    order: str = ORDER,
    days: int = 5,
    y: str = "close",
    x: str = "sma_5",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The stand-in trade signal as it would have read on every feature row.

    On each row the close-on-sma_5 least-squares line is fitted over that
    row and the rows before it only (an expanding window, so nothing from
    the future leaks in), and the ``days``-step forecast is rolled forward
    from the row as the live forecast does: step 2 repeats step 1, and each
    later step feeds the previous prediction back as sma_5.  The outcome is
    the close ``days`` rows later; a signal is a ``hit`` when a buy level was
    followed by a rise, a sell level by a fall, or a hold by a move inside
    the hold band.  Rows too close to the end have no outcome yet (NULL).
    All of it is window functions over one partitioning per instrument.
    The columns named in ``keep`` follow unchanged.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a, b = F.regr_intercept(F.col(y), F.col(x)).over(upto), F.regr_slope(F.col(y), F.col(x)).over(upto)
    fitted = features.select(*keys, order, F.col(y).alias("close"), F.col(x).alias("_x"), a.alias("a"), b.alias("b"),
                             F.lead(F.col(y), days).over(w).alias("outcome_close"), *keep)
    p = F.col("a") + F.col("b") * F.col("_x")
    for _ in range(3, days + 1):
        p = F.col("a") + F.col("b") * p
    expected = pct_change(F.col("forecast_close"), F.col("close"))
    realized = pct_change(F.col("outcome_close"), F.col("close"))
    sig = F.col("signal")
    hit = (
        F.when(sig.isNull() | F.col("realized_pct").isNull(), F.lit(None))
        .when(sig.isin(*BUY_LEVELS), F.col("realized_pct") > 0)
        .when(sig.isin(*SELL_LEVELS), F.col("realized_pct") < 0)
        .otherwise((F.col("realized_pct") > -HOLD_BAND) & (F.col("realized_pct") <= HOLD_BAND))
    )
    return (
        fitted.withColumn("forecast_close", p)
        .withColumns({"expected_pct": expected, "realized_pct": realized})
        .withColumns({"signal": trade_signal(F.col("expected_pct")), "realized_signal": trade_signal(F.col("realized_pct"))})
        .withColumn("hit", hit)
        .select(*keys, order, "close", "forecast_close", "expected_pct", "signal", "outcome_close", "realized_pct",
                "realized_signal", "hit", *keep)
    )


def signal_hit_rates(history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per instrument and signal level: how often the as-of signal was right.

    ``signals`` counts rows with that signal, ``scored`` those with an
    outcome; ``hit_rate`` is the share that were hits and ``exact_rate`` the share
    whose outcome earned the same level.  One partial aggregation.
    """
    scored = F.col("hit").isNotNull()
    return (
        history.where(F.col("signal").isNotNull())
        .groupBy(*keys, "signal")
        .agg(
            F.count(F.lit(1)).alias("signals"),
            F.count(F.when(scored, 1)).alias("scored"),
            F.count(F.when(F.col("hit"), 1)).alias("hits"),
            F.count(F.when(scored & (F.col("realized_signal") == F.col("signal")), 1)).alias("exact"),
            F.avg("expected_pct").alias("mean_expected_pct"),
            F.avg(F.when(scored, F.col("realized_pct"))).alias("mean_realized_pct"),
        )
        .select(
            *keys,
            "signal",
            "signals",
            "scored",
            "hits",
            safe_div(F.col("hits"), F.col("scored")).alias("hit_rate"),
            safe_div(F.col("exact"), F.col("scored")).alias("exact_rate"),
            "mean_expected_pct",
            "mean_realized_pct",
        )
    )


def signal_positions(features: DataFrame, warm_up: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """The position that follows the signal, and its value, for every daily return.

    A buy level sets the position to 1, a sell level to 0, and anything else keeps it;
    the first ``warm_up`` rows have no signal.  A row's position earns the next row's
    return.  Values start at 1; ``entered`` marks a day whose position was just opened.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    wanted = F.when(F.row_number().over(w) <= warm_up, F.lit(None)).when(F.col("signal").isin(*BUY_LEVELS), 1).when(
        F.col("signal").isin(*SELL_LEVELS), 0)
    rows = signal_history(features, keys, order).select(*keys, order, "close", wanted.alias("_wanted"))
    rows = rows.withColumn("_held", F.coalesce(F.last("_wanted", ignorenulls=True).over(w), F.lit(0)))
    rows = rows.select(
        *keys, order, F.lag("_held").over(w).alias("position"), F.coalesce(F.lag("_held", 2).over(w), F.lit(0)).alias("_before"),
        F.coalesce(safe_div(F.col("close"), F.lag("close").over(w)) - 1.0, F.lit(0.0)).alias("_return"),
    ).where(F.col("position").isNotNull())
    values = rows.withColumns({
        "value": F.product(1.0 + F.col("position") * F.col("_return")).over(w),
        "hold_value": F.product(1.0 + F.col("_return")).over(w),
    })
    peak = F.greatest(F.lit(1.0), F.max("value").over(w))
    return values.withColumn("_peak", peak).select(
        *keys, order, "position", ((F.col("position") == 1) & (F.col("_before") == 0)).alias("entered"), "value", "hold_value",
        (100.0 * (F.col("_peak") - F.col("value")) / F.col("_peak")).alias("drawdown_pct"),
    )
