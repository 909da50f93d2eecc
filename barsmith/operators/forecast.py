"""Latest state per instrument and recursive multi-step forecasts.

A forecast starts from each instrument's last feature row and scores it
repeatedly.  After every step the prediction replaces ``close``; from step
``feedback_from`` on it also replaces the moving averages listed in
``feedback``, while all other features stay frozen.  With the default
``feedback_from=2`` steps 1 and 2 are equal, because close itself is not a
model input.

All steps are added as columns of the same one-row-per-instrument frame and
unpivoted at the end, so the upstream plan runs once and every instrument is
forecast in the same job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import add_business_days
from barsmith.operators.indicators import KEYS, ORDER

SNAPSHOT_COLUMNS = ("close", "sma_5", "ema_12", "ema_26", "rsi", "macd", "macd_signal", "bb_width", "volatility")
FEEDBACK = ("sma_5", "ema_12", "ema_26")
HORIZON = 5


def latest_rows(features: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Each instrument's last feature row, all columns, as one partial aggregation."""
    payload = [c for c in features.columns if c not in keys]
    return (
        features.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.col(order)).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])
    )


def latest_snapshot(features: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Current close and the indicators the signals read, per instrument."""
    last = latest_rows(features.select(*keys, "symbol", order, *SNAPSHOT_COLUMNS), keys, order)
    return last.select(*keys, "symbol", F.col(order).alias("last_date"), *SNAPSHOT_COLUMNS)


def future_business_dates(last: DataFrame, keys: Sequence[str] = KEYS, date_col: str = "last_date", days: int = HORIZON) -> DataFrame:
    """The next ``days`` Monday-to-Friday dates after each instrument's last date."""
    if days < 1:
        raise ValueError("days must be >= 1")
    steps = last.select(*keys, date_col, F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int"), add_business_days(F.col(date_col), F.col("step")).alias("forecast_date"))


def next_sessions(
    last: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = KEYS,
    date_col: str = "last_date",
    days: int = HORIZON,
) -> DataFrame:
    """The next ``days`` sessions of each instrument's exchange after its last date.

    Each exchange's sessions are one sorted array (the calendar is small and does
    not grow with the bars), so the last date itself need not be in the calendar.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    sessions = calendar.where("is_session").groupBy("exchange").agg(F.array_sort(F.collect_set("cal_date")).alias("_dates"))
    following = F.slice(F.filter("_dates", lambda d: d > F.col(date_col)), 1, days)
    found = last.join(sessions, "exchange").select(*keys, F.posexplode(following).alias("step", "session_date"))
    return found.withColumn("step", F.col("step") + 1)


def linear_stand_in(features: DataFrame, keys: Sequence[str] = KEYS, y: str = "close", x: str = "sma_5") -> DataFrame:
    """Per-instrument least squares of ``y`` on ``x``: intercept ``a`` and slope ``b``.

    Both are NULL when ``x`` is constant.
    """
    return features.groupBy(*keys).agg(
        F.regr_intercept(F.col(y), F.col(x)).alias("a"), F.regr_slope(F.col(y), F.col(x)).alias("b")
    )


def linear_predictor(x: str = "sma_5") -> Callable[[DataFrame], Column]:
    """A model over columns ``a`` and ``b`` of the frame: a + b·x."""

    def predict(df: DataFrame) -> Column:
        return F.col("a") + F.col("b") * F.col(x)

    return predict


def recursive_forecast(
    start: DataFrame,
    predict: Callable[[DataFrame], Column],
    keys: Sequence[str] = KEYS,
    days: int = HORIZON,
    feedback: Sequence[str] = FEEDBACK,
    feedback_from: int = 2,
) -> DataFrame:
    """``keys, step, last_close, prediction`` for steps 1..days.

    ``start`` has one row per instrument holding the model's inputs and
    ``close``; ``predict`` maps the current frame to a prediction column.
    """
    return recursive_forecast_scored(
        start, lambda df: df.withColumn("prediction", predict(df)), keys, days, feedback, feedback_from
    )


def recursive_forecast_scored(
    start: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = KEYS,
    days: int = HORIZON,
    feedback: Sequence[str] = FEEDBACK,
    feedback_from: int = 2,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``recursive_forecast`` with a frame scorer, such as a fitted MLlib model.

    ``score`` adds a ``prediction`` column to the frame it is given.  When
    ``inputs`` names the model's feature columns, they are packed in that
    order into a ``features`` array<double> before every step, so fed-back
    values reach the model.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    df = start.withColumn("last_close", F.col("close"))
    for step in range(1, days + 1):
        if inputs is not None:
            df = df.withColumn("features", F.array(*[F.col(c).cast("double") for c in inputs]))
        df = score(df).withColumnRenamed("prediction", f"_p{step}")
        updates = {"close": F.col(f"_p{step}")}
        if step >= feedback_from:
            updates.update({c: F.col(f"_p{step}") for c in feedback})
        df = df.withColumns(updates)
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.col(f"_p{s}").alias("prediction")) for s in range(1, days + 1)])
    return df.select(*keys, "last_close", F.inline(steps)).select(*keys, "step", "last_close", "prediction")
