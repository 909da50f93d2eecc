"""How past trade plans ended, and how far past forecasts were off."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div, series_window
from barsmith.functions.dates import add_business_days
from barsmith.operators.forecast import HORIZON
from barsmith.operators.indicators import KEYS, ORDER
from barsmith.operators.signals import BUY_LEVELS, plan_rule, signal_history
from barsmith.sources.tables import ship_package

# Prices this close to a level, relative to it, reach it.
TOLERANCE = 1e-9


def first_exits(low: np.ndarray, high: np.ndarray, stop: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many rows later a price reaches its stop or target, and whether it is the stop.

    Levels that are NaN open no plan.  Rows without an exit get 0.  All open plans look one
    row further at a time, and leave once they end.
    """
    stop, target = stop + TOLERANCE * np.abs(stop), target - TOLERANCE * np.abs(target)
    held, stopped = np.zeros(len(low), np.int64), np.zeros(len(low), bool)
    open_plans = np.flatnonzero(~np.isnan(stop) & ~np.isnan(target))
    for ahead in range(1, len(low)):
        open_plans = open_plans[open_plans + ahead < len(low)]
        if not len(open_plans):
            break
        at_stop = low[open_plans + ahead] <= stop[open_plans]
        ended = at_stop | (high[open_plans + ahead] >= target[open_plans])
        held[open_plans[ended]] = ahead
        stopped[open_plans[ended]] = at_stop[ended]
        open_plans = open_plans[~ended]
    return held, stopped


def _with_exits(series: pa.Table, order: str) -> pa.Table:
    series = series.sort_by(order)
    prices = [series[c].to_numpy() for c in ("low", "high", "stop_loss", "target_price")]
    held, stopped = first_exits(*(x.astype(np.float64) for x in prices))
    none = held == 0
    exits = series[order].combine_chunks().take(pa.array(np.arange(len(held)) + held))
    exits = pa.compute.if_else(pa.array(none), pa.scalar(None, exits.type), exits)
    series = series.append_column("exit_date", exits).append_column("rows_held", pa.array(held, mask=none))
    series = series.append_column("stopped", pa.array(stopped, mask=none))
    return series.filter(pa.compute.is_valid(series["stop_loss"])).drop_columns(["low", "high"])


def plan_outcomes(features: DataFrame, warm_up: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Every buy plan of the past with its price levels, and how it ended.

    A row's plan knows only that row and those before it; the first ``warm_up`` rows of a
    series have none.  The first later row that reaches the stop or the target ends it, and
    a row that reaches both counts as stopped.  One series goes through one Arrow task.
    """
    ship_package(features.sparkSession)
    signal = F.col("signal")
    planned = signal.isin(*BUY_LEVELS) & (F.row_number().over(series_window(keys, order)) > warm_up)
    rows = signal_history(features, keys, order, keep=("low", "high")).select(
        *keys, order, "signal", "close", "low", "high",
        F.when(planned, plan_rule(2, signal) * F.col("forecast_close")).alias("target_price"),
        F.when(planned, plan_rule(3, signal) * F.col("close")).alias("stop_loss"),
    )
    kept = rows.drop("low", "high").schema
    columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in kept)
    kind = features.schema[order].dataType.simpleString()
    found = rows.groupBy(*keys).applyInArrow(
        lambda series: _with_exits(series, order), f"{columns}, exit_date {kind}, rows_held long, stopped boolean"
    )
    level = F.when(F.col("stopped"), F.col("stop_loss")).when(~F.col("stopped"), F.col("target_price"))
    return found.select(
        *keys, order, "signal", "close", "target_price", "stop_loss",
        F.when(F.col("stopped"), "stopped").when(~F.col("stopped"), "target").otherwise("open").alias("outcome"),
        "exit_date", "rows_held", (100.0 * (safe_div(level, "close") - 1.0)).alias("return_pct"),
    )


def forecast_range(features: DataFrame, warm_up: int, keys: Sequence[str] = KEYS, order: str = ORDER, days: int = HORIZON) -> DataFrame:
    """The stand-in forecast with a range that eight in ten earlier forecasts would have kept.

    Every row after the first ``warm_up`` of its series makes the forecast that was possible then.  Its
    misses, relative to its own close, are ranked by step, and the tenth from either end is put around
    today's forecast.  One window pass and one aggregation of a bounded series.
    """
    w = series_window(keys, order)
    y, x = F.col("close"), F.col("sma_5")
    rows = features.select(
        *keys, order, "close", "sma_5", F.row_number().over(w).alias("_row"),
        F.regr_intercept(y, x).over(w).alias("_a"), F.regr_slope(y, x).over(w).alias("_b"),
        *[F.lead("close", k).over(w).alias(f"_later{k}") for k in range(1, days + 1)],
    )
    for step in range(1, days + 1):
        # The second step repeats the first; later ones feed the prediction back.
        fed = x if step <= 2 else F.col(f"_p{step - 1}")
        rows = rows.withColumn(f"_p{step}", F.col("_a") + F.col("_b") * fed)
    steps = range(1, days + 1)
    misses = [F.when(F.col("_row") > warm_up, safe_div(F.col(f"_later{k}") - F.col(f"_p{k}"), y)) for k in steps]
    last = F.max_by(F.struct(F.col(order).alias("date"), "close", F.array(*[f"_p{k}" for k in steps]).alias("path")), order)
    found = rows.groupBy(*keys).agg(last.alias("last"), F.array(*[F.sort_array(F.collect_list(m)) for m in misses]).alias("misses"))
    found = found.select(*keys, "last", F.posexplode("misses").alias("_at", "_sorted"))
    n = F.size("_sorted")

    def bound(tenths: int):
        return F.col("prediction") + F.col("last.close") * F.get("_sorted", F.expr(f"(size(_sorted) * {tenths} + 9) div 10 - 1").cast("int"))

    return found.withColumns({"step": F.col("_at") + 1, "prediction": F.get("last.path", F.col("_at"))}).select(
        *keys, "step", add_business_days(F.col("last.date"), F.col("step")).alias("forecast_date"), "prediction",
        n.cast("long").alias("misses"), bound(1).alias("low"), bound(9).alias("high"),
    )
