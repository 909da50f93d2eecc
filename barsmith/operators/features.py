"""Design matrix, train/test split and feature scaling for the models.

The label is the same row's close by default, which leaks: close equals
open plus price_change, both of which are features, so a linear model
recovers it exactly.  ``horizon=h`` labels each row with the close h rows
later instead and drops rows without one.

Scaling statistics for the models are computed from training rows only, in
one MLlib ``Summarizer`` aggregate over the feature vector, and come back to
the driver as two numbers per feature; applying them is a ``zip_with`` over
the feature array.  The statistics tables (``standard_statistics``,
``minmax_statistics``) return the same numbers as rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import series_window
from barsmith.operators.indicators import INDICATOR_COLUMNS, KEYS, ORDER

# Model inputs: every feature-table column but the keys, the date and close.
FEATURE_NAMES = ("open", "high", "low", "volume", "turnover", *INDICATOR_COLUMNS)
TEST_SIZE = 0.2


def feature_matrix(
    features: DataFrame,
    keys: Sequence[str] = KEYS,
    order: str = ORDER,
    label: str = "close",
    horizon: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``keys, order, features array<double>, label`` plus the ``keep`` columns."""
    vec = F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES])
    if horizon:
        y = F.lead(label, horizon).over(series_window(keys, order))
    else:
        y = F.col(label)
    out = features.select(*keys, order, vec.alias("features"), y.cast("double").alias("label"), *keep)
    return out.where(F.col("label").isNotNull()) if horizon else out


def time_split(features: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER, test_size: float = TEST_SIZE) -> DataFrame:
    """Add ``rn``, ``n`` and ``is_test``: the last ceil(test_size * n) rows of each series are test rows."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    w = series_window(keys, order)
    rn = (F.row_number().over(w) - 1).cast("bigint")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count(F.lit(1)).over(whole).cast("bigint")
    df = features.withColumns({"rn": rn, "n": n})
    n_test = F.ceil(F.col("n") * F.lit(test_size)).cast("bigint")
    return df.withColumn("is_test", F.col("rn") >= F.col("n") - n_test)


def forecast_rows(features: DataFrame, horizon: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """``keys, order, features, label, close, is_test`` for learning to forecast.

    ``label`` is the close ``horizon`` rows later.  Test rows are those of ``time_split``;
    rows whose label lies among them are left out of training.
    """
    split = time_split(features, keys, order)
    first_test = F.min(F.when(F.col("is_test"), F.col("rn"))).over(Window.partitionBy(*keys))
    split = split.withColumn("first_test", first_test)
    rows = feature_matrix(split, keys, order, horizon=horizon, keep=["close", "is_test", "rn", "first_test"])
    return rows.where(F.col("is_test") | (F.col("rn") + horizon < F.col("first_test"))).drop("rn", "first_test")


def _summary(matrix: DataFrame, metrics: Sequence[str]):
    """MLlib ``Summarizer`` metrics of the training rows' feature vectors, or None without rows.

    One aggregate over the vector column (online mean and variance) instead
    of one SQL aggregate per feature position.
    """
    train = matrix.where(~F.col("is_test")).select(array_to_vector(F.col("features")).alias("_v"))
    summary = Summarizer.metrics("count", *metrics).summary(F.col("_v")).alias("s")
    row = train.select(summary).first()
    if row is None or row["s"] is None or row["s"]["count"] == 0:
        return None
    return row["s"]


def standard_fit(matrix: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation (0 replaced by 1) of each feature over training rows."""
    s = _summary(matrix, ("mean", "variance"))
    if s is None:
        return [0.0] * len(FEATURE_NAMES), [1.0] * len(FEATURE_NAMES)
    n = int(s["count"])
    mean = [float(m) for m in s["mean"]]
    pop_var = [float(v) * (n - 1) / n for v in s["variance"]]
    scale = [math.sqrt(v) if v > 0 and not math.isnan(v) else 1.0 for v in pop_var]
    return mean, scale


def minmax_fit(matrix: DataFrame) -> tuple[list[float], list[float]]:
    """Minimum and range (0 replaced by 1) of each feature over training rows."""
    s = _summary(matrix, ("min", "max"))
    if s is None:
        return [0.0] * len(FEATURE_NAMES), [1.0] * len(FEATURE_NAMES)
    lo = [float(a) for a in s["min"]]
    rng = [float(b) - float(a) if b != a else 1.0 for a, b in zip(s["min"], s["max"])]
    return lo, rng


def affine(features: Column, shift: Sequence[float], scale: Sequence[float]) -> Column:
    """Element-wise (x - shift) / scale over a feature array."""
    params = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in zip(shift, scale)])
    return F.zip_with(features, params, lambda x, p: (x - p["a"]) / p["b"])


def _rows(matrix: DataFrame, columns: str, *values: list[float]) -> DataFrame:
    rows = [(i, name, *map(float, own)) for i, (name, *own) in enumerate(zip(FEATURE_NAMES, *values))]
    return matrix.sparkSession.createDataFrame(rows, f"position int, feature string, {columns}")


def standard_statistics(matrix: DataFrame) -> DataFrame:
    """``position, feature, mean, scale`` from training rows only."""
    return _rows(matrix, "mean double, scale double", *standard_fit(matrix))


def minmax_statistics(matrix: DataFrame) -> DataFrame:
    """``position, feature, min, max, range`` from training rows only."""
    low, span, high = *minmax_fit(matrix), _summary(matrix, ("max",))
    return _rows(matrix, "min double, max double, range double", low, low if high is None else high["max"], span)
