"""Equal-width histograms per group, empty bins included.

Bin edges are ``lo + k * (hi - lo) / bins`` with the last edge exactly ``hi``.
A value lands in bin k when ``edge[k] <= x < edge[k+1]``; the last bin also
holds ``hi``.  A zero range is widened by 0.5 on each side.  The first guess
``floor((x - lo) * bins / (hi - lo))`` is nudged by one where rounding puts it
on the wrong side of an edge, so assignment always agrees with the edges that
are reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edge(lo: Column, hi: Column, k: Column, bins: int) -> Column:
    return F.when(k >= bins, hi).otherwise(lo + k.cast("double") * (hi - lo) / F.lit(float(bins)))


def histogram(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    bins: int,
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins per ``keys`` group.

    Returns ``keys..., bin, bin_lo, bin_hi, count`` with one row per bin for
    every group that has at least one non-NULL value.
    """
    if bins < 1:
        raise ValueError("bins must be >= 1")
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    # One row per group; small next to the values, so the planner can
    # broadcast it, and the partial aggregates tolerate a hot group.
    raw = vals.groupBy(*keys).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    mn, mx = F.col("_mn"), F.col("_mx")
    bounds = raw.select(
        *keys,
        F.when(mn == mx, mn - 0.5).otherwise(mn).alias("_lo"),
        F.when(mn == mx, mx + 0.5).otherwise(mx).alias("_hi"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    guess = F.floor((F.col("_v") - lo) * F.lit(float(bins)) / (hi - lo)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    assigned = (
        vals.join(bounds, list(keys))
        .withColumn("_g", guess)
        .withColumn(
            "_g",
            F.when(F.col("_v") < _edge(lo, hi, F.col("_g"), bins), F.col("_g") - 1)
            .when(
                (F.col("_v") >= _edge(lo, hi, F.col("_g") + 1, bins)) & (F.col("_g") < bins - 1),
                F.col("_g") + 1,
            )
            .otherwise(F.col("_g")),
        )
    )
    counts = assigned.groupBy(*keys, F.col("_g").alias("bin")).agg(F.count("*").alias("count"))
    grid = bounds.select(
        *keys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            F.col("bin").cast("int").alias("bin"),
            _edge(lo, hi, F.col("bin"), bins).alias("bin_lo"),
            _edge(lo, hi, F.col("bin") + 1, bins).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
