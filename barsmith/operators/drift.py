"""How far features have moved away from the rows that models were trained on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.tables import ship_package

# Training rows between two neighbouring edges are at most about this share of all.
BIN_SHARE = 1 / 400
# Values this close to an edge, relative to it, lie on it.
TOLERANCE = 1e-9


def bin_edges(rows: DataFrame, names: Sequence[str]) -> list[np.ndarray]:
    """Edges of each column's bins: its least and greatest value, and quantiles between them.

    Values that repeat often become edges, so they have a bin of their own.
    """
    shares = F.lit(np.arange(BIN_SHARE, 1, BIN_SHARE))
    found = rows.agg(*[F.array_union(F.array(F.min(x), F.max(x)), F.percentile_approx(x, shares, 10_000)) for x in names]).first()
    edges = []
    for values in found:
        own = np.unique(np.array(values, np.float64))
        edges.append(own[np.diff(own, prepend=-np.inf) > 2 * TOLERANCE * np.abs(own)])
    return edges


def bins_of(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin numbers: odd ones for the edges, even ones for what lies before, between and after them."""
    slack = TOLERANCE * np.abs(edges)
    at = np.searchsorted(edges + slack, values)
    on = values >= np.append(edges - slack, np.inf)[at]
    return 2 * at + on


def _counts(batches: Iterator[pa.RecordBatch], names: list[str], edges: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    width = 1 + 2 * max(len(x) for x in edges)
    found: dict[object, np.ndarray] = {}
    for batch in batches:
        periods = batch.column("period").dictionary_encode()
        own = periods.indices.fill_null(-1).to_numpy()
        for place in np.unique(own):
            period = None if place < 0 else periods.dictionary[int(place)].as_py()
            total = found.setdefault(period, np.zeros((len(names), width), np.int64))
            for i, name in enumerate(names):
                values = batch.column(name).to_numpy(zero_copy_only=False)[own == place]
                total[i] += np.bincount(bins_of(values, edges[i]), minlength=width)
    for period, total in found.items():
        feature, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([period] * len(feature), pa.date32()), pa.array(names).take(pa.array(feature)),
             pa.array(place, pa.int32()), pa.array(total[feature, place])],
            ["period", "feature", "bin", "n"],
        )


def feature_drift(features: DataFrame, cutoff: str, names: Sequence[str], order: str = "trade_date") -> DataFrame:
    """Per month from ``cutoff`` on and feature, how its values differ from those before ``cutoff``.

    ``drift`` is the greatest difference between the two cumulative distributions (0 alike,
    1 apart), at most about 0.003 too low.  ``below_range`` and ``above_range`` are the shares outside
    the training range, and ``mean_shift`` is the move of the mean in training deviations.
    Without rows before ``cutoff`` there is no result.

    Tasks count values by bin, so only counts are shuffled.  ``features`` is read three
    times and should be a written table.
    """
    spark, names = features.sparkSession, list(names)
    ship_package(spark)
    later = F.col(order) >= F.lit(cutoff).cast("date")
    period = F.when(later, F.trunc(order, "month")).alias("period")
    rows = features.select(period, *[F.col(x).cast("double").alias(x) for x in names])
    training = rows.where("period is null")
    if training.isEmpty():
        return spark.createDataFrame(
            [], "month date, feature string, n long, drift double, below_range double, above_range double, mean_shift double"
        )
    edges = bin_edges(training, names)
    last = spark.createDataFrame([(x, 2 * len(e)) for x, e in zip(names, edges)], "feature string, last int")
    counts = rows.mapInArrow(partial(_counts, names=names, edges=edges), "period date, feature string, bin int, n long")
    counts = counts.groupBy("period", "feature", "bin").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("period", "feature")))

    means = rows.groupBy("period").agg(F.inline(F.array(*[
        F.struct(F.lit(x).alias("feature"), F.avg(x).alias("mean"),
                 F.when(F.max(x) - F.min(x) > TOLERANCE * F.abs(F.max(x)), F.stddev_pop(x)).otherwise(1.0).alias("scale"))
        for x in names
    ])))
    trained = means.where("period is null").select("feature", F.col("mean").alias("_mean"), F.col("scale").alias("_scale"))
    shift = means.where("period is not null").join(trained, "feature").select(
        F.col("period").alias("month"), "feature", ((F.col("mean") - F.col("_mean")) / F.col("_scale")).alias("mean_shift")
    )

    months = counts.where("period is not null").select(F.col("period").alias("month"), "feature", "bin", "n", "share")
    before = counts.where("period is null").select("feature", "bin", F.lit(0).cast("long").alias("n"), (-F.col("share")).alias("share"))
    before = months.select("month", "feature").distinct().join(before, "feature").select(*months.columns)
    outside = {"below_range": F.col("bin") == 0, "above_range": F.col("bin") == F.col("last")}
    ordered = Window.partitionBy("month", "feature").orderBy("bin")
    steps = months.unionByName(before).join(last, "feature").withColumn("gap", F.abs(F.sum("share").over(ordered)))
    found = steps.groupBy("month", "feature").agg(
        F.sum("n").alias("n"), F.max("gap").alias("drift"),
        *[(F.sum(F.when(at, F.col("n")).otherwise(0)) / F.sum("n")).alias(name) for name, at in outside.items()],
    )
    return found.join(shift, ["month", "feature"])
