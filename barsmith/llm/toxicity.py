"""Toxicity grades of documents by cumulative-link ordinal regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import saved
from barsmith.llm.words import LETTERS, range_hashes, text_slices, words_of
from barsmith.sources.tables import read_table, ship_package

BUCKETS = 1 << 20
STEMS = (4, 5, 6)


@dataclass
class SeverityModel:
    """One weight for each chosen feature (ascending), and ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: row numbers and features, by row.

    Features are the text's words and the words' first four to six bytes, hashed, so
    inflected and foreign forms of a stem count together.
    """
    words = words_of(texts, LETTERS)
    hashes = [range_hashes(words.data, words.start, words.end)]
    hashes += [range_hashes(words.data, words.start, np.minimum(words.start + n, words.end)) + np.uint64(n) for n in STEMS]
    feature = np.concatenate(hashes) % np.uint64(BUCKETS)
    both = np.unique(np.tile(words.row, len(hashes)).astype(np.uint64) * np.uint64(BUCKETS) + feature)
    return (both // np.uint64(BUCKETS)).astype(np.int64), (both % np.uint64(BUCKETS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: np.ndarray, *, turns: int = 400, decay: float = 1e-5) -> SeverityModel:
    """Fit the chance of each grade j, the difference of sigmoid(x w - threshold) at both its ends.

    ``rows`` and ``columns`` say which texts have which of the ``features``.  All
    thresholds share the weights, so each step up in severity points the same way.
    Weights are never negative: no word makes up for an insult, and a text without any
    feature is the mildest.
    """
    n, top = len(grades), int(grades.max(initial=1))
    weights, thresholds = np.zeros(len(features)), np.arange(1.0, top + 1)
    seen, moved = np.full(len(features), 1e-8), np.full(top, 1e-8)
    for _ in range(turns):
        score = np.bincount(rows, weights[columns], n)
        above = np.hstack((np.ones((n, 1)), _sigmoid(score[:, None] - thresholds), np.zeros((n, 1))))
        low, high = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        slope = np.bincount(columns, (1 - low - high)[rows], len(features)) / n - decay * weights
        chance = np.maximum(low - high, 1e-12)
        turn = np.zeros(top + 2)
        np.add.at(turn, grades, -low * (1 - low) / chance / n)
        np.add.at(turn, grades + 1, high * (1 - high) / chance / n)
        seen += slope**2
        moved += turn[1:-1] ** 2
        weights = np.maximum(weights + 0.3 * slope / np.sqrt(seen), 0)
        thresholds = np.maximum.accumulate(thresholds + 0.3 * turn[1:-1] / np.sqrt(moved))
    return SeverityModel(features, weights, thresholds)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            row, feature = text_features(part.column("text"))
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("grade"), lists], ["grade", "features"])


def train(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 12_000, features: int = 4096) -> SeverityModel:
    """A model from ``doc_id, grade`` labels (0, 1, ...) and the ``doc_id, text`` they belong to.

    It is fitted on about ``sample_rows`` labelled documents, the same in every run,
    with the ``features`` whose presence speaks most for a grade above 0, so a text
    without any is clean.  Labels
    with a null count for nothing, and so do those without a document.
    """
    labels = labels.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().dropDuplicates(["doc_id"])
    share = sample_rows / max(labels.count(), 1)
    labels = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("grade", "text").dropna()
    rows = saved(rows.mapInArrow(_sparse, "grade int, features array<int>"), "labelled")
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0)).alias("graded")).first()
    counts = rows.select((F.col("grade") > 0).cast("int").alias("graded"), F.explode("features").alias("feature"))
    counts = counts.groupBy("feature").agg(F.count("*").alias("n"), F.sum("graded").alias("graded"))
    mean = total.graded / max(total.n, 1)
    gap = F.col("graded") - F.col("n") * mean
    chosen = counts.where(gap > 1e-9).orderBy(F.desc(gap * gap / F.col("n")), "feature").limit(features).select("feature")
    chosen = np.sort(chosen.toArrow()["feature"].to_numpy())
    kept = F.array_intersect("features", F.lit(chosen.tolist()).cast("array<int>")) if len(chosen) else F.col("features")
    sample = rows.select("grade", kept.alias("features")).toArrow()
    lists = sample["features"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit(row, np.searchsorted(chosen, lists.flatten().to_numpy()), sample["grade"].to_numpy(), chosen)


def _graded(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    model = model.value
    table = np.zeros(BUCKETS)
    table[model.features] = model.weights
    for batch in batches:
        for part in text_slices(batch, "text"):
            row, feature = text_features(part.column("text"))
            score = np.bincount(row, table[feature], part.num_rows)
            above = _sigmoid(score[:, None] - model.thresholds)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array((above >= 0.5).sum(axis=1).astype(np.int32)), pa.array(above.sum(axis=1))], ["id", "grade", "severity"]
            )


def severity(docs: DataFrame, model: SeverityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, grade, severity`` for each row.

    ``severity`` is the expected grade; ``grade`` is the highest that the text
    reaches with a chance of one half.  A null or empty text has no features, like a
    text of neutral words.  Every row is returned, repeated ones too.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_graded, model=shared), f"id {kind}, grade int, severity double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: 0 clean, 1 toxic, 2 toxic and of low quality besides."""
    ship_package(spark)
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 0, 0).otherwise(F.col("toxic") + 1 - F.col("quality"))
    found = severity(docs, train(docs, labels.select("doc_id", grade.alias("grade"))))
    return found.withColumn("toxic", F.col("grade") > 0)
