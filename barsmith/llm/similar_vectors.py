"""Near-duplicate vectors by iterative quantisation and Hamming tables."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.blocks import block_cells, by_cell, roots, whole_cells
from barsmith.llm.components import connected_components
from barsmith.llm.tables import saved
from barsmith.llm.vectors import matrix_of, sampled, unpacked, usual_length
from barsmith.llm.words import mixed
from barsmith.sources.tables import read_table, ship_package


# What a key and a comparison cost, next to moving a vector that shares its key.
KEY_COST, MEETING_COST = 0.1, 0.01


def learn_rotation(centred: np.ndarray, seed: int, turns: int = 30) -> np.ndarray:
    """Iterative quantisation: a rotation that brings vectors close to their signs.

    Signs of the rotated vectors and the best rotation onto these signs are found
    in turn, which balances the variance over the bits.
    """
    size = centred.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    return rotation


def unit(matrix: np.ndarray) -> np.ndarray:
    """The rows of a matrix without zero rows, each at length 1."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def widest_angle(centred: np.ndarray, min_cosine: float) -> float:
    """The angle at the centre between unit vectors that have the least cosine.

    Such a pair is a fixed distance apart, so its angle grows as the centre comes
    nearer.  The nearest hundredth of the sample decides.
    """
    near = np.quantile(np.linalg.norm(centred, axis=1), 0.01)
    half = math.sqrt(max(1 - min_cosine, 0) / 2)
    return 2 * math.asin(half / near) if near > half else math.pi


def hamming_tables(rows: int, angle: float, recall: float) -> tuple[int, int]:
    """Bits for each table's key, and the number of tables, at the least cost.

    A bit of two vectors differs with probability ``angle`` / pi; the tables suffice
    for such a pair to share a key in at least one of them with probability
    ``recall``.  More bits make chance meetings rarer but need more tables.  Only vectors
    that share a key are moved and compared.  Without bits all vectors meet in one
    table, which is left for angles too wide for keys.
    """
    width = np.arange(min(math.ceil(math.log2(max(rows, 2))) + 4, 60) + 1)
    same = np.clip((1 - angle / math.pi) ** width, 1e-15, 1 - 1e-9)
    tables = np.maximum(1, np.ceil(math.log(1 - recall) / np.log1p(-same)))
    meetings = rows * 0.5**width
    best = int(np.argmin(tables * (KEY_COST - np.expm1(-meetings) + MEETING_COST * meetings)))
    return best, int(tables[best])


def _coded(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray, rotation: np.ndarray, width: int, tables: int
) -> Iterator[pa.RecordBatch]:
    powers = 1 << np.arange(width, dtype=np.int64)
    for batch in batches:
        rows, matrix = matrix_of(batch.column("vector"), len(centre))
        some = matrix.any(axis=1)
        rows, matrix = rows[some], matrix[some]
        bits = ((unit(matrix) - centre) @ rotation > 0)[:, : width * tables].reshape(len(matrix), tables, width)
        keys = mixed((bits @ powers).astype(np.uint64) + mixed(np.arange(tables, dtype=np.uint64)))
        content, vector = [None] * batch.num_rows, [None] * batch.num_rows
        for i, x in zip(rows.tolist(), matrix):
            vector[i] = x.tobytes()
            content[i] = hashlib.md5(vector[i]).digest()
        offsets = np.zeros(batch.num_rows + 1, np.int32)
        offsets[rows + 1] = tables
        keys = pa.ListArray.from_arrays(np.cumsum(offsets, dtype=np.int32), keys.reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(content, pa.binary()), pa.array(vector, pa.binary()), keys],
            ["id", "content", "vector", "keys"],
        )


def _links(batches: Iterator[pa.RecordBatch], length: int, tables: int, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a cell: links not seen in an earlier table, and another vector that links lead to."""
    for batch, cells in whole_cells(batches):
        matrix = unit(unpacked(batch.column("vector"), length))
        keys, bucket = batch.column("keys").flatten().to_numpy().reshape(-1, tables), batch.column("bucket").to_numpy()
        ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
        links, linked = np.zeros(len(ids)), [np.empty((2, 0), np.int64)]
        for left, right in cells:
            i, j = np.nonzero(matrix[left] @ matrix[right].T >= min_cosine)
            i, j = left[i], right[j]
            if len(left) == len(right) and left[0] == right[0]:
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            table = int(np.argmax(keys[left[0]] == bucket[left[0]]))
            new = np.ones(len(i), bool)
            for t in range(table):
                new &= keys[i, t] != keys[j, t]
            links += np.bincount(i[new], copies[j[new]], len(ids)) + np.bincount(j[new], copies[i[new]], len(ids))
            linked.append((i, j))
        root = roots(len(ids), *np.concatenate(linked, axis=1))
        found = (links > 0) | (root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(links[found].astype(np.int64)), pa.array(ids[root[found]])], ["id", "links", "other"]
        )


def similar_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 4096,
) -> DataFrame:
    """Links between vectors with a cosine of ``min_cosine`` or more, for each id.

    Returns ``<id_column>, n_links, component_id``: the number of other vectors
    linked to this one, and the smallest id that links reach (its own included).
    Ids are whole numbers.

    Rotations learned on ``sample_rows`` vectors turn the direction of every vector into
    a balanced binary code.  Vectors that share a part of their code are compared in double
    precision, so no false link remains; ``recall`` is the chance of finding a link
    at the least cosine, and closer pairs are found more surely.

    * Equal vectors collapse to one with a count before anything is compared.
    * Null and zero vectors, vectors with a null or non-finite component, and
      vectors of another than the usual length link with nothing.
    * Rows that repeat an id count once; rows without an id are left out.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id is not null")
    sample = sampled(vectors, sample_rows)
    length = usual_length(sample["vector"])
    _, matrix = matrix_of(sample["vector"], length)
    matrix = matrix[matrix.any(axis=1)]
    if not length or not len(matrix):
        return vectors.select("id").distinct().select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    matrix = unit(matrix)
    centre = matrix.mean(axis=0)
    width, tables = hamming_tables(vectors.count(), widest_angle(matrix - centre, min_cosine), recall)
    rotation = np.hstack([learn_rotation(matrix - centre, seed) for seed in range(max(1, math.ceil(width * tables / length)))])
    code = partial(_coded, centre=centre, rotation=rotation, width=width, tables=tables)
    coded = vectors.mapInArrow(code, "id long, content binary, vector binary, keys array<long>")
    coded = saved(coded.groupBy("id").agg(F.min(F.struct("content", "vector", "keys")).alias("v")).select("id", "v.*"), "codes")
    texts = coded.where("content is not null").groupBy("content").agg(F.min(F.struct("id", "vector", "keys")).alias("v"), F.count("*").alias("copies"))
    distinct = saved(texts.select("content", "copies", "v.*"), "vectors")

    entries = distinct.select("id", F.explode("keys").alias("bucket"))
    cells = block_cells(entries.withColumn("settled", F.lit(False))).join(distinct.select("id", "copies", "vector", "keys"), "id")
    compare = partial(_links, length=length, tables=tables, min_cosine=min_cosine)
    columns = ("cell", "side", "bucket", "id", "copies", "vector", "keys")
    links = saved(by_cell(cells.select(*columns)).mapInArrow(compare, "id long, links long, other long"), "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = distinct.select("content", "copies", F.col("id").alias("node")).join(counts, F.col("node") == F.col("id"), "left").drop("id")
    found = found.join(groups, "node", "left")
    return coded.select("id", "content").join(found, "content", "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    ship_package(spark)
    found = similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
