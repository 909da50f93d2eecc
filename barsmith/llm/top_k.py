"""Exact top-k search by inner product with one cover tree over queries and data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import saved
from barsmith.llm.vectors import matrix_of, packed, sampled, unpacked, usual_length
from barsmith.sources.tables import read_table, ship_package

BLOCK_ROWS = 2048
QUERY_ROWS = 8192
SLICE_ROWS = 256


@dataclass
class CoverTree:
    """Centres in order of insertion; ``parent`` comes before its children.

    The vectors nearest to a centre are that centre's own cell; its node holds its
    cell and the nodes of its children.
    """

    centres: np.ndarray
    parent: np.ndarray

    def radii(self, own: np.ndarray) -> np.ndarray:
        """Covering radius of every node from the radius of its own cell (-inf: empty)."""
        radius = own.copy()
        for i in range(len(radius) - 1, 0, -1):
            up = self.parent[i]
            radius[up] = max(radius[up], np.linalg.norm(self.centres[i] - self.centres[up]) + radius[i])
        return radius


def cover_tree(points: np.ndarray, cells: int) -> CoverTree:
    """Centres by farthest-first traversal, so each prefix covers all points at a shrinking radius.

    A centre's parent is the nearest centre of the levels above it, where a level
    ends when the covering radius has halved.
    """
    order, parent = [0], [0]
    gap = np.linalg.norm(points - points[0], axis=1)
    level, above = gap.max() / 2, 1
    while len(order) < cells and gap.max() > 0:
        new = int(gap.argmax())
        while gap[new] <= level:
            level, above = level / 2, len(order)
        parent.append(int(np.linalg.norm(points[order[:above]] - points[new], axis=1).argmin()))
        order.append(new)
        gap = np.minimum(gap, np.linalg.norm(points - points[new], axis=1))
    return CoverTree(points[order], np.array(parent))


def surviving_pairs(tree: CoverTree, query_radius: np.ndarray, data_radius: np.ndarray, worst: np.ndarray) -> np.ndarray:
    """Which data cells each query cell still has to see, by a dual traversal from the roots.

    A pair of nodes falls away if no product of a vector within each covering
    radius can reach the worst kth score among the node's queries.
    """
    n = len(tree.centres)
    children = [np.flatnonzero(tree.parent == i)[int(i == 0) :] for i in range(n)]
    norms, products = np.linalg.norm(tree.centres, axis=1), tree.centres @ tree.centres.T
    query_node, data_node, least = tree.radii(query_radius), tree.radii(data_radius), worst.copy()
    for i in range(n - 1, 0, -1):
        least[tree.parent[i]] = min(least[tree.parent[i]], least[i])
    keep = np.zeros((n, n), bool)
    stack = [(0, 0, False, False)]  # a True side stands for the centre's own cell only
    while stack:
        q, d, own_q, own_d = stack.pop()
        rq, rd = (query_radius if own_q else query_node)[q], (data_radius if own_d else data_node)[d]
        if min(rq, rd) < 0:
            continue
        bound = products[q, d] + rq * norms[d] + rd * norms[q] + rq * rd
        if bound * (1 + 1e-9) + 1e-9 < (worst if own_q else least)[q]:
            continue
        if own_q and own_d:
            keep[q, d] = True
        elif own_d or (not own_q and rq >= rd):
            stack += [(q, d, True, own_d), *((c, d, False, own_d) for c in children[q])]
        else:
            stack += [(q, d, own_q, True), *((q, c, own_q, False) for c in children[d])]
    return keep


def _placed(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Usable vectors with their nearest centre and the distance to it."""
    squares = (centres**2).sum(axis=1)
    for batch in batches:
        rows, matrix = matrix_of(batch.column("vector"), centres.shape[1])
        cell = (squares - 2 * matrix @ centres.T).argmin(axis=1) if len(rows) else np.empty(0, np.int64)
        far = np.linalg.norm(matrix - centres[cell], axis=1)
        head = batch.select(["id", "query"]).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [*head.columns, pa.array(cell.astype(np.int32)), pa.array(far), packed(matrix)], ["id", "query", "cell", "far", "vector"]
        )


def _visits(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, radius: np.ndarray, pairs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """A row for each query and data cell whose best possible product reaches the query's ``least``."""
    norms = np.linalg.norm(centres, axis=1)
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            matrix, least = unpacked(batch.column("vector"), centres.shape[1]), batch.column("least").to_numpy()
            bound = matrix @ centres.T + np.linalg.norm(matrix, axis=1)[:, None] * np.maximum(radius, 0)
            reach = bound + 1e-9 * (np.abs(bound) + norms) + 1e-9 >= least[:, None]
            row, cell = np.nonzero(pairs[batch.column("cell").to_numpy()] & reach)
            head = batch.select(["id", "vector", "least"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*head.columns, pa.array(cell.astype(np.int32))], ["id", "vector", "least", "cell"])


def _best(queries: pa.Table, data: pa.Table, k: int, length: int) -> pa.Table:
    """Each query's ``k`` best rows of one block that reach its ``least``; ties go to smaller ids."""
    kind = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    if not queries.num_rows or not data.num_rows:
        return kind.empty_table()
    data = data.sort_by("id")
    ids, matrix = data["id"].to_numpy(), unpacked(data["vector"], length)
    found = []
    for at in range(0, queries.num_rows, SLICE_ROWS):
        part = queries.slice(at, SLICE_ROWS)
        own = part["id"].to_numpy()
        score = unpacked(part["vector"], length) @ matrix.T
        score[own[:, None] == ids[None, :]] = -np.inf
        floor = part["least"].to_numpy()
        if len(ids) > k:
            floor = np.maximum(floor, np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k])
        row, column = np.nonzero((score >= floor[:, None]) & (score > -np.inf))
        order = np.lexsort((column, -score[row, column], row))
        row, column = row[order], column[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, column = row[rank < k], column[rank < k]
        found.append(pa.table([own[row], ids[column], score[row, column]], schema=kind))
    return pa.concat_tables(found)


def top_k(
    vectors: DataFrame,
    *,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_column: str = "is_query",
    cells: int = 128,
    sample_rows: int = 4096,
) -> DataFrame:
    """``query_id, rank, <id_column>, score``: the rows with the highest inner products.

    Rows where ``query_column`` is true are queries; every other row than the query's
    own is a candidate, other queries included.  Ranks start at 1, and ties go to the
    smaller id.  The result is exact (for whole numbers, as long as products stay
    below 2**53).

    One cover tree of ``cells`` centres, built on ``sample_rows`` vectors, indexes
    queries and data together.  Each query first sees the few cells with the closest
    centres, which gives its kth score a floor.  A traversal of pairs of nodes then
    drops all pairs that cannot reach the worst such floor, and queries see only the
    cells left.  Cells of any size are dealt to blocks.

    * Vectors that are null, hold a null or non-finite component, or have another
      than the usual length take no part; neither do rows without an id.
    * Of rows that repeat an id, the candidate counts as often as it stands there, and
      one row is the query.
    * With fewer than ``k`` candidates a query returns all.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(F.col(query_column), F.lit(False)).alias("query")
    ).where("id is not null")
    sample = sampled(vectors.select("id", "vector"), sample_rows)
    length = usual_length(sample["vector"])
    _, points = matrix_of(sample["vector"], length)
    if not length or not len(points):
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    tree = cover_tree(points, cells)
    n = len(tree.centres)
    placed = saved(vectors.mapInArrow(partial(_placed, centres=tree.centres), "id long, query boolean, cell int, far double, vector binary"), "placed")
    counts, data_radius, query_radius = np.zeros(n, np.int64), np.full(n, -np.inf), np.full(n, -np.inf)
    queries_in = np.zeros(n, np.int64)
    for row in placed.groupBy("cell", "query").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect():
        counts[row.cell] += row.n
        data_radius[row.cell] = max(data_radius[row.cell], row.far)
        if row.query:
            query_radius[row.cell], queries_in[row.cell] = row.far, row.n
    every = placed.where("query").groupBy("id").agg(F.min(F.struct("cell", "vector")).alias("first")).select("id", "first.*")

    def search(queries: DataFrame, pairs: np.ndarray) -> DataFrame:
        """The best rows of the cells in ``pairs`` for queries with a ``least`` score."""
        seen = (pairs * queries_in[:, None]).sum(axis=0)
        # Spark doesn't know the size of these few rows, and would send the vectors to every task instead.
        deals = F.broadcast(spark.createDataFrame(
            [(i, -(-int(c) // QUERY_ROWS), max(1, -(-int(counts[i]) // BLOCK_ROWS))) for i, c in enumerate(seen) if c], "cell int, parts int, blocks int"
        ))
        visit = partial(_visits, centres=tree.centres, radius=data_radius, pairs=pairs)
        left = queries.mapInArrow(visit, "id long, vector binary, least double, cell int").join(deals, "cell")
        left = left.select(
            "id", "vector", "least", "cell", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        )
        right = placed.join(deals, "cell").select(
            "id", "vector", "cell", F.pmod(F.xxhash64("id", F.lit("block")), "blocks").cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        )
        keys = ("cell", "part", "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda a, b: _best(a, b, k, length), "query_id long, id long, score double"
        )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    near = tree.centres @ tree.centres.T
    first = np.zeros((n, n), bool)
    for i in np.flatnonzero(queries_in):
        order = np.argsort(-near[i])
        first[i, order[: 2 + int(np.searchsorted(np.cumsum(counts[order]), 2 * k))]] = True
    found = saved(search(every.withColumn("least", F.lit(float("-inf"))), first), "found")
    floors = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    every = saved(every.join(floors, "id", "left").fillna(float("-inf"), ["least"]), "queries")
    worst = np.full(n, np.inf)
    for row in every.groupBy("cell").agg(F.min("least").alias("least")).collect():
        worst[row.cell] = row.least
    rest = surviving_pairs(tree, query_radius, data_radius, worst) & ~first
    found = found.union(search(every, rest))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every 20th one.

    Components are stored as 64ths, rounded down, so scores are whole numbers and
    equal on every machine.
    """
    ship_package(spark)
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 64)).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole.alias("embedding"), (F.col("vec_id") % 20 == 0).alias("is_query"))
    return top_k(vectors).withColumn("score", F.col("score").cast("long"))
