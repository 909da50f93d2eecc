"""Comparing the rows of each bucket in blocks of bounded size.

A bucket of any size is dealt to blocks, and every pair of blocks is one cell.
Tasks compare the rows of a cell with array operations and return only what they
find, so neither a hot bucket nor its pairs ever gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
# Size up to which several cells are compared at once; a larger cell stays whole.
CELL_BYTES = 1 << 22


def block_cells(rows: DataFrame) -> DataFrame:
    """Rows (``bucket, id, settled, ...``) with a ``cell`` and ``side`` for each block pair.

    ``settled`` rows need no comparison with each other, only with the rest of their
    bucket, so a bucket with few other rows costs little at any size.  ``side`` is 0 for
    the cell's first block, 1 for its second and 2 where both are the same.
    """
    settled = F.col("settled").cast("int")
    sizes = rows.groupBy("bucket").agg(F.sum(1 - settled).alias("_open"), F.sum(settled).alias("_settled"))
    sizes = sizes.where("_open > 0 and _open + _settled > 1").select(
        "bucket", *[F.ceil(F.col(x) / BLOCK_ROWS).cast("int").alias(x) for x in ("_open", "_settled")]
    )
    turn = F.xxhash64("id", F.lit("block"))
    place = F.when(F.col("settled"), F.col("_open") + F.pmod(turn, F.greatest("_settled", F.lit(1)))).otherwise(F.pmod(turn, "_open"))
    partners = F.when(F.col("settled"), F.col("_open")).otherwise(F.col("_open") + F.col("_settled"))
    dealt = rows.join(sizes, "bucket").withColumn("_own", place.cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), partners - 1)))
    own, other = F.col("_own"), F.col("_other")
    side = F.when(own == other, 2).when(own < other, 0).otherwise(1)
    cell = F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))
    return dealt.withColumn("cell", cell).withColumn("side", side.cast("int")).drop("_open", "_settled", "_own", "_other")


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that links between ``left`` and ``right`` lead to."""
    root, before = np.arange(size), None
    while before is None or (before != root).any():
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
    return root


def by_cell(cells: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, next to each other."""
    return cells.repartition("cell").sortWithinPartitions("cell")


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``CELL_BYTES`` each."""
    rows = -(-batch.num_rows * CELL_BYTES // max(batch.nbytes, CELL_BYTES))
    for low in range(0, batch.num_rows, rows or 1):
        yield batch.slice(low, rows)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Batches that end with a cell, and the row numbers of both sides of each cell.

    Large batches are cut between cells, so that memory depends on the largest cell only.
    """
    held: list[pa.RecordBatch] = []
    for batch in (part for whole in batches for part in _cut(whole)):
        cell = batch.column("cell").to_numpy()
        if held and held[-1].column("cell")[-1].as_py() != cell[0]:
            yield _sides(held)
            held = []
        last = int(np.argmax(cell == cell[-1]))
        if last:
            yield _sides([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _sides(held)


def _sides(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]:
    batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    cell, side = batch.column("cell").to_numpy(), batch.column("side").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
    found = []
    for low, high in zip(cuts, cuts[1:]):
        if high - low > 1:
            rows, own = np.arange(low, high), side[low:high]
            found.append((rows[own != 1], rows[own != 0]))
    return batch, found
