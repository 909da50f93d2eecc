"""Vector columns as NumPy matrices, and bounded samples of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, rows: int) -> pa.Table:
    """About ``rows`` rows of ``df`` (all, if it has fewer), the same ones in every run."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_003)) <= share * 1_000_003).limit(2 * rows).toArrow()


def usual_length(column: pa.ChunkedArray) -> int:
    """The most common vector length, 0 if there is none."""
    lengths = pc.drop_null(pc.list_value_length(column)).to_numpy()
    return int(np.bincount(lengths).argmax()) if len(lengths) else 0


def matrix_of(column: pa.Array | pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and these as a matrix of doubles.

    A vector is usable if it has ``length`` components, none null or not finite.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    flat = pc.fill_null(column.filter(fits).flatten().cast(pa.float64(), safe=False), np.nan)
    matrix = flat.to_numpy(zero_copy_only=False).reshape(len(rows), length)
    good = np.isfinite(matrix).all(axis=1)
    return rows[good], matrix[good]


def packed(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as one binary value each."""
    return pa.array([x.tobytes() for x in matrix], pa.binary())


def unpacked(column: pa.Array, length: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, length)
