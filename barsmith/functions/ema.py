"""Adjusted exponential moving average as Spark window expressions.

For a series x[0..i] and decay r = 1 - 2/(span + 1) the adjusted mean is

    ema[i] = sum_k r^k x[i-k] / sum_k r^k,   k = 0..i.

Spark has no exponential window function, and the closed form
``r^i * running_sum(x * r^-i)`` overflows a double after a few thousand rows.
The series is therefore cut into blocks of B rows, where r^B < 1e-16:

* inside a block, ``local = r^j * running_sum(x * r^-j)`` with j the offset in
  the block, which stays below 1e16 * |x|;
* the previous block's last ``local`` carries the older history with weight
  r^(j+1); anything older than that block weighs less than 1e-16 and is
  below double precision.

The block running sum is a window over (keys, block) and the carry a window
over keys, so both reuse the series partitioning: no extra exchange and no
Python.  Inputs must be non-NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decay(span: float) -> float:
    if span < 1:
        raise ValueError(f"span must be >= 1, got {span}")
    return 1.0 - 2.0 / (span + 1.0)


def block_length(r: float, eps: float = 1e-16) -> int:
    """Rows after which the weight r^B drops below eps."""
    if r <= 0.0:
        return 1
    return max(1, math.ceil(math.log(eps) / math.log(r)))


def with_ema(
    df: DataFrame,
    source: str,
    span: float,
    out: str,
    keys: Sequence[str],
    index: str,
) -> DataFrame:
    """Add ``out``, the adjusted EMA of ``source`` over each series.

    ``index`` is the 0-based row position of the series ordered by time.
    """
    return with_emas(df, [(source, span, out)], keys, index)


def with_emas(
    df: DataFrame,
    specs: Sequence[tuple[str, float, str]],
    keys: Sequence[str],
    index: str,
) -> DataFrame:
    """Add several adjusted EMAs, given as (source, span, output) triples.

    All of them share one block length, the longest any span needs, so their
    block sums form one window operator and their carries another.  Spans
    whose scale factor r^-B would overflow with the shared length are split
    into a separate group.
    """
    plain = [(s, sp, o) for s, sp, o in specs if decay(sp) == 0.0]
    for s, _, o in plain:
        df = df.withColumn(o, F.col(s).cast("double"))
    rest = sorted([t for t in specs if decay(t[1]) > 0.0], key=lambda t: -decay(t[1]))
    while rest:
        b = block_length(decay(rest[0][1]))
        group = [t for t in rest if (b - 1) * -math.log(decay(t[1])) < 600.0]
        rest = [t for t in rest if t not in group]
        df = _block_emas(df, group, b, keys, index)
    return df


def _block_emas(df: DataFrame, specs, b: int, keys: Sequence[str], index: str) -> DataFrame:
    i = F.col(index)
    tag = "__ema"
    in_block = (
        Window.partitionBy(*keys, f"{tag}_blk")
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    before = Window.partitionBy(*keys).orderBy(index).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns({f"{tag}_j": F.pmod(i, F.lit(b)), f"{tag}_blk": F.floor(i / F.lit(b))})
    jj = F.col(f"{tag}_j")
    df = df.withColumns(
        {
            f"{tag}_loc_{out}": F.pow(F.lit(decay(span)), jj)
            * F.sum(F.col(src) * F.pow(F.lit(decay(span)), -jj)).over(in_block)
            for src, span, out in specs
        }
    )
    df = df.withColumns(
        {
            f"{tag}_carry_{out}": F.last(F.when(jj == b - 1, F.col(f"{tag}_loc_{out}")), ignorenulls=True).over(before)
            for _, _, out in specs
        }
    )
    values = {}
    for _, span, out in specs:
        r = decay(span)
        lr = F.lit(r)
        weight_sum = (F.lit(1.0) - F.pow(lr, i + 1)) / F.lit(1.0 - r)
        carried = F.coalesce(F.col(f"{tag}_carry_{out}"), F.lit(0.0)) * F.pow(lr, jj + 1)
        values[out] = (F.col(f"{tag}_loc_{out}") + carried) / weight_sum
    df = df.withColumns(values)
    helpers = [f"{tag}_j", f"{tag}_blk"] + [f"{tag}_{k}_{o}" for _, _, o in specs for k in ("loc", "carry")]
    return df.drop(*helpers)


__all__ = ["with_ema", "with_emas", "decay", "block_length"]
