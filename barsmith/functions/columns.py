"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark SQL functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def is_missing(c: str | Column) -> Column:
    """True when a double is NULL or NaN (a bigint is only ever NULL)."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL.

    ANSI mode raises on division by zero; ``try_divide`` yields NULL instead.
    """
    return F.try_divide(col(num), col(den))


def pct_change(new: str | Column, old: str | Column) -> Column:
    """100 * (new - old) / old, NULL when old is 0."""
    return F.lit(100.0) * safe_div(col(new) - col(old), col(old))


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    """Ordered window over one instrument's series."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], order: str, n: int) -> WindowSpec:
    """The current row and the n - 1 rows before it."""
    return series_window(keys, order).rowsBetween(1 - n, 0)


def when_full(index: str | Column, n: int, value: Column) -> Column:
    """``value`` once the series has reached its n-th row, NULL before.

    A trailing frame near the start of a series holds fewer than n rows;
    Spark would aggregate the partial frame, so the guard keeps those rows
    undefined.  ``index`` is the 0-based position in the series.
    """
    return F.when(col(index) >= n - 1, value)


def first_match(pairs: Iterable[tuple[Column, str]], otherwise: str | None = None) -> Column:
    """A ``when`` ladder: the label of the first true condition."""
    expr = None
    for cond, label in pairs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return expr
