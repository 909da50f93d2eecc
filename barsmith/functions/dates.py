"""Date helpers: weekdays and business-day offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday0(d: Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(d)


def add_business_days(d: Column, h: Column) -> Column:
    """The h-th Monday-to-Friday date after ``d`` (h >= 1), ignoring holidays.

    With w the weekday of d (Monday = 0), the calendar offset is
    h + 2 * floor((min(w, 4) + h) / 5) - max(w - 4, 0): every crossing of a
    weekend adds two days, and a start on Saturday or Sunday is first moved
    back to Friday.
    """
    w = weekday0(d)
    offset = (
        h
        + F.lit(2) * F.floor((F.least(w, F.lit(4)) + h) / F.lit(5)).cast("int")
        - F.greatest(w - F.lit(4), F.lit(0))
    )
    return F.date_add(d, offset.cast("int"))
