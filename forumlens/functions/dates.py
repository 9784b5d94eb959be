"""Time differences on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` (negative when ``end`` comes first)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def calendar_days_between(start: Column, end: Column) -> Column:
    """Signed whole calendar days from the date of ``start`` to the date of ``end``.

    Clock times do not matter: 23:59 to the next midnight is one day.
    """
    return F.datediff(F.to_date(end), F.to_date(start))
