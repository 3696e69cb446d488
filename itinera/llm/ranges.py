"""Sorting values into ranges with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(value: Column, borders: list, first: int = 0) -> Column:
    """The number of sorted ``borders`` up to the value, by binary search; the last range for null."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    return F.when(value < borders[middle], range_of(value, borders[:middle], first)).otherwise(
        range_of(value, borders[middle + 1 :], first + middle + 1)
    )
