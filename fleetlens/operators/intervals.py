"""Time bins that let points find the intervals around them by an equality join.

An interval is filed at the first level whose bins are as wide as it is long,
so it falls into two bins at most, however long it lasts.  A point looks into
its one bin of every level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each level's bins are so many times wider than those of the one below.
WIDENING = 64
# Levels with bins; the level above them has one bin for everything longer.
LEVELS = 5


def _bin(level: int, at: Column, width_us: int) -> Column:
    number = F.floor(at / F.lit(width_us * WIDENING**level)).cast("long")
    return F.struct(F.lit(level).alias("level"), number.alias("number"))


def _last() -> Column:
    return F.struct(F.lit(LEVELS).alias("level"), F.lit(0).cast("long").alias("number"))


def interval_bins(start_us: Column, end_us: Column, width_us: int) -> Column:
    """The one or two bins of an interval; one without a finite length is in the last."""
    bins = F.array(_last())
    for level in reversed(range(LEVELS)):
        fits = end_us - start_us <= width_us * WIDENING**level
        bins = F.when(fits, F.array_distinct(F.array(_bin(level, start_us, width_us), _bin(level, end_us, width_us)))).otherwise(bins)
    return bins


def point_bins(at_us: Column, width_us: int) -> Column:
    """The bins in which intervals around a point can be."""
    return F.array(*(_bin(level, at_us, width_us) for level in range(LEVELS)), _last())
