"""Range joins without an equal key.

A condition such as ``start <= point < end`` alone makes Spark compare all rows
with all rows.  Here the number line is cut into bins of 1, 2, 4, ... units.
Every range is the union of a few bins that don't overlap, at most two of each
size, and a point lies in one bin of each size.  So equal bins join exactly
the matching pairs, each once, however long or short the ranges are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(size: int, number: Column) -> Column:
    return F.struct(F.lit(size).alias("size"), number.alias("number"))


def range_join(points: DataFrame, ranges: DataFrame, point: str, start: str, end: str) -> DataFrame:
    """Pairs of rows with ``start <= point < end``, whole numbers such as days; columns of both sides.

    A NULL or empty range matches nothing, nor does a NULL point.
    """
    low, high = F.col(start).cast("long"), F.col(end).cast("long")
    longest = ranges.agg(F.max(high - low)).first()[0] or 0
    sizes = range(max(longest, 1).bit_length())
    bins = []
    for size in sizes:
        # Bins of this size that lie within the range are first, ..., last - 1; an odd one at either end has no larger bin there.
        first, last = F.shiftright(low + (2**size - 1), size), F.shiftright(high, size)
        bins.append(F.when((first < last) & (first.bitwiseAND(1) == 1), _bin(size, first)))
        bins.append(F.when((first < last) & (last.bitwiseAND(1) == 1), _bin(size, last - 1)))
    covered = ranges.select("*", F.explode(F.array_compact(F.array(*bins))).alias("_bin"))
    within = points.select("*", F.explode(F.array(*[_bin(s, F.shiftright(F.col(point).cast("long"), s)) for s in sizes])).alias("_bin"))
    return within.join(covered, "_bin").drop("_bin")
