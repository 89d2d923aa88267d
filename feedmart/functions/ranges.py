"""Finding the range that a number falls into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_start(value: Column, starts: list[int]) -> Column:
    """The last of the ascending ``starts`` that isn't above ``value``; the first one for smaller values."""
    last = len(starts) - 1
    # One constant, however many starts there are; searched by halving steps.
    bounds = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    halvings = F.array(*[F.lit(1 << i) for i in reversed(range(last.bit_length()))]) if last else F.array().cast("array<int>")
    advance = lambda at, step: F.when((at + step <= last) & (F.get(bounds, F.least(at + step, F.lit(last))) <= value), at + step).otherwise(at)
    return F.get(bounds, F.aggregate(halvings, F.lit(0), advance))
