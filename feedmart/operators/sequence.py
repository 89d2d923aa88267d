"""Dense, gap-free row numbers in a global order without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering, sorted within each
partition and checkpointed, so the split and the order are fixed even if an
executor is lost.  One small aggregate counts the rows of each partition; the
running totals of those counts become the offsets, joined as a small table.
Unless a number of partitions is given, Spark sizes them by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.lookup import checked_broadcast
from feedmart.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "pos",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1 .. n, without gaps, in ascending ``order``.

    Rows equal in every ordering column get consecutive numbers in an arbitrary
    order among themselves.  The result is checkpointed to the session's
    checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()})
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, kept so that later uses of the result don't count all rows again.
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size")).checkpoint()
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    within = F.col("__row") - F.shiftleft(F.col("__part").cast("long"), _ROW_BITS)
    numbered = tagged.join(checked_broadcast(offsets), "__part")
    number = F.col("__offset") + within + F.lit(start + 1)
    return numbered.withColumn(name, number.cast("long")).select(name, *[f"`{c}`" for c in df.columns])
