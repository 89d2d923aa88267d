"""Copying a table into a same-named target, fully or past the target's high-water mark.

Both upsert by key, so rerunning a copy is harmless and rows deleted from the
source stay in the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.sinks.keyed import KeyedTable
from feedmart.sinks.tables import VersionedTable
from feedmart.sinks.writes import upsert


def replicate_full(source: DataFrame, target: KeyedTable | VersionedTable, keys: Sequence[str]) -> int:
    """Upsert every source row into ``target``, creating it from the source's schema when missing."""
    return upsert(source, target, source.schema, keys)


def replicate_incremental(source: DataFrame, target: KeyedTable, keys: Sequence[str], column: str) -> int:
    """Upsert only source rows whose ``column`` exceeds the target's maximum of it.

    Each copy notes the new maximum with the target, so the next one needn't look for it in the
    target's rows.  A missing (or empty) target copies everything.
    """
    spark, batch = source.sparkSession, source
    if target.exists(spark):
        mark = target.highest(spark, column)
        batch = source if mark is None else source.where(F.col(column) > F.lit(mark))
    return upsert(batch, target, source.schema, keys, highest_of=column)
