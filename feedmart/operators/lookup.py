"""Lookup joins against small dimension tables, with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when its row count is at most this; larger ones shuffle.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after counting it; beyond ``max_rows`` leave the join to shuffle.

    The count is one cheap action over a lookup table; it is what makes the size
    bound a proven one rather than an estimate.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    value: str,
    out: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner equi-join that replaces ``df[left_on]`` by ``lookup[value]`` under the name ``out``.

    Keys compare exactly (case and spaces count); rows with a null or unmatched key
    drop out.  The output keeps ``df``'s column order with ``out`` in place of the key.
    """
    codes = checked_broadcast(
        lookup.select(F.col(right_on).alias("__lookup_key"), F.col(value).alias("__lookup_value")),
        max_broadcast_rows,
    )
    joined = df.join(codes, df[left_on] == codes["__lookup_key"], "inner")
    columns = [
        F.col("__lookup_value").alias(out) if c == left_on else F.col(f"`{c}`")
        for c in df.columns
        if c == left_on or c != out
    ]
    return joined.select(*columns)


def unmatched_rows(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    reason: str = "reason",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` that ``lookup_join`` drops, with why: ``null_code`` or ``unknown_code``."""
    keys = checked_broadcast(lookup.select(F.col(right_on).alias("__lookup_key")), max_broadcast_rows)
    missing = df.join(keys, df[left_on] == keys["__lookup_key"], "left_anti")
    return missing.withColumn(
        reason, F.when(F.col(left_on).isNull(), F.lit("null_code")).otherwise(F.lit("unknown_code"))
    )
