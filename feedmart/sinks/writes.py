"""Writers: keyed append, overwrite and keyed upsert.

Each checks its batch before anything is written, so a rejected batch leaves the
target exactly as it was.  The batch is checkpointed once so the checks and the
write read the same rows without recomputing the batch's plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators.shaping import align_to_schema
from feedmart.session import checkpoint_root
from feedmart.sinks.keyed import KeyedTable
from feedmart.sinks.tables import SegmentedTable, VersionedTable, has_null_key, has_repeated_key


class RejectedBatch(ValueError):
    """A batch that would break the target's key; nothing was written."""


def _materialize(batch: DataFrame) -> DataFrame:
    checkpoint_root(batch.sparkSession)
    return batch.checkpoint(eager=True)


def write_append(
    batch: DataFrame, target: SegmentedTable, schema: T.StructType, keys: Sequence[str] = ()
) -> int:
    """Append ``batch`` to ``target``; with ``keys``, refuse keys repeated in the batch or already stored.

    Returns the number of rows appended (0 and no write for an empty batch).
    """
    spark = batch.sparkSession
    rows = _materialize(align_to_schema(batch, schema))
    if rows.isEmpty():
        return 0
    if keys:
        if has_null_key(rows, keys):
            raise RejectedBatch(f"batch has a null key in {list(keys)}")
        if has_repeated_key(rows, keys):
            raise RejectedBatch(f"batch repeats a key in {list(keys)}")
        stored = target.read(spark, schema).select(*keys)
        if len(keys) == 1:
            # Only stored keys inside the batch's key range can clash; the range
            # filter reaches the Parquet scan, whose statistics skip other files.
            low, high = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
            stored = stored.where(F.col(keys[0]).between(F.lit(low), F.lit(high)))
        if not rows.join(stored, list(keys), "left_semi").isEmpty():
            raise RejectedBatch(f"batch has keys in {list(keys)} that are already stored")
    target.append(rows)
    return rows.count()


def write_overwrite(df: DataFrame, target: VersionedTable, partition_by: Sequence[str] = ()) -> str:
    """Replace the table's rows and schema with ``df``; a failure leaves the old version readable."""
    return target.replace(df, partition_by)


def latest_per_key(batch: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (map-side combined through ``max_by``)."""
    payload = F.struct(*[F.col(f"`{c}`") for c in batch.columns])
    return batch.groupBy(*keys).agg(F.max_by(payload, F.col(order)).alias("__row")).select("__row.*")


def upsert(
    batch: DataFrame,
    target: VersionedTable | KeyedTable,
    schema: T.StructType,
    keys: Sequence[str],
    order: str | None = None,
    highest_of: str | None = None,
) -> int:
    """Insert new keys, replace every other column of existing keys, leave other rows alone.

    Null keys are rejected.  Keys repeated in the batch are rejected unless
    ``order`` names a column, in which case the greatest wins.  An empty batch
    writes nothing (not even a missing target).  A missing target is created from
    ``schema``.  Upserting the same batch twice gives the same table as once.
    A :class:`KeyedTable` target rewrites only the key buckets the batch touches;
    a :class:`VersionedTable` target is rewritten whole.  For ``highest_of`` see
    :meth:`KeyedTable.merge`.
    Returns the number of distinct keys upserted.
    """
    spark = batch.sparkSession
    keys = list(keys)
    if order is not None:
        batch = latest_per_key(batch, keys, order)
    rows = _materialize(align_to_schema(batch, schema))
    if rows.isEmpty():
        return 0
    # Checked on the materialized rows, so the batch is computed once; a null key
    # survives the per-key grouping as its own group.
    if has_null_key(rows, keys):
        raise RejectedBatch(f"batch has a null key in {keys}")
    if order is None and has_repeated_key(rows, keys):
        raise RejectedBatch(f"batch repeats a key in {keys} and no ordering column was given")
    if isinstance(target, KeyedTable):
        target.merge(rows, keys, schema, highest_of)
        return rows.count()
    current = target.read(spark, schema)
    current = align_to_schema(current, schema)
    kept = current.join(rows.select(*keys), keys, "left_anti")
    target.replace(kept.unionByName(rows))
    return rows.count()
