"""Keyed upsert into a relational database table in bounded statement batches.

The batch is written in parallel by Spark's JDBC writer into a staging table,
each executor sending prepared-statement batches of at most
``max_bound_values // columns`` rows (840 rows for 39 columns under the common
32,767 bound-parameter limit).  One ``MERGE`` statement then folds the staging
table into the target inside the database, and the staging table is dropped.
The database must support SQL ``MERGE`` (standard SQL:2003).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedmart.sinks.tables import empty_frame, has_null_key
from feedmart.sinks.writes import RejectedBatch

# Most databases cap one statement at this many bound parameters.
DEFAULT_MAX_BOUND_VALUES = 32_767


def rows_per_statement(columns: int, max_bound_values: int = DEFAULT_MAX_BOUND_VALUES) -> int:
    return max(1, max_bound_values // max(1, columns))


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """Standard SQL MERGE of ``staging`` into ``target`` by ``keys``: replace all other columns, insert new keys."""
    quoted = {c: f'"{c}"' for c in columns}
    on = " AND ".join(f"t.{quoted[k]} = s.{quoted[k]}" for k in keys)
    updates = ", ".join(f"{quoted[c]} = s.{quoted[c]}" for c in columns if c not in keys)
    names = ", ".join(quoted[c] for c in columns)
    values = ", ".join(f"s.{quoted[c]}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def upsert_batched_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str],
    max_bound_values: int = DEFAULT_MAX_BOUND_VALUES,
) -> int:
    """Upsert ``batch`` into ``table`` by ``keys``; returns the rows staged.

    Null keys are rejected and repeated keys must already be resolved (for
    example with :func:`feedmart.sinks.writes.latest_per_key`).  A missing target is
    created from the batch's schema.
    """
    if has_null_key(batch, keys):
        raise RejectedBatch(f"batch has a null key in {list(keys)}")
    per_statement = rows_per_statement(len(batch.columns), max_bound_values)
    options = {**properties, "batchsize": str(per_statement)}
    # Appending no rows creates the target from the batch's schema when it is missing.
    empty_frame(batch.sparkSession, batch.schema).write.jdbc(url, table, mode="append", properties=options)
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    batch.write.jdbc(url, staging, mode="errorifexists", properties=options)
    jvm = batch.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = connection.createStatement()
        statement.executeUpdate(merge_statement(table, staging, batch.columns, keys))
        statement.executeUpdate(f"DROP TABLE {staging}")
    finally:
        connection.close()
    return batch.count()
