"""The match load as a Structured Streaming query.

Landed match records are read as a file stream in arrival order.  Each
micro-batch keeps the listed competitions' records, takes the latest fetch per
match id and upserts it into the keyed match store as a new committed version;
later micro-batches overwrite earlier ones.  Upserts are idempotent, so a
micro-batch replayed from the checkpoint after a stop leaves the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmart.plans.match_loads import load_matches
from feedmart.sinks.keyed import KeyedTable
from feedmart.sinks.tables import VersionedTable


def start_match_stream(
    spark: SparkSession,
    landing: str,
    schema,
    competitions: DataFrame | None,
    store: KeyedTable | VersionedTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the match-load stream over the landing folder (or file) ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        load_matches(batch, competitions, store)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
