"""The incremental trade load as a Structured Streaming query.

Landed fetches (files of raw trades, each row tagged with its ``load_id`` and
``fetched_at``) are read as a file stream.  Each micro-batch runs the load in
``foreachBatch``: keep trades past their symbol's mark, append them as one
committed segment of the trade store and refresh the three summaries (folding
the new segment into the summary partials, then rebuilding the small tables).

A micro-batch may hold several landings.  They are loaded in (fetched_at,
load_id) order without a loop: the mark a landing sees is the greater of the
stored mark and the latest valid trade of the symbol's earlier landings in the
batch (a running maximum over one row per symbol and landing), which is exactly
the mark after loading those landings one by one.  Record ids follow landing
order, then (timestamp, symbol, exchange, price, size).

Exactly-once: progress lives in the query's checkpoint.  If a micro-batch is
replayed after its segment was committed, every one of its trades is at or
below the new mark, so the replay appends nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.timestamps import epoch_nanos, ns_utc_text
from feedmart.operators.lookup import checked_broadcast
from feedmart.operators.sequence import number_rows
from feedmart.plans import trade_loads as L
from feedmart.plans.trade_store import TradeStore
from feedmart.schemas import DEFAULT_TRADE_START, RAW_TRADES, TRADE_STORE
from feedmart.session import checkpoint_root

LOAD_ORDER = ["fetched_at", "load_id"]


def flag_landings(
    raw: DataFrame,
    codes: DataFrame,
    marks: DataFrame,
    start: str = DEFAULT_TRADE_START,
    persisted: list[DataFrame] | None = None,
) -> DataFrame:
    """Each landed trade with its normalized time ``__n``, exchange name ``__name``,
    ``__known`` and the mark ``__mark`` its landing sees when landings load in order.

    ``marks`` has the store's greatest timestamp per symbol (``incremental_value``).
    When ``persisted`` is a list, the flagged trades (used twice) are kept after
    their first computation and added to it, for the caller to unpersist.
    """
    marks = checked_broadcast(marks.select("symbol", F.col("incremental_value").alias("__stored")))
    names = checked_broadcast(
        codes.select(F.col("exchange_code").alias("__code"), F.col("exchange_name").alias("__name"))
    )
    flagged = (
        raw.select("symbol", "t", "x", "p", "s", *LOAD_ORDER)
        .withColumn("__n", ns_utc_text("t"))
        .join(names, F.col("x") == F.col("__code"), "left")
        .withColumn("__known", F.col("__name").isNotNull())
        .join(marks, "symbol", "left")
    )
    if persisted is not None:
        # Lost blocks are recomputed from the landed files.
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(flagged)
    per_landing = (
        flagged.where(F.col("__known") & (F.col("__stored").isNotNull() | (F.col("__n") >= F.lit(start))))
        .groupBy("symbol", *LOAD_ORDER)
        .agg(F.max("__n").alias("__latest"))
    )
    earlier = Window.partitionBy("symbol").orderBy(*LOAD_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    per_landing = per_landing.select("symbol", *LOAD_ORDER, F.max("__latest").over(earlier).alias("__earlier"))
    # One row per symbol and landing: materialize it and broadcast it, so a symbol
    # holding most of a landing is never shuffled onto one task by this join.
    checkpoint_root(raw.sparkSession)
    per_landing = checked_broadcast(per_landing.checkpoint(eager=True))
    with_marks = flagged.join(per_landing, ["symbol", *LOAD_ORDER], "left")
    return with_marks.withColumn("__mark", F.greatest(F.col("__stored"), F.col("__earlier")))


def landings_to_store_rows(
    raw: DataFrame,
    codes: DataFrame,
    marks: DataFrame,
    start: str = DEFAULT_TRADE_START,
    persisted: list[DataFrame] | None = None,
) -> DataFrame:
    """The store rows (without ids) that loading ``raw``'s landings in order would append.

    Output has the store columns after ``record_id`` plus ``fetched_at`` and
    ``load_id`` for ordering.
    """
    flagged = flag_landings(raw, codes, marks, start, persisted)
    mark = F.col("__mark")
    after = F.when(mark.isNull(), F.col("__n") >= F.lit(start)).otherwise(F.col("__n") > mark)
    return flagged.where(F.col("__known") & after).select(
        "symbol",
        F.col("__n").alias("timestamp"),
        F.col("__name").alias("exchange"),
        F.col("p").alias("price"),
        F.col("s").alias("size"),
        *LOAD_ORDER,
    )


def late_trade_report(
    raw: DataFrame, codes: DataFrame, marks: DataFrame, start: str = DEFAULT_TRADE_START
) -> DataFrame:
    """Per symbol and landing: known trades dropped for arriving at or before the mark.

    ``late_count`` counts them; ``max_late_seconds`` is how far the latest-arriving
    one lies before the mark.  Landings without late trades give no row.
    """
    flagged = flag_landings(raw, codes, marks, start)
    late = flagged.where(F.col("__known") & F.col("__mark").isNotNull() & (F.col("__n") <= F.col("__mark")))
    lateness = (epoch_nanos("__mark") - epoch_nanos("__n")).cast("double") / F.lit(1e9)
    return late.groupBy("symbol", "load_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("late_count"), F.max(lateness).alias("max_late_seconds")
    )


def load_landings(
    raw: DataFrame,
    codes: DataFrame,
    store: TradeStore,
    summaries: str | None = None,
    start: str = DEFAULT_TRADE_START,
) -> int:
    """Load every landing in ``raw`` in arrival order into ``store``; rebuild summaries if rows were added."""
    spark = raw.sparkSession
    checkpoint_root(spark)
    marks = store.marks(spark).checkpoint(eager=True)
    persisted: list[DataFrame] = []
    try:
        rows = landings_to_store_rows(raw, codes, marks, start, persisted)
        if rows.isEmpty():
            if summaries:  # a replayed batch may have stopped before they were rebuilt
                L.follow_store(spark, store, summaries)
            return 0
        order, last_id = [*LOAD_ORDER, *L.RECORD_ORDER], L.max_record_id(marks)
        numbered = number_rows(rows, order, name="record_id", start=last_id)
    finally:
        for frame in persisted:
            frame.unpersist()
    store.append(numbered.select(*L.STORE_COLUMNS))
    if summaries:
        L.follow_store(spark, store, summaries)
    # New ids have no gaps, so the small marks table tells how many there are.
    return L.max_record_id(store.marks(spark)) - last_id


def start_trade_stream(
    spark: SparkSession,
    landing: str,
    codes: DataFrame,
    store: TradeStore,
    checkpoint: str,
    summaries: str | None = None,
    start: str = DEFAULT_TRADE_START,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the trade-load stream over the landing folder (or file) ``landing``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running and picks up new landings every ``interval``.  Set
    ``max_files_per_trigger`` to 1 when each landing is one file to load exactly
    one landing per trigger.
    """
    reader = spark.readStream.schema(RAW_TRADES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        load_landings(batch, codes, store, summaries, start)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def appended_rows(spark: SparkSession, store: TradeStore) -> DataFrame:
    """The rows the stream appended (the store without its base)."""
    segments = [p for _, p in store.segments(spark)]
    if not segments:
        return spark.createDataFrame([], TRADE_STORE)
    return spark.read.parquet(*segments).select(*L.STORE_COLUMNS)
