"""Repairing the trade store: trades that arrived after newer ones of their symbol had been stored.

Loads only take trades past a symbol's mark, so late ones are left out.  A trade has no
stable id; it is known by what is stored of it, and equal trades are real.  The store should
hold as many copies as the one landing with most copies; more in other landings are the same
trades fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.timestamps import ns_utc_text
from feedmart.operators.lookup import checked_broadcast, lookup_join
from feedmart.plans.trade_loads import STORE_COLUMNS, assign_record_ids, follow_store, max_record_id
from feedmart.plans.trade_store import TradeStore
from feedmart.schemas import DEFAULT_TRADE_START
from feedmart.session import checkpoint_root

TRADE = STORE_COLUMNS[1:]


def missing_trades(
    raw: DataFrame, codes: DataFrame, stored: DataFrame, marks: DataFrame, start: str = DEFAULT_TRADE_START
) -> DataFrame:
    """One row per copy of a landed trade that ``stored`` lacks, from ``start`` up to the symbol's mark.

    Landed copies are counted per landing, then meet the stored ones, which are only dealt out once.
    Both go by the whole trade, so a hot symbol spreads over all tasks by its times.
    """
    marks = checked_broadcast(marks.select("symbol", "incremental_value"))
    named = lookup_join(raw, codes, "x", "exchange_code", "exchange_name", "exchange")
    landed = (
        named.select("symbol", ns_utc_text("t").alias("timestamp"), "exchange", F.col("p").alias("price"), F.col("s").alias("size"), "load_id")
        .join(marks, "symbol")
        .where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.col("incremental_value")))
    )
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    wanted = landed.groupBy(*TRADE, "load_id").agg(F.count(one).alias("wanted")).select(*TRADE, "wanted", none.alias("held"))
    held = stored.where(F.col("timestamp") >= F.lit(start)).select(*TRADE, none.alias("wanted"), one.alias("held"))
    both = wanted.unionByName(held).groupBy(*TRADE).agg((F.max("wanted") - F.sum("held")).alias("lacking"))
    return both.where("lacking > 0").select(*TRADE, F.explode(F.sequence(F.lit(1), F.col("lacking").cast("int")))).select(*TRADE)


def backfill_late_trades(
    spark: SparkSession, raw: DataFrame, codes: DataFrame, store: TradeStore, summaries: str, start: str = DEFAULT_TRADE_START
) -> DataFrame | None:
    """Append the trades that ``store`` lacks and bring the summaries up to date; the appended rows, None if none.

    A second run appends nothing, and trades that were removed from the store stay out.
    """
    checkpoint_root(spark)
    marks = store.marks(spark).checkpoint()
    rows = missing_trades(raw, codes, store.read(spark, with_removed=True), marks, start).checkpoint()
    appended = None if rows.isEmpty() else store.append(assign_record_ids(rows, max_record_id(marks)))
    follow_store(spark, store, summaries)  # also after a stop between the two
    return appended and spark.read.parquet(appended).select(*STORE_COLUMNS)
