"""Correcting the trade store: trades that the feed has since reported as void are taken out.

The store keeps no feed id, so a void trade is known by what is stored of it, and all copies of it go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.timestamps import ns_utc_text
from feedmart.operators.lookup import checked_broadcast, lookup_join
from feedmart.plans.trade_loads import STORE_COLUMNS, follow_store, in_days_of
from feedmart.plans.trade_store import TradeStore
from feedmart.session import checkpoint_root

TRADE = STORE_COLUMNS[1:]
# Feed updates that void a trade; 'corrected' marks the valid replacement of an incorrect one.
VOIDING_UPDATES = ("canceled", "incorrect")


def void_trades(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """The trades that landed records report as void, once each, in the columns of the store."""
    named = lookup_join(raw.where(F.col("u").isin(*VOIDING_UPDATES)), codes, "x", "exchange_code", "exchange_name", "exchange")
    return named.select(
        "symbol", ns_utc_text("t").alias("timestamp"), "exchange", F.col("p").alias("price"), F.col("s").alias("size")
    ).distinct()


def remove_void_trades(
    spark: SparkSession, raw: DataFrame, codes: DataFrame, store: TradeStore, summaries: str
) -> DataFrame | None:
    """Take void trades out of ``store`` and bring the summaries up to date; the removed rows, None if none.

    Only days with void trades are read.  A second run removes nothing.
    """
    checkpoint_root(spark)
    void = void_trades(raw, codes).checkpoint()
    stored = store.read(spark).where(in_days_of(void))
    rows = stored.join(checked_broadcast(void), TRADE, "left_semi").select(*STORE_COLUMNS).checkpoint()
    removed = None if rows.isEmpty() else store.remove(rows)
    follow_store(spark, store, summaries)  # also after a stop between the two
    return removed and spark.read.parquet(removed)
