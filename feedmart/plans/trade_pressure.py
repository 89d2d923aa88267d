"""Buying and selling pressure: volume traded on rising and on falling prices.

Trades carry no side, so it is read from the price: a trade above the price before it is a buy,
one below it a sell, and one at the same price is what the trade before it was.

Each symbol's trades are first sorted within one minute.  What a minute can't know is which side
its trades before its first price change belong to; that follows from the minutes before it, of
which only one row each is left.  So no task sorts all trades of a symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.timestamps import trade_hour

BUY, SELL = 1, -1
MINUTE_CHARS = 16


def _side(price: Column, previous: Column) -> Column:
    """Buy, sell, or null where the price is unchanged or the first."""
    return F.when(price > previous, BUY).when(price < previous, SELL)


def minute_sides(trades: DataFrame) -> DataFrame:
    """Per symbol and minute: bought and sold volume, what comes before the first price change, and both end prices."""
    minute = trades.select(
        "symbol", "timestamp", "record_id", "price", "size", F.substring("timestamp", 1, MINUTE_CHARS).alias("minute")
    )
    within = Window.partitionBy("symbol", "minute").orderBy("timestamp", "record_id")
    sided = minute.withColumn("side", _side(F.col("price"), F.lag("price").over(within)))
    sided = sided.withColumn("side", F.last("side", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    order, volume = F.struct("timestamp", "record_id"), lambda which: F.sum(F.when(which, F.col("size")).otherwise(0))
    return sided.groupBy("symbol", "minute").agg(
        volume(F.col("side") == BUY).alias("bought"),
        volume(F.col("side") == SELL).alias("sold"),
        volume(F.col("side").isNull()).alias("open"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.max_by("side", order).alias("last_side"),
    )


def buy_sell_volume(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC hour: volume of buys, of sells, of trades before the symbol's first price change, and their balance.

    ``imbalance`` runs from -1 (only sells) to 1 (only buys); null where neither has volume.
    """
    minutes = Window.partitionBy("symbol").orderBy("minute")
    sides = minute_sides(trades).withColumn("first_side", _side(F.col("first_price"), F.lag("last_price").over(minutes)))
    earlier = F.last(F.coalesce("last_side", "first_side"), ignorenulls=True).over(minutes.rowsBetween(Window.unboundedPreceding, -1))
    sides = sides.withColumn("first_side", F.coalesce("first_side", earlier))
    open_if = lambda which: F.when(which, F.col("open")).otherwise(0)
    hours = sides.groupBy("symbol", trade_hour("minute").alias("trade_hour")).agg(
        F.sum(F.col("bought") + open_if(F.col("first_side") == BUY)).alias("buy_volume"),
        F.sum(F.col("sold") + open_if(F.col("first_side") == SELL)).alias("sell_volume"),
        F.sum(open_if(F.col("first_side").isNull())).alias("other_volume"),
    )
    buys, sells = F.col("buy_volume"), F.col("sell_volume")
    return hours.withColumn("imbalance", (buys - sells) / F.nullif(buys + sells, F.lit(0).cast("long")))
