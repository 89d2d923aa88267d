"""Daily and hourly trade summaries and the hourly trend metrics.

Input is the trade store: ``timestamp`` (normalized UTC text), ``exchange``,
``price``, ``size`` and, for per-symbol summaries, the columns named in ``keys``.

Plan shape: one scan, a partial (map-side) aggregate per hour and exchange, one
shuffle of partial sums, then windows over the aggregated table only.  The
aggregated tables have at most (hours in the time span) x (exchanges) rows per
key, whatever the number of trades, so windows never see raw trades and a hot
symbol or exchange is absorbed by the partial aggregate.

Row frames ("three rows") are the default: hours without trades have no
row, so frames reach across nights and weekends.  ``frame="clock"`` instead sums
the real three clock hours ``[h - 2h, h]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.numbers import exact_mean
from feedmart.functions.timestamps import ntz_epoch_seconds, trade_date, trade_hour

PRICE_MEASURES = ["trade_count", "total_volume", "avg_price", "min_price", "max_price"]
HOURLY_COLUMNS = [
    "trade_hour",
    "exchange",
    "trade_count",
    "total_volume",
    "total_volume_all_exchanges",
    "avg_price",
    "min_price",
    "max_price",
]
METRIC_COLUMNS = [
    "rolling_3hour_volume_by_exchange",
    "rolling_3hour_volume_all_exchanges",
    "hourly_avg_price_change",
]
DAILY_COLUMNS = ["trade_date", "trade_count", "total_volume", "avg_price", "min_price", "max_price"]

_CLOCK_SECONDS = 2 * 3600


def _measures(price_scale: int):
    return [
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("size").cast("long").alias("total_volume"),
        exact_mean("price", price_scale).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def daily_trade_stats(store: DataFrame, keys: Sequence[str] = (), price_scale: int = 6) -> DataFrame:
    """Per UTC day (and ``keys``): trade count, total size, plain mean, min and max price."""
    keys = list(keys)
    daily = store.groupBy(*keys, trade_date("timestamp").alias("trade_date")).agg(*_measures(price_scale))
    return daily.select(*keys, *DAILY_COLUMNS)


def minute_price_bars(store: DataFrame) -> DataFrame:
    """Per symbol and UTC minute with trades: opening, highest, lowest, closing and volume-weighted price.

    Trades with equal times are ordered by record_id.  Every measure combines map-side, so a
    hot symbol sends one row per minute and task.
    """
    order = F.struct("timestamp", "record_id")
    minute = F.concat(F.substring("timestamp", 1, 16), F.lit(":00")).try_cast("timestamp_ntz")
    volume = F.sum("size").cast("long")
    return store.groupBy("symbol", minute.alias("trade_minute")).agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.count(F.lit(1)).alias("trade_count"),
        volume.alias("total_volume"),
        (F.sum(F.col("price") * F.col("size")) / F.nullif(volume, F.lit(0).cast("long"))).alias("vwap"),
    )


def hourly_groups(store: DataFrame, keys: Sequence[str] = (), price_scale: int = 6) -> DataFrame:
    """Per UTC hour, exchange (and ``keys``): trade count, volume and price measures."""
    keys = list(keys)
    return store.groupBy(*keys, trade_hour("timestamp").alias("trade_hour"), "exchange").agg(
        *_measures(price_scale)
    )


def hour_total_volume(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``total_volume_all_exchanges``: the hour's volume over all exchanges, on every row of the hour."""
    hour = Window.partitionBy(*keys, "trade_hour")
    return hourly.withColumn("total_volume_all_exchanges", F.sum("total_volume").over(hour))


def hourly_exchange_stats(store: DataFrame, keys: Sequence[str] = (), price_scale: int = 6) -> DataFrame:
    """The hourly exchange table: per-hour-and-exchange measures plus the hour's total volume."""
    keys = list(keys)
    return hour_total_volume(hourly_groups(store, keys, price_scale), keys).select(*keys, *HOURLY_COLUMNS)


def _exchange_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "exchange").orderBy("trade_hour")


def hour_exchange_partials(store: DataFrame, keys: Sequence[str] = (), price_scale: int = 6) -> DataFrame:
    """Per hour and exchange (and ``keys``): the additive parts of every summary measure.

    Counts, sums (price summed exactly as a decimal, and as a double for groups
    with NaN, infinities or values too large for it), minimum and maximum combine exactly across hours, so
    the daily and hourly tables can both be derived from this one aggregate and
    the trade store is scanned once per refresh.
    """
    keys = list(keys)
    price = F.col("price")
    decimal = f"decimal({38 - 10},{price_scale})"
    return store.groupBy(*keys, trade_hour("timestamp").alias("trade_hour"), "exchange").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("size").cast("long").alias("total_volume"),
        F.sum(price.try_cast(decimal)).alias("__price_sum"),
        F.sum(price).alias("__price_float_sum"),
        F.count(price).alias("__price_count"),
        F.max(F.when(price.isNotNull() & price.try_cast(decimal).isNull(), 1).otherwise(0)).alias("__not_finite"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def combine_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fold partial aggregates with the same hour and exchange (and ``keys``) into one row."""
    keys = list(keys)
    return partials.groupBy(*keys, "trade_hour", "exchange").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").cast("long").alias("total_volume"),
        F.sum("__price_sum").alias("__price_sum"),
        F.sum("__price_float_sum").alias("__price_float_sum"),
        F.sum("__price_count").alias("__price_count"),
        F.max("__not_finite").alias("__not_finite"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def _mean_of_partials(price_sum, float_sum, count, not_finite):
    return F.when(not_finite == 1, float_sum / count).otherwise(price_sum.cast("double") / count)


def _combine_partials(partials: DataFrame, group) -> DataFrame:
    return partials.groupBy(*group).agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").cast("long").alias("total_volume"),
        _mean_of_partials(
            F.sum("__price_sum"), F.sum("__price_float_sum"), F.sum("__price_count"), F.max("__not_finite")
        ).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def daily_from_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The daily table from :func:`hour_exchange_partials`; equal to :func:`daily_trade_stats`."""
    keys = list(keys)
    day = F.to_date("trade_hour").alias("trade_date")
    return _combine_partials(partials, [*keys, day]).select(*keys, *DAILY_COLUMNS)


def hourly_from_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The hourly exchange table from :func:`hour_exchange_partials`; equal to :func:`hourly_exchange_stats`."""
    keys = list(keys)
    hourly = partials.select(
        *keys,
        "trade_hour",
        "exchange",
        "trade_count",
        "total_volume",
        _mean_of_partials(
            F.col("__price_sum"), F.col("__price_float_sum"), F.col("__price_count"), F.col("__not_finite")
        ).alias("avg_price"),
        "min_price",
        "max_price",
    )
    return hour_total_volume(hourly, keys).select(*keys, *HOURLY_COLUMNS)


def _hour_seconds():
    return ntz_epoch_seconds("trade_hour")


def rolling_volume_by_exchange(hourly: DataFrame, keys: Sequence[str] = (), frame: str = "rows") -> DataFrame:
    """Add ``rolling_3hour_volume_by_exchange``: the exchange's volume over three rows or clock hours."""
    if frame == "rows":
        window = _exchange_window(keys).rowsBetween(-2, Window.currentRow)
        return hourly.withColumn("rolling_3hour_volume_by_exchange", F.sum("total_volume").over(window))
    if frame == "clock":
        window = (
            Window.partitionBy(*keys, "exchange")
            .orderBy(_hour_seconds())
            .rangeBetween(-_CLOCK_SECONDS, Window.currentRow)
        )
        return hourly.withColumn("rolling_3hour_volume_by_exchange", F.sum("total_volume").over(window))
    raise ValueError(f"frame must be 'rows' or 'clock', not {frame!r}")


def rolling_volume_all_exchanges(hourly: DataFrame, keys: Sequence[str] = (), frame: str = "rows") -> DataFrame:
    """Add ``rolling_3hour_volume_all_exchanges``; ``hourly`` carries ``total_volume_all_exchanges``.

    ``rows``: the sum of ``total_volume_all_exchanges`` over the row and the two rows
    before it, with rows ordered by (trade_hour, exchange).  Every row of an hour
    repeats the hour's total, so an hour can count up to three times.

    ``clock``: the volume of all trades in hours ``[h - 2h, h]``, each hour once: only
    the first exchange row of each hour contributes its hour's total to the frame.

    Both frames order the whole hourly table (per ``keys``) in one partition.  That
    table has one row per hour and exchange, so its size is bounded by the time span
    times the number of exchanges, not by the number of trades, and no self-join is
    needed, so the trades are scanned once.
    """
    keys = list(keys)
    volume = F.col("total_volume_all_exchanges")
    if frame == "rows":
        window = Window.partitionBy(*keys).orderBy("trade_hour", "exchange").rowsBetween(-2, Window.currentRow)
        return hourly.withColumn("rolling_3hour_volume_all_exchanges", F.sum(volume).over(window))
    if frame != "clock":
        raise ValueError(f"frame must be 'rows' or 'clock', not {frame!r}")
    first_of_hour = F.col("exchange") == F.min("exchange").over(Window.partitionBy(*keys, "trade_hour"))
    window = Window.partitionBy(*keys).orderBy(_hour_seconds()).rangeBetween(-_CLOCK_SECONDS, Window.currentRow)
    once = hourly.withColumn("__once", F.when(first_of_hour, volume).otherwise(F.lit(0)))
    return once.withColumn("rolling_3hour_volume_all_exchanges", F.sum("__once").over(window)).drop("__once")


def hourly_exchange_share(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add each exchange's share of its hour's volume and of its hour's trade count.

    ``hourly`` is the output of :func:`hourly_exchange_stats`.  An hour whose total
    volume is zero (only zero-size trades) has a null volume share.
    """
    hour = Window.partitionBy(*keys, "trade_hour")
    volume_share = F.col("total_volume") / F.nullif(F.col("total_volume_all_exchanges"), F.lit(0))
    count_share = F.col("trade_count") / F.sum("trade_count").over(hour)
    return hourly.withColumns({"volume_share": volume_share, "trade_count_share": count_share})


def hourly_price_change(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``hourly_avg_price_change``: mean price minus the exchange's previous row's; null on its first."""
    window = _exchange_window(keys)
    return hourly.withColumn("hourly_avg_price_change", F.col("avg_price") - F.lag("avg_price").over(window))


def hourly_exchange_metrics(hourly: DataFrame, keys: Sequence[str] = (), frame: str = "rows") -> DataFrame:
    """The hourly exchange table with rolling volumes per exchange and overall, and the price change.

    ``hourly`` is the output of :func:`hourly_exchange_stats` (with the same ``keys``).
    The per-exchange volume and price change share one window specification, so
    Spark computes both from a single sort; the overall frame runs first, right
    after the hour totals, on the partitioning they already have.
    """
    keys = list(keys)
    out = rolling_volume_all_exchanges(hourly, keys, frame)
    out = rolling_volume_by_exchange(out, keys, frame)
    out = hourly_price_change(out, keys)
    return out.select(*keys, *HOURLY_COLUMNS, *METRIC_COLUMNS)
