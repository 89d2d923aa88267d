"""Summary jobs over the trade store: daily, hourly and hourly trend tables.

Each function takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.sqlparts import date_sql, hour_sql, mean_sql
from feedmart.jobs.tables import open_tables
from feedmart.plans import trade_pressure
from feedmart.plans import trade_summaries as S


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    (store,) = open_tables(spark, tables_dir, "stored_trades")
    return store


def daily_trade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day over all stored trades: count, volume, mean, min and max price."""
    return S.daily_trade_stats(_store(spark, tables_dir))


def minute_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price bars per symbol and minute, for charts and backtests."""
    return S.minute_price_bars(_store(spark, tables_dir))


def buy_sell_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and hour: the volume traded on rising and on falling prices."""
    return trade_pressure.buy_sell_volume(_store(spark, tables_dir))


def daily_trade_stats_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: count, volume, mean, min and max price."""
    return S.daily_trade_stats(_store(spark, tables_dir), keys=["symbol"])


def daily_trade_stats_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and UTC day: count, volume, mean, min and max price, to compare venues day by day."""
    return S.daily_trade_stats(_store(spark, tables_dir), keys=["exchange"])


def hourly_exchange_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and exchange, with the hour's volume over all exchanges."""
    return S.hourly_exchange_stats(_store(spark, tables_dir))


def hourly_exchange_stats_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, UTC hour and exchange, with the symbol's hour volume over all exchanges."""
    return S.hourly_exchange_stats(_store(spark, tables_dir), keys=["symbol"])


def hourly_exchange_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and exchange: its share of the hour's volume and trade count over all exchanges."""
    out = S.hourly_exchange_share(S.hourly_exchange_stats(_store(spark, tables_dir)))
    return out.select("trade_hour", "exchange", "total_volume", "trade_count", "volume_share", "trade_count_share")


def hourly_exchange_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly exchange table with three-row rolling volumes and the mean price change."""
    return S.hourly_exchange_metrics(S.hourly_exchange_stats(_store(spark, tables_dir)))


def hourly_exchange_metrics_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly exchange metrics computed within each symbol."""
    keys = ["symbol"]
    return S.hourly_exchange_metrics(S.hourly_exchange_stats(_store(spark, tables_dir), keys), keys)


def hourly_exchange_metrics_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly exchange metrics with rolling volumes over real three-hour clock windows."""
    return S.hourly_exchange_metrics(S.hourly_exchange_stats(_store(spark, tables_dir)), frame="clock")


def hour_total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's volume over all exchanges, repeated on every exchange row of the hour."""
    hourly = S.hour_total_volume(S.hourly_groups(_store(spark, tables_dir)))
    return hourly.select("trade_hour", "exchange", "total_volume", "total_volume_all_exchanges")


def rolling_volume_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, volume over its current and two previous hourly rows."""
    out = S.rolling_volume_by_exchange(S.hourly_groups(_store(spark, tables_dir)))
    return out.select("trade_hour", "exchange", "rolling_3hour_volume_by_exchange")


def rolling_volume_by_exchange_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, volume over the current and two preceding clock hours."""
    out = S.rolling_volume_by_exchange(S.hourly_groups(_store(spark, tables_dir)), frame="clock")
    return out.select("trade_hour", "exchange", "rolling_3hour_volume_by_exchange")


def rolling_volume_all_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the repeated hour volume over the current and two previous rows of the hourly table."""
    out = S.rolling_volume_all_exchanges(S.hourly_exchange_stats(_store(spark, tables_dir)))
    return out.select("trade_hour", "exchange", "rolling_3hour_volume_all_exchanges")


def rolling_volume_all_exchanges_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume over all exchanges in the current and two preceding clock hours, on every exchange row."""
    out = S.rolling_volume_all_exchanges(S.hourly_exchange_stats(_store(spark, tables_dir)), frame="clock")
    return out.select("trade_hour", "exchange", "rolling_3hour_volume_all_exchanges")


def hourly_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, the hourly mean price minus that of the exchange's previous hourly row."""
    out = S.hourly_price_change(S.hourly_groups(_store(spark, tables_dir)))
    return out.select("trade_hour", "exchange", "hourly_avg_price_change")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over tables registered under their names.

DAILY_TRADE_STATS_SQL = f"""
SELECT {date_sql('timestamp')} AS trade_date,
       count(*) AS trade_count,
       CAST(sum(size) AS BIGINT) AS total_volume,
       {mean_sql('price')} AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price
FROM stored_trades
GROUP BY 1
"""

BUY_SELL_VOLUME_SQL = f"""
WITH moves AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY timestamp, record_id)), 0) AS move
    FROM stored_trades
),
sided AS (
    SELECT *, last_value(move IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp, record_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS side
    FROM moves
),
hours AS (
    SELECT symbol, {hour_sql('timestamp')} AS trade_hour,
           CAST(coalesce(sum(size) FILTER (side > 0), 0) AS BIGINT) AS buy_volume,
           CAST(coalesce(sum(size) FILTER (side < 0), 0) AS BIGINT) AS sell_volume,
           CAST(coalesce(sum(size) FILTER (side IS NULL), 0) AS BIGINT) AS other_volume
    FROM sided GROUP BY ALL
)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance FROM hours
"""

DAILY_TRADE_STATS_BY_SYMBOL_SQL = f"""
SELECT symbol,
       {date_sql('timestamp')} AS trade_date,
       count(*) AS trade_count,
       CAST(sum(size) AS BIGINT) AS total_volume,
       {mean_sql('price')} AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price
FROM stored_trades
GROUP BY 1, 2
"""

DAILY_TRADE_STATS_BY_EXCHANGE_SQL = f"""
SELECT exchange,
       {date_sql('timestamp')} AS trade_date,
       count(*) AS trade_count,
       CAST(sum(size) AS BIGINT) AS total_volume,
       {mean_sql('price')} AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price
FROM stored_trades
GROUP BY 1, 2
"""

def hourly_sql(keys: list[str], source: str = "stored_trades") -> str:
    """Per hour and exchange (and ``keys``), with the hour's total joined back from a per-hour sum."""
    key_cols = "".join(f"{k}, " for k in keys)
    return f"""
WITH per_exchange AS (
    SELECT {key_cols}{hour_sql('timestamp')} AS trade_hour,
           exchange,
           count(*) AS trade_count,
           CAST(sum(size) AS BIGINT) AS total_volume,
           {mean_sql('price')} AS avg_price,
           min(price) AS min_price,
           max(price) AS max_price
    FROM {source}
    GROUP BY ALL
),
per_hour AS (
    SELECT {key_cols}trade_hour, CAST(sum(total_volume) AS BIGINT) AS total_volume_all_exchanges
    FROM per_exchange
    GROUP BY ALL
)
SELECT {key_cols}trade_hour, exchange, trade_count, total_volume, total_volume_all_exchanges,
       avg_price, min_price, max_price
FROM per_exchange JOIN per_hour USING ({key_cols}trade_hour)
"""


HOURLY_EXCHANGE_STATS_SQL = hourly_sql([])

HOURLY_EXCHANGE_STATS_BY_SYMBOL_SQL = hourly_sql(["symbol"])

HOURLY_EXCHANGE_SHARE_SQL = f"""
SELECT trade_hour, exchange, total_volume, trade_count,
       CAST(total_volume AS DOUBLE) / nullif(total_volume_all_exchanges, 0) AS volume_share,
       CAST(trade_count AS DOUBLE) / sum(trade_count) OVER (PARTITION BY trade_hour) AS trade_count_share
FROM ({HOURLY_EXCHANGE_STATS_SQL})
"""

HOURLY_EXCHANGE_METRICS_SQL = f"""
WITH hourly AS ({HOURLY_EXCHANGE_STATS_SQL})
SELECT trade_hour, exchange, trade_count, total_volume, total_volume_all_exchanges,
       avg_price, min_price, max_price,
       CAST(sum(total_volume) OVER (PARTITION BY exchange ORDER BY trade_hour
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3hour_volume_by_exchange,
       CAST(sum(total_volume_all_exchanges) OVER (ORDER BY trade_hour, exchange
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3hour_volume_all_exchanges,
       avg_price - lag(avg_price) OVER (PARTITION BY exchange ORDER BY trade_hour) AS hourly_avg_price_change
FROM hourly
"""

HOURLY_EXCHANGE_METRICS_BY_SYMBOL_SQL = f"""
WITH hourly AS ({HOURLY_EXCHANGE_STATS_BY_SYMBOL_SQL})
SELECT symbol, trade_hour, exchange, trade_count, total_volume, total_volume_all_exchanges,
       avg_price, min_price, max_price,
       CAST(sum(total_volume) OVER (PARTITION BY symbol, exchange ORDER BY trade_hour
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3hour_volume_by_exchange,
       CAST(sum(total_volume_all_exchanges) OVER (PARTITION BY symbol ORDER BY trade_hour, exchange
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3hour_volume_all_exchanges,
       avg_price - lag(avg_price) OVER (PARTITION BY symbol, exchange ORDER BY trade_hour)
           AS hourly_avg_price_change
FROM hourly
"""

HOURLY_EXCHANGE_METRICS_CLOCK_SQL = f"""
WITH hourly AS ({HOURLY_EXCHANGE_STATS_SQL}),
hours AS (SELECT DISTINCT trade_hour, total_volume_all_exchanges AS v FROM hourly)
SELECT h.trade_hour, h.exchange, h.trade_count, h.total_volume, h.total_volume_all_exchanges,
       h.avg_price, h.min_price, h.max_price,
       (SELECT CAST(sum(e.total_volume) AS BIGINT) FROM hourly e
         WHERE e.exchange = h.exchange
           AND e.trade_hour BETWEEN h.trade_hour - INTERVAL 2 HOUR AND h.trade_hour)
           AS rolling_3hour_volume_by_exchange,
       (SELECT CAST(sum(o.v) AS BIGINT) FROM hours o
         WHERE o.trade_hour BETWEEN h.trade_hour - INTERVAL 2 HOUR AND h.trade_hour)
           AS rolling_3hour_volume_all_exchanges,
       h.avg_price - lag(h.avg_price) OVER (PARTITION BY h.exchange ORDER BY h.trade_hour)
           AS hourly_avg_price_change
FROM hourly h
"""

HOUR_TOTAL_VOLUME_SQL = f"""
SELECT trade_hour, exchange, total_volume, total_volume_all_exchanges
FROM ({HOURLY_EXCHANGE_STATS_SQL})
"""

ROLLING_VOLUME_BY_EXCHANGE_SQL = f"""
SELECT trade_hour, exchange, rolling_3hour_volume_by_exchange FROM ({HOURLY_EXCHANGE_METRICS_SQL})
"""

ROLLING_VOLUME_ALL_EXCHANGES_SQL = f"""
SELECT trade_hour, exchange, rolling_3hour_volume_all_exchanges FROM ({HOURLY_EXCHANGE_METRICS_SQL})
"""

HOURLY_PRICE_CHANGE_SQL = f"""
SELECT trade_hour, exchange, hourly_avg_price_change FROM ({HOURLY_EXCHANGE_METRICS_SQL})
"""

ROLLING_VOLUME_BY_EXCHANGE_CLOCK_SQL = f"""
SELECT trade_hour, exchange, rolling_3hour_volume_by_exchange FROM ({HOURLY_EXCHANGE_METRICS_CLOCK_SQL})
"""

ROLLING_VOLUME_ALL_EXCHANGES_CLOCK_SQL = f"""
SELECT trade_hour, exchange, rolling_3hour_volume_all_exchanges FROM ({HOURLY_EXCHANGE_METRICS_CLOCK_SQL})
"""

MINUTE_PRICE_BARS_SQL = """
SELECT symbol, strptime(substr(timestamp, 1, 16), '%Y-%m-%dT%H:%M') AS trade_minute,
       first(price ORDER BY timestamp, record_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY timestamp, record_id) AS close_price,
       count(*) AS trade_count, CAST(sum(size) AS BIGINT) AS total_volume, sum(price * size) / nullif(sum(size), 0) AS vwap
FROM stored_trades GROUP BY 1, 2
"""
