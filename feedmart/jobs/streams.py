"""Streaming jobs: the trade and match loads run as Structured Streaming queries.

Each job streams the landed table file, processes what is available and stops
(``availableNow``), then returns the resulting table read back.  The stores'
base versions are the given ``stored_*`` tables; the checkpoint, new segments
and summaries go to a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.loads import FLAGGED_FETCH_SQL, MATCHES_LOAD_SQL, match_store, trade_store
from feedmart.jobs.sqlparts import date_sql, mean_sql, normalized_time_sql
from feedmart.jobs.trade_summaries import hourly_sql
from feedmart.jobs.tables import open_tables
from feedmart.schemas import DEFAULT_TRADE_START, TRADE_STORE
from feedmart.plans.backfill import backfill_late_trades
from feedmart.plans.trade_store import TradeStore
from feedmart.sinks.tables import VersionedTable
from feedmart.streaming.matches import start_match_stream
from feedmart.plans.trade_loads import store_marks
from feedmart.streaming import trades as trade_streaming
from feedmart.streaming.trades import appended_rows, start_trade_stream


def landed_file(tables_dir: str, name: str) -> str:
    """A glob naming exactly one landed table file: file streams read folders or globs, not files."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _run_trade_stream(spark: SparkSession, tables_dir: str, label: str) -> tuple[TradeStore, str]:
    (codes,) = open_tables(spark, tables_dir, "exchange_codes")
    store = trade_store(spark, tables_dir, label)
    summaries = f"{store.root}-summaries"
    query = start_trade_stream(
        spark,
        landed_file(tables_dir, "raw_trades"),
        codes,
        store,
        checkpoint=f"{store.root}-checkpoint",
        summaries=summaries,
    )
    query.awaitTermination()
    return store, summaries


def stream_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the trade stream appends to the store."""
    store, _ = _run_trade_stream(spark, tables_dir, "stream-trades")
    return appended_rows(spark, store)


def late_trades_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late trades that the store still lacks after the trade stream, appended to it."""
    store, summaries = _run_trade_stream(spark, tables_dir, "late-trades")
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    appended = backfill_late_trades(spark, raw, codes, store, summaries)
    return spark.createDataFrame([], TRADE_STORE) if appended is None else appended


def _summary(spark: SparkSession, summaries: str, name: str) -> DataFrame:
    return VersionedTable(f"{summaries}/{name}").read(spark)


def stream_daily_trade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary as the trade stream leaves it after loading every landing."""
    _, summaries = _run_trade_stream(spark, tables_dir, "stream-daily")
    return _summary(spark, summaries, "daily_trade_stats")


def stream_hourly_exchange_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly exchange metrics as the trade stream leaves them after loading every landing."""
    _, summaries = _run_trade_stream(spark, tables_dir, "stream-hourly")
    return _summary(spark, summaries, "hourly_exchange_metrics")


def stream_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match store after the match stream has folded in every landed record."""
    raw, competitions = open_tables(spark, tables_dir, "raw_matches", "competitions")
    store = match_store(spark, tables_dir, "stream-matches")
    query = start_match_stream(
        spark,
        landed_file(tables_dir, "raw_matches"),
        raw.schema,
        competitions,
        store,
        checkpoint=f"{store.root}-checkpoint",
    )
    query.awaitTermination()
    return store.read(spark)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.  A landing's mark is the greater of the
# stored mark and the latest valid trade of the symbol's earlier landings.

_LANDING_MARKS = f"""
WITH {FLAGGED_FETCH_SQL},
per_landing AS (
    SELECT symbol, fetched_at, load_id,
           max(max(n)) OVER (PARTITION BY symbol ORDER BY fetched_at, load_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM flagged
    WHERE exchange_name IS NOT NULL AND n >= '{DEFAULT_TRADE_START}'
    GROUP BY symbol, fetched_at, load_id
),
marked AS (
    SELECT f.*, CASE WHEN f.mark IS NULL THEN l.earlier WHEN l.earlier IS NULL THEN f.mark
                     ELSE greatest(f.mark, l.earlier) END AS landing_mark
    FROM flagged f LEFT JOIN per_landing l USING (symbol, fetched_at, load_id)
)"""

STREAM_TRADES_SQL = f"""{_LANDING_MARKS}
SELECT (SELECT max(record_id) FROM stored_trades)
         + row_number() OVER (ORDER BY fetched_at, load_id, n, symbol, exchange_name, p, s) AS record_id,
       symbol, n AS timestamp, exchange_name AS exchange, p AS price, s AS size
FROM marked
WHERE exchange_name IS NOT NULL
  AND CASE WHEN landing_mark IS NULL THEN n >= '{DEFAULT_TRADE_START}' ELSE n > landing_mark END
"""

_STORE_AFTER_STREAM = f"""
SELECT record_id, symbol, timestamp, exchange, price, size FROM stored_trades
UNION ALL
SELECT * FROM ({STREAM_TRADES_SQL})
"""

STREAM_DAILY_TRADE_STATS_SQL = f"""
SELECT {date_sql('timestamp')} AS trade_date,
       count(*) AS trade_count,
       CAST(sum(size) AS BIGINT) AS total_volume,
       {mean_sql('price')} AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price
FROM ({_STORE_AFTER_STREAM})
GROUP BY 1
"""

STREAM_HOURLY_EXCHANGE_METRICS_SQL = f"""
WITH store AS ({_STORE_AFTER_STREAM}),
hourly AS ({hourly_sql([], "store")})
SELECT trade_hour, exchange, trade_count, total_volume, total_volume_all_exchanges,
       avg_price, min_price, max_price,
       CAST(sum(total_volume) OVER (PARTITION BY exchange ORDER BY trade_hour
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3hour_volume_by_exchange,
       CAST(sum(total_volume_all_exchanges) OVER (ORDER BY trade_hour, exchange
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3hour_volume_all_exchanges,
       avg_price - lag(avg_price) OVER (PARTITION BY exchange ORDER BY trade_hour) AS hourly_avg_price_change
FROM hourly
"""

STREAM_MATCHES_SQL = MATCHES_LOAD_SQL


def _epoch_ns_sql(text: str) -> str:
    return f"(epoch_ns(strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S')) + CAST(substr({text}, 21, 9) AS BIGINT))"


LATE_TRADE_REPORT_SQL = f"""{_LANDING_MARKS}
SELECT symbol, load_id, fetched_at, count(*) AS late_count,
       max(CAST({_epoch_ns_sql('landing_mark')} - {_epoch_ns_sql('n')} AS DOUBLE) / 1e9) AS max_late_seconds
FROM marked
WHERE exchange_name IS NOT NULL AND landing_mark IS NOT NULL AND n <= landing_mark
GROUP BY symbol, load_id, fetched_at
"""


def late_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and landing, trades dropped for arriving at or before the mark, and how late they were."""
    raw, store, codes = open_tables(spark, tables_dir, "raw_trades", "stored_trades", "exchange_codes")
    return trade_streaming.late_trade_report(raw, codes, store_marks(store))

LATE_TRADES_BACKFILL_SQL = f"""
WITH store AS MATERIALIZED ({_STORE_AFTER_STREAM}),
marks AS (SELECT symbol, max(timestamp) AS latest FROM store GROUP BY symbol),
landed AS (
    SELECT r.symbol, {normalized_time_sql('r.t')} AS timestamp, e.exchange_name AS exchange, r.p AS price, r.s AS size, r.load_id
    FROM raw_trades r JOIN exchange_codes e ON r.x = e.exchange_code
),
wanted AS (
    SELECT symbol, timestamp, exchange, price, size, max(n) AS n
    FROM (SELECT symbol, timestamp, exchange, price, size, load_id, count(*) AS n FROM landed GROUP BY ALL)
    GROUP BY ALL
),
held AS (SELECT symbol, timestamp, exchange, price, size, count(*) AS n FROM store GROUP BY ALL),
lacking AS (
    SELECT w.* EXCLUDE (n), unnest(range(w.n - coalesce(h.n, 0)))
    FROM wanted w JOIN marks m USING (symbol) LEFT JOIN held h USING (symbol, timestamp, exchange, price, size)
    WHERE w.timestamp BETWEEN '{DEFAULT_TRADE_START}' AND m.latest
)
SELECT (SELECT max(record_id) FROM store) + row_number() OVER (ORDER BY timestamp, symbol, exchange, price, size) AS record_id,
       symbol, timestamp, exchange, price, size
FROM lacking
"""
