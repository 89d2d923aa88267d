"""Jobs that load, write and replicate the trade and match stores.

The given ``stored_trades`` and ``stored_matches`` tables serve as the stores'
read-only base versions; every job writes its new versions and segments to a
fresh folder under the session's checkpoint directory and returns what it wrote
(or the store after the write), read back.  The ``*_SQL`` constants state the
same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.matches import ALIGN_TO_SCHEMA_SQL
from feedmart.jobs.sqlparts import date_sql, mean_sql, normalized_time_sql
from feedmart.jobs.tables import open_tables
from feedmart.jobs.trade_summaries import DAILY_TRADE_STATS_SQL
from feedmart.plans import match_loads, replication
from feedmart.plans import matches as M
from feedmart.plans import trade_loads as L
from feedmart.plans.match_forecasts import match_forecasts as forecast_matches
from feedmart.plans import trade_summaries as S
from feedmart.plans.corrections import remove_void_trades
from feedmart.plans.runner import run_jobs
from feedmart.schemas import DEFAULT_TRADE_START, MATCH_STORE, TRADE_STORE
from feedmart.session import new_work_dir
from feedmart.sinks import derived
from feedmart.plans.trade_store import MARKS_SCHEMA, TradeStore
from feedmart.sinks.keyed import KeyedTable, PartitionedTable
from feedmart.sinks.tables import VersionedTable
from feedmart.sinks.writes import upsert, write_append as append_rows, write_overwrite as overwrite_table


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trade_store(spark: SparkSession, tables_dir: str, label: str) -> TradeStore:
    """A trade store whose base is the given ``stored_trades`` table, writing to a fresh folder."""
    return TradeStore(f"{new_work_dir(spark, label)}/trades", base=_path(tables_dir, "stored_trades"))


def match_store(spark: SparkSession, tables_dir: str, label: str) -> KeyedTable:
    """A match store keyed by id whose base is the given ``stored_matches`` table, writing to a fresh folder."""
    return KeyedTable(f"{new_work_dir(spark, label)}/matches", "id", base=_path(tables_dir, "stored_matches"))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest stored trade time, where the next load resumes."""
    (store,) = open_tables(spark, tables_dir, "stored_trades")
    return L.high_water_mark(store)


def high_water_mark_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest stored trade time of each symbol."""
    (store,) = open_tables(spark, tables_dir, "stored_trades")
    return L.high_water_marks(store)


def next_start_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, one nanosecond after its greatest stored trade time."""
    (store,) = open_tables(spark, tables_dir, "stored_trades")
    return L.next_start_times(store)


def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades later than their symbol's stored maximum (or from the start date)."""
    raw, store = open_tables(spark, tables_dir, "raw_trades", "stored_trades")
    return L.incremental_filter(raw, L.store_marks(store))


def assign_record_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed trade with a known exchange, numbered after the greatest stored id in time order."""
    raw, store, codes = open_tables(spark, tables_dir, "raw_trades", "stored_trades", "exchange_codes")
    marks = L.store_marks(store)
    # Every known trade is numbered, whatever its time: flag against no marks.
    flagged = L.flag_fetch(raw, codes, spark.createDataFrame([], MARKS_SCHEMA))
    rows = flagged.where("__known").select(*L.STORE_COLUMNS[1:])
    return L.assign_record_ids(rows, L.max_record_id(marks))


def trade_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: rows fetched, past the mark, lost to unknown exchanges, and written."""
    raw, store, codes = open_tables(spark, tables_dir, "raw_trades", "stored_trades", "exchange_codes")
    return L.load_counts(L.flag_fetch(raw, codes, L.store_marks(store)))


def trades_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental trade load into the store, then the three summaries rebuilt; returns the appended rows."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    store = trade_store(spark, tables_dir, "trades-load")
    result = L.load_trades(raw, codes, store)
    L.follow_store(spark, store, f"{store.root}-summaries")
    if result.rows is None:
        return spark.createDataFrame([], TRADE_STORE)
    return result.rows


def void_trades_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that the feed has reported as void, taken out of the store after a load; returns the removed rows."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    store = trade_store(spark, tables_dir, "void-trades")
    L.load_trades(raw, codes, store)
    removed = remove_void_trades(spark, raw, codes, store, f"{store.root}-summaries")
    return spark.createDataFrame([], TRADE_STORE) if removed is None else removed


def trades_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load into an empty store: every trade from the start date; returns the whole store."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    store = TradeStore(f"{new_work_dir(spark, 'trades-full-load')}/trades")
    L.load_trades(raw, codes, store)
    L.follow_store(spark, store, f"{store.root}-summaries")
    return store.read(spark)


def refresh_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary kept current after an incremental load by rewriting only the days that gained trades."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    store = trade_store(spark, tables_dir, "touched-days")
    daily = PartitionedTable(f"{store.root}-daily")
    L.build_daily_table(store.read(spark), daily)
    result = L.load_trades(raw, codes, store)
    if result.rows is not None:
        L.refresh_touched_days(store.read(spark), result.rows, daily)
    return L.read_daily_table(spark, daily)


def refresh_derived_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three trade summaries from the store in dependency order; report their row counts."""
    open_tables(spark, tables_dir)
    store = trade_store(spark, tables_dir, "refresh")
    rebuilt = L.refresh_trade_summaries(spark, store, f"{store.root}-summaries")
    counts = [(name, df.count()) for name, df in rebuilt.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Exchange volume over the trade store, as SQL text for create_table_as.
EXCHANGE_VOLUME = (
    "SELECT exchange, count(*) AS trade_count, sum(size) AS total_volume FROM stored_trades GROUP BY exchange"
)


def create_table_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table exchange_volume replaced with a SELECT over the trade store, read back."""
    (store,) = open_tables(spark, tables_dir, "stored_trades")
    store.createOrReplaceTempView("stored_trades")
    return derived.create_table_as(spark, "exchange_volume", EXCHANGE_VOLUME, new_work_dir(spark, "ctas"))


def write_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade store after appending the incremental load's rows under the record_id key check."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    target = trade_store(spark, tables_dir, "append")
    _, batch = L.prepare_new_trades(raw, codes, target.marks(spark))
    if batch is not None:
        append_rows(batch, target.table, TRADE_STORE, keys=["record_id"])
    return target.read(spark)


def write_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the trade store overwritten, rows and schema, with the daily summary."""
    (store,) = open_tables(spark, tables_dir, "stored_trades")
    target = VersionedTable(f"{new_work_dir(spark, 'overwrite')}/table", base=_path(tables_dir, "stored_trades"))
    overwrite_table(S.daily_trade_stats(store), target)
    return target.read(spark)


def write_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match store after upserting every landed match record, latest fetch per id."""
    (raw,) = open_tables(spark, tables_dir, "raw_matches")
    store = match_store(spark, tables_dir, "upsert")
    upsert(M.clean_matches(raw), store, MATCH_STORE, ["id"], order="fetched_at")
    return store.read(spark)


def matches_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match store after loading the listed competitions' matches."""
    raw, competitions = open_tables(spark, tables_dir, "raw_matches", "competitions")
    store = match_store(spark, tables_dir, "matches-load")
    match_loads.load_matches(raw, competitions, store)
    return store.read(spark)


# Matches from this time on are forecast from those before it.
FORECAST_START = "2026-03-02T00:00:00Z"


def match_forecasts(spark: SparkSession, tables_dir: str, start: str = FORECAST_START) -> DataFrame:
    """Chances of each result for the matches from ``start`` on, after the match load."""
    return forecast_matches(matches_load(spark, tables_dir), start)


def replicate_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade store copied to a new target by record_id upsert, read back."""
    (source,) = open_tables(spark, tables_dir, "stored_trades")
    target = KeyedTable(f"{new_work_dir(spark, 'replica')}/stored_trades", "record_id")
    replication.replicate_full(source, target, ["record_id"])
    return target.read(spark)


def run_configured_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match load, then the incremental trade load, each reporting the rows it wrote."""
    raw_matches, competitions, raw_trades, codes = open_tables(
        spark, tables_dir, "raw_matches", "competitions", "raw_trades", "exchange_codes"
    )
    matches = match_store(spark, tables_dir, "jobs")
    trades = trade_store(spark, tables_dir, "jobs")

    def load_trades() -> int:
        result = L.load_trades(raw_trades, codes, trades)
        L.follow_store(spark, trades, f"{trades.root}-summaries")
        return result.written

    return run_jobs(
        spark,
        [
            ("matches_load", lambda: match_loads.load_matches(raw_matches, competitions, matches)),
            ("trades_load", load_trades),
        ],
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

HIGH_WATER_MARK_SQL = "SELECT max(timestamp) AS incremental_value FROM stored_trades"

HIGH_WATER_MARK_BY_SYMBOL_SQL = (
    "SELECT symbol, max(timestamp) AS incremental_value FROM stored_trades GROUP BY symbol"
)

NEXT_START_TIME_SQL = """
WITH m AS (
    SELECT symbol,
           epoch_ns(strptime(substr(max(timestamp), 1, 19), '%Y-%m-%dT%H:%M:%S'))
             + CAST(substr(max(timestamp), 21, 9) AS BIGINT) + 1 AS n
    FROM stored_trades GROUP BY symbol
)
SELECT symbol,
       strftime(make_timestamp((n // 1000000000) * 1000000), '%Y-%m-%dT%H:%M:%S')
         || '.' || lpad(CAST(n % 1000000000 AS VARCHAR), 9, '0') || 'Z' AS next_start
FROM m
"""

# CTEs shared by the load statements: every landed trade with its normalized time
# n, its symbol's stored mark and its exchange name, and those past the mark.
FLAGGED_FETCH_SQL = f"""
flagged AS (
    SELECT r.*, {normalized_time_sql('r.t')} AS n, m.mark, e.exchange_name
    FROM raw_trades r
    LEFT JOIN (SELECT symbol, max(timestamp) AS mark FROM stored_trades GROUP BY symbol) m USING (symbol)
    LEFT JOIN exchange_codes e ON r.x = e.exchange_code
),
after AS (
    SELECT * FROM flagged
    WHERE CASE WHEN mark IS NULL THEN n >= '{DEFAULT_TRADE_START}' ELSE n > mark END
)"""

INCREMENTAL_FILTER_SQL = f"""
WITH {FLAGGED_FETCH_SQL}
SELECT i, symbol, t, x, p, s, c, z, u, load_id, fetched_at FROM after
"""

ASSIGN_RECORD_ID_SQL = f"""
WITH {FLAGGED_FETCH_SQL}
SELECT (SELECT max(record_id) FROM stored_trades)
         + row_number() OVER (ORDER BY n, symbol, exchange_name, p, s) AS record_id,
       symbol, n AS timestamp, exchange_name AS exchange, p AS price, s AS size
FROM flagged WHERE exchange_name IS NOT NULL
"""

TRADE_LOAD_COUNTS_SQL = f"""
WITH {FLAGGED_FETCH_SQL}
SELECT symbol,
       count(*) AS fetched_count,
       count(*) FILTER (WHERE CASE WHEN mark IS NULL THEN n >= '{DEFAULT_TRADE_START}' ELSE n > mark END)
           AS after_mark_count,
       count(*) FILTER (WHERE CASE WHEN mark IS NULL THEN n >= '{DEFAULT_TRADE_START}' ELSE n > mark END
                          AND exchange_name IS NULL) AS unknown_exchange_count,
       count(*) FILTER (WHERE CASE WHEN mark IS NULL THEN n >= '{DEFAULT_TRADE_START}' ELSE n > mark END
                          AND exchange_name IS NOT NULL) AS written_count
FROM flagged GROUP BY symbol
"""

TRADES_LOAD_SQL = f"""
WITH {FLAGGED_FETCH_SQL}
SELECT (SELECT max(record_id) FROM stored_trades)
         + row_number() OVER (ORDER BY n, symbol, exchange_name, p, s) AS record_id,
       symbol, n AS timestamp, exchange_name AS exchange, p AS price, s AS size
FROM after WHERE exchange_name IS NOT NULL
"""

TRADES_FULL_LOAD_SQL = f"""
WITH known AS (
    SELECT r.symbol, {normalized_time_sql('r.t')} AS n, e.exchange_name, r.p, r.s
    FROM raw_trades r JOIN exchange_codes e ON r.x = e.exchange_code
)
SELECT row_number() OVER (ORDER BY n, symbol, exchange_name, p, s) AS record_id,
       symbol, n AS timestamp, exchange_name AS exchange, p AS price, s AS size
FROM known WHERE n >= '{DEFAULT_TRADE_START}'
"""

WRITE_APPEND_SQL = f"""
SELECT record_id, symbol, timestamp, exchange, price, size FROM stored_trades
UNION ALL
SELECT * FROM ({TRADES_LOAD_SQL})
"""

VOID_TRADES_REMOVAL_SQL = f"""
SELECT s.* FROM ({WRITE_APPEND_SQL}) s
SEMI JOIN (
    SELECT symbol, {normalized_time_sql('t')} AS timestamp, exchange_name AS exchange, p AS price, s AS size
    FROM raw_trades JOIN exchange_codes ON x = exchange_code
    WHERE u IN ('canceled', 'incorrect')
) v USING (symbol, timestamp, exchange, price, size)
"""

REFRESH_TOUCHED_DAYS_SQL = f"""
SELECT {date_sql('timestamp')} AS trade_date,
       count(*) AS trade_count,
       CAST(sum(size) AS BIGINT) AS total_volume,
       {mean_sql('price')} AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price
FROM ({WRITE_APPEND_SQL})
GROUP BY 1
"""

REFRESH_DERIVED_TABLES_SQL = f"""
SELECT 'daily_trade_stats' AS table_name, count(*) AS row_count FROM ({DAILY_TRADE_STATS_SQL})
UNION ALL
SELECT 'hourly_exchange_stats', count(*)
FROM (SELECT DISTINCT substr(timestamp, 1, 13), exchange FROM stored_trades)
UNION ALL
SELECT 'hourly_exchange_metrics', count(*)
FROM (SELECT DISTINCT substr(timestamp, 1, 13), exchange FROM stored_trades)
"""

CREATE_TABLE_AS_SQL = (
    "SELECT exchange, count(*) AS trade_count, CAST(sum(size) AS BIGINT) AS total_volume "
    "FROM stored_trades GROUP BY exchange"
)

WRITE_OVERWRITE_SQL = DAILY_TRADE_STATS_SQL

_LATEST_MATCHES = """
latest AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""


def _upserted_store_sql(batch_sql: str) -> str:
    return f"""
WITH batch AS ({batch_sql})
SELECT * FROM stored_matches WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT * FROM batch
"""


WRITE_UPSERT_SQL = _upserted_store_sql(
    f"WITH {_LATEST_MATCHES} " + ALIGN_TO_SCHEMA_SQL.replace("FROM raw_matches", "FROM latest")
)

MATCHES_LOAD_SQL = _upserted_store_sql(
    f"WITH {_LATEST_MATCHES.replace('FROM raw_matches', '''FROM raw_matches
    WHERE TRY_CAST(TRY_CAST(competition.id AS DOUBLE) AS BIGINT)
          IN (SELECT id FROM competitions WHERE id IS NOT NULL)''')} "
    + ALIGN_TO_SCHEMA_SQL.replace("FROM raw_matches", "FROM latest")
)

REPLICATE_FULL_SQL = "SELECT * FROM stored_trades"

RUN_CONFIGURED_JOBS_SQL = f"""
SELECT 'matches_load' AS job, count(DISTINCT id) AS rows_written
FROM raw_matches
WHERE TRY_CAST(TRY_CAST(competition.id AS DOUBLE) AS BIGINT) IN (SELECT id FROM competitions WHERE id IS NOT NULL)
UNION ALL
SELECT 'trades_load', count(*) FROM ({TRADES_LOAD_SQL})
"""
