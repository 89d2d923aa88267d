"""Jobs that clean landed trades: renaming, time normalization, exchange lookup, ordering.

Each function takes a SparkSession and the folder holding the tables.  The
``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.sqlparts import normalized_time_sql
from feedmart.jobs.tables import open_tables
from feedmart.operators import shaping
from feedmart.plans import trade_cleaning as C
from feedmart.schemas import TRADE_FIELD_NAMES, TRADE_KEPT_FIELDS
from feedmart.session import new_work_dir
from feedmart.sources.pages import page_trades


def normalize_ns_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed trade time next to its fixed-width nanosecond UTC text."""
    (raw,) = open_tables(spark, tables_dir, "raw_trades")
    return C.normalize_ns_timestamp(raw.select("t"))


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC day and hour of each landed trade time."""
    (raw,) = open_tables(spark, tables_dir, "raw_trades")
    return C.time_buckets(raw.select("t"))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades with readable field names."""
    (raw,) = open_tables(spark, tables_dir, "raw_trades")
    return rename_columns_of(raw)


def rename_columns_of(raw: DataFrame) -> DataFrame:
    return shaping.rename_columns(raw, TRADE_FIELD_NAMES)


def keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed trades reduced to time, exchange code, price and size."""
    (raw,) = open_tables(spark, tables_dir, "raw_trades")
    return shaping.keep_columns(rename_columns_of(raw), TRADE_KEPT_FIELDS)


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades with NaN prices made null."""
    (raw,) = open_tables(spark, tables_dir, "raw_trades")
    return C.nan_to_null_floats(raw.select("i", "symbol", "t", "p", "s"))


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades with the exchange code replaced by its name; unknown codes drop out."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    return C.exchange_names(raw.select("symbol", "t", "p", "s", "x"), codes, code="x", out="exchange")


def clean_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades as time-ordered price, size, nanosecond timestamp and exchange name."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    return C.clean_trades(raw, codes)


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades numbered 1..n in time order."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    return C.sort_by_time(C.clean_trades(raw, codes, ordered=False))


def unknown_exchange_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades whose exchange code is null or unknown, written to a quarantine table."""
    raw, codes = open_tables(spark, tables_dir, "raw_trades", "exchange_codes")
    rejected = C.unknown_exchange_trades(raw.select("i", "symbol", "t", "x", "p", "s", "load_id"), codes)
    path = f"{new_work_dir(spark, 'quarantine')}/unknown_exchange_trades"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trade records and every trade of every landed page, duplicates kept."""
    raw, pages = open_tables(spark, tables_dir, "raw_trades", "trade_pages")
    records = raw.select("symbol", "c", "i", "p", "s", "t", "x", "z", "u")
    from_pages = page_trades(pages).select("symbol", "c", "i", "p", "s", "t", "x", "z", "u")
    return shaping.union_batches(records, from_pages)


def repeated_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: landed records repeated within a landing and records that landed again later."""
    (raw,) = open_tables(spark, tables_dir, "raw_trades")
    return C.repeated_trade_report(raw)


_KNOWN = "x IN (SELECT exchange_code FROM exchange_codes)"

NORMALIZE_NS_TIMESTAMP_SQL = f"SELECT t, {normalized_time_sql('t')} AS timestamp FROM raw_trades"

TIME_BUCKETS_SQL = f"""
SELECT t, CAST(substr(n, 1, 10) AS DATE) AS trade_date, strptime(substr(n, 1, 13), '%Y-%m-%dT%H') AS trade_hour
FROM (SELECT t, {normalized_time_sql('t')} AS n FROM raw_trades)
"""

RENAME_COLUMNS_SQL = """
SELECT i AS id, symbol, t AS timestamp, x AS exchange, p AS price, s AS size, c AS condition_flags,
       z AS exchange_group, u AS "update", load_id, fetched_at
FROM raw_trades
"""

KEEP_COLUMNS_SQL = "SELECT t AS timestamp, x AS exchange, p AS price, s AS size FROM raw_trades"

NAN_TO_NULL_SQL = "SELECT i, symbol, t, CASE WHEN isnan(p) THEN NULL ELSE p END AS p, s FROM raw_trades"

LOOKUP_JOIN_SQL = """
SELECT r.symbol, r.t, r.p, r.s, e.exchange_name AS exchange
FROM raw_trades r JOIN exchange_codes e ON r.x = e.exchange_code
"""

CLEAN_TRADES_SQL = f"""
SELECT r.p AS price, r.s AS size, {normalized_time_sql('r.t')} AS timestamp, e.exchange_name AS exchange
FROM raw_trades r JOIN exchange_codes e ON r.x = e.exchange_code
"""

SORT_BY_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY timestamp, exchange, price, size) AS pos, price, size, timestamp, exchange
FROM ({CLEAN_TRADES_SQL})
"""

UNKNOWN_EXCHANGE_TRADES_SQL = f"""
SELECT i, symbol, t, x, p, s, load_id, CASE WHEN x IS NULL THEN 'null_code' ELSE 'unknown_code' END AS reason
FROM raw_trades
WHERE x IS NULL OR NOT ({_KNOWN})
"""

UNION_BATCHES_SQL = """
SELECT symbol, c, i, p, s, t, x, z, u FROM raw_trades
UNION ALL
SELECT symbol, tr.c, tr.i, tr.p, tr.s, tr.t, tr.x, tr.z, tr.u
FROM (SELECT symbol, unnest(trades) AS tr FROM trade_pages)
"""

REPEATED_TRADE_REPORT_SQL = """
WITH per_record AS (
    SELECT symbol, i, t, x, p, s,
           count(*) - count(DISTINCT load_id) AS extra,
           count(DISTINCT load_id) AS landings
    FROM raw_trades
    GROUP BY ALL
)
SELECT symbol,
       count(*) AS distinct_records,
       CAST(sum(extra) AS BIGINT) AS repeated_in_landing,
       CAST(sum(landings - 1) AS BIGINT) AS landed_again
FROM per_record
GROUP BY symbol
"""
