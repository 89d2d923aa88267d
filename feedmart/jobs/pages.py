"""Jobs over the landed pages of the paged trade feed.

Each function takes a SparkSession and the folder holding the tables.  The
``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.jobs.tables import open_tables
from feedmart.sources import pages as P


def scan_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the pages reached by following page tokens from each request's first page."""
    (pages,) = open_tables(spark, tables_dir, "trade_pages")
    return P.scan_trades(pages)


def page_chain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: landed, reached and unreached pages, and whether its page chain breaks."""
    (pages,) = open_tables(spark, tables_dir, "trade_pages")
    return P.page_chain_report(pages)


def split_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each closed request's time range cut into one-day UTC ranges."""
    (pages,) = open_tables(spark, tables_dir, "trade_pages")
    closed = (
        pages.where(F.col("request_end").isNotNull())
        .select("request_id", "request_start", "request_end")
        .distinct()
    )
    return P.split_date_range(closed)


SCAN_TRADES_SQL = """
WITH RECURSIVE meta AS (
    SELECT DISTINCT request_id, page_no, page_token, next_page_token FROM trade_pages
),
reached(request_id, page_no, next_page_token) AS (
    SELECT request_id, page_no, next_page_token FROM meta WHERE page_token IS NULL
    UNION
    SELECT m.request_id, m.page_no, m.next_page_token
    FROM reached r JOIN meta m ON m.request_id = r.request_id AND m.page_token = r.next_page_token
),
once AS (
    SELECT * FROM trade_pages QUALIFY row_number() OVER (PARTITION BY request_id, page_no) = 1
)
SELECT request_id, page_no, symbol, tr.c, tr.i, tr.p, tr.s, tr.t, tr.x, tr.z, tr.u
FROM (
    SELECT o.request_id, o.page_no, o.symbol, unnest(o.trades) AS tr
    FROM once o
    WHERE (o.request_id, o.page_no) IN (SELECT DISTINCT request_id, page_no FROM reached)
)
"""

PAGE_CHAIN_REPORT_SQL = """
WITH RECURSIVE meta AS (
    SELECT DISTINCT request_id, symbol, page_no, page_token, next_page_token FROM trade_pages
),
reached(request_id, page_no, next_page_token) AS (
    SELECT request_id, page_no, next_page_token FROM meta WHERE page_token IS NULL
    UNION
    SELECT m.request_id, m.page_no, m.next_page_token
    FROM reached r JOIN meta m ON m.request_id = r.request_id AND m.page_token = r.next_page_token
),
per_page AS (
    SELECT m.*, (m.request_id, m.page_no) IN (SELECT request_id, page_no FROM reached) AS is_reached,
           m.next_page_token IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM meta t WHERE t.request_id = m.request_id AND t.page_token = m.next_page_token
           ) AS dangles
    FROM meta m
)
SELECT request_id,
       min(symbol) AS symbol,
       count(DISTINCT page_no) AS pages_landed,
       count(DISTINCT page_no) FILTER (WHERE is_reached) AS pages_reached,
       count(DISTINCT page_no) - count(DISTINCT page_no) FILTER (WHERE is_reached) AS unreached_pages,
       bool_or(is_reached AND dangles) OR count(DISTINCT page_no) FILTER (WHERE is_reached) = 0 AS broken_chain
FROM per_page
GROUP BY request_id
"""

SPLIT_DATE_RANGE_SQL = """
WITH requests AS (
    SELECT DISTINCT request_id,
           CAST(request_start AS TIMESTAMPTZ) AS s,
           CAST(request_end AS TIMESTAMPTZ) AS e
    FROM trade_pages
    WHERE request_end IS NOT NULL
),
days AS (
    SELECT request_id, s, e,
           unnest(range(0, CAST(ceil((epoch_us(e) - epoch_us(s)) / 86400000000.0) AS BIGINT))) AS k
    FROM requests
    WHERE e > s
)
SELECT request_id,
       s + to_microseconds(k * 86400000000) AS range_start,
       least(s + to_microseconds((k + 1) * 86400000000), e) AS range_end
FROM days
"""
