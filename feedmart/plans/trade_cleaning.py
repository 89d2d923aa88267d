"""Turning landed feed trades into clean store rows.

Raw trades carry the feed's one-letter fields.  Cleaning renames them, keeps the
four stored measures, normalizes the time to nanosecond UTC text and replaces the
exchange code by its name through a broadcast lookup.  Trades whose code is null
or unknown drop out; :func:`unknown_exchange_trades` keeps them for inspection.
Nothing is deduplicated: the feed's id is not stable and equal trades are real.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.numbers import nan_to_null
from feedmart.functions.timestamps import ns_utc_text, trade_date, trade_hour
from feedmart.operators.lookup import lookup_join, unmatched_rows
from feedmart.operators.sequence import number_rows
from feedmart.operators.shaping import keep_columns, map_columns, rename_columns
from feedmart.schemas import TRADE_FIELD_NAMES, TRADE_KEPT_FIELDS

CLEAN_COLUMNS = ["price", "size", "timestamp", "exchange"]
# Order that makes equal-time trades deterministic: equal rows are interchangeable.
TIME_ORDER = ["timestamp", "exchange", "price", "size"]


def normalize_ns_timestamp(raw: DataFrame, source: str = "t", out: str = "timestamp") -> DataFrame:
    """Add ``out``: ``source`` rewritten as 30-character UTC text with nine fraction digits."""
    return raw.withColumn(out, ns_utc_text(source))


def time_buckets(raw: DataFrame, source: str = "t") -> DataFrame:
    """Add the UTC ``trade_date`` and ``trade_hour`` of each raw feed time."""
    normalized = ns_utc_text(source)
    return raw.withColumns({"trade_date": trade_date(normalized), "trade_hour": trade_hour(normalized)})


def nan_to_null_floats(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every float and double column."""
    floating = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return map_columns(df, floating, lambda c, _: nan_to_null(c))


def exchange_names(trades: DataFrame, codes: DataFrame, code: str = "x", out: str = "exchange") -> DataFrame:
    """Replace the exchange code by its name; null, unknown or differently cased codes drop out."""
    return lookup_join(trades, codes, code, "exchange_code", "exchange_name", out)


def unknown_exchange_trades(raw: DataFrame, codes: DataFrame, code: str = "x") -> DataFrame:
    """Raw trades the exchange lookup drops, with ``reason`` ``null_code`` or ``unknown_code``."""
    return unmatched_rows(raw, codes, code, "exchange_code")


def clean_trades(raw: DataFrame, codes: DataFrame, keep: tuple[str, ...] = (), ordered: bool = True) -> DataFrame:
    """Raw feed trades to ``price, size, timestamp, exchange`` (plus the ``keep`` columns first).

    With ``ordered`` the result is sorted by time (a range shuffle); loads that number
    rows themselves pass ``ordered=False`` and skip that sort.
    """
    renamed = rename_columns(raw, TRADE_FIELD_NAMES)
    kept = keep_columns(renamed, [*keep, *TRADE_KEPT_FIELDS])
    normalized = kept.withColumn("timestamp", ns_utc_text("timestamp"))
    named = exchange_names(normalized, codes, code="exchange", out="exchange")
    cleaned = named.select(*keep, *CLEAN_COLUMNS)
    return cleaned.orderBy(*TIME_ORDER) if ordered else cleaned


def sort_by_time(cleaned: DataFrame, name: str = "pos") -> DataFrame:
    """Number cleaned trades 1..n in time order, exposing the position as column ``name``."""
    return number_rows(cleaned, [F.col(c) for c in TIME_ORDER], name=name)


def repeated_trade_report(raw: DataFrame) -> DataFrame:
    """Per symbol: landed records repeated within a landing and records that landed again later.

    Trades are never deduplicated (the feed's id is not stable and equal trades are
    real), so this only reports.  A record is its (i, t, x, p, s).
    ``repeated_in_landing``: extra copies of a record within one landing.
    ``landed_again``: landings after the first that carry a record.  Both come from
    map-side-combined aggregates, so a symbol holding most records stays spread.
    """
    record = ["symbol", "i", "t", "x", "p", "s"]
    per_landing = raw.groupBy(*record, "load_id").agg(F.count(F.lit(1)).alias("__copies"))
    per_record = per_landing.groupBy(*record).agg(
        F.sum(F.col("__copies") - 1).alias("__extra"), F.count(F.lit(1)).alias("__landings")
    )
    return per_record.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum("__extra").cast("long").alias("repeated_in_landing"),
        F.sum(F.col("__landings") - 1).cast("long").alias("landed_again"),
    )
