"""Incremental and full loads of the trade store, and the summaries they refresh.

A load takes one fetch of landed trades and appends the trades that are new:

* a symbol's *mark* is its greatest stored timestamp; only trades strictly after
  it are kept (a symbol with nothing stored starts at a configured time), so a
  rerun never loads a trade twice, while late trades at or before the mark are
  dropped (``late_trade_report`` counts them);
* trades with a null or unknown exchange code drop out (counted, not hidden);
* new ``record_id`` values continue after the greatest stored id, without gaps,
  in (timestamp, symbol, exchange, price, size) order.

Marks are one row per symbol, read from the store's per-segment marks tables
rather than from the stored trades, and the exchange lookup is small, so both
are broadcast after a size check; the fetch itself is never shuffled before the
range partitioning that numbers it.  The load writes one new committed segment
of the store, so a stop mid-write leaves no visible rows and a rerun equals one
clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.timestamps import next_nanosecond, ns_utc_text, trade_date, trade_hour
from feedmart.operators.lookup import checked_broadcast
from feedmart.operators.sequence import number_rows
from feedmart.plans import trade_summaries as S
from feedmart.plans.trade_store import TradeStore, segment_marks
from feedmart.schemas import DEFAULT_TRADE_START, TRADE_STORE
from feedmart.session import checkpoint_root
from feedmart.sinks.derived import Derived, refresh_derived_tables
from feedmart.sinks.keyed import PartitionedTable
from feedmart.sinks.tables import VersionedTable

# Order in which new trades receive their record ids.
RECORD_ORDER = ["timestamp", "symbol", "exchange", "price", "size"]
STORE_COLUMNS = [f.name for f in TRADE_STORE.fields]
SUMMARY_TABLES = ("daily_trade_stats", "hourly_exchange_stats", "hourly_exchange_metrics")


def high_water_mark(store: DataFrame, column: str = "timestamp") -> DataFrame:
    """One row: ``incremental_value``, the greatest ``column`` (null for an empty store)."""
    return store.agg(F.max(column).alias("incremental_value"))


def high_water_marks(store: DataFrame, keys: Sequence[str] = ("symbol",), column: str = "timestamp") -> DataFrame:
    """Per key: ``incremental_value``, the greatest ``column``; keys with no rows give no row."""
    return store.groupBy(*keys).agg(F.max(column).alias("incremental_value"))


def next_start_times(store: DataFrame) -> DataFrame:
    """Per symbol: ``next_start``, one nanosecond after its greatest stored timestamp."""
    marks = high_water_marks(store)
    return marks.select("symbol", next_nanosecond("incremental_value").alias("next_start"))


def _after_mark(normalized: Column, mark: Column, start: str) -> Column:
    return F.when(mark.isNull(), normalized >= F.lit(start)).otherwise(normalized > mark)


def incremental_filter(raw: DataFrame, marks: DataFrame, start: str = DEFAULT_TRADE_START) -> DataFrame:
    """Landed trades later than their symbol's mark, or from ``start`` when the symbol has none.

    ``marks`` has one row per symbol with ``incremental_value`` (see :func:`store_marks`).
    Rows at the mark are dropped; exchange codes are not checked; all columns are kept.
    """
    marks = checked_broadcast(marks.select("symbol", F.col("incremental_value").alias("__mark")))
    # No kept trade can lie before the earliest mark (or the start): a text bound a
    # day earlier (zone offsets stay within a day) reaches the Parquet scan, whose
    # statistics skip landed files that are entirely older.
    earliest = marks.agg(F.min("__mark")).first()[0]
    floor = min(earliest or start, start)
    bound = (dt.date.fromisoformat(floor[:10]) - dt.timedelta(days=1)).isoformat()
    joined = raw.where(F.col("t") >= F.lit(bound)).join(marks, "symbol", "left")
    kept = joined.where(_after_mark(ns_utc_text("t"), F.col("__mark"), start))
    return kept.select(*[f"`{c}`" for c in raw.columns])


def store_marks(store: DataFrame) -> DataFrame:
    """Per symbol: greatest timestamp and record id of a stored-trades DataFrame, materialized.

    The result is one row per symbol; it is checkpointed so that sizing it for a
    broadcast and joining it do not scan the store twice.
    """
    checkpoint_root(store.sparkSession)
    return segment_marks(store).checkpoint(eager=True)


def flag_fetch(raw: DataFrame, codes: DataFrame, marks: DataFrame, start: str = DEFAULT_TRADE_START) -> DataFrame:
    """Each landed trade with its normalized time, exchange name and two flags.

    ``marks`` has one row per symbol with ``incremental_value``.  ``__after``: past
    the symbol's mark.  ``__known``: the code equals a listed code exactly.
    """
    marks = checked_broadcast(marks.select("symbol", F.col("incremental_value").alias("__mark")))
    names = checked_broadcast(
        codes.select(F.col("exchange_code").alias("__code"), F.col("exchange_name").alias("__name"))
    )
    flagged = (
        raw.select("symbol", "t", "x", "p", "s")
        .withColumn("__n", ns_utc_text("t"))
        .join(marks, "symbol", "left")
        .join(names, F.col("x") == F.col("__code"), "left")
    )
    return flagged.select(
        "symbol",
        F.col("__n").alias("timestamp"),
        F.col("__name").alias("exchange"),
        F.col("p").alias("price"),
        F.col("s").alias("size"),
        _after_mark(F.col("__n"), F.col("__mark"), start).alias("__after"),
        F.col("__name").isNotNull().alias("__known"),
    )


def load_counts(flagged: DataFrame) -> DataFrame:
    """Per symbol: fetched rows, rows past the mark, those lost to unknown codes, and rows written."""
    after = F.col("__after")
    counts = flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetched_count"),
        F.count(F.when(after, 1)).alias("after_mark_count"),
        F.count(F.when(after & ~F.col("__known"), 1)).alias("unknown_exchange_count"),
    )
    return counts.withColumn("written_count", F.col("after_mark_count") - F.col("unknown_exchange_count"))


def new_store_rows(flagged: DataFrame) -> DataFrame:
    """The flagged trades a load appends, in store columns without ids."""
    return flagged.where(F.col("__after") & F.col("__known")).select(*STORE_COLUMNS[1:])


def max_record_id(marks: DataFrame) -> int:
    """The greatest record id recorded in ``marks`` (0 for an empty store)."""
    value = marks.agg(F.max("max_record_id")).first()[0]
    return int(value) if value is not None else 0


def assign_record_ids(rows: DataFrame, after: int) -> DataFrame:
    """Give ``rows`` record ids ``after + 1 .. after + n`` in record order, without gaps."""
    return number_rows(rows, RECORD_ORDER, name="record_id", start=after).select(*STORE_COLUMNS)


@dataclass
class LoadResult:
    """What one load did: ``fetched`` rows, of which ``after_mark`` were past their
    symbol's mark, ``unknown_exchange`` of those had an unknown code, and ``written``
    were appended (as ``rows``, in ``segment``)."""

    fetched: int
    written: int
    segment: str | None
    rows: DataFrame | None
    after_mark: int = 0
    unknown_exchange: int = 0


def prepare_new_trades(
    raw: DataFrame, codes: DataFrame, marks: DataFrame, start: str = DEFAULT_TRADE_START
) -> tuple[dict[str, int], DataFrame | None]:
    """Counts of the fetch and the numbered rows a load would append (None if none).

    The counts are ``fetched`` and ``unknown_exchange``, those past their symbol's mark with an
    unknown code.  Only trades with such a code are flagged for counting, so the whole
    fetch is neither flagged an extra time nor kept.
    """
    known = checked_broadcast(codes.select("exchange_code"))
    unknown = flag_fetch(raw.join(known, F.col("x") == F.col("exchange_code"), "left_anti"), codes, marks, start)
    counts = {"fetched": raw.count(), "unknown_exchange": unknown.where("__after").count()}
    numbered = assign_record_ids(new_store_rows(flag_fetch(raw, codes, marks, start)), max_record_id(marks))
    return counts, None if numbered.isEmpty() else numbered


def load_trades(
    raw: DataFrame,
    codes: DataFrame,
    store: TradeStore,
    start: str = DEFAULT_TRADE_START,
) -> LoadResult:
    """Append the new trades of one fetch to ``store``; write nothing when none is kept.

    The store's marks come from its small per-segment marks tables, so the stored
    trades are not scanned.  Returns the fetched and written counts separately
    (unknown exchange codes and trades at or before the mark account for the
    difference) and the appended rows.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    marks = store.marks(spark).checkpoint(eager=True)
    counts, numbered = prepare_new_trades(raw, codes, marks, start)
    if numbered is None:
        return LoadResult(counts["fetched"], 0, None, None, counts["unknown_exchange"], counts["unknown_exchange"])
    segment = store.append(numbered)
    appended = spark.read.parquet(segment)
    written, unknown = appended.count(), counts["unknown_exchange"]
    return LoadResult(counts["fetched"], written, segment, appended, written + unknown, unknown)


PARTIALS_TABLE = "trade_hour_exchange_partials"


def trade_summary_tables(keys: Sequence[str] = ()) -> list[Derived]:
    """The three summaries, built from the partials view; metrics read the fresh hourly table."""
    keys = list(keys)
    return [
        Derived("daily_trade_stats", lambda s: S.daily_from_partials(s.table(PARTIALS_TABLE), keys), (PARTIALS_TABLE,)),
        Derived(
            "hourly_exchange_stats", lambda s: S.hourly_from_partials(s.table(PARTIALS_TABLE), keys), (PARTIALS_TABLE,)
        ),
        Derived(
            "hourly_exchange_metrics",
            lambda s: S.hourly_exchange_metrics(s.table("hourly_exchange_stats"), keys),
            reads=("hourly_exchange_stats",),
        ),
    ]


def maintain_partials(
    spark: SparkSession, store: TradeStore, location: str, keys: Sequence[str] = (), incremental: bool = True
) -> DataFrame:
    """Bring the hour-and-exchange partials under ``location`` up to date with ``store``.

    Each partials version records the last store segment and removal it covers.  An
    incremental refresh aggregates just the newer segments and folds them into the
    partials, then aggregates anew the hours that lost trades (cost: the new trades,
    the days with removals and the partials, not the store).  Without partials yet, or with ``incremental=False``, the whole store
    is aggregated once.  The result is registered as the view ``PARTIALS_TABLE``.
    """
    table = VersionedTable(f"{location.rstrip('/')}/{PARTIALS_TABLE}")
    now = _covered(spark, store, keys)
    meta = table.current_meta(spark) if incremental else None
    if meta is not None and meta.get("keys") == list(keys) and meta.get("covered", -1) <= now["covered"]:
        newer = [path for seq, path in store.segments(spark) if seq > meta["covered"]]
        current = table.read(spark)
        if newer:
            delta = S.hour_exchange_partials(spark.read.parquet(*newer).select(*STORE_COLUMNS), keys)
            current = S.combine_partials(current.unionByName(delta), keys)
        if now.get("removed", 0) > meta.get("removed", 0):
            removed = store.removed(spark, after=meta.get("removed", 0))
            hours = checked_broadcast(removed.select(trade_hour("timestamp").alias("trade_hour")).distinct())
            left = store.read(spark).where(in_days_of(removed)).withColumn("trade_hour", trade_hour("timestamp"))
            left = left.join(hours, "trade_hour", "left_semi").select(*STORE_COLUMNS)
            current = current.join(hours, "trade_hour", "left_anti").unionByName(S.hour_exchange_partials(left, keys))
        if now != meta:
            table.replace(current, meta=now)
    else:
        table.replace(S.hour_exchange_partials(store.read(spark), keys), meta=now)
    partials = table.read(spark)
    partials.createOrReplaceTempView(PARTIALS_TABLE)
    return partials


def refresh_trade_summaries(
    spark: SparkSession, store: TradeStore, location: str, keys: Sequence[str] = (), incremental: bool = True
):
    """Rebuild the daily, hourly and hourly-metrics tables of ``store`` under ``location``.

    The partials are brought up to date first (see :func:`maintain_partials`);
    the three tables are then rebuilt from them in dependency order.  Returns the
    three tables read back, by name.
    """
    maintain_partials(spark, store, location, keys, incremental)
    return refresh_derived_tables(spark, trade_summary_tables(keys), location, _covered(spark, store, keys))


def _covered(spark: SparkSession, store: TradeStore, keys: Sequence[str]) -> dict:
    """What a summary built now covers: the store's last segment, its last removal if any, and the grouping keys."""
    segments, removals = store.segments(spark), store.removals(spark)
    covered = {"covered": segments[-1][0] if segments else 0, "keys": list(keys)}
    return covered | ({"removed": removals} if removals else {})


def follow_store(spark: SparkSession, store: TradeStore, location: str, keys: Sequence[str] = ()) -> bool:
    """Rebuild the summaries if one of them lacks appended or still has removed trades; say whether that was so.

    Every summary records the last segment and removal it covers, so a load that stopped
    after its append, or halfway through the summaries, is made up for by the next one.
    """
    now = _covered(spark, store, keys)
    tables = [VersionedTable(f"{location.rstrip('/')}/{name}") for name in SUMMARY_TABLES]
    if not (now["covered"] or now.get("removed")) or all(table.current_meta(spark) == now for table in tables):
        return False
    refresh_trade_summaries(spark, store, location, keys)
    return True


def _day_ranges(days: list) -> list[tuple[str, str]]:
    """Consecutive dates merged into [first, day after last) text bounds."""
    import datetime as dt

    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and day - ranges[-1][1] == dt.timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return [(a.isoformat(), (b + dt.timedelta(days=1)).isoformat()) for a, b in ranges]


def _days_of(rows: DataFrame) -> list:
    return [r[0] for r in rows.select(trade_date("timestamp").alias("d")).distinct().where("d is not null").collect()]


def _on_days(days: list) -> Column:
    cond = F.lit(False)
    for low, high in _day_ranges(days):
        cond = cond | ((F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(high)))
    return cond


def in_days_of(rows: DataFrame) -> Column:
    """Whether ``timestamp`` lies on a UTC day of ``rows``, as text ranges that reach the Parquet scan.

    Collects one date for each different day.
    """
    return _on_days(_days_of(rows))


def build_daily_table(store_rows: DataFrame, table: PartitionedTable) -> None:
    """Write the daily summary as one partition per ``trade_date`` (before touched-day refreshes)."""
    table.replace_partitions(S.daily_trade_stats(store_rows), F.col("trade_date"))


def refresh_touched_days(store_rows: DataFrame, new_rows: DataFrame, table: PartitionedTable) -> list:
    """Rewrite only the daily rows of days that gained trades; other days keep their files.

    The touched days (one per calendar day the load spans) become text-range
    filters on ``timestamp``, which reach the Parquet scan as pushed filters.
    The new version of the daily table points at fresh folders for those days and
    at the existing folders for every other day.
    """
    days = _days_of(new_rows)
    if not days:
        return []
    table.replace_partitions(S.daily_trade_stats(store_rows.where(_on_days(days))), F.col("trade_date"))
    return sorted(days)


def read_daily_table(spark: SparkSession, table: PartitionedTable) -> DataFrame:
    return table.read(spark).select(*S.DAILY_COLUMNS)
