"""Stream restarts, the landing-order rule against a brute-force loop, and plan shapes.

Every trade, page, match and price built in this module is made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedmart.jobs import loads as load_jobs
from feedmart.jobs import trade_cleaning as cleaning_jobs
from feedmart.jobs import trade_summaries as summary_jobs
from feedmart.plans import trade_loads as L
from feedmart.plans import trade_summaries as S
from feedmart.schemas import DEFAULT_TRADE_START
from feedmart.plans.trade_store import TradeStore
from feedmart.streaming.trades import appended_rows, start_trade_stream


def python_normalized(t: str) -> str | None:
    """Plain-Python reading of an RFC 3339 time as 30-character UTC text."""
    m = re.match(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$", t)
    if not m:
        return None
    local = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    zone = m.group(3) or "Z"
    if zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local.strftime("%Y-%m-%dT%H:%M:%S") + "." + (m.group(2) or "").ljust(9, "0")[:9] + "Z"


def brute_force_loads(raw: pd.DataFrame, codes: pd.DataFrame, stored: pd.DataFrame) -> list[tuple]:
    """Load landings one at a time in arrival order, the way a scheduled job would."""
    names = dict(zip(codes.exchange_code, codes.exchange_name))
    marks = stored.groupby("symbol").timestamp.max().to_dict()
    next_id = int(stored.record_id.max())
    out = []
    for _, landing in raw.groupby(["fetched_at", "load_id"], sort=True):
        kept = []
        for row in landing.itertuples():
            n = python_normalized(row.t)
            mark = marks.get(row.symbol)
            if row.x in names and n is not None and (n > mark if mark is not None else n >= DEFAULT_TRADE_START):
                kept.append((n, row.symbol, names[row.x], row.p, row.s))
        for n, symbol, exchange, price, size in sorted(kept):
            next_id += 1
            out.append((next_id, symbol, n, exchange, price, size))
        for n, symbol, *_ in kept:
            marks[symbol] = max(marks.get(symbol, n), n)
    return out


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_stream_with_restart_equals_one_by_one_loads(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    loads = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    landing = tmp_path / "landing"
    cut = loads[len(loads) // 2]
    raw.where(F.col("load_id") < cut).coalesce(1).write.parquet(str(landing / "first"))
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    checkpoint = str(tmp_path / "checkpoint")
    start_trade_stream(spark, f"{landing}/*", codes, store, checkpoint).awaitTermination()
    assert len(store.segments(spark)) == 1
    # Restarting with nothing new appends nothing.
    start_trade_stream(spark, f"{landing}/*", codes, store, checkpoint).awaitTermination()
    assert len(store.segments(spark)) == 1
    raw.where(F.col("load_id") >= cut).coalesce(1).write.parquet(str(landing / "second"))
    start_trade_stream(spark, f"{landing}/*", codes, store, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in appended_rows(spark, store).collect())
    want = brute_force_loads(
        raw.toPandas(), codes.toPandas(), spark.read.parquet(f"{small}/stored_trades.parquet").toPandas()
    )
    assert got == sorted(want)


def test_two_incremental_loads_equal_one(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    first = L.load_trades(raw, codes, store)
    again = L.load_trades(raw, codes, store)
    assert first.written > 0 and again.written == 0
    assert first.fetched == again.fetched == raw.count()
    assert store.read(spark).count() == spark.read.parquet(f"{small}/stored_trades.parquet").count() + first.written


def test_hourly_volumes_add_up_to_daily(spark, small):
    store = spark.read.parquet(f"{small}/stored_trades.parquet")
    hourly = S.hourly_exchange_stats(store).groupBy(F.to_date("trade_hour").alias("trade_date")).agg(
        F.sum("total_volume").alias("v")
    )
    daily = S.daily_trade_stats(store).select("trade_date", F.col("total_volume").alias("v"))
    assert sorted(hourly.collect()) == sorted(daily.collect())


def test_results_do_not_depend_on_partitioning(spark, small):
    store = spark.read.parquet(f"{small}/stored_trades.parquet")
    one = sorted(S.hourly_exchange_metrics(S.hourly_exchange_stats(store.repartition(1))).collect())
    many = sorted(S.hourly_exchange_metrics(S.hourly_exchange_stats(store.repartition(13))).collect())
    assert one == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_and_no_python_runs(spark, small):
    cleaned = cleaning_jobs.lookup_join(spark, small)
    assert "BroadcastHashJoin" in _plan(cleaned) or "BroadcastHashJoin" in cleaned._jdf.queryExecution().toString()
    for job in (summary_jobs.hourly_exchange_metrics, cleaning_jobs.clean_trades, load_jobs.trade_load_counts):
        text = job(spark, small)._jdf.queryExecution().toString()
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_summary_scan_reads_only_needed_columns(spark, small):
    plan = summary_jobs.daily_trade_stats(spark, small)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["price", "size", "timestamp"]


def test_touched_day_filter_reaches_the_scan(spark, small):
    store = spark.read.parquet(f"{small}/stored_trades.parquet")
    cond = (F.col("timestamp") >= F.lit("2026-03-05")) & (F.col("timestamp") < F.lit("2026-03-06"))
    plan = S.daily_trade_stats(store.where(cond))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp,2026-03-05\)", plan)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summaries_from_partials_equal_direct_ones(spark, data_root, scale):
    store = spark.read.parquet(f"{data_root}/{scale}/stored_trades.parquet")
    partials = S.hour_exchange_partials(store)
    assert sorted(S.daily_from_partials(partials).collect()) == sorted(S.daily_trade_stats(store).collect())
    assert sorted(S.hourly_from_partials(partials).collect()) == sorted(S.hourly_exchange_stats(store).collect())


def test_incremental_summaries_equal_a_full_rebuild(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    cut = sorted(r[0] for r in raw.select("load_id").distinct().collect())[10]
    location = str(tmp_path / "summaries")
    L.load_trades(raw.where(F.col("load_id") < cut), codes, store)
    L.refresh_trade_summaries(spark, store, location)
    L.load_trades(raw.where(F.col("load_id") >= cut), codes, store)
    incremental = L.refresh_trade_summaries(spark, store, location)
    full = L.refresh_trade_summaries(spark, store, str(tmp_path / "full"), incremental=False)
    for name in L.SUMMARY_TABLES:
        assert sorted(incremental[name].collect()) == sorted(full[name].collect()), name
    assert incremental["hourly_exchange_stats"].count() > 0


def test_incremental_filter_bound_reaches_the_scan(spark, small):
    plan = load_jobs.incremental_filter(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(t,", plan)


def test_match_stream_with_restart_equals_one_load(spark, small, tmp_path):
    from feedmart.plans.match_loads import load_matches
    from feedmart.sinks.keyed import KeyedTable
    from feedmart.streaming.matches import start_match_stream

    raw = spark.read.parquet(f"{small}/raw_matches.parquet")
    competitions = spark.read.parquet(f"{small}/competitions.parquet")
    times = sorted(r[0] for r in raw.select("fetched_at").distinct().collect())
    cut = times[len(times) // 2]
    landing = tmp_path / "landing"
    raw.where(F.col("fetched_at") < cut).coalesce(1).write.parquet(str(landing / "first"))
    base = f"{small}/stored_matches.parquet"
    streamed = KeyedTable(str(tmp_path / "streamed"), "id", base=base)
    checkpoint = str(tmp_path / "checkpoint")
    start_match_stream(spark, f"{landing}/*", raw.schema, competitions, streamed, checkpoint).awaitTermination()
    raw.where(F.col("fetched_at") >= cut).coalesce(1).write.parquet(str(landing / "second"))
    start_match_stream(spark, f"{landing}/*", raw.schema, competitions, streamed, checkpoint).awaitTermination()
    batch = KeyedTable(str(tmp_path / "batch"), "id", base=base)
    load_matches(raw, competitions, batch)
    assert sorted(streamed.read(spark).collect()) == sorted(batch.read(spark).collect())


def test_touched_day_refresh_leaves_other_days_files_alone(spark, small, tmp_path):
    from feedmart.sinks.keyed import PartitionedTable

    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    daily = PartitionedTable(str(tmp_path / "daily"))
    L.build_daily_table(store.read(spark), daily)
    before = daily.partition_paths(spark)
    result = L.load_trades(raw.where(F.col("load_id") == raw.agg(F.max("load_id")).first()[0]), codes, store)
    touched = {str(d) for d in L.refresh_touched_days(store.read(spark), result.rows, daily)}
    after = daily.partition_paths(spark)
    assert touched and set(before) - touched
    for day in set(before) - touched:
        assert after[day] == before[day]
    for day in touched & set(before):
        assert after[day] != before[day]
    assert sorted(L.read_daily_table(spark, daily).collect()) == sorted(S.daily_trade_stats(store.read(spark)).collect())


def test_job_runner_stops_at_a_failing_job(spark):
    from feedmart.plans.runner import run_jobs

    ran = []

    def failing():
        raise RuntimeError("load failed")

    with pytest.raises(RuntimeError, match="load failed"):
        run_jobs(spark, [("first", lambda: ran.append("first") or 1), ("second", failing), ("third", lambda: ran.append("third") or 1)])
    assert ran == ["first"]


def test_load_that_keeps_nothing_writes_nothing(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet").where("x IS NULL")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    store = TradeStore(str(tmp_path / "store"))
    result = L.load_trades(raw, codes, store)
    assert (result.written, result.segment) == (0, None)
    assert result.fetched == raw.count()
    assert store.segments(spark) == []


def test_stream_summaries_after_restart_equal_a_rebuild(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    loads = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    landing = tmp_path / "landing"
    raw.where(F.col("load_id") < loads[5]).coalesce(1).write.parquet(str(landing / "a"))
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    summaries = str(tmp_path / "summaries")
    checkpoint = str(tmp_path / "checkpoint")
    start_trade_stream(spark, f"{landing}/*", codes, store, checkpoint, summaries).awaitTermination()
    raw.where(F.col("load_id") >= loads[5]).coalesce(1).write.parquet(str(landing / "b"))
    start_trade_stream(spark, f"{landing}/*", codes, store, checkpoint, summaries).awaitTermination()
    rebuilt = L.refresh_trade_summaries(spark, store, str(tmp_path / "rebuilt"), incremental=False)
    from feedmart.sinks.tables import VersionedTable

    for name in L.SUMMARY_TABLES:
        streamed = VersionedTable(f"{summaries}/{name}").read(spark)
        assert sorted(streamed.collect()) == sorted(rebuilt[name].collect()), name


def test_folded_marks_equal_the_store_aggregate(spark, small, tmp_path):
    from feedmart.plans.trade_store import segment_marks

    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    loads = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    for low, high in [(loads[0], loads[3]), (loads[3], loads[8]), (loads[8], loads[-1] + 1)]:
        L.load_trades(raw.where((F.col("load_id") >= low) & (F.col("load_id") < high)), codes, store)
    assert sorted(store.marks(spark).collect()) == sorted(segment_marks(store.read(spark)).collect())


def test_hot_keys_never_meet_in_a_shuffle_join(spark, small):
    """Joins keyed by symbol or competition broadcast their small side; the per-id dedupe combines map-side."""
    from feedmart.plans.matches import matches_of_listed_competitions
    from feedmart.sinks.writes import latest_per_key
    from feedmart.plans.trade_loads import store_marks
    from feedmart.streaming.trades import landings_to_store_rows

    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    marks = store_marks(spark.read.parquet(f"{small}/stored_trades.parquet"))
    rows = landings_to_store_rows(raw, codes, marks)
    matches = spark.read.parquet(f"{small}/raw_matches.parquet")
    competitions = spark.read.parquet(f"{small}/competitions.parquet")
    listed = matches_of_listed_competitions(matches, competitions)
    for df in (rows, listed):
        plan = _plan(df)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert "BroadcastHashJoin" in plan
    assert "partial_max_by" in _plan(latest_per_key(matches, ["id"], "fetched_at"))


def test_load_result_accounts_for_every_fetched_row(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    result = L.load_trades(raw, codes, store)
    counts = load_jobs.trade_load_counts(spark, small).agg(
        F.sum("fetched_count"), F.sum("after_mark_count"), F.sum("unknown_exchange_count"), F.sum("written_count")
    ).first()
    assert (result.fetched, result.after_mark, result.unknown_exchange, result.written) == tuple(counts)
    assert result.written == result.after_mark - result.unknown_exchange


def test_one_landing_per_trigger(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_trades.parquet")
    codes = spark.read.parquet(f"{small}/exchange_codes.parquet")
    loads = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    cuts = [loads[0], loads[len(loads) // 3], loads[2 * len(loads) // 3], loads[-1] + 1]
    written = tmp_path / "written"
    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        raw.where((F.col("load_id") >= low) & (F.col("load_id") < high)).coalesce(1).write.parquet(str(written / f"{n}"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(3):
        (path,) = (written / f"{n}").glob("*.parquet")
        (landing / f"landing-{n}.parquet").write_bytes(path.read_bytes())
        time.sleep(1.1)  # distinct modification times, so files are picked up in landing order
    store = TradeStore(str(tmp_path / "store"), base=f"{small}/stored_trades.parquet")
    start_trade_stream(
        spark, str(landing), codes, store, str(tmp_path / "checkpoint"), max_files_per_trigger=1
    ).awaitTermination()
    assert len(store.segments(spark)) == 3
    want = brute_force_loads(
        raw.toPandas(), codes.toPandas(), spark.read.parquet(f"{small}/stored_trades.parquet").toPandas()
    )
    assert sorted(tuple(r) for r in appended_rows(spark, store).collect()) == sorted(want)
