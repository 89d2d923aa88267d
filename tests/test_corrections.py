"""Trades taken out of the store stay out, late ones come in as often as they occurred, and the summaries follow."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedmart.plans import trade_loads as L
from feedmart.plans import trade_summaries as S
from feedmart.plans.backfill import backfill_late_trades, missing_trades
from feedmart.plans.corrections import remove_void_trades
from feedmart.plans.trade_store import TradeStore
from feedmart.schemas import EXCHANGE_CODES
from feedmart.sinks.tables import VersionedTable
from tests.compare import canon


def rows_of(df):
    return sorted(map(repr, (tuple(canon(v) for v in r) for r in df.collect())))


def test_removed_trades_stay_out_and_summaries_follow(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    raw, codes = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("raw_trades", "exchange_codes"))
    # Made up for the test: every 50th trade is later reported as canceled, the last one of each symbol among them.
    last = raw.groupBy("symbol").agg(F.max("i").alias("i"))
    canceled = raw.where("i % 50 = 0").unionByName(raw.join(last, ["symbol", "i"]).select(raw.columns)).withColumn("u", F.lit("canceled"))
    store, summaries = TradeStore(f"{tmp_path}/trades", base=f"{tables}/stored_trades.parquet"), f"{tmp_path}/summaries"
    L.load_trades(raw, codes, store)
    L.follow_store(spark, store, summaries)
    before = store.read(spark).count()

    removed = remove_void_trades(spark, canceled, codes, store, summaries).count()
    assert 0 < removed == before - store.read(spark).count()
    assert remove_void_trades(spark, canceled, codes, store, summaries) is None

    daily = VersionedTable(f"{summaries}/daily_trade_stats")
    hourly = VersionedTable(f"{summaries}/hourly_exchange_stats")
    assert rows_of(daily.read(spark)) == rows_of(S.daily_trade_stats(store.read(spark)))
    assert rows_of(hourly.read(spark)) == rows_of(S.hourly_exchange_stats(store.read(spark)))

    assert L.load_trades(raw, codes, store).written == 0
    # Late trades that were never stored come in once, those that are void go again, and none comes back.
    backfill_late_trades(spark, raw, codes, store, summaries)
    remove_void_trades(spark, canceled, codes, store, summaries)
    assert backfill_late_trades(spark, raw, codes, store, summaries) is None
    assert remove_void_trades(spark, canceled, codes, store, summaries) is None


def test_missing_trades_count_copies_and_deal_stored_ones_once(spark):
    # Made up for the test: (second, price, landings that hold a copy) against the copies that are stored.
    landed = [(1, 2.0, [1, 1, 2]), (2, 2.0, [1, 2, 2, 2]), (3, None, [1, 1]), (4, None, [1]), (5, 2.0, [1]), (9, 2.0, [1])]
    stored = [(1, 2.0), (2, 2.0), (3, None), (4, None), (4, None), (7, 1.0)]
    time = "2026-03-06T10:00:0{}{}".format
    raw = spark.createDataFrame(
        [{"symbol": "AB", "t": time(n, "Z"), "x": "N", "p": p, "s": 5, "load_id": i} for n, p, ids in landed for i in ids],
        "symbol string, t string, x string, p double, s bigint, load_id bigint",
    )
    codes = spark.createDataFrame([("N", "North")], EXCHANGE_CODES)
    store = spark.createDataFrame(
        [(i, "AB", time(n, ".000000000Z"), "North", p, 5) for i, (n, p) in enumerate(stored)],
        "record_id bigint, symbol string, timestamp string, exchange string, price double, size bigint",
    )
    missing = missing_trades(raw, codes, store, L.store_marks(store))
    # Landed trades are dealt by landing and by trade, stored ones by trade alone.
    assert missing._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r.timestamp[18:19], r.price) for r in missing.collect()) == [("1", 2.0), ("2", 2.0), ("2", 2.0), ("3", None), ("5", 2.0)]
