"""Loads that stop halfway, late marks, file counts and numbers at their limits; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedmart.functions.numbers import exact_mean
from feedmart.functions.timestamps import next_nanosecond, parse_utc_instant
from feedmart.operators.sequence import number_rows
from feedmart.plans import trade_loads
from feedmart.plans.replication import replicate_incremental
from feedmart.plans.trade_store import TradeStore
from feedmart.schemas import EXCHANGE_CODES, RAW_TRADES, TRADE_STORE
from feedmart.sinks import keyed
from feedmart.sinks.keyed import KeyedTable
from feedmart.sinks.writes import upsert
from feedmart.streaming.trades import load_landings


@pytest.fixture
def codes(spark):
    return spark.createDataFrame([("N", "North"), ("P", "Port")], EXCHANGE_CODES)


def landings(spark, *trades):
    rows = [{"symbol": s, "t": t, "x": "N", "p": 2.0, "s": 5, "load_id": n, "fetched_at": dt.datetime(2026, 3, 7, n)} for s, t, n in trades]
    return spark.createDataFrame(rows, RAW_TRADES)


def summaries(spark, location):
    return {n: sorted(map(tuple, trade_loads.VersionedTable(f"{location}/{n}").read(spark).collect())) for n in trade_loads.SUMMARY_TABLES}


@pytest.mark.parametrize("stop_at", ["maintain_partials", "refresh_derived_tables"])
def test_summaries_catch_up_after_a_stop(spark, tmp_path, codes, monkeypatch, stop_at):
    raw = landings(spark, ("AB", "2026-03-06T10:00:00Z", 1), ("AB", "2026-03-06T11:00:00Z", 2))
    clean, stopped = TradeStore(str(tmp_path / "clean")), TradeStore(str(tmp_path / "stopped"))
    load_landings(raw, codes, clean, str(tmp_path / "clean-sums"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(trade_loads, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load_landings(raw, codes, stopped, str(tmp_path / "stopped-sums"))
    assert load_landings(raw, codes, stopped, str(tmp_path / "stopped-sums")) == 0
    assert summaries(spark, tmp_path / "stopped-sums") == summaries(spark, tmp_path / "clean-sums")


def test_marks_before_the_start_count_for_later_landings(spark, tmp_path, codes):
    early = [("AB", "2026-02-20T00:00:00Z", 1), ("AB", "2026-02-19T00:00:00Z", 2)]
    stored = [(1, "AB", "2026-02-01T00:00:00.000000000Z", "North", 1.0, 1)]
    counts = []
    for name, batches in (("together", [early]), ("apart", [early[:1], early[1:]])):
        store = TradeStore(str(tmp_path / name))
        store.append(spark.createDataFrame(stored, TRADE_STORE))
        counts.append(sum(load_landings(landings(spark, *b), codes, store) for b in batches))
    assert counts == [1, 1]


def test_nothing_is_written_when_nothing_is_kept(spark, tmp_path, codes):
    store = TradeStore(str(tmp_path / "trades"))
    assert load_landings(landings(spark, ("AB", "2020-01-01T00:00:00Z", 1)), codes, store, str(tmp_path / "sums")) == 0
    assert not os.path.exists(tmp_path / "sums") and not store.segments(spark)


def test_appended_rows_are_counted_without_reading_them(spark, tmp_path, codes, monkeypatch):
    store = TradeStore(str(tmp_path / "trades"))
    store.append(spark.createDataFrame([(7, "AB", "2026-03-05T00:00:00.000000000Z", "North", 1.0, 1)], TRADE_STORE))
    # The second trade comes too late, the last one of another symbol occurred twice.
    raw = landings(spark, ("AB", "2026-03-06T10:00:00Z", 1), ("AB", "2026-03-06T09:00:00Z", 2), *[("CD", "2026-03-06T09:00:00Z", 2)] * 2)
    read, reader = [], type(spark.read)
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, f=reader.parquet, **options: read.extend(paths) or f(self, *paths, **options))
    assert load_landings(raw, codes, store) == 3
    (_, base), (_, appended) = store.segments(spark)
    assert read and not {base, appended} & set(read)
    assert sorted(r.record_id for r in store.read(spark).collect()) == [7, 8, 9, 10]


def test_small_loads_write_few_files(spark, tmp_path, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        rows = spark.range(3_000).select((F.lit(5_000) - F.col("id")).alias("k"))
        numbered = number_rows(rows, ["k"], start=10)
        numbered.write.parquet(str(tmp_path / "numbered"))
        assert len([f for f in os.listdir(tmp_path / "numbered") if f.endswith(".parquet")]) <= 2
        assert [r.pos - r.k for r in numbered.collect()] == [10 - 2_000] * 3_000
        monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 1_000)
        table = KeyedTable(str(tmp_path / "keyed"), "k")
        for _ in range(2):
            table.merge(rows.repartition(32), ["k"], rows.schema)
            folders = table.partition_paths(spark).values()
            assert all(len([f for f in os.listdir(p.removeprefix("file:")) if f.endswith(".parquet")]) == 1 for p in folders)
            assert table.read(spark).count() == 3_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_numbers_and_times_at_their_limits(spark):
    means = spark.createDataFrame([(1e23,), (1.0,), (None,)], "v double").select(exact_mean("v").alias("m"))
    assert means.first().m == pytest.approx(5e22)
    late = spark.createDataFrame([("2250-12-31T23:59:59.999999998Z",)], "t string")
    assert late.select(next_nanosecond("t").alias("n")).first().n == "2250-12-31T23:59:59.999999999Z"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = spark.createDataFrame([("2026-03-02",), ("2026-03-02 05:00:00+05:00",), ("2026-03-02T00:00:00",)], "t string")
        seconds = days.select(parse_utc_instant("t").cast("long").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.s for r in seconds} == {1772409600}


def test_repeated_copies_find_their_mark_without_reading_rows(spark, tmp_path, monkeypatch):
    day = lambda n: dt.datetime(2026, 3, n, 1, 2, 3, 456789)
    source = spark.createDataFrame([(i, day(i)) for i in range(1, 9)], "k long, at timestamp")
    table = KeyedTable(str(tmp_path / "copy"), "k")
    assert replicate_incremental(source.where("k < 5"), table, ["k"], "at") == 4
    monkeypatch.setattr(KeyedTable, "read", lambda *_: pytest.fail("read the target"))
    assert table.highest(spark, "at") == day(4)
    assert replicate_incremental(source.where("k < 5"), table, ["k"], "at") == 0
    assert replicate_incremental(source, table, ["k"], "at") == 4
    assert table.highest(spark, "at") == day(8)


def rows_by_bucket(spark, table) -> dict[str, int]:
    return {b: spark.read.parquet(p).count() for b, p in table.partition_paths(spark).items()}


def test_buckets_are_cut_when_they_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(keyed, "MOST_ROWS_PER_BUCKET", 200)
    table = KeyedTable(str(tmp_path / "wide"), "k")
    batches = [
        "SELECT id * 1000000 AS k, 'few' AS v FROM range(20)",  # few keys, far apart
        "SELECT id + 3000001, 'many' FROM range(1500)",  # then all between two of them
        "SELECT -5 - id, 'below' FROM range(450)",
        "SELECT id + 3000001, 'again' FROM range(40)",
    ]
    expected = {}
    for batch in map(spark.sql, batches):
        batch = batch.toDF("k", "v")
        before = table.partition_paths(spark)
        upsert(batch, table, batch.schema, ["k"])
        expected |= dict(map(tuple, batch.collect()))
        after = table.partition_paths(spark)
        upsert(batch, table, batch.schema, ["k"])  # twice is as good as once
        assert sorted(map(tuple, table.read(spark).collect())) == sorted(expected.items())
        sizes = rows_by_bucket(spark, table)
        assert max(sizes.values()) <= 200 and sizes == table.manifest(spark)["rows"]
    assert 15 < len(after) < 30 and sum(before.get(b) != p for b, p in after.items()) <= 2


def test_using_numbered_rows_does_not_count_them_again(spark):
    numbered = number_rows(spark.range(100).repartition(7), ["id"], start=10)
    assert sorted(r["pos"] for r in numbered.collect()) == list(range(11, 111))
    assert "Aggregate" not in numbered._jdf.queryExecution().optimizedPlan().toString()
