"""Edge cases of the operators on small rows built here, including odd ones.

Every trade, page, match and price built in this module is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.numbers import whole_number
from feedmart.functions.timestamps import next_nanosecond, ns_utc_text, trade_hour
from feedmart.operators.shaping import align_to_schema, flatten_json, lowercase_columns
from feedmart.plans import trade_summaries as S
from feedmart.plans.trade_cleaning import clean_trades
from feedmart.plans.trade_loads import incremental_filter, store_marks
from feedmart.schemas import EXCHANGE_CODES, MATCH_STORE, TRADE_PAGE
from feedmart.sinks.derived import Derived, create_table_as, refresh_order
from feedmart.sinks.keyed import KeyedTable
from feedmart.sinks.tables import SegmentedTable, VersionedTable
from feedmart.sinks.writes import RejectedBatch, upsert, write_append
from feedmart.sources.pages import page_chain_report, scan_trades, split_date_range


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalized_times(spark):
    df = _one_column(
        spark,
        [
            "2026-03-06T00:00:00Z",
            "2026-03-06T00:00:00.5Z",
            "2026-03-06T02:00:00.12345678+02:00",
            "2026-03-02T09:35:45.417423-04:00",
            "2026-03-01T23:59:59.999999999-00:30",
            "not a time",
            None,
        ],
    )
    got = [r[0] for r in df.select(ns_utc_text("v")).collect()]
    assert got == [
        "2026-03-06T00:00:00.000000000Z",
        "2026-03-06T00:00:00.500000000Z",
        "2026-03-06T00:00:00.123456780Z",
        "2026-03-02T13:35:45.417423000Z",
        "2026-03-02T00:29:59.999999999Z",
        None,
        None,
    ]


def test_padded_text_sorts_in_time_order(spark):
    raw = ["2026-03-06T00:00:00.5Z", "2026-03-06T00:00:00Z", "2026-03-06T00:00:00.05Z"]
    got = sorted(r[0] for r in _one_column(spark, raw).select(ns_utc_text("v")).collect())
    assert got == [
        "2026-03-06T00:00:00.000000000Z",
        "2026-03-06T00:00:00.050000000Z",
        "2026-03-06T00:00:00.500000000Z",
    ]


def test_next_nanosecond_carries(spark):
    df = _one_column(spark, ["2026-03-06T23:59:59.999999999Z", "2026-02-28T23:59:59.999999999Z", "2026-03-06T00:00:00.000000000Z"])
    assert [r[0] for r in df.select(next_nanosecond("v")).collect()] == [
        "2026-03-07T00:00:00.000000000Z",
        "2026-03-01T00:00:00.000000000Z",
        "2026-03-06T00:00:00.000000001Z",
    ]


def test_hour_is_cut_not_rounded(spark):
    df = _one_column(spark, ["2026-03-06T00:59:59.999999600Z"])
    assert df.select(trade_hour("v")).first()[0] == dt.datetime(2026, 3, 6, 0, 0)


def test_whole_numbers(spark):
    df = _one_column(spark, ["1.0", "1e2", "abc", "", "n/a", None, "NaN", " 12 ", "1766.0"])
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [1, 100, None, None, None, None, None, 12, 1766]
    doubles = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in doubles.select(whole_number("v")).collect()] == [1, None, None]


def test_fraction_is_an_error(spark):
    with pytest.raises(Exception, match="not a whole number"):
        _one_column(spark, ["1.5"]).select(whole_number("v")).collect()


def test_unknown_and_null_codes_drop_out(spark):
    raw = spark.createDataFrame(
        [("2026-03-06T00:00:00Z", "N", 1.0, 1), ("2026-03-06T00:00:01Z", "?", 2.0, 2),
         ("2026-03-06T00:00:02Z", None, 3.0, 3), ("2026-03-06T00:00:03Z", "n", 4.0, 4)],
        "t string, x string, p double, s bigint",
    )
    codes = spark.createDataFrame([("N", "New York Stock Exchange"), ("P", "NYSE Arca")], EXCHANGE_CODES)
    rows = clean_trades(raw, codes).collect()
    assert rows == [Row(price=1.0, size=1, timestamp="2026-03-06T00:00:00.000000000Z", exchange="New York Stock Exchange")]


def test_trades_come_in_time_order(spark):
    raw = spark.createDataFrame(
        [(["@"], 11, 4.25, 300, "2031-07-09T14:02:33.5Z", "V", "C"),
         ([], 12, 4.5, 7, "2031-07-09T14:02:33.000000020Z", "P", "C"),
         (None, 13, 4.0, 0, "2031-07-09T14:02:33.00000001Z", "V", "B")],
        "c array<string>, i bigint, p double, s bigint, t string, x string, z string",
    )
    codes = spark.createDataFrame([("N", "New York Stock Exchange"), ("P", "NYSE Arca"), ("V", "IEX")], EXCHANGE_CODES)
    got = [tuple(r) for r in clean_trades(raw, codes).collect()]
    assert got == [
        (4.0, 0, "2031-07-09T14:02:33.000000010Z", "IEX"),
        (4.5, 7, "2031-07-09T14:02:33.000000020Z", "NYSE Arca"),
        (4.25, 300, "2031-07-09T14:02:33.500000000Z", "IEX"),
    ]


def test_mark_boundary_is_strict(spark):
    store = spark.createDataFrame(
        [("AB", "2026-03-06T00:00:00.000000005Z", 1)], "symbol string, timestamp string, record_id bigint"
    )
    raw = spark.createDataFrame(
        [("AB", "2026-03-06T00:00:00.000000004Z"), ("AB", "2026-03-06T00:00:00.000000005Z"),
         ("AB", "2026-03-06T00:00:00.000000006Z"), ("CD", "2026-03-01T23:59:59.999999999Z"),
         ("CD", "2026-03-02T00:00:00Z")],
        "symbol string, t string",
    )
    kept = sorted(tuple(r) for r in incremental_filter(raw, store_marks(store)).collect())
    assert kept == [("AB", "2026-03-06T00:00:00.000000006Z"), ("CD", "2026-03-02T00:00:00Z")]


def test_pages_followed_past_empty_middle_page(spark):
    trade = Row(c=[" "], i=1, p=1.0, s=1, t="2026-03-06T00:00:00Z", x="N", z="A", u=None)
    rows = [
        (1, 1, "AB", "s", None, None, "tok2", None, [trade]),
        (1, 2, "AB", "s", None, "tok2", "tok3", None, None),      # empty middle page
        (1, 3, "AB", "s", None, "tok3", "tok4", None, [trade, trade]),
        (1, 3, "AB", "s", None, "tok3", "tok4", None, [trade, trade]),  # landed twice
        (1, 4, "AB", "s", None, "tok4", "gone", None, [trade]),   # its next page never landed
        (1, 9, "AB", "s", None, "stale", None, None, [trade]),    # reached by no token
        (2, 1, "CD", "s", None, None, "a", None, []),
        (2, 2, "CD", "s", None, "a", "b", None, [trade]),
        (2, 3, "CD", "s", None, "b", "a", None, [trade]),          # a cycle back to page 2
    ]
    pages = spark.createDataFrame(rows, TRADE_PAGE)
    got = sorted((r.request_id, r.page_no) for r in scan_trades(pages).collect())
    assert got == [(1, 1), (1, 3), (1, 3), (1, 4), (2, 2), (2, 3)]
    report = sorted(tuple(r) for r in page_chain_report(pages).collect())
    assert report == [(1, "AB", 5, 4, 1, True), (2, "CD", 3, 3, 0, False)]


def test_split_date_range(spark):
    requests = spark.createDataFrame(
        [(1, "2020-01-01T00:00:00Z", "2020-01-03T00:00:00Z"), (2, "2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z"),
         (3, "2020-01-01T12:00:00Z", "2020-01-02T18:00:00Z"), (4, "2020-01-05T00:00:00Z", "2020-01-01T00:00:00Z")],
        "request_id bigint, request_start string, request_end string",
    )
    got = sorted((r[0], r[1], r[2]) for r in split_date_range(requests).collect())
    day = dt.datetime
    assert got == [
        (1, day(2020, 1, 1), day(2020, 1, 2)),
        (1, day(2020, 1, 2), day(2020, 1, 3)),
        (3, day(2020, 1, 1, 12), day(2020, 1, 2, 12)),
        (3, day(2020, 1, 2, 12), day(2020, 1, 2, 18)),
    ]


def test_window_example(spark):
    rows = [(0, "A", 10, 10.0), (0, "B", 20, 20.0), (0, "C", 30, 30.0), (1, "A", 1, 11.0), (1, "B", 2, 18.0), (5, "A", 100, 15.0)]
    hourly = spark.createDataFrame(
        [(dt.datetime(2026, 3, 6, h), e, v, p) for h, e, v, p in rows],
        "trade_hour timestamp_ntz, exchange string, total_volume bigint, avg_price double",
    )
    hourly = S.hour_total_volume(hourly)
    for col, name in [("trade_count", 1), ("min_price", 0.0), ("max_price", 0.0)]:
        hourly = hourly.withColumn(col, F.lit(name))
    by_rows = {(r.trade_hour.hour, r.exchange): r for r in S.hourly_exchange_metrics(hourly).collect()}
    by_clock = {(r.trade_hour.hour, r.exchange): r for r in S.hourly_exchange_metrics(hourly, frame="clock").collect()}
    expected = {
        (0, "A"): (60, 10, 60, None, 10, 60), (0, "B"): (60, 20, 120, None, 20, 60),
        (0, "C"): (60, 30, 180, None, 30, 60), (1, "A"): (3, 11, 123, 1.0, 11, 63),
        (1, "B"): (3, 22, 66, -2.0, 22, 63), (5, "A"): (100, 111, 106, 4.0, 100, 100),
    }
    for key, (n1, n2, n3, n4, n2c, n3c) in expected.items():
        r, c = by_rows[key], by_clock[key]
        assert (r.total_volume_all_exchanges, r.rolling_3hour_volume_by_exchange,
                r.rolling_3hour_volume_all_exchanges, r.hourly_avg_price_change) == (n1, n2, n3, n4)
        assert (c.rolling_3hour_volume_by_exchange, c.rolling_3hour_volume_all_exchanges) == (n2c, n3c)


def test_flatten_align_and_lowercase(spark):
    df = spark.createDataFrame(
        [(1, Row(fullTime=Row(home="2", away="1")), "x")],
        "id bigint, score struct<fullTime: struct<home: string, away: string>>, goals string",
    )
    flat = lowercase_columns(flatten_json(df))
    assert flat.columns == ["id", "score_fulltime_home", "score_fulltime_away", "goals"]
    aligned = align_to_schema(flat, MATCH_STORE)
    assert aligned.columns == [f.name for f in MATCH_STORE.fields]
    row = aligned.first()
    assert (row.score_fulltime_home, row.score_penalties_home, row.status) == (2, None, None)
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "a int, A int"))


def test_upsert_rules(spark, tmp_path):
    schema = "id bigint, v string"
    table = VersionedTable(str(tmp_path / "kv"))
    kv = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    assert upsert(spark.createDataFrame([], schema), table, kv, ["id"]) == 0
    assert not table.exists(spark)
    upsert(spark.createDataFrame([(1, "a"), (2, "b")], schema), table, kv, ["id"])
    batch = spark.createDataFrame([(2, None), (3, "c")], schema)
    upsert(batch, table, kv, ["id"])
    once = sorted(tuple(r) for r in table.read(spark).collect())
    assert once == [(1, "a"), (2, None), (3, "c")]
    upsert(batch, table, kv, ["id"])
    assert sorted(tuple(r) for r in table.read(spark).collect()) == once
    with pytest.raises(RejectedBatch):
        upsert(spark.createDataFrame([(4, "x"), (4, "y")], schema), table, kv, ["id"])
    with pytest.raises(RejectedBatch):
        upsert(spark.createDataFrame([(None, "x")], schema), table, kv, ["id"])
    ordered = spark.createDataFrame([(4, "old", 1), (4, "new", 2)], "id bigint, v string, n int")
    upsert(ordered, table, kv, ["id"], order="n")
    assert ("new",) == tuple(table.read(spark).where("id = 4").select("v").first())


def test_append_rejects_existing_keys_and_writes_nothing(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = SegmentedTable(str(tmp_path / "log"))
    assert write_append(spark.createDataFrame([(1, "a"), (2, "b")], schema), table, schema, ["k"]) == 2
    for bad in ([(2, "x")], [(3, "x"), (3, "y")]):
        with pytest.raises(RejectedBatch):
            write_append(spark.createDataFrame(bad, schema), table, schema, ["k"])
    assert len(table.segments(spark)) == 1
    two = spark.createDataFrame([(5, "same"), (6, "same")], schema)
    write_append(two, table, schema, ["k"])
    assert table.read(spark, schema).count() == 4


def test_cycle_is_rejected_before_any_write():
    tables = [Derived("a", "SELECT 1", ("b",)), Derived("b", "SELECT 1", ("a",))]
    with pytest.raises(ValueError, match="cycle"):
        refresh_order(tables)
    order = refresh_order([Derived("m", "q", ("h",)), Derived("h", "q"), Derived("d", "q")])
    assert order.index("h") < order.index("m")


def test_failing_rebuild_leaves_old_table_readable(spark, tmp_path):
    location = str(tmp_path / "derived")
    create_table_as(spark, "numbers", "SELECT id FROM range(3)", location)

    def failing(session):
        return session.range(3).select(F.raise_error(F.lit("boom")).alias("id"))

    with pytest.raises(Exception):
        create_table_as(spark, "numbers", failing, location)
    assert sorted(r[0] for r in VersionedTable(f"{location}/numbers").read(spark).collect()) == [0, 1, 2]


def test_keyed_upsert_rewrites_only_touched_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedmart.sinks.keyed.ROWS_PER_BUCKET", 2)
    kv = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    table = KeyedTable(str(tmp_path / "keyed"), "id")
    upsert(spark.createDataFrame([(1, "a"), (2, "b"), (25, "c"), (26, "d")], kv), table, kv, ["id"])
    first = table.partition_paths(spark)
    assert sorted(first) == ["1", "25"]
    batch = spark.createDataFrame([(2, "B"), (3, "new")], kv)
    upsert(batch, table, kv, ["id"])
    second = table.partition_paths(spark)
    assert second["25"] == first["25"] and second["1"] != first["1"]
    want = [(1, "a"), (2, "B"), (3, "new"), (25, "c"), (26, "d")]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == want
    upsert(batch, table, kv, ["id"])
    assert sorted(tuple(r) for r in table.read(spark).collect()) == want


def test_instants_do_not_depend_on_the_session_time_zone(spark):
    from feedmart.functions.timestamps import parse_iso_date, parse_utc_instant

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = _one_column(spark, ["2026-01-28T22:00:00Z", "2026-01-28T22:00:00", "2026-03-09T00:20:58+01:00", None])
        got = [r[0] for r in df.select(F.unix_seconds(parse_utc_instant("v"))).collect()]
        times = [dt.datetime(2026, 1, 28, 22, tzinfo=dt.timezone.utc)] * 2 + [
            dt.datetime(2026, 3, 8, 23, 20, 58, tzinfo=dt.timezone.utc)
        ]
        assert got == [int(t.timestamp()) for t in times] + [None]
        normalized = _one_column(spark, ["2026-03-06T02:00:00.5+02:00"]).select(ns_utc_text("v")).first()[0]
        assert normalized == "2026-03-06T00:00:00.500000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    with pytest.raises(Exception, match="unparseable"):
        _one_column(spark, ["yesterday"]).select(parse_utc_instant("v")).collect()
    with pytest.raises(Exception, match="unparseable"):
        _one_column(spark, ["2026-13-45"]).select(parse_iso_date("v")).collect()
