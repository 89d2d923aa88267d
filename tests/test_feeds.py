"""Feed paging and the feed data sources, replaying responses written by the test."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from feedmart.plans.trade_loads import next_start_times
from feedmart.schemas import RAW_MATCH
from feedmart.sinks.jdbc import merge_statement, rows_per_statement
from feedmart.sources.feeds import TradeFeedReader, page_through, register_feeds, starts_option, utc_days


def _pages():
    # Made-up responses for the test: an empty middle page that still carries a token.
    return {
        None: {"trades": [{"i": 1}, {"i": 2}], "next_page_token": "b"},
        "b": {"trades": None, "next_page_token": "c"},
        "c": {"trades": [{"i": 3}], "next_page_token": None},
    }


def test_paging_continues_past_empty_pages():
    pages = _pages()
    got = [t["i"] for t in page_through(lambda q: pages[q.get("page_token")], {"start": "x"}, "trades")]
    assert got == [1, 2, 3]


def test_utc_days():
    assert utc_days("2020-01-01T00:00:00Z", "2020-01-03T00:00:00Z") == [
        ("2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"),
        ("2020-01-02T00:00:00Z", "2020-01-03T00:00:00Z"),
    ]
    assert utc_days("2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z") == []


def _land(folder, key, pages):
    target = folder / f"partition={key}"
    target.mkdir(parents=True)
    lines = [json.dumps({"token": token or "first", "response": body}) for token, body in pages.items()]
    (target / "part-00000.json").write_text("\n".join(lines) + "\n")


def test_trade_feed_reads_one_partition_per_symbol_and_day(spark, tmp_path):
    trade = {"c": [" "], "i": 7, "p": 1.5, "s": 10, "t": "2026-03-06T00:00:00Z", "x": "N", "z": "A"}
    _land(tmp_path, "AB_2026-03-06", {None: {"trades": [trade], "next_page_token": "n"},
                                      "n": {"trades": [trade, trade], "next_page_token": None}})
    _land(tmp_path, "AB_2026-03-07", {None: {"trades": [], "next_page_token": None}})
    _land(tmp_path, "CD_2026-03-06", {None: {"trades": None, "next_page_token": None}})
    _land(tmp_path, "CD_2026-03-07", {None: {"trades": [dict(trade, i=8)], "next_page_token": "lost"}})
    register_feeds(spark)
    df = (spark.read.format("trade_feed").option("symbols", "AB,CD").option("start", "2026-03-06T00:00:00Z")
          .option("end", "2026-03-08T00:00:00Z").option("replay", str(tmp_path)).load())
    assert df.rdd.getNumPartitions() == 4
    assert sorted((r.symbol, r.i) for r in df.collect()) == [("AB", 7), ("AB", 7), ("AB", 7), ("CD", 8)]


def test_requests_of_one_symbol_and_day_are_read_apart(spark, tmp_path):
    # Made-up responses: two requests whose pages use the same tokens.
    folder = tmp_path / "partition=AB_2026-03-06"
    folder.mkdir()
    page = lambda request, token, i, after: json.dumps(
        {"request": request, "token": token, "response": {"trades": [{"i": i}], "next_page_token": after}}
    )
    lines = [page(1, "first", 1, "n"), page(1, "n", 2, None), page(2, "first", 3, "n"), page(2, "n", 4, "lost")]
    (folder / "part-0").write_text("\n".join(lines))
    register_feeds(spark)
    rows = spark.read.format("trade_feed").option("replay", tmp_path.as_uri()).load().collect()
    assert sorted((r.symbol, r.i) for r in rows) == [("AB", n) for n in (1, 2, 3, 4)]
    missing = spark.read.format("trade_feed").option("replay", str(tmp_path)).option("starts", '{"ZZ": "2026-03-06T00:00:00Z"}')
    with pytest.raises(Exception, match="ZZ_2026-03-06"):
        missing.option("end", "2026-03-07T00:00:00Z").load().collect()


def test_repeated_page_token_is_an_error():
    with pytest.raises(RuntimeError, match="came back"):
        list(page_through(lambda q: {"next_page_token": "a"}, {}, "trades"))


def test_day_ranges_keep_fractions_and_cut_at_midnight():
    assert utc_days("2020-01-01T10:00:00.000000001Z", "2020-01-02T10:00:00.9Z") == [
        ("2020-01-01T10:00:00.000000001Z", "2020-01-02T00:00:00Z"),
        ("2020-01-02T00:00:00Z", "2020-01-02T10:00:00.9Z"),
    ]
    assert utc_days("2020-01-01T10:00:00Z")[-1][1] is None


def test_new_trades_are_requested_from_each_mark_to_now(spark, monkeypatch):
    calls = []

    class Answer(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        calls.append((urllib.parse.urlparse(request.full_url), dict(request.header_items())))
        return Answer(b'{"trades": [{"i": 5}], "next_page_token": null}')

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    monkeypatch.setenv("FEED_KEY", "made-up")
    now = dt.datetime.now(dt.timezone.utc)
    store = spark.createDataFrame([("AB", f"{now:%Y-%m-%d}T00:00:00.000000009Z")], "symbol string, timestamp string")
    options = {"url": "https://feed.invalid/v2", "starts": starts_option(next_start_times(store)), "headers": '{"Key": "FEED_KEY"}'}
    reader = TradeFeedReader(options)
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    query = urllib.parse.parse_qs(calls[-1][0].query)
    assert calls[0][0].path == "/v2/AB/trades" and calls[0][1] == {"Key": "made-up"} and {r[:3] for r in rows} == {("AB", None, 5)}
    assert "end" not in query and urllib.parse.parse_qs(calls[0][0].query)["start"] == [f"{now:%Y-%m-%d}T00:00:00.000000010Z"]
    Answer.status = 503
    with pytest.raises(RuntimeError, match="503"):
        list(reader.read(reader.partitions()[0]))


def test_match_feed_rows_parse_with_the_match_schema(spark, tmp_path):
    match = {"id": 5, "utcDate": "2031-04-02T17:15:00Z", "matchday": "1.0", "score": {"fullTime": {"home": "2"}}}
    _land(tmp_path, "771", {None: {"matches": [match], "next_page_token": None}})
    for other in (772, 773):
        _land(tmp_path, str(other), {None: {"matches": [dict(match, id=other)], "next_page_token": None}})
    register_feeds(spark)
    capped = (spark.read.format("match_feed").option("competitions", "771,772,773")
              .option("max_partitions", "2").option("replay", str(tmp_path)).load())
    assert capped.rdd.getNumPartitions() == 2
    assert sorted(r.competition_id for r in capped.collect()) == [771, 772, 773]
    df = spark.read.format("match_feed").option("competitions", "771").option("replay", str(tmp_path)).load()
    parsed = df.select(F.from_json("match", RAW_MATCH).alias("m")).select("m.*")
    row = parsed.first()
    assert (row.id, row.matchday, row.score.fullTime.home) == (5, "1.0", "2")


def test_batched_upsert_statement():
    assert rows_per_statement(39) == 840
    sql = merge_statement("matches", "stage", ["id", "status"], ["id"])
    assert sql.startswith('MERGE INTO matches t USING stage s ON (t."id" = s."id")')
    assert 'UPDATE SET "status" = s."status"' in sql


def test_landed_json_responses(spark, tmp_path):
    from feedmart.plans.matches import clean_matches
    from feedmart.schemas import RAW_TRADE
    from feedmart.sources.lookups import read_response_array

    # Made-up responses for the test, one JSON document per line as landed.
    trades = tmp_path / "trades.json"
    trades.write_text(
        json.dumps({"trades": [{"i": 1, "p": 1.5, "s": 3, "t": "2026-03-06T00:00:00.5Z", "x": "N", "z": "A"}],
                    "next_page_token": "t2"}) + "\n"
        + json.dumps({"trades": None, "next_page_token": None}) + "\n"
    )
    rows = read_response_array(spark, str(trades), "trades", RAW_TRADE).collect()
    assert [(r.i, r.t, r.c) for r in rows] == [(1, "2026-03-06T00:00:00.5Z", None)]
    matches = tmp_path / "matches.json"
    matches.write_text(json.dumps({"matches": [
        {"id": 9, "utcDate": "2031-04-02T17:15:00Z", "matchday": 3.0, "homeTeam": {"id": "4410.0", "name": "Équipe"},
         "score": {"fullTime": {"home": "2", "away": "1"}}, "season": {"winner": {"id": "5", "name": "W"}}},
    ]}) + "\n")
    raw = read_response_array(spark, str(matches), "matches", RAW_MATCH)
    row = clean_matches(raw).first()
    assert (row.id, row.matchday, row.hometeam_id, row.hometeam_name, row.score_fulltime_home) == (9, 3, 4410, "Équipe", 2)
    assert (row.season_winner_id, row.score_penalties_home) == ("5", None)


def test_paced_fetch_waits_after_each_call():
    import time

    from feedmart.sources.feeds import paced_fetch

    pages = _pages()
    start = time.perf_counter()
    got = [t["i"] for t in page_through(paced_fetch(lambda q: pages[q.get("page_token")], 0.05), {}, "trades")]
    assert got == [1, 2, 3] and time.perf_counter() - start >= 0.15
