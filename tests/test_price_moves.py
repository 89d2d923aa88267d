"""Prices before and after a time, against a search through all trades; all trades are made up."""

from __future__ import annotations

import random

import pytest

from feedmart.operators import lookup
from feedmart.plans import price_moves


def nearest(trades, at):
    """The last price before ``at`` and the first one from it on, an hour without a price there being passed over."""
    before = [t for t in trades if t[1] < at]
    after = [t for t in trades if t[1] >= at]
    hours = lambda some: {t[1][:13]: t[3] for t in some}  # the last trade of each hour in the order given
    known = lambda prices: next((p for p in prices if p is not None), None)
    return known(reversed(hours(before).values())), known(reversed(hours(reversed(after)).values()))


@pytest.mark.parametrize("broadcast_rows", [lookup.DEFAULT_BROADCAST_ROWS, 0])
def test_prices_around_times_read_trades_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(price_moves, "DEFAULT_BROADCAST_ROWS", broadcast_rows)
    pick = random.Random(5)
    time = lambda: f"2026-03-06T{pick.randrange(8, 14):02}:{pick.randrange(0, 60, 5):02}:00.000000000Z"
    trades = [(pick.choice("AB"), time(), i, pick.choice([None, float(i), float(i)])) for i in range(90)]
    trades += [("A", None, 90, 1000.0), (None, time(), 91, 1001.0)]
    asked = [(s, time()) for s in "ABC" for _ in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    landed = spark.createDataFrame(spark.sparkContext.parallelize(trades, 3).map(counted), "symbol string, timestamp string, record_id bigint, price double")
    got = price_moves.prices_around(landed, spark.createDataFrame(asked, "symbol string, at string")).collect()
    assert read.value == len(trades)
    expected = {}
    for symbol, at in asked:
        own = sorted((t for t in trades if t[0] == symbol and t[1]), key=lambda t: t[1:3])
        expected[symbol, at] = nearest(own, at)
    without_time = {"A": 1000.0}  # a trade without a time comes before all others
    expected = {k: (v[0] if v[0] is not None else without_time.get(k[0]), v[1]) for k, v in expected.items()}
    assert {(r.symbol, r.at): (r.price_before, r.price_from) for r in got} == expected and len(got) == len(expected)
