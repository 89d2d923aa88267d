"""Randomized checks of the column expressions against plain-Python definitions.

Every trade, page, match and price built in this module is made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from feedmart.functions.numbers import exact_mean, whole_number
from feedmart.functions.timestamps import epoch_nanos, next_nanosecond, ns_utc_text, trade_date, trade_hour
from tests.test_streams_and_plans import python_normalized

EPOCH = dt.datetime(1970, 1, 1)


def _random_times(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        moment = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 400 * 86400))
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randrange(0, 10))).rstrip("0")
        fraction = f".{digits}" if digits else ""
        if rng.random() < 0.7:
            zone = "Z"
        else:
            minutes = rng.choice([0, 30, 45])
            zone = f"{rng.choice('+-')}{rng.randrange(0, 15):02d}:{minutes:02d}"
        out.append(moment.strftime("%Y-%m-%dT%H:%M:%S") + fraction + zone)
    # Odd cases made up for the test: day and year ends, leap day, offsets crossing midnight.
    out += ["2028-02-29T23:59:59.999999999Z", "2026-12-31T23:30:00-01:00", "2027-01-01T00:15:00.1+00:30"]
    return out


def _nanos(text: str) -> int:
    whole = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    return (whole - EPOCH) // dt.timedelta(seconds=1) * 1_000_000_000 + int(text[20:29])


def _text(nanos: int) -> str:
    seconds, fraction = divmod(nanos, 1_000_000_000)
    return (EPOCH + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S") + f".{fraction:09d}Z"


@pytest.mark.parametrize("seed", [1, 2])
def test_time_expressions_match_python(spark, seed):
    times = _random_times(500, seed)
    df = spark.createDataFrame([(t,) for t in times], "t string").select("t", ns_utc_text("t").alias("n"))
    rows = df.select(
        "t", "n", epoch_nanos("n").alias("ns"), next_nanosecond("n").alias("next"),
        trade_date("n").alias("d"), trade_hour("n").alias("h"),
    ).collect()
    for r in rows:
        want = python_normalized(r.t)
        assert r.n == want, r.t
        assert r.ns == _nanos(want)
        assert r.next == _text(_nanos(want) + 1)
        assert r.d == dt.date.fromisoformat(want[:10])
        assert r.h == dt.datetime.strptime(want[:13], "%Y-%m-%dT%H")
    assert [r.n for r in sorted(rows, key=lambda r: _nanos(r.n))] == sorted(r.n for r in rows)


def _python_whole(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    if value != value.to_integral_value():
        return "error"
    return int(value)


def test_whole_numbers_match_python(spark):
    rng = random.Random(7)
    samples = [None, "", " ", "n/a", "abc", "NaN", "inf", "1e2", "-3", "+4", "12.000", "0.0"]
    samples += [str(rng.randrange(-10**6, 10**6)) + rng.choice(["", ".0", ".00", "e0"]) for _ in range(200)]
    whole = [s for s in samples if _python_whole(s) != "error"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in whole], "v string").select(whole_number("v")).collect()]
    assert got == [_python_whole(s) for s in whole]
    for bad in ("1.5", "-0.25", "2e-1"):
        with pytest.raises(Exception, match="not a whole number"):
            spark.createDataFrame([(bad,)], "v string").select(whole_number("v")).collect()


def test_exact_mean_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    prices = [(rng.randrange(0, 5), round(rng.uniform(0.1, 3000), rng.choice([2, 4]))) for _ in range(5000)]
    df = spark.createDataFrame(prices, "k int, price double")
    means = [
        sorted(df.repartition(n).groupBy("k").agg(exact_mean("price").alias("m")).collect()) for n in (1, 7, 31)
    ]
    assert means[0] == means[1] == means[2]
    for k, m in means[0]:
        values = [Decimal(str(p)) for key, p in prices if key == k]
        assert m == float(sum(values)) / len(values) or math.isclose(m, float(sum(values) / len(values)), rel_tol=1e-15)
    with_nan = spark.createDataFrame([(1, 1.0), (1, float("nan"))], "k int, price double")
    assert math.isnan(with_nan.groupBy("k").agg(exact_mean("price")).first()[1])


def _bfs_reached(rows):
    """Plain-Python token following: pages reached from each request's first pages."""
    by_token: dict[tuple, set] = {}
    nxt: dict[tuple, set] = {}
    starts = set()
    for request, page, token, next_token in rows:
        if token is None:
            starts.add((request, page))
        else:
            by_token.setdefault((request, token), set()).add(page)
        if next_token is not None:
            nxt.setdefault((request, page), set()).add(next_token)
    seen, todo = set(starts), list(starts)
    while todo:
        request, page = todo.pop()
        for token in nxt.get((request, page), ()):
            for target in by_token.get((request, token), ()):
                if (request, target) not in seen:
                    seen.add((request, target))
                    todo.append((request, target))
    return seen


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_token_following_matches_breadth_first_search(spark, seed):
    from feedmart.sources.pages import reached_pages

    rng = random.Random(seed)
    rows = []
    for request in range(40):
        pages = rng.randrange(1, 30)
        tokens = [None] + [f"t{request}_{k}" for k in range(1, pages)]
        for page in range(pages):
            token = tokens[page] if rng.random() > 0.05 else rng.choice(tokens)  # made-up odd pages
            nxt = tokens[page + 1] if page + 1 < pages else None
            roll = rng.random()
            if roll < 0.05:
                nxt = f"lost{request}"  # a next page that never landed
            elif roll < 0.1:
                nxt = rng.choice(tokens[1:] or [None])  # a jump, possibly back: a cycle
            rows.append((request, page + 1, token, nxt))
    df = spark.createDataFrame(rows, "request_id bigint, page_no int, page_token string, next_page_token string")
    got = {(r.request_id, r.page_no) for r in reached_pages(df).collect()}
    assert got == _bfs_reached(rows)


def test_dense_numbering_matches_a_sort(spark):
    from feedmart.operators.sequence import number_rows

    rng = random.Random(5)
    rows = [(rng.randrange(0, 50), rng.choice("abc")) for _ in range(3000)]  # many exact ties
    df = spark.createDataFrame(rows, "k int, s string")
    for parts in (1, 7, 64):
        got = number_rows(df.repartition(13), ["k", "s"], name="pos", start=100, partitions=parts).collect()
        assert sorted(r.pos for r in got) == list(range(101, 101 + len(rows)))
        assert [(r.k, r.s) for r in sorted(got, key=lambda r: r.pos)] == sorted(rows)
