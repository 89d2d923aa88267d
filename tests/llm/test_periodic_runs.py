"""Periodic runs against a search of every lag."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from feedmart.llm.periodic_runs import find_periodic_runs, runs_and_rest


def every_run(words: list[str], shortest: int) -> tuple[list[tuple[int, int, int]], str]:
    found, gone = {}, set()
    for lag in range(1, len(words)):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(shortest, 2 * lag):
                found.setdefault((at - lag, end), lag)
            at = end + 1
    for (start, end), lag in found.items():
        gone.update(range(start + lag, end))
    runs = sorted((start, lag, end - start) for (start, end), lag in found.items())
    return [(s, n, p) for s, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_search_of_every_lag(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = []
        for _ in range(3):
            words = []
            for _ in range(rng.randint(0, 6)):
                words += [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, rng.choice([3, 8, 30])))] * rng.randint(1, 5)
            texts.append("\t" * rng.randint(0, 1) + " \n".join(words))
        shortest = rng.choice([12, 12, 7, 2])
        for text, row in zip(texts, runs_and_rest(pa.array(texts), shortest).to_pylist(), strict=True):
            runs = [(r["start"], r["length"], r["period"]) for r in row["runs"]]
            assert (runs, row["collapsed"]) == every_run(text.split(), shortest)


def test_long_texts_of_few_words():
    text = ("a " * 500 + "b ") * 60
    runs, _ = every_run(("a " * 500 + "b ").split() * 3, 12)
    row = runs_and_rest(pa.array([text])).to_pylist()[0]
    assert len(row["runs"]) == 61 and {(r["length"], r["period"]) for r in row["runs"]} == {(500, 1), (60 * 501, 501)}
    assert {(n, p) for _, n, p in runs} == {(500, 1), (3 * 501, 501)} and row["collapsed"] == "a b"


def test_runs_of_a_table(spark):
    rows = [(1, "go on " * 7, 1), (1, "go on " * 7, 1), (None, "one two", 1), (2, None, 1), (3, " \n", 1), (4, "  x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()]
    twice = [(1, [(0, 14, 2)], "go on")] * 2
    assert sorted(found, key=repr) == sorted([*twice, (None, [], "one two"), (2, [], ""), (3, [], ""), (4, [], "  x")], key=repr)
    assert find_periodic_runs(docs.limit(0)).collect() == []
