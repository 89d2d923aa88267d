"""Finding stretches of words that repeat with a period, such as a phrase said over and over.

Words are taken in order.  Where a word has occurred before, ``lag`` words earlier, the match on
that lag's diagonal grows by one; a diagonal that doesn't grow ends, and if its match is long
enough, it emits a run.  Only few diagonals are ever open:

* a run of period ``lag`` holds a match of at least ``lag`` words, so for lags from ``width`` to
  twice that, an occurrence counts only if ``width`` words agree;
* inside a run of a shorter period, longer lags only find that run again, so occurrences in it
  are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.texts import use_small_batches

SHORTEST = 12  # words in a run
PAIRS_AT_ONCE = 2_000_000
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Occurrences:
    """Names for stretches of ``width`` words: equal ones in a text share a name, single ones have -1."""

    def __init__(self, words: np.ndarray, text: np.ndarray, text_end: np.ndarray):
        self.width, self.text_end = 1, text_end
        self._name(np.arange(len(words)), text * (words.max(initial=0) + 1) + words)

    def _name(self, at: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        repeated = ~(new[:-1] & new[1:])
        self.at = at[repeated]  # by name, then place
        self.name = np.cumsum(new[:-1])[repeated]
        self.names = np.full(len(self.text_end), -1)
        self.names[self.at] = self.name

    def widen(self, width: int) -> None:
        """Go on to stretches of ``width`` words, at most twice as many as now."""
        shift = width - self.width
        at = np.sort(self.at)
        at = at[at + width <= self.text_end[at]]
        at = at[self.names[at + shift] >= 0]
        self.width = width
        self._name(at, self.names[at] * (len(self.names) + 1) + self.names[at + shift])

    def earlier(self, least: int, most: int, known_from: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Places in order, each with the lags from ``least`` to below ``most`` at which its stretch occurred.

        Occurrences at or after ``known_from`` of the place are left out.
        """
        size = len(self.names) + 1
        keys, base = self.name * size + self.at, self.name * size
        low = np.searchsorted(keys, base + np.maximum(self.at - most + 1, 0))
        high = np.searchsorted(keys, base + np.minimum(self.at - least, known_from[self.at] - 1), side="right")
        order = np.flatnonzero(high > low)
        order = order[np.argsort(self.at[order])]
        counts = (high - low)[order]
        cuts = np.searchsorted(np.cumsum(counts), np.arange(PAIRS_AT_ONCE, counts.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
        for part in np.split(order, np.unique(cuts + 1)):
            many = (high - low)[part]
            ends = np.cumsum(many)
            before = np.repeat(low[part] - ends + many, many) + np.arange(many.sum())
            lags = (np.repeat(self.at[part], many) - self.at[before]).tolist()
            start = 0
            for place, end in zip(self.at[part].tolist(), ends.tolist(), strict=True):
                yield place, lags[start:end]
                start = end


def ended_matches(occurrences: Iterator[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int]]:
    """(lag, first, last): where each diagonal's match began and ended, as soon as it has ended."""
    growing: dict[int, int] = {}
    last = -2
    for place, lags in occurrences:
        if place == last + 1:
            grown = {lag: growing.pop(lag, place) for lag in lags}
        else:
            grown = dict.fromkeys(lags, place)
        for lag, first in growing.items():
            yield lag, first, last
        growing, last = grown, place
    for lag, first in growing.items():
        yield lag, first, last


def periodic_runs(words: np.ndarray, text: np.ndarray, text_end: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, period, length) of all runs, in order.

    ``words`` holds a number for each word of some texts one after another, ``text`` the text's
    number and ``text_end`` the place after its last word.
    """
    found: dict[tuple[int, int], int] = {}
    if not len(words):
        return []
    stretches, known_from = Occurrences(words, text, text_end), np.full(len(words), len(words))
    least, most, width = 1, 2 * -(-shortest // 2), -(-shortest // 2)
    while len(stretches.at):
        while stretches.width < width:
            stretches.widen(min(2 * stretches.width, width))
        new: dict[tuple[int, int], int] = {}
        for lag, first, last in ended_matches(stretches.earlier(least, most, known_from)):
            matched = last - first + width
            if matched >= max(lag, shortest - lag):
                where = first - lag, matched + lag
                new[where] = min(lag, new.get(where, lag))
        found = new | found
        least, most, width = most, 2 * most, most
        for start, length in new:
            inside = known_from[start : max(start, start + length - width + 1)]
            np.minimum(inside, start, out=inside)
    return sorted((start, period, length) for (start, length), period in found.items())


def runs_and_rest(texts: pa.Array, shortest: int = SHORTEST) -> pa.StructArray:
    """For each text its runs and what is left when each run is said once."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string())))
    flat, bounds = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
    real = pc.binary_length(flat).to_numpy() > 0  # an empty text gives one empty word
    bounds = np.r_[0, np.cumsum(real)][bounds]
    flat = flat.filter(pa.array(real))
    sizes = np.diff(bounds)
    numbers = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = periodic_runs(numbers, np.repeat(np.arange(len(sizes)), sizes), np.repeat(bounds[1:], sizes), shortest)

    start, period, length = np.array(runs, np.int64).reshape(-1, 3).T
    said_again = np.zeros(len(flat) + 1, np.int64)
    np.add.at(said_again, start + period, 1)
    np.add.at(said_again, start + length, -1)
    kept = np.cumsum(said_again[:-1]) == 0
    left = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][bounds].astype(np.int32), flat.filter(pa.array(kept)))
    owner = np.searchsorted(bounds, start, side="right") - 1
    lists = pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], fields=list(RUN_TYPE)),
    )
    return pa.StructArray.from_arrays([lists, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    A run is a stretch of at least ``shortest`` words, and of two periods, in which words a period
    apart are the same; neither neighbouring word goes on with it, and ``period`` is the smallest
    possible.  ``runs`` holds (start, length, period) in words, by start, then period;
    ``collapsed`` is the text with each run cut to its first period, words joined by one space.
    Words are separated by ASCII white space.

    A null, empty or blank text has no runs and an empty ``collapsed``.  Rows that repeat an id or
    have none are searched each, an empty table gives no rows, and other columns are ignored.  A
    very long text is searched whole, in about 50 times its size of memory.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        return runs_and_rest(texts, shortest)

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
