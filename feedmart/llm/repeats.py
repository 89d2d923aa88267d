"""Removing passages that occur earlier in the corpus, with a logarithmic family of sorted arrays of hashed suffixes.

A passage is ``LENGTH`` bytes long.  Of all suffixes only sampled ones are indexed: in every
stretch of ``LENGTH`` bytes the suffix whose first ``GRAM`` bytes hash lowest.  Equal stretches
sample the same suffix, so no repeat is missed.  Each sampled suffix comes with the stretches
that sampled it, which follow each other.

Suffixes are dealt out by the hash of their first bytes and arrive in document order.  In each
part a new batch is sorted by these hashes and scanned against the levels already there;
then it becomes a level itself, and levels of equal size merge.  A suffix whose whole
surroundings are known is a repeat.  One that is known in other surroundings is looked at
again stretch by stretch: its surroundings are sent, in pieces, to where equal ones
meet, and the hashes of the stretches in them go through a second family.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.texts import text_slices, use_small_batches, with_own_number
from feedmart.session import checkpoint_root

LENGTH = 100
GRAM = 24
TOGETHER = 16
SLICE_BYTES = 300_000
PART_BYTES = 1_000_000
MARKS_AT_ONCE = 10_000
PLACE_BITS = 24
MOST_SURROUNDINGS = 32  # of one suffix that a part remembers
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def pack_marks(first: np.ndarray, before: np.ndarray | int, count: np.ndarray | int) -> np.ndarray:
    """Stretches that follow each other as one number: the first one's start, how far before the suffix it is, how many."""
    return first << 14 | before << 7 | count


def unpack_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return marks >> 14, marks >> 7 & 127, marks & 127


class RollingHash:
    """Hashes of any stretches of ``data``, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), BASE)])
        self.back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), inverse)])
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers[:-1])]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        return (mixed ^ (mixed >> np.uint64(29))) * BASE


def sampled_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, marks, hash of the suffix's start, hash of its surroundings) of every sampled suffix."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data) or lengths.max() < LENGTH:
        return (np.array([], np.int64),) * 4
    hashed, starts = RollingHash(data), np.cumsum(lengths) - lengths
    at = np.arange(len(data) - GRAM + 1)
    lowest = hashed(at, at + GRAM) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
    if len(data) >= 1 << PLACE_BITS:  # one very long text: hashes keep fewer bits beside the place
        places = np.uint64(int(len(data)).bit_length())
        lowest = lowest >> places << places
    else:
        places = np.uint64(PLACE_BITS)
    lowest |= at.astype(np.uint64)
    width = 1
    while width < LENGTH - GRAM + 1:  # the minimum over a stretch, by doubling
        step = min(width, LENGTH - GRAM + 1 - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    text = np.repeat(np.arange(len(texts)), np.maximum(lengths - LENGTH + 1, 0))
    first = np.arange(len(text)) - np.repeat(
        np.cumsum(np.maximum(lengths - LENGTH + 1, 0)) - np.maximum(lengths - LENGTH + 1, 0), np.maximum(lengths - LENGTH + 1, 0)
    )
    stretch = starts[text] + first
    suffix = (lowest[stretch] & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (suffix[1:] != suffix[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[new, len(suffix)])
    begin = stretch[new]
    marks = pack_marks(first[new], suffix[new] - begin, count)
    return text[new], marks, hashed(suffix[new], suffix[new] + GRAM), hashed(begin, begin + count - 1 + LENGTH)


class SuffixFamily:
    """Sorted arrays of known entries, each over twice as long as the next, that new batches are scanned against."""

    def __init__(self) -> None:
        self.levels: list[dict[str, np.ndarray]] = []

    def _add(self, new: dict[str, np.ndarray]) -> None:
        while self.levels and len(self.levels[-1]["key"]) <= 2 * len(new["key"]):
            level = self.levels.pop()
            new = {k: np.concatenate([level[k], new[k]]) for k in new}
            order = np.argsort(new["key"], kind="stable")
            new = {k: v[order] for k, v in new.items() if k != "whole_sorted"} | {"whole_sorted": np.sort(new["whole"])}
        self.levels.append(new)

    @staticmethod
    def _known(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(sorted_values, values)
        return sorted_values[np.minimum(at, len(sorted_values) - 1)] == values

    def scan(self, key: np.ndarray, whole: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which new entries are known as a whole; places of entries, old or new, whose key has other surroundings.

        Entries come in document order; ``place`` has a row (document, stretches) for each.
        """
        repeated = np.ones(len(key), bool)
        repeated[np.unique(whole, return_index=True)[1]] = False
        for level in self.levels:
            repeated |= self._known(level["whole_sorted"], whole)
        new = np.flatnonzero(~repeated)
        order = new[np.argsort(key[new], kind="stable")]
        fresh = {"key": key[order], "whole": whole[order], "place": place[order], "shared": np.zeros(len(order), bool)}
        fresh["whole_sorted"] = np.sort(fresh["whole"])
        same = fresh["key"][1:] == fresh["key"][:-1]
        shared = np.r_[False, same] | np.r_[same, False] if len(order) else np.zeros(0, bool)
        found = []
        for level in self.levels if len(order) else []:
            shared |= self._known(level["key"], fresh["key"])
            met = self._known(fresh["key"], level["key"]) & ~level["shared"]
            found.append(level["place"][met])
            level["shared"] |= met
        fresh["shared"] = shared
        found.append(fresh["place"][shared])
        # Further surroundings of a frequent suffix are looked at again anyway, so a few need to be remembered.
        known = np.arange(len(order)) - np.searchsorted(fresh["key"], fresh["key"])
        for level in self.levels:
            known += np.searchsorted(level["key"], fresh["key"], side="right") - np.searchsorted(level["key"], fresh["key"])
        kept = known < MOST_SURROUNDINGS
        if kept.any():
            fresh = {k: v[kept] for k, v in fresh.items() if k != "whole_sorted"}
            self._add(fresh | {"whole_sorted": np.sort(fresh["whole"])})
        return repeated, np.concatenate(found)


def _sampled(texts: list[str]) -> tuple[np.ndarray, ...]:
    """As ``sampled_suffixes``; a text alone is read in parts, so that each stretch of ``LENGTH`` bytes begins in one of them."""
    data = [t.encode() for t in texts]
    if len(data) != 1:
        return sampled_suffixes(data)
    found = []
    for at in range(0, max(len(data[0]) - LENGTH, 0) + 1, PART_BYTES):
        text, marks, key, whole = sampled_suffixes([data[0][at : at + PART_BYTES + LENGTH - 1]])
        found.append((text, marks + (at << 14), key, whole))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, texts in text_slices(batches, SLICE_BYTES):
        text, marks, key, whole = _sampled(texts)
        doc = np.array(ids, np.int64)[text]
        order = np.lexsort((marks, doc))
        doc, marks, key, whole = doc[order], marks[order], key[order], whole[order]
        known = np.ones(len(whole), bool)
        known[np.unique(whole, return_index=True)[1]] = False
        # What repeats in this slice is settled here and only passes through, spread over all parts;
        # so a passage that fills many texts sends one suffix of each kind from a slice.
        key = np.where(known, (doc.astype(np.uint64) ^ marks.astype(np.uint64)) * BASE, key)
        yield pd.DataFrame({"key": key.view(np.int64), "whole": whole.view(np.int64), "doc": doc, "at": marks, "known": known})


def _scan_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    family = SuffixFamily()
    for batch in batches:
        place, open_ = batch[["doc", "at"]].to_numpy(), ~batch["known"].to_numpy(bool)
        repeated, shared = family.scan(batch["key"].to_numpy()[open_], batch["whole"].to_numpy()[open_], place[open_])
        sure = np.concatenate([place[~open_], place[open_][repeated]])
        found = np.concatenate([sure, shared])
        yield pd.DataFrame({"doc": found[:, 0], "at": found[:, 1], "sure": np.arange(len(found)) < len(sure)})


def surroundings(data: bytes, marks: np.ndarray) -> tuple[list[int], np.ndarray, list[bytes]]:
    """(key, marks, bytes) of at most ``TOGETHER`` stretches each, cut at fixed distances from the suffix.

    The key hashes what all stretches at these distances have in common, so equal ones meet, and
    what follows or precedes a frequent passage doesn't gather in one place.
    """
    first, before, count = unpack_marks(marks)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    mark, distance = np.repeat(np.arange(len(marks)), count), np.repeat(before, count) - step
    new = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (distance[1:] // TOGETHER != distance[:-1] // TOGETHER)])
    start, many = (np.repeat(first, count) + step)[new], np.diff(np.r_[new, len(mark)])
    common = start + distance[new] % TOGETHER  # where the last possible stretch at these distances starts
    keys = [xxhash.xxh64_intdigest(data[a : a + LENGTH - TOGETHER + 1]) - (1 << 63) for a in common.tolist()]
    ends = (start + many - 1 + LENGTH).tolist()
    return keys, pack_marks(start, 0, many), [data[a:b] for a, b in zip(start.tolist(), ends, strict=True)]


def _send_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, text, marks in zip(batch["doc"], batch["text"], batch["marks"], strict=True):
            data = text.encode()
            for at in range(0, len(marks), MARKS_AT_ONCE):
                keys, parts, around = surroundings(data, np.asarray(marks[at : at + MARKS_AT_ONCE], np.int64))
                yield pd.DataFrame({"key": keys, "doc": doc, "at": parts, "around": around})


def _scan_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    family = SuffixFamily()
    for batch in batches:
        start, _, count = unpack_marks(batch["at"].to_numpy())
        lengths = count - 1 + LENGTH
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(np.cumsum(lengths) - lengths, count) + step
        hashed = RollingHash(np.frombuffer(b"".join(batch["around"]), np.uint8))
        key = hashed(at, at + LENGTH)
        repeated, _ = family.scan(key, key, np.zeros((len(key), 0), np.int64))
        first = np.repeat(start, count) + step
        yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), count)[repeated], "at": pack_marks(first[repeated], 0, 1)})


def _covered(marks: np.ndarray) -> np.ndarray:
    """Maximal runs (start, end) covered by the stretches in ``marks``."""
    first, _, count = unpack_marks(np.sort(marks))
    end = np.maximum.accumulate(first + count - 1 + LENGTH)
    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
    return np.stack([first[new], end[np.r_[new[1:] - 1, len(end) - 1]]], axis=1)


def repeated_runs(text: bytes, marks: list[int] | None) -> list[tuple[int, int]]:
    return [tuple(r) for r in _covered(np.asarray(marks, np.int64)).tolist()] if marks is not None and len(marks) else []


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["marks"], strict=True):
            data, kept, at = (text or "").encode(), [], 0
            runs = repeated_runs(data, marks)
            for start, end in runs:
                kept.append(data[at:start])
                at = end
            kept = b"".join([*kept, data[at:]])
            rows.append((doc_id, len(data), len(data) - len(kept), len(runs), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without those that repeat.

    A byte goes if a stretch of ``LENGTH`` bytes around it also starts earlier: in a document
    with a smaller doc_id, or further up in its own.  Texts are judged as given, not as left
    over.  Null texts are empty.  Rows with null or repeated ids are documents of their own, in
    the order of their texts, null ids last.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    docs = with_own_number(docs.select("doc_id", "text"), "doc")
    docs = docs.where("doc is not null")  # it never is; both joins below then share one shuffle of the texts
    texts = docs.where(f"octet_length(text) >= {LENGTH}").select(F.col("doc").alias("doc_id"), "text")

    sampled = texts.mapInPandas(_sample, "key long, whole long, doc long, at long, known boolean")
    marks = (
        sampled.repartition("key").sortWithinPartitions("doc", "at")
        .mapInPandas(_scan_suffixes, "doc long, at long, sure boolean").checkpoint()
    )
    unsure = marks.where("not sure").groupBy("doc").agg(F.collect_list("at").alias("marks"))
    around = docs.join(unsure, "doc").select("doc_id", "doc", "text", "marks")
    around = around.mapInPandas(_send_surroundings, "key long, doc long, at long, around binary")
    more = around.repartition("key").sortWithinPartitions("doc", "at").mapInPandas(_scan_stretches, "doc long, at long")
    found = marks.where("sure").select("doc", "at").union(more).groupBy("doc").agg(F.collect_list("at").alias("marks"))
    return (
        docs.join(found, "doc", "left").select(F.col("doc_id").cast("string"), "text", "marks")
        .mapInPandas(_without_repeats, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
