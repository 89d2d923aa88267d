"""Packing tokenized documents into few sequences by linear grouping.

Only the number of pieces of each length matters for the plan, and there are at most
``capacity`` lengths, so the whole corpus is planned at once from a small table of counts:

* long pieces are sorted and cut into groups of equal cardinality; each counts as long as
  its group's longest, which leaves a handful of sizes;
* the fullest configurations of these sizes are used as often as the groups allow, and the
  actual pieces take the places of the rounded ones; where that leaves room for another long
  piece, the longest that fits is added;
* short pieces then go, longest first, where they fit best.

The plan is a list of runs: pieces number ``first_rank`` to ``first_rank + count`` of one length
go to consecutive sequences.  Tasks look their pieces up in it.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.texts import text_slices, use_small_batches
from feedmart.session import checkpoint_root

END_ID = 1
LONG_PART = 4  # pieces over capacity / LONG_PART are long
GROUPS = 12
# White space that splits words differently in Python and in tokenizers.
UNUSUAL_SPACE = re.compile(r"[\x0b\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")


# Latin letters that normalization keeps, then marks that the tokenizer splits from letters as one run.
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "!#$%&()*+,./:;<=>?@[]^_{|}~-"
PROBES = ("Word", "Été,", "STRASSE!!", "über...", "a&&&")


def _printable_bytes() -> dict[int, int]:
    """The characters by which byte-level tokenizers write bytes: printable ones as they are, others from 256."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in kept]
    return {b: b for b in kept} | {b: 256 + i for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, as little-endian bytes, for tokenizers that drop white space.

    Each different word is encoded once and remembered; the memory is emptied at ``most_words``.
    Letters and the marks after them are looked up apart.  If the tokenizer lower-cases and
    works on bytes, plain words go straight to its model.  Texts with unusual white space are
    encoded whole.
    """

    def __init__(self, path: str, most_words: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.most_words = Tokenizer.from_file(path), {}, most_words
        self.characters = _printable_bytes()
        self.plain = True
        self.plain = self._words(pa.array(PROBES)) == self._encode(list(PROBES))
        self.known = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _parts(self, parts: pa.Array) -> list[bytes]:
        """The ids of runs of lower-case letters or of marks, each different one looked up once."""
        coded, known, tokenize = parts.dictionary_encode(), self.known, self.tokenizer.model.tokenize
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(known.get, different))
        for i in [i for i, found in enumerate(ids) if found is None]:
            part = different[i]
            shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.characters)
            ids[i] = known[part] = array("I", [t.id for t in tokenize(shown)]).tobytes() if part else b""
        return [ids[i] for i in coded.indices.to_numpy().tolist()]

    def _words(self, words: pa.Array) -> list[bytes]:
        if len(self.known) > self.most_words:
            self.known = {}
        if not self.plain:
            return self._encode(words.to_pylist())
        plain = pc.match_substring_regex(words, f"^{LETTERS}[{re.escape(MARKS)}]*$")
        words_of = pc.if_else(plain, words, "")
        letters = self._parts(pc.utf8_lower(pc.ascii_rtrim(words_of, MARKS)))
        marks = self._parts(pc.replace_substring_regex(words_of, f"^{LETTERS}", ""))
        found = [a + b if b else a for a, b in zip(letters, marks, strict=True)]
        others = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        for i, ids in zip(others.tolist(), self._encode(words.take(pa.array(others)).to_pylist()), strict=True):
            found[i] = ids
        return found

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the different words of all texts together are looked up once."""
        odd = {i for i, text in enumerate(texts) if UNUSUAL_SPACE.search(text)}
        words = pc.ascii_split_whitespace(pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.large_string()))
        coded = words.flatten().dictionary_encode()
        table = self._words(coded.dictionary)
        lengths = np.fromiter(map(len, table), np.int64, len(table)) // 4
        starts, ids = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(table), "<u4")
        word = coded.indices.to_numpy()
        ends = np.cumsum(lengths[word])
        flat = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[word] - ends + lengths[word], lengths[word])]
        bounds = np.r_[0, ends][words.offsets.to_numpy()]
        found = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in odd:
            found[i] = self._encode([texts[i]])[0]
        return found


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece: each document's ids and an end id, cut only where longer than ``capacity``.

    ``task`` and ``nth`` number the pieces of one length: the nth that this task made.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, made, task = word_encoder(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        end = np.array([END_ID], dtype="<u4").tobytes()
        for doc_ids, texts in text_slices(batches):
            rows = []
            for doc_id, ids in zip(doc_ids, encoder.ids(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, made[length], part if keep_ids else None))
                    made[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]).astype(
                {"doc_id": "string"}
            )

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, schema)


@dataclass(frozen=True)
class Run:
    """Pieces ``first_rank`` onwards of one length: ``per_sequence`` to each of consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int
    per_sequence: int = 1


def fullest_configuration(sizes: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each size (of those available) fill a sequence best; ties use larger sizes."""
    reach: dict[int, dict[int, int]] = {0: {}}
    for size in sorted(sizes, reverse=True):
        for filled, used in list(reach.items()):
            for n in range(1, min(sizes[size], (capacity - filled) // size) + 1):
                reach.setdefault(filled + n * size, {**used, size: n})
    return reach[max(reach)]


def equal_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths, longest first, in groups of about equally many pieces: lists of [length, count]."""
    total, found, seen = sum(counts.values()), [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            group = min(seen * groups // total, groups - 1)
            bound = -(-(group + 1) * total // groups)
            part = min(left, max(1, bound - seen))
            if len(found) <= group:
                found += [[] for _ in range(group + 1 - len(found))]
            found[group].append([length, part])
            left, seen = left - part, seen + part
    return [g for g in found if g]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every counted piece; no sequence holds more than ``capacity``."""
    runs: list[Run] = []
    ranks: dict[int, int] = defaultdict(int)
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (first sequence, how many)
    sequences = 0

    def take(length: int, count: int, first: int, offset: int, per_sequence: int = 1) -> None:
        runs.append(Run(length, ranks[length], count * per_sequence, first, offset, per_sequence))
        ranks[length] += count * per_sequence

    long = {n: c for n, c in counts.items() if n > capacity // LONG_PART and c}
    groups = equal_groups(long, GROUPS)
    rounded = {i: g[0][0] for i, g in enumerate(groups)}
    places: list[int] = []  # the groups that fill the configuration; groups rounded alike share it
    while any(groups):
        left = {i: sum(c for _, c in g) for i, g in enumerate(groups)}
        if not places or any(places.count(i) > left[i] for i in places):
            available: dict[int, int] = defaultdict(int)
            for i, n in left.items():
                if n:
                    available[rounded[i]] += n
            places = []
            for size, n in fullest_configuration(available, capacity).items():
                for i in [i for i in left if rounded[i] == size and left[i]]:
                    part = min(n, left[i])
                    places, n = places + [i] * part, n - part
        used: dict[tuple[int, int], int] = defaultdict(int)  # by group and length: pieces in each sequence
        offset = 0
        for i in places:
            length = next(n for n, c in groups[i] if c > used[i, n])
            used[i, length] += 1
            offset += length
        while capacity - offset > capacity // LONG_PART:  # rounding left room: the longest piece that fits takes it
            room = capacity - offset
            fitting = ((i, n) for i, g in enumerate(groups) if g and g[-1][0] <= room for n, c in g if n <= room and c > used[i, n])
            if not (best := next(fitting, None)):
                break
            used[best] += 1
            offset += best[1]
        pieces = {(i, n): c for i in {i for i, _ in used} for n, c in groups[i]}
        repeats = min(pieces[k] // n for k, n in used.items() if n)
        at = 0
        for (i, length), n in used.items():
            for _ in range(n):
                take(length, repeats, sequences, at)
                at += length
            if n:
                groups[i] = [[m, c - n * repeats * (m == length)] for m, c in groups[i] if m != length or c > n * repeats]
        open_runs[capacity - offset].append((sequences, repeats))
        sequences += repeats

    rooms = sorted(r for r in open_runs if r)
    for length in sorted((n for n, c in counts.items() if n <= capacity // LONG_PART and c), reverse=True):
        left_over = counts[length]
        while left_over:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                per_sequence = min(capacity // length, left_over)
                room, first, available_runs = capacity, sequences, left_over // per_sequence
                sequences += available_runs
            else:
                room = rooms[at]
                first, available_runs = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(at)
                per_sequence = min(room // length, left_over)
            used = min(available_runs, left_over // per_sequence)
            take(length, used, first, capacity - room, per_sequence)
            left_over -= used * per_sequence
            for rest, start, n in ((room - per_sequence * length, first, used), (room, first + used, available_runs - used)):
                if rest and n:
                    if not open_runs[rest]:
                        bisect.insort(rooms, rest)
                    open_runs[rest].append((start, n))
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset[, ids]), one row per piece.

    A null text is empty and has the end id alone.  Rows that repeat a doc_id are packed each;
    a null doc_id stays null.  Columns other than doc_id and text are ignored.  ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit numbers.
    """
    checkpoint_root(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_path, capacity, keep_ids).checkpoint()
    made = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("made"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    made = made.withColumn("rank_before", F.coalesce(F.sum("made").over(before), F.lit(0))).checkpoint()
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("made").alias("n")).collect()}  # <= capacity rows
    runs = sorted(plan_sequences(counts, capacity), key=lambda r: (r.length, r.first_rank))
    table = np.array([(r.length, r.first_rank, r.first_sequence, r.offset, r.per_sequence) for r in runs], dtype=np.int64)
    keys = table[:, 0] * (1 << 48) + table[:, 1] if len(runs) else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = batch["rank_before"].to_numpy() + batch["nth"].to_numpy()
            run = table[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield batch.drop(columns=["rank_before", "nth"]).assign(
                sequence_id=run[:, 2] + nth // run[:, 4], offset=run[:, 3] + nth % run[:, 4] * length
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "rank_before"] + ["ids"] * keep_ids
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    placed = pieces.join(made.drop("made"), ["length", "task"]).select(*columns)
    placed = placed.mapInPandas(place, schema + ", sequence_id long, offset long")
    order = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * keep_ids
    return placed.withColumn("doc_id", F.col("doc_id").cast("long")).select(*order)
