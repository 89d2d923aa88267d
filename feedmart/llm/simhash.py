"""Near-duplicate documents by SimHash fingerprints and anchors of a covering code.

A fingerprint's 64 bits are cut into blocks.  Where two fingerprints differ in few bits, some
``together`` of the blocks differ in at most one or so: these make a word.  The anchors are words
whose first 15 bits are a codeword of the perfect Hamming code, so every word has an anchor within
one bit (the covering radius).  A fingerprint is sent to every anchor that could cover a word
within the threshold of its own, for each choice of blocks.  All links are therefore found by
comparing the fingerprints that meet at an anchor.  The more fingerprints there are, the more
blocks go together: words get longer and anchors more, so that few others meet at each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.texts import use_small_batches, with_own_number
from feedmart.session import checkpoint_root

SEED = 42
# Fingerprints up to which so many blocks make a word; beyond the last, one block more.
TOGETHER_UP_TO = (4_000_000, 20_000_000, 800_000_000)
CODE_BITS = 15
PART_BYTES = 1_000_000
SPACE = re.compile(rb"\s")
SMALL_RUN = 24


def _word_lists(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some megabytes at a time."""
    at = 0
    while at < len(data):
        after = SPACE.search(data, at + PART_BYTES)
        end = after.start() if after else len(data)
        yield data[at:end].split()
        at = end


def _shingle_bits(words: list[bytes], shingle_words: int) -> tuple[np.ndarray, int]:
    """(how many shingles set each bit, number of shingles)."""
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - shingle_words + 1], ends[shingle_words - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], dtype="<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return set_bits, len(hashes)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set when it is set in over half of the shingles' XXH64; 0 without words."""
    set_bits, shingles, words = np.zeros(64, np.int64), 0, []
    for more in _word_lists((text or "").encode().lower()):  # ASCII letters and ASCII white space only
        words += more
        if len(words) >= shingle_words:
            bits, count = _shingle_bits(words, shingle_words)
            set_bits, shingles = set_bits + bits, shingles + count
            words = words[len(words) - shingle_words + 1 :]
    if not shingles and words:
        set_bits, shingles = _shingle_bits(words, len(words))
    return int(np.packbits(set_bits * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): fingerprints as signed longs."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([text_fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(work, "doc_id string, bits long").select(
        F.col("doc_id").cast("long"), "bits"
    )


def _covering_anchor(words: np.ndarray) -> np.ndarray:
    """The words with their first 15 bits replaced by the codeword within one bit of them."""
    syndrome = np.zeros_like(words)
    for bit in range(CODE_BITS):
        syndrome ^= ((words >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
    flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), np.uint64(0))
    return words ^ flip


def words(bits: np.ndarray, together: int, max_bits: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """(words, width, threshold) for each choice of ``together`` blocks.

    Fingerprints that differ in at most ``max_bits`` bits have a word within the threshold in common.
    """
    blocks = 3 if together == 1 else together + 3
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    each, more = divmod(max_bits, blocks)  # evenly spread differences are the worst case
    threshold = together * each + max(0, more - (blocks - together))
    for chosen in combinations(range(blocks), together):
        word, width = np.zeros_like(bits), 0
        for block in chosen:
            size = cuts[block + 1] - cuts[block]
            word |= ((bits >> np.uint64(cuts[block])) & np.uint64((1 << size) - 1)) << np.uint64(width)
            width += size
        yield word, width, threshold


def blocks_together(fingerprints: int) -> int:
    return 1 + sum(fingerprints > most for most in TOGETHER_UP_TO)


def anchors(bits: np.ndarray, max_bits: int, together: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(anchor keys, index of the fingerprint) for every anchor that a fingerprint goes to."""
    keys, owners = [], []
    for choice, (word, width, threshold) in enumerate(words(bits, together, max_bits)):
        for changed in range(threshold + 1):
            for flips in combinations(range(width), changed):
                mask = np.uint64(sum(1 << f for f in flips))
                keys.append(_covering_anchor(word ^ mask) | np.uint64(choice << 48))
                owners.append(np.arange(len(bits)))
    both = np.unique(np.stack([np.concatenate(keys).astype(np.int64), np.concatenate(owners)]), axis=1)
    return both[0], both[1]


def _chains(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links from each fingerprint of one anchor to the first of its component, at most one each.

    Every fingerprint is compared once with those that no component has reached yet.
    """
    left, links = np.unique(values), []
    while len(left) > 1:
        root, waiting, left = left[0], [left[0]], left[1:]
        while waiting and len(left):
            near = np.bitwise_count((left ^ waiting.pop()).view(np.uint64)) <= max_bits
            if near.any():
                waiting.extend(left[near])
                links.extend((root, x) for x in left[near])
                left = left[~near]
    return links


def links_at_anchors(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (rows of two fingerprints) that connect what is within ``max_bits`` at each of the sorted keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    linked = np.zeros(len(starts), bool)
    run = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    for step in range(1, min(SMALL_RUN, len(keys))):  # which small runs hold any link at all
        near = (np.bitwise_count((values[step:] ^ values[:-step]).view(np.uint64)) <= max_bits) & (run[step:] == run[:-step])
        linked[run[step:][near & small[step:]]] = True
    found = [x for i in np.flatnonzero(linked | (sizes > SMALL_RUN)) for x in _chains(values[starts[i] : starts[i] + sizes[i]], max_bits)]
    return np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect the same fingerprints as all pairs within ``max_bits`` do."""
    together = blocks_together(distinct.count())

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy()
            for at in range(0, len(bits), 2_000 // together**2):
                part = bits[at : at + 2_000 // together**2]
                keys, owners = anchors(part.view(np.uint64), max_bits, together)
                yield pd.DataFrame({"anchor": keys, "bits": part[owners]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys, values = np.r_[keys, batch["anchor"].to_numpy()], np.r_[values, batch["bits"].to_numpy()]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last anchor may go on
            if whole:
                yield pd.DataFrame(links_at_anchors(keys[:whole], values[:whole], max_bits), columns=["a", "b"])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield pd.DataFrame(links_at_anchors(keys, values, max_bits), columns=["a", "b"])

    sent = distinct.select("bits").mapInPandas(send, "anchor long, bits long")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links.  Null and wordless texts have
    fingerprint zero and link like any other.  Null doc_ids never name a component, so it is
    null where no row has an id.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    by_bits = rooted.select("bits", "root").join(named, "root").select(F.col("bits").alias("of_bits"), "component_id").checkpoint()
    return marked.join(by_bits, F.col("bits") == F.col("of_bits")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of linked documents: the one with the smallest doc_id."""
    numbered = with_own_number(docs, "__number")
    groups = near_duplicates(numbered.select(F.col("__number").alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__number"))
    return numbered.join(kept, "__number", "left_semi").select(*docs.columns)
