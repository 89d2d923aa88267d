"""Counting tokens by byte-pair merging, without making any token ids.

A word starts as a linked list of characters.  A heap holds its adjacent pairs that the
tokenizer can merge; the pair of lowest rank is merged first, and the pairs that the new symbol
forms with its neighbours join the heap.  The word has as many tokens as characters, less one
for each merge.  Each different word is counted once and remembered.
"""

from __future__ import annotations

import json
import re
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.texts import use_small_batches

MOST_WORDS = 300_000  # remembered in a worker at a time
SEPARATORS = "[ \t\r\n]+"  # white space for every tokenizer; any other stays inside its word
MARKS = ".,;:!?"
BITS, PLACE_BITS = 24, 40  # of a symbol's number, and of a place in a word
SYMBOLS, PLACES = (1 << BITS) - 1, (1 << PLACE_BITS) - 1
NO_SYMBOL = SYMBOLS  # stands in the place of merged symbols and after the last one


class TokenCounter:
    """Counts tokens as the byte-level BPE tokenizer file at ``path`` gives them, without added begin or end tokens.

    Special tokens written out in a text count as one token each.
    """

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(settings["pre_tokenizer"]) or model.get("ignore_merges"):
            raise ValueError(f"{path} is no byte-level BPE tokenizer")
        if any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        # Symbols are numbers here; two side by side look up the rank of their merge, then the merged symbol.
        numbers, self.word_end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.numbers = {symbol: n for symbol, n in numbers.items() if len(symbol.removesuffix(self.word_end) or symbol) == 1}
        self.merges = {numbers[a] << BITS | numbers[b]: rank << BITS | numbers[a + b] for rank, (a, b) in enumerate(pairs)}
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        contents = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(contents) or "(?!)")
        self.by_words = self._pieces("a b\n c") == ["a", "b", "c"]
        self.plain = self.by_words and self._pieces("Word?!") == ["word", "?!"]
        self.most_words, self.known = most_words, {}

    def _pieces(self, text: str) -> list[str]:
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.splitter.pre_tokenize_str(normal)]

    def _pieces_of_word(self, word: str) -> list[str]:
        """As ``_pieces``, but quick for plain words with marks after them."""
        letters = word.rstrip(MARKS)
        if self.plain and letters.isascii() and letters.isalpha():
            return [letters.lower(), word[len(letters) :]] if len(letters) < len(word) else [letters.lower()]
        return self._pieces(word)

    def merged_length(self, piece: str) -> int:
        """How many symbols are left of ``piece`` when no pair can be merged any more."""
        number, merge_of = self.numbers, self.merges.get
        symbols = [number[c] for c in piece[:-1]]
        symbols += [number[piece[-1] + self.word_end], NO_SYMBOL]
        end = len(piece)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        heap = [m >> BITS << PLACE_BITS | at for at in range(end) if (m := merge_of(symbols[at] << BITS | symbols[at + 1]))]
        heapify(heap)
        left = end
        while heap:
            first = heappop(heap)
            at = first & PLACES
            gone = after[at]
            merge = merge_of(symbols[at] << BITS | symbols[gone])
            if merge is None or merge >> BITS != first >> PLACE_BITS:  # one of the two has been merged since
                continue
            symbols[at], symbols[gone] = merge & SYMBOLS, NO_SYMBOL
            after[at] = following = after[gone]
            if following <= end:
                before[following] = at
            left -= 1
            for start in (before[at], at) if at else (at,):
                if m := merge_of(symbols[start] << BITS | symbols[after[start]]):
                    heappush(heap, m >> BITS << PLACE_BITS | start)
        return left

    def count(self, text: str) -> int:
        """Tokens of one text or word; its pieces are remembered."""
        total = len(self.special.findall(text))
        for part in self.special.split(text) if total else [text]:
            for piece in self._pieces_of_word(part):
                if (found := self.known.get(piece)) is None:
                    found = self.merged_length(piece)
                    if len(piece) <= 64:
                        self.known[piece] = found
                total += found
        return total

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null texts have none."""
        if len(self.known) > self.most_words:
            self.known = {}
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_words:
            return np.fromiter(map(self.count, texts.to_pylist()), np.int64, len(texts))
        words = pc.split_pattern_regex(texts, SEPARATORS)
        coded = words.flatten().dictionary_encode()
        table = np.fromiter(map(self.count, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        before = np.r_[0, np.cumsum(table[coded.indices.to_numpy()])]
        bounds = words.offsets.to_numpy()
        return before[bounds[1:] - bounds[0]] - before[bounds[:-1] - bounds[0]]


@cache
def token_counter(path: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8; ``over_limit`` tells whether it has more than
    ``limit`` tokens.  A null or empty text has no bytes and no tokens.  Rows that repeat an id or
    have none are counted each, an empty table gives no rows, and other columns are ignored.  A
    very long text is counted whole, in about ten times its size of memory.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(tokenizer_path).counts(texts))

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
