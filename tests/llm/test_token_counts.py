"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmart.llm import jobs
from feedmart.llm.token_counts import TokenCounter, count_tokens

ODD = [
    "",
    " a  b ",
    "don't STOP!! it's x2y, Word?! (really...)",
    "ΣΑΣ İx ǅ",
    "été  n b ́a",
    "<|endoftext|> a<|endoftext|><|startoftext|>b",
    "東京 タワー\x1cz",
    "\x0bq﻿r x\x0c\x0by",
    "ab" * 3_000,
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_counts_equal_the_tokenizers(path):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("abcdethinorsABC éß'.,!1 \n", k=rng.randrange(300))) for _ in range(300)]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    counter = TokenCounter(path, most_words=50)  # so that the memory is emptied between calls
    assert counter.counts(pa.array(texts)).tolist() == expected == counter.counts(pa.array(texts)).tolist()


def test_other_tokenizers_are_refused(tmp_path, path):
    changed = tmp_path / "other.json"
    with open(path, encoding="utf-8") as file:
        changed.write_text(file.read().replace('"BPE"', '"WordPiece"'), encoding="utf-8")
    with pytest.raises(ValueError, match="no byte-level BPE"):
        TokenCounter(str(changed))


def test_count_of_a_table(spark):
    rows = [(1, None, 5), (1, "", 5), (None, "an é", 5), (2, "word " * 2_049, 5), (3, "word " * 2_048, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    found = sorted(map(tuple, count_tokens(docs, jobs.tokenizer_path()).collect()), key=repr)
    assert found == sorted(
        [(1, 0, 0, False), (1, 0, 0, False), (None, 5, 2, False), (2, 10_245, 2_049, True), (3, 10_240, 2_048, False)], key=repr
    )
    assert count_tokens(docs.limit(0), jobs.tokenizer_path()).collect() == []
