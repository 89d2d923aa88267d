"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import numpy as np

from feedmart.llm import hard_negatives
from feedmart.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label long, rank string"


def from_all_pairs(rows: list[tuple], anchors: list[int]) -> list[tuple]:
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    found = []
    for anchor in anchors:
        at = ids.tolist().index(anchor)
        scores = whole @ whole[at]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != anchor]
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            near = [i for i in order if labels[i] != labels[at] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(anchor, int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(near[:5], 1)]
    return sorted(found)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 2_000)
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=20) + (i % 3 == 0)).tolist() if i % 5 else [0.5] * 20, int(rng.integers(3)), "r") for i in range(400)]
    odd = [(900, None, 1, "r"), (901, [1.0, None], 1, "r"), (902, [float("nan")] * 20, 1, "r"), (903, [0.5] * 20, None, "r"), (None, [0.5] * 20, 1, "r")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = sorted(map(tuple, mine_hard_negatives(table, table.where("vec_id % 20 = 0 or vec_id > 800")).collect()))
    assert found == from_all_pairs(rows, list(range(0, 400, 20))) and len(found) > 100


def test_lengths_copies_and_empty_tables(spark):
    rows = [(1, [1.0], 0, "r"), (2, [1.0, 0.0], 0, "r"), (3, [0.9, 9.0], 1, "r"), (3, [0.9, 9.0], 1, "r"), (4, [0.5], 1, "r"), (5, [], 1, "r")]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = 256 * 256
    expected = [(1, 2, rank, 3, whole, 256 * 230) for rank in (1, 2)]
    assert sorted(map(tuple, mine_hard_negatives(table, table.where("vec_id = 1")).collect())) == expected
    assert mine_hard_negatives(table.limit(0), table).collect() == [] == mine_hard_negatives(table, table.limit(0)).collect()
    alone = table.where("label = 0")
    assert mine_hard_negatives(alone, alone).collect() == []


def test_few_candidates_are_read_to_the_end():
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(4_000, 64)) * 0.6 ** np.arange(64) * 256)  # most of each length lies in few dimensions
    block, read = hard_negatives.Columns(rows, np.arange(4_000), np.zeros(4_000, int)), []

    def keep(least, most):
        kept = most >= np.partition(least, -5)[-5]
        read.append(int(kept.sum()))
        return kept

    candidates, scores = block.scores(rows[0], np.arange(4_000), keep)
    assert set(np.argsort(-(rows @ rows[0]), kind="stable")[:5]) <= set(candidates) and (scores == rows[candidates] @ rows[0]).all()
    assert read[1] < 400
