"""Hard negatives for training embeddings: rows of another label that score nearly as high as a true match.

Vectors are stored by dimension.  An anchor reads the dimensions in which it is largest first and
adds up each candidate's score.  The least and greatest value of every dimension say how much
the unread ones can still add or take away; candidates that can't get into the wanted range any
more are dropped, so that later dimensions are read for few of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.texts import use_small_batches
from feedmart.llm.vector_blocks import Scan, is_finite, scan_blocks, whole_matrix
from feedmart.session import checkpoint_root

BLOCK_VALUES = 1 << 25  # numbers in a block at most
BLOCK_ROWS = 8_192  # in a block of a small table
STEP = 8  # dimensions between two looks at the bounds

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """A block of vectors, one array per dimension."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.ids, self.labels = ids, labels
        self.low, self.high = rows.min(axis=0), rows.max(axis=0)
        small = max(-self.low.min(initial=0), self.high.max(initial=0)) < 1 << 24  # float32 holds such numbers exactly
        self.values = np.ascontiguousarray(rows.T, np.float32 if small else np.float64)

    def scores(self, anchor: np.ndarray, candidates: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """(candidates, scores) of those that ``keep`` leaves, given the least and greatest score each can get."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        unread = np.c_[np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [0, 0]]
        scores = np.zeros(len(candidates))
        for at in range(0, len(order), STEP):
            dimensions = order[at : at + STEP]
            scores += anchor[dimensions] @ self.values[dimensions[:, None], candidates].astype(np.float64)
            least, most = unread[:, min(at + STEP, len(order))]
            kept = keep(scores + least, scores + most)
            candidates, scores = candidates[kept], scores[kept]
        return candidates, scores

    def best(self, candidates: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``count`` highest, equal ones by id."""
        order = np.lexsort((self.ids[candidates], -scores))[:count]
        return self.ids[candidates[order]], scores[order]


def _highest(values: np.ndarray, count: int, otherwise: float) -> float:
    """The lowest of the ``count`` highest values."""
    return np.partition(values, -count)[-count] if len(values) >= count else otherwise


def positives_in(block: Columns, anchor: np.ndarray, own_id: int, label: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the block's best rows with the anchor's label."""
    same = np.flatnonzero((block.labels == label) & (block.ids != own_id))
    return block.best(*block.scores(anchor, same, lambda least, most: most >= _highest(least, count, -np.inf)), count)


def negatives_in(
    block: Columns, anchor: np.ndarray, own_id: int, label: int, ranges: list[tuple[int, int]], count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range (lowest, highest score), (ids, scores) of the block's best rows of other labels within it."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(least), bool)
        for low, high in ranges:
            sure = least[(least >= low) & (most <= high)]
            kept |= (most >= _highest(sure, count, low)) & (least <= high)
        return kept

    others = np.flatnonzero((block.labels != label) & (block.ids != own_id))
    candidates, scores = block.scores(anchor, others, keep)
    within = [(scores >= low) & (scores <= high) for low, high in ranges]
    return [block.best(candidates[w], scores[w], count) for w in within]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of floor(scale * x) of the components; sums must stay below 2^53
    to be exact.  An anchor's positives are the rows of its label with the highest scores.  For
    each positive come the highest-scoring rows of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's.  Equal scores go by id.

    Rows with a null id, label or vector, or null or non-finite components, take no part, as
    anchors too.  Shorter vectors end in zeros.  No row with the anchor's own id is found.  Rows
    that repeat an id are candidates each; of anchors that share an id only the one with the
    smallest label, then vector, asks.  Anchors without positives or without negatives in range
    have no rows, as have empty tables.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    use_small_batches(spark)

    def usable(rows: DataFrame) -> DataFrame:
        complete = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & is_finite(F.col(vector_column))
        return rows.where(complete).select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")
        )

    stored, asking = usable(vectors), usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
    asking = asking.select(F.col("id").alias("anchor_id"), "first.*").checkpoint()
    size = stored.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 1, 1)
    # Every anchor goes to every block: blocks are as large as memory allows, unless all copies are still few.
    fewest = -(-size.rows * width // BLOCK_VALUES)
    blocks = max(1, fewest, min(size.rows // BLOCK_ROWS, size.rows // max(asking.count(), 1)))
    stored = stored.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
    to_all = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block")

    def opened(search: Callable[[Columns, np.ndarray, dict], list[tuple]], names: list[str]) -> Callable[[pa.Table], Scan]:
        def open_block(rows: pa.Table) -> Scan:
            block = Columns(whole_matrix(rows["vector"], width, scale), rows["id"].to_numpy(), rows["label"].to_numpy())

            def scan(asked: pa.Table) -> pa.Table:
                anchors = whole_matrix(asked["vector"], width, scale)
                found = [r for a, row in zip(anchors, asked.drop_columns("vector").to_pylist(), strict=True) for r in search(block, a, row)]
                return pa.table({n: pa.array([r[i] for r in found], pa.int64()) for i, n in enumerate(names)})

            return scan

        return open_block

    def find_positives(block: Columns, anchor: np.ndarray, row: dict) -> list[tuple]:
        ids, scores = positives_in(block, anchor, row["anchor_id"], row["label"], positives)
        return [(row["anchor_id"], i, int(s)) for i, s in zip(ids, scores, strict=True)]

    def find_negatives(block: Columns, anchor: np.ndarray, row: dict) -> list[tuple]:
        ranges = [(-(-least_percent * p // 100), most_percent * p // 100) for p in row["scores"]]
        found = negatives_in(block, anchor, row["anchor_id"], row["label"], ranges, negatives)
        return [
            (row["anchor_id"], p, i, int(s)) for p, (ids, scores) in zip(row["scores"], found, strict=True) for i, s in zip(ids, scores, strict=True)
        ]

    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    columns = ["anchor_id", "positive_id", "positive_score"]
    matched = scan_blocks(stored, asking.select("*", to_all), opened(find_positives, columns), ", ".join(f"{c} long" for c in columns))
    matched = matched.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).select(*columns, "n").checkpoint()

    # Positives with the same score have the same negatives.
    wanted = matched.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    hardest = Window.partitionBy("anchor_id", "positive_score").orderBy(F.col("negative_score").desc(), "negative_id")
    columns = ["anchor_id", "positive_score", "negative_id", "negative_score"]
    found = scan_blocks(
        stored, asking.join(wanted, "anchor_id").select("*", to_all), opened(find_negatives, columns), ", ".join(f"{c} long" for c in columns)
    )
    found = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return matched.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
