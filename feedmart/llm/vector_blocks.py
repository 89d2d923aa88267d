"""Vectors in tasks: as matrices of whole numbers, and in blocks that are read once for many queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scan = Callable[[pa.Table], pa.Table]


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` and all its components are there and finite; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, a row per vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(flat) == len(sizes) * width:
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return rows


def scan_blocks(stored: DataFrame, asked: DataFrame, open_block: Callable[[pa.Table], Scan], schema: str) -> DataFrame:
    """What the queries in ``asked`` find in the block of ``stored`` rows that they are sent to.

    Both have a column ``block``.  A task reads all rows of a block into one table, opens it with
    ``open_block`` and hands the queries to the function it returns, one batch after another.  So
    memory holds one block and one batch of queries, however many there are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, scan = None, [], None
        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            new = (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(block)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                if block[start] != current:
                    current, rows, scan = block[start], [], None
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                if not asks[start]:
                    rows.append(part)
                    continue
                if rows:
                    scan, rows = open_block(pa.concat_tables(rows)), []
                if scan:
                    yield from scan(part).to_batches()

    both = stored.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(work, schema)
