"""Telling documents apart, and reading texts inside tasks in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.session import checkpoint_root

SLICE_CHARS = 1_000_000
BATCH_BYTES = "8m"


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks in batches of a few megabytes, so that workers stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_slices(batches: Iterator[pd.DataFrame], most_chars: int = SLICE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """(doc_ids, texts) of consecutive rows with about ``most_chars`` characters; null texts are empty.

    A longer text comes alone, so memory is bounded by the longest text.
    """
    for batch in batches:
        texts = ["" if t is None else t for t in batch["text"]]
        ids = batch["doc_id"].tolist()
        part = np.cumsum([len(t) for t in texts]) // most_chars if texts else np.array([], int)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield ids[a:b], texts[a:b]


def with_own_number(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that is different for every row and ascends with doc_id.

    That is the id itself where ids are neither null nor repeated.  Else rows are numbered in
    the order of id (null last) and text, and kept in the shared folder so that numbers stay.
    """
    ids = docs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return docs.withColumn(name, F.col("doc_id").cast("long"))
    checkpoint_root(docs.sparkSession)
    in_order = docs.orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return in_order.withColumn(name, F.monotonically_increasing_id()).checkpoint()


def sampled_rows(rows: DataFrame, about: int, seed: int) -> DataFrame:
    """About ``about`` of the rows (all, if there are fewer), chosen by a hash of their doc_id."""
    count = rows.count()
    return rows if count <= about else rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(count)) < about)
