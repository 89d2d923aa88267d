"""Stored tables on plain Parquet: replaceable and append-only (keyed ones: :mod:`feedmart.sinks.keyed`).

Plain Parquet has no transactions, so every write goes to a new directory and
becomes visible only once Spark's job commit has written its ``_SUCCESS`` file:

* :class:`VersionedTable` holds whole versions ``v<seq>-<id>``; readers take the
  newest committed one.  Replacing a table can therefore fail at any point and
  leave the previous version readable, and the query that feeds a replacement
  may read the table it replaces.
* :class:`SegmentedTable` is append-only: segments ``s<seq>-<id>``, read
  together.  A load that stops before its commit leaves an uncommitted segment
  that readers ignore, so a rerun gives the same table as one clean run.

Both can start from a ``base``: an existing Parquet table (for example one an
earlier system left) that counts as version zero and is only ever read.  Nothing
is deleted: superseded versions and uncommitted attempts stay on disk until an
operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart import fs

SUCCESS = "_SUCCESS"
# Hidden file (ignored by Parquet readers) holding a version's metadata.
META = "_meta.json"


def _committed(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(sequence, path) of the committed children ``<prefix><seq>-<id>`` of ``root``.

    One glob over ``<prefix>*/_SUCCESS`` finds them all, rather than one existence
    check per child, which matters on object stores with thousands of segments.
    """
    out = []
    for marker in fs.glob_paths(spark, f"{root}/{prefix}*/{SUCCESS}"):
        name = marker.rsplit("/", 2)[-2]
        head = name[len(prefix):].split("-", 1)[0]
        if head.isdigit():
            out.append((int(head), f"{root}/{name}"))
    return sorted(out)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class VersionedTable:
    """A table replaced as a whole; each replacement is a new committed version."""

    def __init__(self, root: str, base: str | None = None):
        self.root = root.rstrip("/")
        self.base = base

    def versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        return _committed(spark, self.root, "v")

    def current_path(self, spark: SparkSession) -> str | None:
        versions = self.versions(spark)
        if versions:
            return versions[-1][1]
        if self.base and fs.exists(spark, self.base):
            return self.base
        return None

    def exists(self, spark: SparkSession) -> bool:
        return self.current_path(spark) is not None

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(spark)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {self.root} has no committed version")
            return empty_frame(spark, schema)
        return spark.read.parquet(path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = (), meta: dict | None = None) -> str:
        """Write ``df`` as the next version; the old one stays readable until this commits.

        ``meta`` (a small JSON-able dict) is stored with the version, before its rows.
        """
        spark = df.sparkSession
        versions = self.versions(spark)
        seq = versions[-1][0] + 1 if versions else 1
        path = f"{self.root}/v{seq:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if meta is not None:
            fs.create_text(spark, f"{path}/{META}", json.dumps(meta))
            writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def current_meta(self, spark: SparkSession) -> dict | None:
        """The ``meta`` stored with the current version, if it has one."""
        versions = self.versions(spark)
        if not versions or not fs.exists(spark, f"{versions[-1][1]}/{META}"):
            return None
        return json.loads(fs.read_text(spark, f"{versions[-1][1]}/{META}"))


class SegmentedTable:
    """An append-only table: a base plus committed segments, read together."""

    def __init__(self, root: str, base: str | None = None):
        self.root = root.rstrip("/")
        self.base = base

    def segments(self, spark: SparkSession) -> list[tuple[int, str]]:
        return _committed(spark, self.root, "s")

    def paths(self, spark: SparkSession) -> list[str]:
        paths = [p for _, p in self.segments(spark)]
        if self.base and fs.exists(spark, self.base):
            paths.insert(0, self.base)
        return paths

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.paths(spark))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        paths = self.paths(spark)
        if not paths:
            return empty_frame(spark, schema)
        names = [f.name for f in schema.fields]
        return spark.read.parquet(*paths).select(*[F.col(n).cast(f.dataType) for n, f in zip(names, schema.fields)])

    def next_seq(self, spark: SparkSession) -> int:
        segments = self.segments(spark)
        return segments[-1][0] + 1 if segments else 1

    def next_segment_path(self, spark: SparkSession) -> str:
        return f"{self.root}/s{self.next_seq(spark):010d}-{uuid.uuid4().hex[:8]}"

    def write_segment(self, df: DataFrame, path: str, sort_within: Sequence[str] = ()) -> str:
        """Write ``df`` to a new segment ``path``, sorted within files so min/max statistics prune well."""
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(path)
        return path

    def append(self, df: DataFrame, sort_within: Sequence[str] = ()) -> str:
        """Write ``df`` as the next segment."""
        return self.write_segment(df, self.next_segment_path(df.sparkSession), sort_within)


def has_null_key(df: DataFrame, keys: Sequence[str]) -> bool:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return not df.where(cond).isEmpty()


def has_repeated_key(df: DataFrame, keys: Sequence[str]) -> bool:
    return not df.groupBy(*keys).count().where(F.col("count") > 1).isEmpty()
