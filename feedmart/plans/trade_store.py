"""The trade store: append-only segments plus a small marks table per segment.

A load needs two things from the store: each symbol's greatest timestamp (its
mark) and the greatest record id.  Computing them from the stored trades would
scan the whole store on every load.  Instead every segment is written together
with its own marks (one row per symbol: greatest timestamp and record id), and a
cumulative marks table - built once from the base, then updated after each
append - records the last segment it covers.  Reading the current marks touches
that small table plus the marks of any newer segment, so a load costs in
proportion to its batch, not to the store or the number of segments.

Marks of a segment are written before the segment commits; marks whose segment
never committed are ignored, so a stop between the two leaves nothing visible.

Trades are removed by listing them in a table beside the segments, which readers leave
out; no segment is written anew.  Marks stay as they are, so a removed trade isn't
loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import fs
from feedmart.operators.lookup import checked_broadcast
from feedmart.schemas import TRADE_STORE
from feedmart.sinks.tables import SUCCESS, SegmentedTable, VersionedTable

MARKS_SCHEMA = "symbol string, incremental_value string, max_record_id bigint"


def segment_marks(rows: DataFrame) -> DataFrame:
    """Per symbol: the greatest timestamp and record id of ``rows``."""
    return rows.groupBy("symbol").agg(
        F.max("timestamp").alias("incremental_value"), F.max("record_id").alias("max_record_id")
    )


class TradeStore:
    """The trade store at ``root`` (optionally on top of a read-only ``base`` table)."""

    def __init__(self, root: str, base: str | None = None):
        self.table = SegmentedTable(root, base)
        self._marks_table = VersionedTable(f"{self.table.root}/_marks")
        self._removed = SegmentedTable(f"{self.table.root}/_removed")

    @property
    def root(self) -> str:
        return self.table.root

    def read(self, spark: SparkSession, with_removed: bool = False) -> DataFrame:
        rows = self.table.read(spark, TRADE_STORE)
        if with_removed or not self.removals(spark):
            return rows
        return rows.join(checked_broadcast(self.removed(spark).select("record_id")), "record_id", "left_anti")

    def remove(self, rows: DataFrame) -> str:
        """Take stored ``rows`` out of the store; the path of the list that names them."""
        return self._removed.append(rows)

    def removals(self, spark: SparkSession) -> int:
        """Number of the last removal, 0 if nothing was ever removed."""
        return self._removed.next_seq(spark) - 1

    def removed(self, spark: SparkSession, after: int = 0) -> DataFrame:
        """The rows taken out by removals numbered above ``after``."""
        paths = [path for seq, path in self._removed.segments(spark) if seq > after]
        return spark.read.parquet(*paths) if paths else spark.createDataFrame([], TRADE_STORE)

    def segments(self, spark: SparkSession) -> list[tuple[int, str]]:
        return self.table.segments(spark)

    def _segment_marks_path(self, segment: str) -> str:
        name = segment.rstrip("/").rsplit("/", 1)[-1]
        return f"{self.root}/_marks-{name}"

    def _marks_of_segment(self, spark: SparkSession, segment: str) -> DataFrame:
        path = self._segment_marks_path(segment)
        if fs.exists(spark, f"{path}/{SUCCESS}"):
            return spark.read.parquet(path)
        return segment_marks(spark.read.parquet(segment))

    def marks(self, spark: SparkSession) -> DataFrame:
        """Per symbol: ``incremental_value`` (greatest timestamp) and ``max_record_id``.

        Reads the cumulative marks table (which records the last segment it
        covers) and folds in the marks of any newer segment; the first call
        builds the cumulative table from the base.
        """
        meta = self._marks_table.current_meta(spark)
        if meta is None:
            base = self.table.base
            if base and fs.exists(spark, base):
                self._marks_table.replace(segment_marks(spark.read.parquet(base)), meta={"covered": 0})
                meta = {"covered": 0}
        parts = [self._marks_table.read(spark)] if meta is not None else []
        covered = meta["covered"] if meta is not None else 0
        parts += [self._marks_of_segment(spark, path) for seq, path in self.segments(spark) if seq > covered]
        if not parts:
            return spark.createDataFrame([], MARKS_SCHEMA)
        return _fold(reduce(lambda a, b: a.unionByName(b), parts))

    def append(self, numbered: DataFrame) -> str:
        """Append numbered store rows as one segment (its marks written first), then fold the marks.

        If the fold does not happen (a stop right after the segment commits), the
        next :meth:`marks` folds the segment in from its own marks.
        """
        spark = numbered.sparkSession
        path = self.table.next_segment_path(spark)
        segment_marks(numbered).write.mode("errorifexists").parquet(self._segment_marks_path(path))
        self.table.write_segment(numbered, path, sort_within=["timestamp"])
        seq = int(path.rsplit("/", 1)[-1][1:].split("-", 1)[0])
        self._marks_table.replace(self.marks(spark), meta={"covered": seq})
        return path


def _fold(marks: DataFrame) -> DataFrame:
    return marks.groupBy("symbol").agg(
        F.max("incremental_value").alias("incremental_value"), F.max("max_record_id").alias("max_record_id")
    )
