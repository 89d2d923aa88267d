"""Tables replaced partition by partition: keyed tables and date-partitioned summaries.

Rewriting a whole table to change a few partitions costs as much as the table,
and overwriting partitions in place deletes files that earlier runs wrote.
Here every version is a small JSON manifest naming, per partition value, the
folder that holds that partition's rows.  Replacing partitions writes new
folders for them only and a new manifest that reuses every other partition's
folder unchanged, so untouched partitions are never rewritten or removed.

A version becomes current when its manifest is created; the folders are written
before that, so a stop at any point leaves the previous version intact.

:class:`KeyedTable` keeps rows keyed by a numeric column in buckets, each a
range of keys; an upsert rewrites only the buckets its batch touches.  Keys that
grow over time (match ids, record ids) put updates into few recent buckets.  A
bucket that a batch would fill too far is cut into ranges with equally many rows,
so one task can write any bucket however the keys are spread.  The first upsert
into a table with a ``base`` (a plain Parquet table) writes all of the base's
buckets once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart import fs
from feedmart.functions.ranges import range_start
from feedmart.sinks.tables import empty_frame

_PART = "__part"
ROWS_PER_BUCKET = 1_000_000  # where buckets are cut
MOST_ROWS_PER_BUCKET = 2 * ROWS_PER_BUCKET  # from which a bucket is cut
# Values noted in manifests keep microseconds.
_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class PartitionedTable:
    """A table whose versions are manifests of partition folders."""

    def __init__(self, root: str, base: str | None = None):
        self.root = root.rstrip("/")
        self.base = base

    def _manifest_names(self, spark: SparkSession) -> list[tuple[int, str]]:
        out = []
        for name in fs.list_names(spark, self.root):
            if name.startswith("m") and name.endswith(".json") and name[1:-5].isdigit():
                out.append((int(name[1:-5]), f"{self.root}/{name}"))
        return sorted(out)

    def manifest(self, spark: SparkSession) -> dict | None:
        """The newest complete manifest, or None before the first write."""
        for _, path in reversed(self._manifest_names(spark)):
            try:
                return json.loads(fs.read_text(spark, path))
            except ValueError:
                continue
        return None

    def exists(self, spark: SparkSession) -> bool:
        return self.manifest(spark) is not None or bool(self.base and fs.exists(spark, self.base))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        current = self.manifest(spark)
        if current is not None:
            paths = list(current["parts"].values())
            if paths:
                return spark.read.parquet(*paths)
            return empty_frame(spark, T.StructType.fromJson(current["schema"]))
        if self.base and fs.exists(spark, self.base):
            return spark.read.parquet(self.base)
        if schema is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return empty_frame(spark, schema)

    def partition_paths(self, spark: SparkSession) -> dict[str, str]:
        """Partition value (as written in folder names) -> folder, for the current version."""
        current = self.manifest(spark)
        return dict(current["parts"]) if current else {}

    def replace_partitions(self, df: DataFrame, partition: Column, notes: dict | None = None, emptied: Sequence[str] = ()) -> str:
        """Make ``df`` the whole content of the partitions it has rows in (by ``partition``).

        Other partitions keep their folders, but for those in ``emptied``, whose rows are all in
        ``df``.  The manifest also notes how many rows each partition has, and ``notes``.
        Returns the new version's folder.
        """
        spark = df.sparkSession
        current = self.manifest(spark) or {"parts": {}, "rows": {}}
        parts, sizes = ({k: v for k, v in current[of].items() if k not in emptied} for of in ("parts", "rows"))
        names = self._manifest_names(spark)
        seq = names[-1][0] + 1 if names else 1
        folder = f"{self.root}/v{seq:010d}-{uuid.uuid4().hex[:8]}"
        grouped = df.withColumn(_PART, partition.cast("string")).repartition(_PART)  # else each task writes a file for each value
        grouped.write.mode("errorifexists").partitionBy(_PART).parquet(folder)
        for name in fs.list_names(spark, folder):
            if name.startswith(f"{_PART}="):
                parts[name.split("=", 1)[1]] = f"{folder}/{name}"
        written = spark.read.schema(f"{_PART} string").parquet(folder).groupBy(_PART).count()  # from the files' footers
        sizes |= dict(map(tuple, written.collect()))
        manifest = {"version": seq, "schema": json.loads(df.schema.json()), "parts": parts, "rows": sizes} | (notes or {})
        fs.create_text(spark, f"{self.root}/m{seq:010d}.json", json.dumps(manifest))
        return folder


class KeyedTable(PartitionedTable):
    """Rows keyed by the numeric column ``key``, in buckets named by their first key.

    A bucket reaches up to the next one's first key, and the first one has no lower end.
    """

    def __init__(self, root: str, key: str, base: str | None = None):
        super().__init__(root, base)
        self.key = key

    def _cuts(self, keys: DataFrame) -> list[int]:
        """First keys of ranges with about ``ROWS_PER_BUCKET`` rows each, found by a range shuffle of the keys."""
        size = keys.agg(F.count(F.lit(1)).alias("rows"), F.min(self.key).alias("first")).first()
        parts = round(size["rows"] / ROWS_PER_BUCKET)
        if parts < 2:
            return [int(size["first"])]
        ranged = keys.repartitionByRange(parts, self.key).groupBy(F.spark_partition_id()).agg(F.min(self.key))
        return [int(first) for _, first in ranged.collect()]  # one number per bucket

    def highest(self, spark: SparkSession, column: str) -> object:
        """The greatest value of ``column``: as noted with the current version, else from all rows."""
        noted = (self.manifest(spark) or {}).get("highest", {}).get(column)
        if noted is None:
            return self.read(spark).agg(F.max(column)).first()[0]
        return spark.range(1).select(F.from_json(F.lit(noted["value"]), noted["schema"], _JSON)["highest"]).first()[0]

    def merge(self, rows: DataFrame, keys: list[str], schema: T.StructType, highest_of: str | None = None) -> None:
        """Replace or insert ``rows`` (one per key, already in ``schema``) in the touched buckets.

        ``highest_of`` names a column in which no stored row exceeds all of ``rows``; its
        greatest value is noted with the new version.
        """
        spark, key = rows.sparkSession, F.col(self.key)
        current = self.manifest(spark)
        if current is None:
            old, touched = self.read(spark, schema), []
            starts = self._cuts(old.select(self.key).union(rows.select(self.key)))
        else:
            starts = sorted(map(int, current["parts"]))
            new = {str(start): n for start, n in rows.groupBy(range_start(key, starts)).count().collect()}
            touched, old = list(new), spark.read.parquet(*[current["parts"][b] for b in new])
            if suspects := [int(b) for b, n in new.items() if n + current["rows"][b] > MOST_ROWS_PER_BUCKET]:
                stored_or_new = old.select(self.key).union(rows.select(self.key)).distinct()
                crowded = stored_or_new.withColumn("start", range_start(key, starts)).where(F.col("start").isin(suspects))
                too_large = crowded.groupBy("start").count().where(F.col("count") > MOST_ROWS_PER_BUCKET).collect()
                if too_large:
                    starts = sorted({*starts, *self._cuts(crowded.where(F.col("start").isin([r["start"] for r in too_large])))})
        kept = old.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields]).join(
            rows.select(*keys), keys, "left_anti"
        )
        notes: dict = {}
        if highest_of:
            top = rows.agg(F.max(highest_of).alias("highest"))
            value = top.select(F.to_json(F.struct("highest"), _JSON)).first()[0]
            notes["highest"] = {highest_of: {"value": value, "schema": f"highest {top.schema['highest'].dataType.simpleString()}"}}
        self.replace_partitions(kept.unionByName(rows), range_start(key, starts), notes, touched)
