"""Connected components of a large graph, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b): root is the component's smallest node.

    Each round gives a node its neighbours' smallest label, then that label's own label, so
    long chains shorten by half.  Rounds end when no label changes.  Every round is
    checkpointed; a hot node only meets joins, whose large partitions Spark splits, and
    minimums, which are combined before the shuffle.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")).checkpoint()
    state = None
    while True:
        heard = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "root")
        heard = heard.union(labels).groupBy("node").agg(F.min("root").alias("root")).checkpoint()
        parents = heard.select(F.col("node").alias("parent"), F.col("root").alias("grandparent"))
        labels = heard.join(parents, F.col("root") == F.col("parent")).select("node", F.col("grandparent").alias("root"))
        labels = labels.checkpoint()
        now = labels.agg(F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()[0]
        if now == state:
            return labels
        state = now
