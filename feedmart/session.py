"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folder inside the checkpoint directory that holds tables written by feedmart jobs.
WORK_SUBDIR = "feedmart"


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC; make the session agree so instants print and parse as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...), since executors can be lost and
    every task must see the folder.  Only a local-mode session without the setting
    gets a private temporary folder, which is then also registered for
    ``DataFrame.checkpoint``.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # The setting is fixed once the context runs, so register the folder with the context.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-"))
        root = context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"
