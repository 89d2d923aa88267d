"""Running configured jobs in order and reporting what each wrote."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def run_jobs(spark: SparkSession, jobs: Sequence[tuple[str, Callable[[], int]]]) -> DataFrame:
    """Run each (name, job) in order; a failing job raises and stops the rest.

    Each job returns the number of rows it wrote.  The report has one row per job run.
    """
    report = []
    for name, job in jobs:
        report.append((name, int(job())))
    return spark.createDataFrame(report, "job string, rows_written bigint")
