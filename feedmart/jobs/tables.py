"""Reading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def open_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Set the session to UTC and read each named table."""
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]
