"""Readers for lookups, competition lists, stored tables and SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.schemas import EXCHANGE_CODES


def read_csv_lookup(spark: SparkSession, path: str, schema: T.StructType = EXCHANGE_CODES) -> DataFrame:
    """Read a CSV lookup with a header line; leading blanks of each value are dropped."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def scan_competitions(competitions: DataFrame) -> DataFrame:
    """The competition list as returned: id, name, code, type and plan, repeats and null ids kept."""
    return competitions.select("id", "name", "code", "type", "plan")


def competition_ids(competitions: DataFrame) -> DataFrame:
    """The id of every listed competition, repeats and missing ids kept."""
    return competitions.select("id")


def read_response_array(spark: SparkSession, path: str, field: str, element: T.StructType) -> DataFrame:
    """Rows of the ``field`` array of landed JSON responses (one document per line or file)."""
    envelope = T.StructType([T.StructField(field, T.ArrayType(element))])
    return (
        spark.read.schema(envelope)
        .option("mode", "FAILFAST")
        .json(path)
        .select(F.inline(field))
    )


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """A whole stored Parquet table."""
    return spark.read.parquet(path)


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """The result of SQL ``text`` after registering ``tables`` as temporary views.

    ``args`` binds named parameters (``:name``), including table and column names
    through ``IDENTIFIER(:name)``, so no text templating is needed.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)
