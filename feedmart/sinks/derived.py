"""Derived tables: named query results rebuilt in dependency order.

A derived table is a name, the query that computes it (SQL text or a function
of the session) and the names it reads.  Each rebuild writes a new committed
version (see :class:`~feedmart.sinks.tables.VersionedTable`) and then points the
session's view of that name at it, so later rebuilds read fresh inputs and a
failing rebuild leaves the old version readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from feedmart.sinks.tables import VersionedTable

Query = str | Callable[[SparkSession], DataFrame]


@dataclass(frozen=True)
class Derived:
    name: str
    query: Query
    reads: tuple[str, ...] = field(default_factory=tuple)


def _run(spark: SparkSession, query: Query) -> DataFrame:
    return spark.sql(query) if isinstance(query, str) else query(spark)


def create_table_as(
    spark: SparkSession, name: str, query: Query, location: str, meta: dict | None = None
) -> DataFrame:
    """Replace the table ``name`` stored under ``location`` with the query result; return it read back.

    The query is planned and run before the new version becomes current, so a
    failing query leaves the old table readable under the same view name.  ``meta`` is
    stored with the version.
    """
    table = VersionedTable(f"{location.rstrip('/')}/{name}")
    table.replace(_run(spark, query), meta=meta)
    current = table.read(spark)
    current.createOrReplaceTempView(name)
    return current


def refresh_order(tables: Iterable[Derived]) -> list[str]:
    """Names in an order where every table comes after the derived tables it reads.

    A dependency cycle raises ``ValueError`` before anything is written.
    """
    tables = list(tables)
    names = {t.name for t in tables}
    graph = {t.name: {r for r in t.reads if r in names} for t in tables}
    try:
        return list(TopologicalSorter(graph).static_order())
    except CycleError as err:
        raise ValueError(f"derived tables form a cycle: {err.args[1]}") from err


def refresh_derived_tables(
    spark: SparkSession, tables: Iterable[Derived], location: str, meta: dict | None = None
) -> Mapping[str, DataFrame]:
    """Rebuild every derived table in dependency order; return each one read back."""
    by_name = {t.name: t for t in tables}
    out: dict[str, DataFrame] = {}
    for name in refresh_order(by_name.values()):
        out[name] = create_table_as(spark, name, by_name[name].query, location, meta)
    return out
