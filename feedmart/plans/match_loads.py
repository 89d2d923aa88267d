"""Loading football matches into the keyed match store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.plans.matches import match_batch
from feedmart.schemas import MATCH_STORE
from feedmart.sinks.keyed import KeyedTable
from feedmart.sinks.tables import VersionedTable
from feedmart.sinks.writes import upsert


def load_matches(raw: DataFrame, competitions: DataFrame | None, store: KeyedTable | VersionedTable) -> int:
    """Upsert the listed competitions' matches (latest fetch per id) into ``store`` by id.

    Returns the number of distinct match ids inserted or replaced; an empty batch
    writes nothing.  The store is created from its schema when missing.
    """
    return upsert(match_batch(raw, competitions), store, MATCH_STORE, ["id"])
