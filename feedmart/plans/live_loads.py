"""Loading new trades straight from the feed."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedmart.functions.timestamps import next_nanosecond
from feedmart.plans.trade_loads import LoadResult, follow_store, load_trades
from feedmart.plans.trade_store import TradeStore
from feedmart.schemas import DEFAULT_TRADE_START
from feedmart.session import checkpoint_root
from feedmart.sources.feeds import register_feeds


def load_from_feed(
    spark: SparkSession,
    symbols: Iterable[str],
    feed: dict[str, str],
    codes: DataFrame,
    store: TradeStore,
    summaries: str,
    start: str = DEFAULT_TRADE_START,
) -> LoadResult:
    """Fetch each symbol's trades since its latest stored one (else since ``start``), append them, update the summaries.

    ``feed`` holds the feed reader's other options, such as ``url`` and ``headers``.  What was
    fetched is kept in the shared folder first, so that a lost executor doesn't ask again.
    """
    checkpoint_root(spark)
    register_feeds(spark)
    marks = store.marks(spark).select("symbol", next_nanosecond("incremental_value").alias("next_start"))
    known = {r["symbol"]: r["next_start"] for r in marks.collect()}  # one row per symbol
    starts = json.dumps({symbol: known.get(symbol, start) for symbol in symbols})
    fetched = spark.read.format("trade_feed").options(starts=starts, **feed).load().checkpoint()
    result = load_trades(fetched, codes, store, start)
    follow_store(spark, store, summaries)
    return result
