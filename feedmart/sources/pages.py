"""Landed pages of the paged trade feed.

A request (one symbol, one start) is answered by a chain of pages: each page
names the token of the next one.  Pages land out of order, some twice, some
never reached by any token, and a chain can break.  :func:`scan_trades` keeps
exactly the pages a client following the tokens from the first page would read.

Following a chain one hop per Spark job would take as many jobs as the longest
chain has pages.  Instead the hop relation is squared each round (pointer
doubling): after round k the reached set covers every page within 2**k hops, so
a chain of n pages needs about log2(n) rounds.  Every round is a pair of
equi-joins on (request_id, page_no) keys, which spread across tasks even when
one request holds most pages, and each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.timestamps import parse_utc_instant
from feedmart.operators.lookup import checked_broadcast
from feedmart.session import checkpoint_root

PAGE_KEY = ["request_id", "page_no"]
TRADE_FIELDS = ["c", "i", "p", "s", "t", "x", "z", "u"]
_DAY_MICROS = 86_400 * 1_000_000


def page_trades(pages: DataFrame) -> DataFrame:
    """One row per trade element of every page row given, with the page's columns first."""
    page_columns = [c for c in pages.columns if c != "trades"]
    return pages.select(*page_columns, F.inline("trades"))


def page_hops(pages: DataFrame) -> DataFrame:
    """Pairs (request_id, src, dst): page ``dst`` carries the token that page ``src`` points to."""
    meta = pages.select("request_id", "page_no", "page_token", "next_page_token").distinct()
    src = meta.where(F.col("next_page_token").isNotNull()).select(
        "request_id", F.col("page_no").alias("src"), F.col("next_page_token").alias("token")
    )
    dst = meta.where(F.col("page_token").isNotNull()).select(
        "request_id", F.col("page_no").alias("dst"), F.col("page_token").alias("token")
    )
    return src.join(dst, ["request_id", "token"]).select("request_id", "src", "dst").distinct()


def reached_pages(pages: DataFrame) -> DataFrame:
    """(request_id, page_no) of every page reached from a first page (one with a null token)."""
    checkpoint_root(pages.sparkSession)
    reached = (
        pages.where(F.col("page_token").isNull()).select(*PAGE_KEY).distinct().checkpoint(eager=True)
    )
    hops = page_hops(pages).checkpoint(eager=True)
    size = reached.count()
    while not hops.isEmpty():
        step = reached.join(
            hops.withColumnRenamed("src", "page_no"), ["request_id", "page_no"]
        ).select("request_id", F.col("dst").alias("page_no"))
        grown = reached.unionByName(step).distinct().checkpoint(eager=True)
        grown_size = grown.count()
        if grown_size == size:
            return grown
        reached, size = grown, grown_size
        first = hops.withColumnRenamed("dst", "mid")
        second = hops.withColumnRenamed("src", "mid").withColumnRenamed("dst", "end")
        hops = (
            first.join(second, ["request_id", "mid"])
            .select("request_id", "src", F.col("end").alias("dst"))
            .distinct()
            .checkpoint(eager=True)
        )
    return reached


def scan_trades(pages: DataFrame) -> DataFrame:
    """Trades of the landed pages reached by following tokens, one row per trade element.

    A page landed twice is read once; a reached page with null or empty ``trades``
    adds nothing but paging continues past it.  Most pages landed once and are reached, so
    they stay where they are; only the few that landed again are shuffled with their trades.
    """
    pages = pages.dropna(subset=PAGE_KEY)
    landed = pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    reached = reached_pages(pages).withColumn("reached", F.lit(True))
    others = landed.join(reached, PAGE_KEY, "left").where("reached is null or copies > 1").checkpoint()
    repeated = others.where("reached").select(*PAGE_KEY)
    kept = pages.join(checked_broadcast(others.select(*PAGE_KEY)), PAGE_KEY, "left_anti")
    kept = kept.unionByName(pages.join(checked_broadcast(repeated), PAGE_KEY, "left_semi").dropDuplicates(PAGE_KEY))
    return kept.select("request_id", "page_no", "symbol", F.inline("trades"))


def page_chain_report(pages: DataFrame) -> DataFrame:
    """Per request: pages landed, reached from the first page, and whether the chain breaks.

    ``broken_chain`` is true when a reached page names a next token that no landed
    page of the request carries (its next page never landed) or when no first page
    landed at all.  ``unreached_pages`` counts landed pages no token leads to.
    """
    meta = pages.select("request_id", "symbol", "page_no", "page_token", "next_page_token").distinct()
    reached = reached_pages(pages).withColumn("__reached", F.lit(True))
    tokens = meta.where(F.col("page_token").isNotNull()).select(
        "request_id", F.col("page_token").alias("next_page_token"), F.lit(True).alias("__lands")
    ).distinct()
    flagged = (
        meta.join(reached, ["request_id", "page_no"], "left")
        .join(tokens, ["request_id", "next_page_token"], "left")
        .withColumn("__reached", F.coalesce("__reached", F.lit(False)))
    )
    dangling = F.col("__reached") & F.col("next_page_token").isNotNull() & F.col("__lands").isNull()
    report = flagged.groupBy("request_id").agg(
        F.min("symbol").alias("symbol"),
        F.countDistinct("page_no").alias("pages_landed"),
        F.countDistinct(F.when(F.col("__reached"), F.col("page_no"))).alias("pages_reached"),
        F.max(dangling.cast("int")).alias("__dangling"),
    )
    return report.select(
        "request_id",
        "symbol",
        "pages_landed",
        "pages_reached",
        (F.col("pages_landed") - F.col("pages_reached")).alias("unreached_pages"),
        ((F.col("__dangling") == 1) | (F.col("pages_reached") == 0)).alias("broken_chain"),
    )


def split_date_range(requests: DataFrame, start: str = "request_start", end: str = "request_end") -> DataFrame:
    """Cut each [start, end) into one-day UTC ranges; none when end <= start.

    ``start`` and ``end`` are RFC 3339 text or timestamps; a missing bound is an
    error.  Days are 24 hours counted from ``start``; the last range stops at ``end``.
    """
    def instant(name: str):
        column = F.col(name)
        if dict(requests.dtypes)[name] == "string":
            column = parse_utc_instant(column, name)
        return F.when(column.isNull(), F.raise_error(F.lit(f"missing {name}"))).otherwise(
            F.unix_micros(column.cast("timestamp"))
        )

    bounds = requests.select("request_id", instant(start).alias("__s"), instant(end).alias("__e"))
    days = F.ceil((F.col("__e") - F.col("__s")) / F.lit(_DAY_MICROS)).cast("long")
    ranged = bounds.where(F.col("__e") > F.col("__s")).select(
        "request_id", "__s", "__e", F.explode(F.sequence(F.lit(0).cast("long"), days - 1)).alias("__k")
    )
    range_start = F.col("__s") + F.col("__k") * F.lit(_DAY_MICROS)
    return ranged.select(
        "request_id",
        F.timestamp_micros(range_start).alias("range_start"),
        F.timestamp_micros(F.least(range_start + F.lit(_DAY_MICROS), F.col("__e"))).alias("range_end"),
    )
