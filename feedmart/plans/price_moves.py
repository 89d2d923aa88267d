"""How a listed club's share price moves over each of its finished matches.

Prices are looked up as of a time: the last trade before it, or the first one from it on.
Trades are read once and reduced to the opening and closing price of each symbol and hour,
hours being cut at the asked times.  The nearest part of the asked hour counts; where that
hour has none on the right side, the nearest other hour's closing or opening price does.
So no task has to hold or sort all trades of a symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.timestamps import trade_date
from feedmart.operators.lookup import DEFAULT_BROADCAST_ROWS, checked_broadcast

MATCH_LENGTH = "INTERVAL 2 HOURS"
HOUR_CHARS = 13
# The side that score_winner names.
WINNING_SIDES = {"HOME_TEAM": "home", "AWAY_TEAM": "away"}


def _text_time(time: Column) -> Column:
    """A timestamp as the trade store writes times; the session's time zone is UTC."""
    return F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'000Z'")


def hour_parts(trades: DataFrame, asked: DataFrame) -> DataFrame:
    """(symbol, since, opening, closing): first and last price of each part of an hour that has trades.

    The (symbol, hour, at) of ``asked`` cut the hours.  ``since`` is the asked time that a part begins
    at, or the hour for what comes before the first one, so its text order is time order.
    """
    cuts = asked.groupBy("symbol", "hour").agg(F.collect_list("at").alias("cuts"))
    if asked.count() <= DEFAULT_BROADCAST_ROWS:
        cuts = F.broadcast(cuts)
    cut = F.array_max(F.filter("cuts", lambda at: at <= F.col("timestamp")))
    order = F.struct("timestamp", "record_id")
    return trades.join(cuts, ["symbol", "hour"], "left").groupBy("symbol", F.coalesce(cut, "hour").alias("since")).agg(
        F.min_by("price", order).alias("opening"), F.max_by("price", order).alias("closing")
    )


def prices_around(trades: DataFrame, asked: DataFrame) -> DataFrame:
    """(symbol, at, price_before, price_from) for each distinct (symbol, at) of ``asked``.

    ``price_before`` is the symbol's last price before ``at``, ``price_from`` its first one from
    ``at`` on; null where there is none.  Equal times are ordered by record_id.
    """
    hour = lambda time: F.substring(time, 1, HOUR_CHARS).alias("hour")
    asked = asked.select("symbol", "at", hour("at")).distinct().checkpoint()
    parts = hour_parts(trades.withColumn("hour", hour("timestamp")), asked).select("*", hour("since")).checkpoint()
    order, is_ask = F.struct("since"), F.col("at").isNotNull()
    so_far = lambda keys, *by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The nearest parts of the asked hour itself; an asked time comes before the part that begins at it.
    of_hour, part = ["symbol", "hour"], lambda price: F.when(~is_ask, F.struct(price))
    within = parts.withColumn("at", F.lit(None).cast("string")).unionByName(asked.withColumn("since", F.col("at")), allowMissingColumns=True)
    within = within.withColumn("before", F.last(part("closing"), True).over(so_far(of_hour, "since", ~is_ask))["closing"])
    within = within.withColumn("from", F.last(part("opening"), True).over(so_far(of_hour, F.desc("since"), is_ask))["opening"])
    hours = parts.groupBy("symbol", "hour").agg(F.min_by("opening", order).alias("opening"), F.max_by("closing", order).alias("closing"))
    # At most one row per symbol and hour, beside the asked times, which come first in their hour both ways.
    timeline = hours.unionByName(within.where(is_ask).select("symbol", "hour", "at", "before", "from"), allowMissingColumns=True)
    timeline = timeline.withColumn("earlier", F.last("closing", True).over(so_far(["symbol"], "hour", ~is_ask)))
    timeline = timeline.withColumn("later", F.last("opening", True).over(so_far(["symbol"], F.desc("hour"), ~is_ask)))
    return timeline.where(is_ask).select(
        "symbol", "at", F.coalesce("before", "earlier").alias("price_before"), F.coalesce("from", "later").alias("price_from")
    )


def changes_over_match(trades: DataFrame, asked: DataFrame) -> DataFrame:
    """Prices before and after a match for each distinct (symbol, kickoff) of ``asked``, and their relative change.

    Without a trade on either side there is no row.  A match counts as over two hours after kick-off.
    """
    asked = asked.select("symbol", "kickoff").distinct()
    asked = asked.withColumn("start", _text_time(F.col("kickoff"))).withColumn("end", _text_time(F.col("kickoff") + F.expr(MATCH_LENGTH)))
    asked = asked.checkpoint()  # used twice, and may come from all trades
    prices = prices_around(trades, asked.select("symbol", F.explode(F.array("start", "end")).alias("at"))).checkpoint()
    before = prices.select("symbol", F.col("at").alias("start"), "price_before").where("price_before is not null")
    after = prices.select("symbol", F.col("at").alias("end"), F.col("price_from").alias("price_after")).where("price_after is not null")
    change = F.col("price_after") / F.nullif(F.col("price_before"), F.lit(0.0)) - 1
    return asked.join(before, ["symbol", "start"]).join(after, ["symbol", "end"]).select(
        "symbol", "kickoff", "price_before", "price_after", change.alias("price_change")
    )


def match_price_moves(matches: DataFrame, listings: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per finished match and side whose team is listed and has a price before and after the match.

    ``listings`` has one ``symbol`` per ``team_id``.
    """
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(f"{name}team_id").alias("team_id"))
    winner = F.col("score_winner")
    winning_side = F.create_map(*[F.lit(x) for pair in WINNING_SIDES.items() for x in pair])[winner]
    result = F.when(winner == "DRAW", "drawn").when(winning_side == F.col("side"), "won").when(winning_side.isNotNull(), "lost")
    sides = (
        matches.where("status = 'FINISHED'")
        .select(F.col("id").alias("match_id"), F.col("utcdate").alias("kickoff"), "score_winner", F.inline(F.array(side("home"), side("away"))))
        .join(checked_broadcast(listings), "team_id")
        .withColumn("result", result)
    )
    return sides.join(changes_over_match(trades, sides), ["symbol", "kickoff"]).select(
        "match_id", "side", "team_id", "symbol", "kickoff", "result", "price_before", "price_after", "price_change"
    )


def market_changes(trades: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """(kickoff, market_change): the mean change of all symbols' prices over a match with that kick-off.

    A symbol can have both prices only from its first to its last day with trades, so it meets the
    kick-offs of those days alone.
    """
    kickoffs = kickoffs.select("kickoff", F.to_date("kickoff").alias("day")).distinct()
    spans = trades.groupBy("symbol").agg(F.min(trade_date("timestamp")).alias("first"), F.max(trade_date("timestamp")).alias("last"))
    asked = spans.select("symbol", F.explode(F.sequence("first", "last")).alias("day")).join(kickoffs, "day")
    return changes_over_match(trades, asked).groupBy("kickoff").agg(F.avg("price_change").alias("market_change"))


def match_result_effect(moves: DataFrame, trades: DataFrame) -> DataFrame:
    """Per result: how clubs' prices changed on average, what the market did meanwhile, and the difference.

    ``moves`` comes from :func:`match_price_moves`.  ``t_value`` is the mean difference over its
    standard error; null for a single match side or if all differences are equal.
    """
    moves = moves.where("result is not null and price_change is not null").select("result", "kickoff", "price_change").checkpoint()
    excess = F.col("price_change") - F.col("market_change")
    sides = moves.join(market_changes(trades, moves), "kickoff").withColumn("excess", excess)
    t_value = F.avg("excess") / (F.stddev_samp("excess") / F.sqrt(F.count(F.lit(1))))
    return sides.groupBy("result").agg(
        F.count(F.lit(1)).alias("side_count"),
        F.avg("price_change").alias("mean_change"),
        F.avg("market_change").alias("mean_market_change"),
        F.avg("excess").alias("mean_excess"),
        F.when(F.min("excess") < F.max("excess"), t_value).alias("t_value"),
    )
