"""Forecasting matches from the results known before a given time.

A team's form is its wins less losses over its matches, drawn towards zero while it has few.  The
difference of both teams' forms shifts the odds of a home against an away win.  How far, is chosen
by how well the earlier matches would have been forecast, each from all the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.lookup import checked_broadcast
from feedmart.plans.team_ratings import decided_sides
from feedmart.session import checkpoint_root

# Matches without a result that every team is taken to have played besides its own.
EVEN_MATCHES = 20
# Candidates for the log odds that one unit of difference in form is worth.
FORM_WEIGHTS = (0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0)
RESULTS = ("HOME_TEAM", "DRAW", "AWAY_TEAM")


def _form(balance: Column, played: Column) -> Column:
    return F.coalesce(balance, F.lit(0)) / (F.coalesce(played, F.lit(0)) + EVEN_MATCHES)


def _with_records(matches: DataFrame, records: DataFrame) -> DataFrame:
    """``matches`` with both teams' earlier balance and number of matches; null for teams without any."""
    for side in ("home", "away"):
        names = {"team_id": f"{side}team_id", "balance": f"{side}_balance", "played": f"{side}_played"}
        matches = matches.join(records.withColumnsRenamed(names), f"{side}team_id", "left")
    return matches


def _chances(difference: Column, shares: dict[str, float], weight: float) -> dict[str, Column]:
    """The three results' chances.  Playing at home counts less the further the teams' forms are apart."""
    home_odds = math.log(shares["HOME_TEAM"] / shares["AWAY_TEAM"])
    log_odds = home_odds * F.greatest(F.lit(0.0), 1 - F.abs(difference)) + weight * difference
    decided = 1 - shares["DRAW"]
    return {
        "HOME_TEAM": decided / (1 + F.exp(-log_odds)),
        "DRAW": F.lit(shares["DRAW"]),
        "AWAY_TEAM": decided / (1 + F.exp(log_odds)),
    }


def _best_weight(earlier: DataFrame, shares: dict[str, float]) -> float:
    """The form weight under which the earlier results were likeliest, leaving each match out of its own forecast."""
    outcome = F.when(F.col("score_winner") == "HOME_TEAM", 1).when(F.col("score_winner") == "AWAY_TEAM", -1).otherwise(0)
    difference = _form(F.col("home_balance") - outcome, F.col("home_played") - 1) - _form(
        F.col("away_balance") + outcome, F.col("away_played") - 1
    )

    def surprise(weight: float) -> Column:
        chances = _chances(F.col("difference"), shares, weight)
        given = F.coalesce(*[F.when(F.col("score_winner") == result, chance) for result, chance in chances.items()])
        return F.sum(-F.log(given)).alias(str(weight))

    rated = earlier.where("hometeam_id <> awayteam_id").withColumn("difference", difference)
    surprises = rated.agg(*[surprise(w) for w in FORM_WEIGHTS]).first()
    return min(FORM_WEIGHTS, key=lambda w: (surprises[str(w)] or 0.0, w))


def match_forecasts(matches: DataFrame, start: str) -> DataFrame:
    """Chances of home win, draw and away win for each match with two teams that kicks off at or after ``start``.

    Only results of matches finished before ``start`` count.  A team that won 20 or more matches and
    lost none is always likelier to beat one that lost as many and won none than to lose to it.
    """
    checkpoint_root(matches.sparkSession)
    matches = matches.select("id", "utcdate", "status", "score_winner", "hometeam_id", "hometeam_name", "awayteam_id", "awayteam_name")
    before = F.col("utcdate") < F.lit(start).cast("timestamp")
    earlier = matches.where(before & (F.col("status") == "FINISHED") & F.col("score_winner").isin(*RESULTS))
    counts = {r["score_winner"]: r["count"] for r in earlier.groupBy("score_winner").count().collect()}  # three rows at most
    shares = {result: (counts.get(result, 0) + 1) / (sum(counts.values()) + len(RESULTS)) for result in RESULTS}
    records = decided_sides(earlier).groupBy("team_id").agg(F.sum("outcome").alias("balance"), F.count(F.lit(1)).alias("played"))
    records = checked_broadcast(records.checkpoint())
    weight = _best_weight(_with_records(earlier, records), shares)
    ahead = _with_records(matches.where(~before).dropna(subset=["hometeam_id", "awayteam_id"]), records)
    difference = _form(F.col("home_balance"), F.col("home_played")) - _form(F.col("away_balance"), F.col("away_played"))
    chances = _chances(F.col("difference"), shares, weight)
    return ahead.withColumn("difference", difference).select(
        F.col("id").alias("match_id"),
        F.col("utcdate").alias("kickoff"),
        "hometeam_id",
        "awayteam_id",
        chances["HOME_TEAM"].alias("home_win"),
        chances["DRAW"].alias("draw"),
        chances["AWAY_TEAM"].alias("away_win"),
    )
