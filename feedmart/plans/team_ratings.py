"""Rating teams on one scale across competitions, from results weighed by the strength of the opponent.

A team's rating depends on its opponents' ratings, so all teams' ratings solve one system of linear
equations.  Matches are reduced to one row per pair of teams; conjugate gradients then find the
solution in a few dozen passes over those rows, with the teams spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import checkpoint_root

START = 0.5
TOLERANCE = 1e-10
MAX_STEPS = 1000


def decided_sides(matches: DataFrame) -> DataFrame:
    """Two rows per finished match of two different teams: (team_id, team_name, opponent_id, outcome 1, 0 or -1)."""
    home = F.when(F.col("score_winner") == "HOME_TEAM", 1).when(F.col("score_winner") == "AWAY_TEAM", -1).when(F.col("score_winner") == "DRAW", 0)
    side = lambda own, other, outcome: F.struct(
        F.col(f"{own}team_id").alias("team_id"),
        F.col(f"{own}team_name").alias("team_name"),
        F.col(f"{other}team_id").alias("opponent_id"),
        outcome.alias("outcome"),
    )
    counted = matches.where("status = 'FINISHED' and hometeam_id <> awayteam_id").where(home.isNotNull())
    return counted.select(F.inline(F.array(side("home", "away", home), side("away", "home", -home))))


def team_ratings(matches: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per team: matches played, rating, and the mean rating of its opponents.

    ``rating * (2 + played) = 1 + (won - lost) / 2 + sum of the opponents' ratings``, an opponent
    counting once per match.  Ratings average 0.5 and are within ``tolerance`` of the solution.
    """
    checkpoint_root(matches.sparkSession)
    pairs = (
        decided_sides(matches)
        .groupBy("team_id", "opponent_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("outcome").alias("balance"), F.max("team_name").alias("team_name"))
        .checkpoint()
    )
    games = pairs.select("team_id", "opponent_id", "games")
    # With every rating at 0.5, what an equation lacks is half of the team's wins less losses.
    state = pairs.groupBy("team_id").agg(
        F.max("team_name").alias("team_name"), F.sum("games").alias("played"), (F.sum("balance") / 2).alias("half_balance")
    )
    weight, rest, step, image = F.col("played") + 2, F.col("rest"), F.col("step"), F.col("image")
    state = state.withColumns({"rating": F.lit(START), "rest": F.col("half_balance"), "step": F.col("half_balance") / weight})
    for _ in range(MAX_STEPS):
        known = state.select(F.col("team_id").alias("opponent_id"), "step")
        opponents = games.join(known, "opponent_id").groupBy("team_id").agg(F.sum(F.col("games") * step).alias("opponents"))
        state = state.join(opponents, "team_id").withColumn("image", weight * step - F.col("opponents")).drop("opponents").checkpoint()
        sums = state.agg(
            F.max(F.abs(rest)).alias("largest"),
            F.sum(rest * rest / weight).alias("rest_rest"),
            F.sum(rest * image / weight).alias("rest_image"),
            F.sum(image * image / weight).alias("image_image"),
            F.sum(step * image).alias("step_image"),
        ).first()
        # Each equation's own weight exceeds its opponents' by 2: no rating is further off than half the largest rest.
        if sums.largest is None or sums.largest <= 2 * tolerance:
            break
        length = sums.rest_rest / sums.step_image
        left = sums.rest_rest - 2 * length * sums.rest_image + length**2 * sums.image_image
        new_rest = rest - length * image
        state = state.withColumns({
            "rating": F.col("rating") + length * step,
            "rest": new_rest,
            "step": new_rest / weight + max(left, 0.0) / sums.rest_rest * step,
        }).drop("image")
    else:
        raise RuntimeError(f"team ratings are not within {tolerance} after {MAX_STEPS} steps")
    of_opponents = (F.col("rating") * weight - 1 - F.col("half_balance") + rest) / F.col("played")
    return state.select("team_id", "team_name", "played", "rating", of_opponents.alias("opponent_rating"))
