"""Team ratings against a direct solution of their equations, and what forecasts promise.

All matches here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart.plans.match_forecasts import match_forecasts
from feedmart.plans.team_ratings import team_ratings

SCHEMA = (
    "id long, utcdate timestamp, status string, score_winner string, hometeam_id int, hometeam_name string, "
    "awayteam_id int, awayteam_name string"
)
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
RESULTS = ("HOME_TEAM", "DRAW", "AWAY_TEAM")


def match(number, home, away, winner, days, status="FINISHED"):
    return (number, START + dt.timedelta(days=days), status, winner, home, f"Team {home}", away, f"Team {away}")


def solved(rows):
    """Ratings by solving all equations at once."""
    played = [(r["hometeam_id"], r["awayteam_id"], r["score_winner"]) for r in rows
              if r["status"] == "FINISHED" and r["score_winner"] in RESULTS
              and None not in (r["hometeam_id"], r["awayteam_id"]) and r["hometeam_id"] != r["awayteam_id"]]
    place = {team: i for i, team in enumerate(sorted({t for h, a, _ in played for t in (h, a)}))}
    left, right = 2 * np.eye(len(place)), np.ones(len(place))
    for home, away, winner in played:
        home, away = place[home], place[away]
        for own, other in ((home, away), (away, home)):
            left[own, own] += 1
            left[own, other] -= 1
        won = RESULTS.index(winner) - 1
        right[home] -= won / 2
        right[away] += won / 2
    return dict(zip(place, np.linalg.solve(left, right))) if place else {}


def assert_solved(matches):
    want = solved(matches.collect())
    got = {r.team_id: r for r in team_ratings(matches).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[team].rating - rating) < 1e-9 for team, rating in want.items())
    assert not got or abs(sum(r.rating for r in got.values()) / len(got) - 0.5) < 1e-9
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_solve_their_equations(spark, data_root, scale):
    assert_solved(spark.read.parquet(f"{data_root}/{scale}/stored_matches.parquet"))


def test_ratings_of_long_chains_and_separate_leagues(spark):
    """Teams that only meet their neighbours, and leagues that never meet, take the most steps."""
    rows = [match(n, n, n + 1, "HOME_TEAM", -n) for n in range(60) for _ in range(5)]
    rows += [match(1000 + n, 100 + n % 7, 100 + (3 * n + 1) % 7, random.Random(n).choice(RESULTS), -n) for n in range(200)]
    rows += [match(1, 5, None, "DRAW", -1), match(2, 5, 6, None, -1), match(3, 5, 6, "HOME_TEAM", 1, "TIMED")]
    matches = spark.createDataFrame(rows, SCHEMA)
    got = assert_solved(matches)
    # The first team of the chain has a single opponent.
    assert abs(got[0].opponent_rating - got[1].rating) < 1e-9
    assert got[0].played == 5 and got[0].team_name == "Team 0"


def test_ratings_without_matches(spark):
    assert team_ratings(spark.createDataFrame([], SCHEMA)).count() == 0


def season(strength, games=1500, seed=3):
    """Matches of 40 teams before and after the start; stronger teams win more often as ``strength`` rises."""
    draw = random.Random(seed)
    rows = []
    for number in range(games):
        home, away = draw.sample(range(40), 2)
        odds = [1.4 * math.exp(strength * (home - away) / 40), 0.9, math.exp(strength * (away - home) / 40)]
        rows.append(match(number, home, away, draw.choices(RESULTS, odds)[0], number * 0.1 - 120))
    return rows


def surprise(rows, forecasts):
    """Mean surprise of the forecasts, and of the earlier results' shares, at the later results."""
    earlier = [r[3] for r in rows if r[1] < START]
    later = {r[0]: r[3] for r in rows if r[1] >= START}
    assert len(later) == len(forecasts)
    of_shares = [-math.log(earlier.count(result) / len(earlier)) for result in later.values()]
    given = [-math.log({"HOME_TEAM": f.home_win, "DRAW": f.draw, "AWAY_TEAM": f.away_win}[later[f.match_id]]) for f in forecasts]
    return sum(given) / len(given), sum(of_shares) / len(of_shares)


@pytest.mark.parametrize("strength, ratio", [(0, 1.02), (3, 0.95)])
def test_forecasts_learn_strength_where_there_is_any(spark, strength, ratio):
    rows = season(strength)
    forecasts = match_forecasts(spark.createDataFrame(rows, SCHEMA), START.isoformat()).collect()
    assert all(min(f.home_win, f.draw, f.away_win) > 0 and abs(f.home_win + f.draw + f.away_win - 1) < 1e-12 for f in forecasts)
    ours, of_shares = surprise(rows, forecasts)
    assert ours <= ratio * of_shares


def test_later_results_change_no_forecast(spark):
    matches = spark.createDataFrame(season(2, games=1300), SCHEMA)
    later = F.col("utcdate") >= F.lit(START)
    changed = matches.withColumn("score_winner", F.when(later, "AWAY_TEAM").otherwise(F.col("score_winner")))
    rounded = lambda df: sorted((r.match_id, round(r.home_win, 12)) for r in match_forecasts(df, START.isoformat()).collect())
    assert rounded(matches) == rounded(changed)


def test_unbeaten_teams_are_likelier_to_win_wherever_they_play(spark):
    """Even if all earlier matches were home wins, and also for teams never seen before."""
    rows = [match(n, 1, 2, "HOME_TEAM", -n - 1) for n in range(20)]
    rows += [match(100 + n, 3 + n % 2, 4 - n % 2, "HOME_TEAM", -n - 1) for n in range(300)]
    rows += [match(1000, 1, 2, None, 1, "TIMED"), match(1001, 2, 1, None, 0, "TIMED"), match(1002, 8, 9, None, 5, "TIMED")]
    got = {r.match_id: r for r in match_forecasts(spark.createDataFrame(rows, SCHEMA), START.isoformat()).collect()}
    assert got[1000].home_win > got[1000].away_win
    assert got[1001].away_win > got[1001].home_win
    assert got[1002].home_win > 0


def test_forecasts_without_earlier_results(spark):
    (row,) = match_forecasts(spark.createDataFrame([match(1, 1, 2, None, 1, "TIMED")], SCHEMA), START.isoformat()).collect()
    assert [round(x, 9) for x in (row.home_win, row.draw, row.away_win)] == [round(1 / 3, 9)] * 3
