"""Cleaning football matches from nested feed records to the flat, typed store layout.

All steps are projections except keeping each match's latest record, one
aggregate keyed by match id.  It uses ``max_by`` so each task first keeps the
latest record per id it has seen (map-side combine); even a match repeated in
every fetch never sends more than one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.numbers import whole_number
from feedmart.functions.timestamps import parse_iso_date, parse_utc_instant
from feedmart.operators.lookup import checked_broadcast
from feedmart.operators.shaping import (
    align_to_schema,
    drop_columns,
    flatten_json,
    lowercase_columns,
    map_columns,
)
from feedmart.plans.trade_cleaning import nan_to_null_floats
from feedmart.schemas import (
    MATCH_DATE_FIELDS,
    MATCH_DROPPED_FIELDS,
    MATCH_INTEGER_FIELDS,
    MATCH_STORE,
    MATCH_TIMESTAMP_FIELDS,
)
from feedmart.sinks.writes import latest_per_key


def coerce_nullable_int(flat: DataFrame, names=MATCH_INTEGER_FIELDS) -> DataFrame:
    """Make the listed integer-like fields nullable BIGINT; absent fields are skipped."""
    return map_columns(flat, names, lambda c, n: whole_number(c, n))


def parse_utc_timestamps(flat: DataFrame, names=MATCH_TIMESTAMP_FIELDS) -> DataFrame:
    """Parse the listed RFC 3339 fields as UTC instants."""
    return map_columns(flat, names, lambda c, n: parse_utc_instant(c, n))


def parse_dates(flat: DataFrame, names=MATCH_DATE_FIELDS) -> DataFrame:
    """Parse the listed ``yyyy-MM-dd`` fields as dates."""
    return map_columns(flat, names, lambda c, n: parse_iso_date(c, n))


def clean_matches(raw: DataFrame) -> DataFrame:
    """Nested match records to flat, typed, lower-case columns without crests, flags, odds or referees."""
    flat = drop_columns(flatten_json(raw), MATCH_DROPPED_FIELDS)
    typed = parse_dates(parse_utc_timestamps(coerce_nullable_int(flat)))
    return lowercase_columns(nan_to_null_floats(typed))

def fit_to_store(cleaned: DataFrame) -> DataFrame:
    """Cleaned matches fitted to the 39 stored columns, their order and types."""
    return align_to_schema(cleaned, MATCH_STORE)


def listed_competition_ids(competitions: DataFrame) -> DataFrame:
    """The non-null competition ids of the competition list, once each."""
    return competitions.where(F.col("id").isNotNull()).select(F.col("id").cast("long").alias("__competition")).distinct()


def matches_of_listed_competitions(raw: DataFrame, competitions: DataFrame) -> DataFrame:
    """Match records whose competition id, read as an integer, is listed (a semi join).

    One competition can hold a large share of all matches, so the (small) list of
    ids is broadcast after a size check rather than shuffled against the matches.
    """
    listed = checked_broadcast(listed_competition_ids(competitions))
    keyed = raw.withColumn("__competition", whole_number(F.col("competition.id"), "competition.id"))
    return keyed.join(listed, "__competition", "left_semi").drop("__competition")


def match_batch(raw: DataFrame, competitions: DataFrame | None = None) -> DataFrame:
    """The batch a match load upserts: listed competitions only, latest record per id, store layout."""
    selected = raw if competitions is None else matches_of_listed_competitions(raw, competitions)
    return fit_to_store(clean_matches(latest_per_key(selected, ["id"], "fetched_at")))


def match_status_history(raw: DataFrame) -> DataFrame:
    """Per match and fetch: status and full-time score, and when the match first showed FINISHED.

    Copies of one fetch (same id and ``fetched_at``) count once.  Both steps are
    aggregates combined map-side, so a match fetched very often stays cheap.
    """
    per_fetch = raw.groupBy("id", "fetched_at").agg(
        F.min("status").alias("status"),
        F.min(whole_number(F.col("score.fullTime.home"), "score.fullTime.home")).alias("score_fulltime_home"),
        F.min(whole_number(F.col("score.fullTime.away"), "score.fullTime.away")).alias("score_fulltime_away"),
    )
    finished = per_fetch.groupBy("id").agg(
        F.min(F.when(F.col("status") == "FINISHED", F.col("fetched_at"))).alias("first_finished_at")
    )
    return per_fetch.join(finished, "id").select(
        "id", "fetched_at", "status", "score_fulltime_home", "score_fulltime_away", "first_finished_at"
    )


def league_table(matches: DataFrame) -> DataFrame:
    """Per competition, season and team: record, goals, points and position over finished league matches.

    Three points per win, one per draw.  Teams equal in points, goal difference and goals share
    a position.  Matches without teams, season or goals don't count.
    """
    needed = ["competition_id", "season_id", "hometeam_id", "awayteam_id", "score_fulltime_home", "score_fulltime_away"]
    side = lambda own, other: F.struct(
        F.col(f"{own}team_id").alias("team_id"),
        F.col(f"{own}team_name").alias("team_name"),
        F.col(f"score_fulltime_{own}").cast("long").alias("own"),
        F.col(f"score_fulltime_{other}").cast("long").alias("other"),
    )
    counted = matches.where("status = 'FINISHED' and stage = 'REGULAR_SEASON'").dropna(subset=needed)
    sides = counted.select("competition_id", "season_id", F.inline(F.array(side("home", "away"), side("away", "home"))))
    teams = sides.groupBy("competition_id", "season_id", "team_id").agg(
        F.max("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("own") > F.col("other")).alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    )
    teams = teams.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    teams = teams.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    ahead = Window.partitionBy("competition_id", "season_id").orderBy(*[F.desc(c) for c in ("points", "goal_difference", "goals_for")])
    return teams.withColumn("position", F.rank().over(ahead).cast("long")).select(
        "competition_id", "season_id", "position", "team_id", "team_name", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points",
    )
