"""Jobs that read, flatten and clean football match records and competition lists.

Each function takes a SparkSession and the folder holding the tables.  The
``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmart.jobs.tables import open_tables, read_table
from feedmart.operators import shaping
from feedmart.plans import matches as M
from feedmart.plans.team_ratings import team_ratings as rate_teams
from feedmart.schemas import (
    MATCH_DATE_FIELDS,
    MATCH_DROPPED_FIELDS,
    MATCH_INTEGER_FIELDS,
    MATCH_STORE,
    MATCH_TIMESTAMP_FIELDS,
    RAW_MATCH,
)
from feedmart.sources import lookups


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    (raw,) = open_tables(spark, tables_dir, "raw_matches")
    return raw


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables of every competition and season in the match store."""
    (matches,) = open_tables(spark, tables_dir, "stored_matches")
    return M.league_table(matches)


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All teams of the match store on one scale, each result weighed by the opponent's strength."""
    (matches,) = open_tables(spark, tables_dir, "stored_matches")
    return rate_teams(matches)


def flatten_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match records with one column per nested leaf, named by path."""
    return shaping.flatten_json(_raw(spark, tables_dir))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened matches without crests, emblem, flag, odds notice and referees."""
    return shaping.drop_columns(shaping.flatten_json(_raw(spark, tables_dir)), MATCH_DROPPED_FIELDS)


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened matches with lower-case column names."""
    return shaping.lowercase_columns(shaping.flatten_json(_raw(spark, tables_dir)))


def coerce_nullable_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer-like match fields as nullable BIGINT, next to id and fetch time."""
    flat = shaping.flatten_json(_raw(spark, tables_dir))
    return M.coerce_nullable_int(flat.select("id", "fetched_at", *MATCH_INTEGER_FIELDS))


def parse_utc_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kick-off and last-update times parsed as UTC instants."""
    flat = shaping.flatten_json(_raw(spark, tables_dir))
    return M.parse_utc_timestamps(flat.select("id", "fetched_at", *MATCH_TIMESTAMP_FIELDS))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season start and end parsed as dates."""
    flat = shaping.flatten_json(_raw(spark, tables_dir))
    return M.parse_dates(flat.select("id", "fetched_at", *MATCH_DATE_FIELDS))


def clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match records as flat, typed, lower-case columns."""
    return M.clean_matches(_raw(spark, tables_dir))


def align_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned match records fitted to the 39-column store schema."""
    return M.fit_to_store(M.clean_matches(_raw(spark, tables_dir)))


def match_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and fetch: status and full-time score, and when the match first showed FINISHED."""
    return M.match_status_history(_raw(spark, tables_dir))


def scan_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The competition list as returned."""
    (competitions,) = open_tables(spark, tables_dir, "competitions")
    return lookups.scan_competitions(competitions)


def competition_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id of every listed competition."""
    (competitions,) = open_tables(spark, tables_dir, "competitions")
    return lookups.competition_ids(competitions)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored match table."""
    open_tables(spark, tables_dir)
    return lookups.scan_table(spark, f"{tables_dir.rstrip('/')}/stored_matches.parquet")


# Matches per competition in the match store, as SQL text run by scan_sql.
MATCHES_PER_COMPETITION = (
    "SELECT competition_id, count(*) AS match_count FROM stored_matches GROUP BY competition_id"
)


def scan_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL text over the stored match table: matches per competition."""
    open_tables(spark, tables_dir)
    store = read_table(spark, tables_dir, "stored_matches")
    return lookups.run_sql(spark, MATCHES_PER_COMPETITION, {"stored_matches": store})


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.


def _leaf_paths(dtype: T.StructType, path: list[str]) -> list[list[str]]:
    out: list[list[str]] = []
    for field in dtype.fields:
        if isinstance(field.dataType, T.StructType):
            out += _leaf_paths(field.dataType, path + [field.name])
        else:
            out.append(path + [field.name])
    return out


def _flat_name(path: list[str]) -> str:
    return "_".join(path)


def _leaf_sql(path: list[str]) -> str:
    return ".".join(f'"{p}"' for p in path)


_LEAVES = _leaf_paths(RAW_MATCH, []) + [["fetched_at"]]
_FLAT = {_flat_name(p): _leaf_sql(p) for p in _LEAVES}


def _whole_sql(expr: str, name: str) -> str:
    d = f"TRY_CAST({expr} AS DOUBLE)"
    return (
        f"CASE WHEN {d} IS NULL OR isnan({d}) OR isinf({d}) THEN NULL "
        f"WHEN {d} <> floor({d}) THEN error('{name} is not a whole number') "
        f"ELSE CAST({d} AS BIGINT) END"
    )


def _select(columns: list[tuple[str, str]]) -> str:
    return ",\n       ".join(f'{expr} AS "{name}"' for name, expr in columns)


FLATTEN_JSON_SQL = f"SELECT {_select(list(_FLAT.items()))}\nFROM raw_matches"

DROP_COLUMNS_SQL = (
    f"SELECT {_select([(n, e) for n, e in _FLAT.items() if n not in MATCH_DROPPED_FIELDS])}\nFROM raw_matches"
)

LOWERCASE_COLUMNS_SQL = f"SELECT {_select([(n.lower(), e) for n, e in _FLAT.items()])}\nFROM raw_matches"

COERCE_NULLABLE_INT_SQL = (
    "SELECT "
    + _select(
        [("id", "id"), ("fetched_at", "fetched_at")]
        + [(n, _whole_sql(_FLAT[n], n)) for n in MATCH_INTEGER_FIELDS]
    )
    + "\nFROM raw_matches"
)

PARSE_UTC_TIMESTAMP_SQL = (
    "SELECT "
    + _select(
        [("id", "id"), ("fetched_at", "fetched_at")]
        + [(n, f"CAST({_FLAT[n]} AS TIMESTAMPTZ)") for n in MATCH_TIMESTAMP_FIELDS]
    )
    + "\nFROM raw_matches"
)

PARSE_DATE_SQL = (
    "SELECT "
    + _select(
        [("id", "id"), ("fetched_at", "fetched_at")]
        + [(n, f"CAST({_FLAT[n]} AS DATE)") for n in MATCH_DATE_FIELDS]
    )
    + "\nFROM raw_matches"
)


def _clean_expr(name: str) -> str:
    expr = _FLAT[name]
    if name in MATCH_INTEGER_FIELDS:
        return _whole_sql(expr, name)
    if name in MATCH_TIMESTAMP_FIELDS:
        return f"CAST({expr} AS TIMESTAMPTZ)"
    if name in MATCH_DATE_FIELDS:
        return f"CAST({expr} AS DATE)"
    return expr


CLEAN_MATCHES_SQL = (
    "SELECT "
    + _select([(n.lower(), _clean_expr(n)) for n in _FLAT if n not in MATCH_DROPPED_FIELDS])
    + "\nFROM raw_matches"
)

_DUCK_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp": "TIMESTAMPTZ",
    "date": "DATE",
}


def _store_select(source: str) -> str:
    cleaned = {n.lower() for n in _FLAT if n not in MATCH_DROPPED_FIELDS}
    columns = []
    for field in MATCH_STORE.fields:
        duck = _DUCK_TYPES[field.dataType.simpleString()]
        expr = f'CAST("{field.name}" AS {duck})' if field.name in cleaned else f"CAST(NULL AS {duck})"
        columns.append((field.name, expr))
    return f"SELECT {_select(columns)}\nFROM ({source})"


ALIGN_TO_SCHEMA_SQL = _store_select(CLEAN_MATCHES_SQL)

SCAN_COMPETITIONS_SQL = "SELECT id, name, code, type, plan FROM competitions"

COMPETITION_IDS_SQL = "SELECT id FROM competitions"

SCAN_TABLE_SQL = "SELECT * FROM stored_matches"

SCAN_SQL_SQL = MATCHES_PER_COMPETITION

MATCH_STATUS_HISTORY_SQL = f"""
WITH per_fetch AS (
    SELECT id, fetched_at, min(status) AS status,
           min({_whole_sql(_FLAT["score_fullTime_home"], "score_fullTime_home")}) AS score_fulltime_home,
           min({_whole_sql(_FLAT["score_fullTime_away"], "score_fullTime_away")}) AS score_fulltime_away
    FROM raw_matches
    GROUP BY id, fetched_at
)
SELECT id, fetched_at, status, score_fulltime_home, score_fulltime_away,
       min(fetched_at) FILTER (WHERE status = 'FINISHED') OVER (PARTITION BY id) AS first_finished_at
FROM per_fetch
"""

LEAGUE_TABLE_SQL = """
WITH counted AS (
    SELECT * FROM stored_matches
    WHERE status = 'FINISHED' AND stage = 'REGULAR_SEASON' AND competition_id IS NOT NULL AND season_id IS NOT NULL
      AND hometeam_id + awayteam_id + score_fulltime_home + score_fulltime_away IS NOT NULL
),
sides AS (
    SELECT competition_id, season_id, hometeam_id AS team_id, hometeam_name AS team_name,
           score_fulltime_home AS own, score_fulltime_away AS other FROM counted
    UNION ALL
    SELECT competition_id, season_id, awayteam_id, awayteam_name, score_fulltime_away, score_fulltime_home FROM counted
),
teams AS (
    SELECT competition_id, season_id, team_id, max(team_name) AS team_name, count(*) AS played,
           count(*) FILTER (own > other) AS won, count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
           CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against
    FROM sides GROUP BY ALL
)
SELECT competition_id, season_id,
       rank() OVER (PARTITION BY competition_id, season_id
                    ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS position,
       team_id, team_name, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, 3 * won + drawn AS points
FROM teams
"""
