"""Declared schemas of the feeds and of the stored tables.

Declaring schemas avoids an inference pass over the input and keeps the stored
tables' types fixed however loose a given batch is.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One trade as the market-data feed sends it: one-letter field names.
RAW_TRADE = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType())),
        T.StructField("i", T.LongType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("s", T.LongType()),
        T.StructField("t", T.StringType()),
        T.StructField("x", T.StringType()),
        T.StructField("z", T.StringType()),
        T.StructField("u", T.StringType()),
    ]
)

# A page of the paged trade feed as it is landed.
TRADE_PAGE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("request_start", T.StringType()),
        T.StructField("request_end", T.StringType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("next_page_token", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("trades", T.ArrayType(RAW_TRADE)),
    ]
)

# Landed trade records: the feed fields plus the symbol and the landing they arrived in.
RAW_TRADES = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("x", T.StringType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("s", T.LongType()),
        T.StructField("c", T.ArrayType(T.StringType())),
        T.StructField("z", T.StringType()),
        T.StructField("u", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

EXCHANGE_CODES = T.StructType(
    [
        T.StructField("exchange_code", T.StringType()),
        T.StructField("exchange_name", T.StringType()),
    ]
)

# The trade store: one row per stored trade; timestamp is 30-character UTC text.
TRADE_STORE = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
    ]
)

_TEAM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("tla", T.StringType()),
        T.StructField("crest", T.StringType()),
    ]
)
_HOME_AWAY = T.StructType([T.StructField("home", T.StringType()), T.StructField("away", T.StringType())])

# A match as the football feed sends it.  Integer-like fields are declared as text
# in the feed's own casing, so that loose values such as '12.0' survive the read
# and are converted by coerce_nullable_int.
RAW_MATCH = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("utcDate", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("matchday", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("lastUpdated", T.StringType()),
        T.StructField(
            "referees",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("nationality", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "area",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("code", T.StringType()),
                    T.StructField("flag", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "competition",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("code", T.StringType()),
                    T.StructField("type", T.StringType()),
                    T.StructField("emblem", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "season",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("startDate", T.StringType()),
                    T.StructField("endDate", T.StringType()),
                    T.StructField("currentMatchday", T.StringType()),
                    T.StructField(
                        "winner",
                        T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]),
                    ),
                ]
            ),
        ),
        T.StructField("homeTeam", _TEAM),
        T.StructField("awayTeam", _TEAM),
        T.StructField(
            "score",
            T.StructType(
                [
                    T.StructField("winner", T.StringType()),
                    T.StructField("duration", T.StringType()),
                    T.StructField("fullTime", _HOME_AWAY),
                    T.StructField("halfTime", _HOME_AWAY),
                    T.StructField("regularTime", _HOME_AWAY),
                    T.StructField("extraTime", _HOME_AWAY),
                    T.StructField("penalties", _HOME_AWAY),
                ]
            ),
        ),
        T.StructField("odds", T.StructType([T.StructField("msg", T.StringType())])),
    ]
)

# The keyed match store: 39 flat, lower-case, typed columns, one row per id.
MATCH_STORE = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [
        T.StructField(name, dtype)
        for name, dtype in [
            ("utcdate", T.TimestampType()),
            ("status", T.StringType()),
            ("matchday", T.IntegerType()),
            ("stage", T.StringType()),
            ("group", T.StringType()),
            ("lastupdated", T.TimestampType()),
            ("area_id", T.IntegerType()),
            ("area_name", T.StringType()),
            ("area_code", T.StringType()),
            ("competition_id", T.IntegerType()),
            ("competition_name", T.StringType()),
            ("competition_code", T.StringType()),
            ("competition_type", T.StringType()),
            ("season_id", T.IntegerType()),
            ("season_startdate", T.DateType()),
            ("season_enddate", T.DateType()),
            ("season_currentmatchday", T.IntegerType()),
            ("season_winner", T.StringType()),
            ("hometeam_id", T.IntegerType()),
            ("hometeam_name", T.StringType()),
            ("hometeam_shortname", T.StringType()),
            ("hometeam_tla", T.StringType()),
            ("awayteam_id", T.IntegerType()),
            ("awayteam_name", T.StringType()),
            ("awayteam_shortname", T.StringType()),
            ("awayteam_tla", T.StringType()),
            ("score_winner", T.StringType()),
            ("score_duration", T.StringType()),
            ("score_fulltime_home", T.IntegerType()),
            ("score_fulltime_away", T.IntegerType()),
            ("score_halftime_home", T.IntegerType()),
            ("score_halftime_away", T.IntegerType()),
            ("score_regulartime_home", T.IntegerType()),
            ("score_regulartime_away", T.IntegerType()),
            ("score_extratime_home", T.IntegerType()),
            ("score_extratime_away", T.IntegerType()),
            ("score_penalties_home", T.IntegerType()),
            ("score_penalties_away", T.IntegerType()),
        ]
    ]
)

# Match fields that hold whole numbers but arrive as loose text (flattened names).
MATCH_INTEGER_FIELDS = [
    "matchday",
    "area_id",
    "competition_id",
    "season_id",
    "season_currentMatchday",
    "homeTeam_id",
    "awayTeam_id",
    "score_fullTime_home",
    "score_fullTime_away",
    "score_halfTime_home",
    "score_halfTime_away",
    "score_regularTime_home",
    "score_regularTime_away",
    "score_extraTime_home",
    "score_extraTime_away",
    "score_penalties_home",
    "score_penalties_away",
]

# Flattened match fields that are dropped before storing: images, flags, odds notices and referees.
MATCH_DROPPED_FIELDS = [
    "referees",
    "area_flag",
    "odds_msg",
    "homeTeam_crest",
    "competition_emblem",
    "awayTeam_crest",
]

MATCH_TIMESTAMP_FIELDS = ["utcDate", "lastUpdated"]
MATCH_DATE_FIELDS = ["season_startDate", "season_endDate"]

# Feed trade field names and the readable names they are stored under.
TRADE_FIELD_NAMES = {
    "i": "id",
    "t": "timestamp",
    "x": "exchange",
    "p": "price",
    "s": "size",
    "c": "condition_flags",
    "z": "exchange_group",
    "u": "update",
}

# Trade columns kept after renaming, in this order.
TRADE_KEPT_FIELDS = ["timestamp", "exchange", "price", "size"]

# First trade day loaded when a symbol has nothing stored yet.
DEFAULT_TRADE_START = "2026-03-02T00:00:00.000000000Z"
