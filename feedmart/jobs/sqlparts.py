"""SQL fragments shared by the DuckDB statements that test the jobs.

These state in plain SQL what a job returns; tests run them with DuckDB over the
same Parquet tables and compare.  They are not used by the Spark jobs.
"""

from __future__ import annotations


def normalized_time_sql(t: str) -> str:
    """DuckDB expression: RFC 3339 text ``t`` as 30-character UTC text with nine fraction digits."""
    offset = r"'([+-])(\d{2}):?(\d{2})$'"
    seconds = (
        f"(CASE WHEN regexp_extract({t}, {offset}, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(coalesce(TRY_CAST(regexp_extract({t}, {offset}, 2) AS INTEGER), 0) * 3600 + "
        f"coalesce(TRY_CAST(regexp_extract({t}, {offset}, 3) AS INTEGER), 0) * 60)"
    )
    local = rf"strptime(regexp_extract({t}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}})', 1), '%Y-%m-%dT%H:%M:%S')"
    fraction = rf"rpad(regexp_extract({t}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.(\d+)', 1), 9, '0')"
    return f"(strftime({local} - to_seconds({seconds}), '%Y-%m-%dT%H:%M:%S') || '.' || {fraction} || 'Z')"


def mean_sql(col: str) -> str:
    """DuckDB aggregate: the plain mean summed exactly as DECIMAL with six fraction digits."""
    return f"CAST(sum(CAST({col} AS DECIMAL(28, 6))) AS DOUBLE) / count({col})"


def hour_sql(ts: str) -> str:
    """DuckDB expression: the UTC hour of normalized text, as a zone-less TIMESTAMP."""
    return f"strptime(substr({ts}, 1, 13), '%Y-%m-%dT%H')"


def date_sql(ts: str) -> str:
    return f"CAST(substr({ts}, 1, 10) AS DATE)"
