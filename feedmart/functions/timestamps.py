"""Timestamp expressions for feed times with nanosecond precision.

Spark timestamps hold microseconds, so trade times are kept as fixed-width UTC
text ``yyyy-MM-ddTHH:mm:ss.fffffffffZ`` (30 characters, text order = time order)
and converted to epoch nanoseconds (a long) only for arithmetic.  Every
expression here is built from native Spark functions and is independent of the
session time zone: parsing and formatting go through ``TIMESTAMP_NTZ``, which
carries no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_SECOND = 1_000_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# The fraction of a second follows the 19 characters of date and time of day.
_FRACTION_RE = r"^.{19}\.(\d+)"
# A zone offset such as +05:30 closes the text; Z (or nothing) means UTC.
_OFFSET_RE = r"^[+-]\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_epoch_seconds(ntz: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` read as UTC."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ntz))


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def utc_ntz_of_rfc3339(t: Column | str) -> Column:
    """The UTC wall-clock time (to the second) of RFC 3339 text, as ``TIMESTAMP_NTZ``.

    The first 19 characters are the local date and time; a closing offset such as
    ``+05:30`` is subtracted, ``Z`` means UTC.  Text that is not a date and time
    gives null.  Fixed positions and casts keep this to a few cheap string
    operations per row.
    """
    t = _col(t)
    local = F.substring(t, 1, 19).try_cast("timestamp_ntz")
    tail = F.substring(t, -6, 6)
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(
        tail.rlike(_OFFSET_RE),
        sign * (F.substring(tail, 2, 2).cast("int") * 3600 + F.substring(tail, 5, 2).cast("int") * 60),
    ).otherwise(F.lit(0))
    return F.timestamp_add("SECOND", -offset_seconds, local)


def fraction_digits(t: Column | str) -> Column:
    """The fraction of a second of RFC 3339 text as exactly nine digits (zero padded)."""
    return F.rpad(F.regexp_extract(_col(t), _FRACTION_RE, 1), 9, "0")


def ns_utc_text(t: Column | str) -> Column:
    """Normalize RFC 3339 text to ``yyyy-MM-ddTHH:mm:ss.fffffffffZ`` in UTC.

    Trailing fraction zeros that the feed trims are restored, offsets are applied
    and no digit is rounded, so the text sorts in time order.  Unparseable text
    gives null.
    """
    return F.concat(
        F.date_format(utc_ntz_of_rfc3339(t), _SECONDS_FORMAT), F.lit("."), fraction_digits(t), F.lit("Z")
    )


def epoch_nanos(ns_text: Column | str) -> Column:
    """Epoch nanoseconds (long) of normalized 30-character UTC text."""
    ns_text = _col(ns_text)
    seconds = ntz_epoch_seconds(F.substring(ns_text, 1, 19).try_cast("timestamp_ntz"))
    return seconds * F.lit(NANOS_PER_SECOND) + F.substring(ns_text, 21, 9).cast("long")


def ns_text_from_epoch_nanos(nanos: Column | str) -> Column:
    """Format epoch nanoseconds as normalized UTC text with nine fraction digits."""
    nanos = _col(nanos)
    fraction = F.pmod(nanos, F.lit(NANOS_PER_SECOND))
    # Whole numbers only: a double would be off by a second for distant years.
    whole = epoch_seconds_to_ntz(F.call_function("div", (nanos - fraction).cast("long"), F.lit(NANOS_PER_SECOND).cast("long")))
    return F.concat(
        F.date_format(whole, _SECONDS_FORMAT),
        F.lit("."),
        F.lpad(fraction.cast("string"), 9, "0"),
        F.lit("Z"),
    )


def next_nanosecond(ns_text: Column | str) -> Column:
    """One nanosecond after normalized UTC text, carrying into seconds, days and months."""
    return ns_text_from_epoch_nanos(epoch_nanos(ns_text) + F.lit(1))


def trade_date(ns_text: Column | str) -> Column:
    """UTC date of normalized UTC text."""
    return F.substring(_col(ns_text), 1, 10).try_cast("date")


def trade_hour(ns_text: Column | str) -> Column:
    """UTC hour of normalized UTC text as ``TIMESTAMP_NTZ``; sub-second digits are cut, never rounded."""
    return F.concat(F.substring(_col(ns_text), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def parse_utc_instant(text: Column | str, label: str = "timestamp") -> Column:
    """Parse RFC 3339 text as an instant (``TIMESTAMP``); null stays null, junk is an error.

    Text without a zone suffix is read as UTC, whatever the session time zone.
    """
    text = _col(text)
    zoned = (
        F.when(text.rlike(r"(?i):\d{2}([.]\d*)?\s*(z|[+-]\d{2}(:?\d{2})?)$"), text)
        .when(text.rlike(r"\d{2}:\d{2}"), F.concat(text, F.lit("Z")))
        .when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"), F.concat(F.trim(text), F.lit("T00:00:00Z")))
        .otherwise(text)
    )
    parsed = zoned.try_cast("timestamp")
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {label}: "), text))
    ).otherwise(parsed)


def parse_iso_date(text: Column | str, label: str = "date") -> Column:
    """Parse ``yyyy-MM-dd`` text as a ``DATE``; null stays null, junk is an error."""
    text = _col(text)
    parsed = text.try_cast("date")
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {label}: "), text))
    ).otherwise(parsed)
