"""Column expressions used by the operators: timestamps and numbers."""

from feedmart.functions.numbers import exact_mean, nan_to_null, whole_number
from feedmart.functions.timestamps import (
    epoch_nanos,
    next_nanosecond,
    ns_text_from_epoch_nanos,
    ns_utc_text,
    parse_iso_date,
    parse_utc_instant,
    trade_date,
    trade_hour,
)

__all__ = [
    "epoch_nanos",
    "exact_mean",
    "nan_to_null",
    "next_nanosecond",
    "ns_text_from_epoch_nanos",
    "ns_utc_text",
    "parse_iso_date",
    "parse_utc_instant",
    "trade_date",
    "trade_hour",
    "whole_number",
]
