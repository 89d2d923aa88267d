"""Number expressions: loose integers, NaN handling and an order-independent mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for any whole number a feed sends, with room for a fraction to detect.
_WHOLE_CHECK = T.DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(value: Column | str, label: str = "value") -> Column:
    """A nullable BIGINT from loose numeric input.

    ``'12'``, ``'12.0'`` and ``'1e1'`` give their whole value; blank text, ``'n/a'``,
    NaN and other junk give null; null stays null; a value with a fraction such as
    ``'1.5'`` raises an error rather than being truncated.
    """
    value = _col(value)
    exact = value.try_cast(_WHOLE_CHECK)
    return F.when(exact.isNull(), F.lit(None).cast("long")).when(
        exact != F.floor(exact),
        F.raise_error(F.concat(F.lit(f"{label} is not a whole number: "), value.cast("string"))),
    ).otherwise(exact.cast("long"))


def nan_to_null(value: Column | str) -> Column:
    """Null where a floating value is NaN, the value otherwise."""
    value = _col(value)
    return F.when(~F.isnan(value), value)


def exact_mean(value: Column | str, scale: int = 6) -> Column:
    """Aggregate: the plain mean, summed exactly as a decimal with ``scale`` digits.

    Summing decimals makes the result independent of how rows are split across
    partitions, so reruns and repartitioned plans give bit-identical means.  Values
    with more than ``scale`` fraction digits are rounded before summing.  A group
    holding NaN, an infinity or a value too large for the decimal falls back to the floating mean.
    """
    value = _col(value)
    decimal = T.DecimalType(38 - 10, scale)
    inexact = F.max(F.when(value.isNotNull() & value.try_cast(decimal).isNull(), 1).otherwise(0))
    exact = F.sum(value.try_cast(decimal)).cast("double") / F.count(value)
    return F.when(inexact == 1, F.avg(value)).otherwise(exact)
