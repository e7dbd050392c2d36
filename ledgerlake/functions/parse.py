"""Parsers for the untyped text of an export, as JVM-side column expressions.

Every parser returns NULL for text it does not accept instead of raising, so one
bad cell never stops a load; the cleaning rules then decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip

# Integer text: an optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal text: an optional sign, digits and at most one point; no currency,
# thousands separators, exponent or percent sign.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The two accepted timestamp forms: yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _trimmed(c: Column | str) -> Column:
    # Missing-value tokens need no check of their own: none has the form of a number or date.
    return strip(F.col(c) if isinstance(c, str) else c)


def parse_integer(c: Column | str) -> Column:
    """Trimmed integer text as bigint; anything else, or an overflow, gives NULL."""
    s = _trimmed(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed plain decimal text as double; anything else gives NULL."""
    s = _trimmed(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed yyyy-MM-dd or yyyy-MM-dd HH:mm:ss naming a real date and time, as a
    timestamp without time zone; day-first dates, impossible days and words give NULL.
    The result does not depend on the session time zone."""
    s = _trimmed(c)
    return F.when(s.rlike(TIMESTAMP_TEXT), s.try_cast("timestamp_ntz"))
