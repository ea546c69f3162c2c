"""Lenient parsing of the numbers that the results feed delivers as text.

A value counts as a number only if its whole text is an optional sign, then
digits, then optionally a decimal point and fraction digits.  Everything else
(``NaN``, ``R``, ``DQ``, empty text, surrounding spaces, null) parses as 0.
Integers truncate toward zero: the integer part is taken from the text itself,
so no floating-point rounding can move it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text pattern of a plain decimal number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text) -> Column:
    """True when the text is a plain decimal number; false for null."""
    return F.coalesce(_col(text).rlike(NUMBER_PATTERN), F.lit(False))


def lenient_int(text) -> Column:
    """Text to int, truncating toward zero; anything unparseable gives 0."""
    t = _col(text)
    parsed = F.when(is_number(t), F.substring_index(t, ".", 1).try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def lenient_double(text) -> Column:
    """Text to double; anything unparseable gives 0.0."""
    t = _col(text)
    return F.coalesce(F.when(is_number(t), t.try_cast("double")), F.lit(0.0))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
