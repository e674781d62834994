"""Column expressions.

All arithmetic propagates missing values: a ratio is NULL when either side is
NULL or the divisor is zero, so that ANSI mode never raises on real data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# leading-dot fraction, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when either is NULL or b is 0."""
    return F.try_divide(_col(a), _col(b))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def fold_week_53(c: Column | str) -> Column:
    """ISO week 53 is relabelled 52; NULL stays NULL."""
    c = _col(c)
    return F.when(c == 53, F.lit(52)).otherwise(c).cast("int")


def parse_decimal(c: Column | str) -> Column:
    """Numeric text to double; anything else (including empty text) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def blank_to_zero(c: Column | str) -> Column:
    """Exactly one space means zero; numeric text is its value; else NULL."""
    c = _col(c)
    return F.when(c == " ", F.lit(0.0)).otherwise(parse_decimal(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def iso_week(d: Column | str) -> Column:
    """ISO week number (1..53) of a date."""
    return F.weekofyear(_col(d))


def format_week(d: Column | str) -> Column:
    """A date as dd.MM.yyyy, the submission format."""
    return F.date_format(_col(d), "dd.MM.yyyy")


def header_name(group: Column | str, leaf: Column | str) -> Column:
    """Group and leaf label joined with '_', line breaks removed.

    A NULL part and its separator are left out; spaces, commas and case are kept.
    """
    joined = F.concat_ws("_", _col(group), _col(leaf))
    return F.regexp_replace(joined, "[\r\n]", "")
