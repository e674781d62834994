"""Column-level helpers shared by the operators."""

from weekcast.functions.exprs import (
    blank_to_zero,
    fold_week_53,
    format_week,
    header_name,
    iso_week,
    nan_to_null,
    parse_decimal,
    ratio,
    utc_date,
)

__all__ = [
    "blank_to_zero",
    "fold_week_53",
    "format_week",
    "header_name",
    "iso_week",
    "nan_to_null",
    "parse_decimal",
    "ratio",
    "utc_date",
]
