"""Scalar column functions, all built from native Spark expressions."""

from crease.functions.dates import (
    OPEN_END,
    age_in_years,
    is_malformed_mdy,
    parse_mdy,
    season_start_date,
    validity_end_date,
)
from crease.functions.numbers import flag_to_boolean, is_lenient_int, lenient_int
from crease.functions.text import (
    concat_label,
    lowercase_columns,
    name_initials,
    propercase_columns,
)

__all__ = [
    "OPEN_END",
    "age_in_years",
    "concat_label",
    "flag_to_boolean",
    "is_lenient_int",
    "is_malformed_mdy",
    "lenient_int",
    "lowercase_columns",
    "name_initials",
    "parse_mdy",
    "propercase_columns",
    "season_start_date",
    "validity_end_date",
]
