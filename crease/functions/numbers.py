"""Lenient text-to-integer conversion.

Feeds carry numbers as text such as ``' 7 '``, ``'7.0'``, ``'NULL'`` or an
empty string.  The lenient rule accepts the trimmed text when it is an
optional sign, digits and optionally a dot followed by digits, and takes the
integer part; anything else, or a value outside the target type, is NULL.
It never depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    return F.trim(_col(c).cast("string"))


def is_lenient_int(c: Column | str) -> Column:
    """True when the trimmed text has the form of an integer (NULL for NULL)."""
    return _trimmed(c).rlike(INTEGER_TEXT)


def lenient_int(c: Column | str, to: str = "int") -> Column:
    """Integer part of numeric text as ``to`` (int or bigint), else NULL."""
    text = _trimmed(c)
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast(to))


def flag_to_boolean(c: Column | str) -> Column:
    """True exactly when the text is the integer 1; never NULL."""
    return F.coalesce(lenient_int(c, "bigint") == F.lit(1), F.lit(False))
