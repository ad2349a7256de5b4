"""Date functions for month/day/year feeds and validity periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last day of an open validity period in a type-2 dimension.
OPEN_END = _dt.date(9999, 12, 31)

# Month and day of one or two digits, a four-digit year.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: Column | str) -> Column:
    """Date from ``M/d/yyyy`` text, leading zeros optional; NULL if malformed.

    Text that is not month/day/four-digit-year or names no calendar day
    (``2/30/2017``) gives NULL.  Nothing is trimmed.
    """
    c = _col(c)
    return F.when(c.rlike(MDY_TEXT), F.try_to_date(c, "M/d/yyyy"))


def is_malformed_mdy(c: Column | str) -> Column:
    """True when the text is present but is not a valid ``M/d/yyyy`` date."""
    c = _col(c)
    return c.isNotNull() & parse_mdy(c).isNull()


def season_start_date(year: Column | str) -> Column:
    """1 January of an integer season year."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def validity_end_date(next_start: Column | str) -> Column:
    """Day before the next period's start, or the open end when there is none."""
    return F.coalesce(F.date_sub(_col(next_start), 1), F.lit(OPEN_END))


def age_in_years(birth: Column | str, on: Column | str | None = None) -> Column:
    """Whole years from ``birth`` to ``on`` (today by default), truncated.

    Months are counted the calendar way: a birth date on the last day of its
    month is reached on the last day of a month.
    """
    on_col = F.current_date() if on is None else _col(on)
    return (F.months_between(on_col, _col(birth)) / F.lit(12)).cast("int")


def birthdays_until(born: str, on: str) -> Column:
    """Birthdays from ``born`` to ``on``, the day itself included; one on 29
    February falls on the 28th in common years."""
    years = F.year(on) - F.year(born)
    return years - (F.add_months(born, years * 12) > F.col(on)).cast("int")
