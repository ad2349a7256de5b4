"""Text functions for names and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase the listed columns in one projection."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def propercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Capitalise each space-separated word and lowercase the rest."""
    return df.withColumns({c: F.initcap(F.col(c)) for c in columns})


def name_initials(c: Column | str) -> Column:
    """Uppercased first letters of the non-empty space-separated words.

    ``'kings xi punjab'`` gives ``'KXP'``; an empty name gives ``''`` and NULL
    stays NULL.
    """
    words = F.filter(F.split(_col(c), " "), lambda w: w != F.lit(""))
    return F.upper(F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), ""))


def concat_label(left: Column | str, right: Column | str, sep: str = " vs ") -> Column:
    """``left + sep + right``; NULL when either side is NULL."""
    return F.concat(_col(left), F.lit(sep), _col(right))
