"""Row-preserving transforms: projection, renames, casts, recodes and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import OPEN_END
from crease.functions.numbers import lenient_int

_INTEGER_TYPES = {"int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte"}


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping and keep the others."""
    return df.withColumnsRenamed(dict(mapping))


def cast_value(c: Column, to: str | None) -> Column:
    """Cast that never fails: integers use the lenient text rule, other types
    become NULL where the value does not convert, and ``None`` keeps the value."""
    if to is None:
        return c
    t = to.strip().lower()
    if t in _INTEGER_TYPES:
        target = "bigint" if t in ("bigint", "long") else t
        return lenient_int(c, target)
    return c.try_cast(t)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place with :func:`cast_value`."""
    return df.withColumns({c: cast_value(F.col(c), t) for c, t in types.items()})


def select_rename_cast(df: DataFrame, rules: Iterable[Mapping[str, str | None]] | None) -> DataFrame:
    """Project by rules of ``select``, ``new_name`` and ``cast``, in rule order.

    A ``None`` rule list passes every column unchanged.
    """
    if rules is None:
        return df
    out = []
    for rule in rules:
        source = rule["select"]
        name = rule.get("new_name") or source
        out.append(cast_value(F.col(source), rule.get("cast")).alias(name))
    return df.select(*out)


def conditional_override(df: DataFrame, column: str, when_column: str,
                         when_values: Sequence[str], value: str) -> DataFrame:
    """Set ``column`` to ``value`` where ``when_column`` is one of ``when_values``."""
    hit = F.col(when_column).isin(list(when_values))
    return df.withColumn(column, F.when(hit, F.lit(value)).otherwise(F.col(column)))


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace listed values of one column; other values and NULL stay."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows equal to ``value``; rows with a NULL in ``column`` go too."""
    return df.where(F.col(column) != F.lit(value))


def current_rows(df: DataFrame, end_column: str = "effc_end_dt") -> DataFrame:
    """Open rows of a type-2 dimension."""
    return df.where(F.col(end_column) == F.lit(OPEN_END))


def drop_preimages(df: DataFrame, column: str = "_change_type") -> DataFrame:
    """Drop update before-images from change rows."""
    return df.where(~F.col(column).isin("preimage", "update_preimage"))


def single_version(df: DataFrame, version: int, column: str = "_commit_version") -> DataFrame:
    """Rows of exactly one staged version."""
    return df.where(F.col(column) == F.lit(version))


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
