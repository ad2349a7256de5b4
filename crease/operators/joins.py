"""Joins of facts to dimensions and lookups.

All are ordinary joins: Spark broadcasts a side that its statistics show to be
small and splits skewed partitions of the others as it runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.transforms import current_rows


def current_dimension_join(facts: DataFrame, dim: DataFrame, key: str,
                           end: str = "effc_end_dt") -> DataFrame:
    """Facts joined to the dimension's open row; facts without one are lost."""
    return facts.join(current_rows(dim, end), key, "inner")


def left_lookup_join(df: DataFrame, lookup: DataFrame, keys: str | Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """Add lookup columns; NULL where the key has no lookup row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(lookup.select(*keys, *columns), keys, "left")


def changed_rows(batch: DataFrame, open_rows: DataFrame, key: str, tracked: str) -> DataFrame:
    """Batch rows whose tracked value differs from the open row's (NULL-safe)."""
    old = open_rows.select(key, F.col(tracked).alias("__old"))
    return (batch.join(old, key, "inner")
            .where(~F.col(tracked).eqNullSafe(F.col("__old"))).drop("__old"))
