"""Keyed upsert of a batch into a table.

Matched rows take every source value, NULLs included, and keep their
surrogate key; new keys are inserted with fresh keys; nothing is deleted.
The source must hold one row per key and no NULL key (gate it first).

The batch is read by three joins, so hand in a written or cached one: it is then
computed once, and Spark, knowing its size, streams the table past a small batch
and shuffles both sides only for a large one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.keys import max_key, with_surrogate_keys


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], surrogate_key: str | None = None,
           renames: Mapping[str, str] | None = None) -> DataFrame:
    """New content of ``target`` after merging ``source`` on ``keys``."""
    keys = list(keys)
    if renames:
        source = source.withColumnsRenamed(dict(renames))
    columns = [c for c in target.columns if c != surrogate_key]
    values = [c for c in columns if c not in keys]
    types = {f.name: f.dataType for f in target.schema.fields}
    src = source.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])

    sent = src.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in values], F.lit(True).alias("__hit"))
    updated = target.join(sent, keys, "left").select(*[
        F.when(F.col("__hit"), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in target.columns
    ])
    # Only keys of the batch go on to the second join, never those of the whole table.
    present = target.select(*keys).join(src.select(*keys), keys, "left_semi")
    new_rows = src.join(present, keys, "left_anti")
    if surrogate_key is not None:
        new_rows = with_surrogate_keys(new_rows, surrogate_key, max_key(target, surrogate_key))
    return updated.unionByName(new_rows.select(*target.columns))


def collapse_repeats(df: DataFrame, surrogate_key: str) -> DataFrame:
    """One row per repeated row of an appended table, keeping the lowest key."""
    others = [c for c in df.columns if c != surrogate_key]
    return df.groupBy(*others).agg(F.min(surrogate_key).alias(surrogate_key)).select(*df.columns)
