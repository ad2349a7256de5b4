"""Surrogate keys: unique bigints that never change once given.

Each new row gets the last key given so far plus an id that Spark numbers
within partitions, so keys are unique and rising but have gaps between
partitions.  No row is moved, cached or counted for it.  Keys are fixed when the
rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import read_if_present


def with_surrogate_keys(df: DataFrame, name: str, start_after: int = 0,
                        order_by: list[str] | None = None) -> DataFrame:
    """Add ``name`` with unique keys above ``start_after``; they rise in the
    order of ``order_by`` when it is given (a range-partitioned sort)."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start_after + 1).cast("bigint"))


def max_key(df: DataFrame, name: str) -> int:
    """Largest key already given, 0 for an empty table."""
    return int(df.agg(F.max(name)).first()[0] or 0)


def keep_keys(df: DataFrame, ids: list[str], name: str, store: str, order_by: list[str]) -> DataFrame:
    """The keys of all rows of ``df`` ever seen, one for each different ``ids``.

    Keys once given are kept in the folder ``store``; only ids that are not there
    get new ones, above all others and rising by ``order_by``.  They are appended,
    so no key moves when data or partitions change.  Where an append stopped
    half-way, its finished files count and the next call gives the rest keys.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, `{name}` bigint"
    spark = df.sparkSession
    known = read_if_present(spark, store, schema)
    new = df if known is None else df.join(known.select(*ids), ids, "left_anti")
    start = 0 if known is None else max_key(known, name)
    with_surrogate_keys(new, name, start, order_by=order_by).write.mode("append").parquet(store)
    return spark.read.schema(schema).parquet(store)
