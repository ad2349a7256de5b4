"""File and table scans.

Every reader returns a lazy DataFrame, so filters and projections applied
later reach the file scan (Parquet pushdown and column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def slice_scan(spark: SparkSession, root: str, name: str, load_slice: str, file_format: str,
               options: dict[str, str] | None = None, schema: StructType | str | None = None) -> DataFrame:
    """One slice folder ``root/name/load_slice`` in the feed's own format."""
    reader = spark.read.format(file_format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{name}/{load_slice}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sql_over_view(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames bound as named arguments, e.g. ``{src}``."""
    return spark.sql(query, **frames)
