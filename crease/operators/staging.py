"""Append-only staging tables with change columns.

Each load appends its batch as a numbered version: the rows gain
``_commit_version`` and ``_change_type = 'insert'`` and are written into the
partition of that version with dynamic partition overwrite, so a retried
version replaces only itself.  Reads of a version, or of every version from
``n`` on, prune partitions at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.transforms import cast_value, drop_preimages

VERSION = "_commit_version"
CHANGE = "_change_type"


def staging_schema(columns: Sequence[tuple[str, str]]) -> str:
    """DDL schema of a staging table: its columns plus the two change columns."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
    return f"{ddl}, {VERSION} int, {CHANGE} string"


def stage_append(df: DataFrame, path: str, columns: Sequence[tuple[str, str]], version: int) -> None:
    """Append ``df`` as ``version``; its columns bind to ``columns`` by position.

    Integer columns take the lenient cast, so malformed text becomes NULL for
    a later gate to catch instead of failing the write.
    """
    names = [n for n, _ in columns]
    staged = (df.toDF(*names)
              .select(*[cast_value(F.col(n), t).alias(n) if t != "string" else F.col(n).cast("string").alias(n)
                        for n, t in columns])
              .withColumn(VERSION, F.lit(version).cast("int"))
              .withColumn(CHANGE, F.lit("insert")))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).parquet(path))


def read_staged(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """The whole staging table, typed by its declared schema."""
    names = [n for n, _ in columns] + [VERSION, CHANGE]
    return spark.read.schema(staging_schema(columns)).parquet(path).select(*names)


def changes_since(staged: DataFrame, version: int) -> DataFrame:
    """Change rows of ``version`` and later, without update before-images."""
    return drop_preimages(staged.where(F.col(VERSION) >= F.lit(version)), CHANGE)


def latest_version(staged: DataFrame) -> DataFrame:
    """One row: the newest version holding rows, NULL when there is none."""
    return staged.agg(F.max(VERSION).cast("int").alias("latest_version"))
