"""Schema catalog built from a data dictionary.

The dictionary has one row per column: ``Table, column, datatype, nullable,
ordinal``.  The catalog groups it into one ordered field list per table; a
table's list is bounded by its width, so each group stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, computed by the cluster."""
    return df.select(column).distinct()


def schema_catalog(dictionary: DataFrame) -> DataFrame:
    """``Table, fields`` with fields ordered by ordinal, ties by name.

    ``type`` is the trimmed, lowercased type text; ``nullable`` is true or
    false from its text in any case and spacing, NULL otherwise.
    """
    flag = F.lower(F.trim(F.col("nullable")))
    rows = dictionary.dropDuplicates().select(
        "Table",
        F.struct(F.col("ordinal"), F.col("column").alias("name"),
                 F.lower(F.trim(F.col("datatype"))).alias("type"),
                 F.when(flag == "true", True).when(flag == "false", False).alias("nullable")).alias("f"))
    grouped = rows.groupBy("Table").agg(F.sort_array(F.collect_list("f")).alias("fs"))
    fields = F.transform(F.col("fs"), lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"),
                                                         f["nullable"].alias("nullable")))
    return grouped.select("Table", fields.alias("fields"))


def schema_json(catalog: DataFrame) -> DataFrame:
    """``Table, json``: ``{"<table>":[{"name":..,"type":..,"nullable":..}]}``."""
    doc = F.to_json(F.create_map(F.col("Table"), F.col("fields")), {"ignoreNullFields": "false"})
    return catalog.select("Table", doc.alias("json"))


def export_schema_json(catalog: DataFrame, path: str) -> None:
    """Write one text file per table, in a folder per table, into a new folder."""
    (schema_json(catalog).repartition("Table").write.mode("errorifexists")
     .partitionBy("Table").text(path))
