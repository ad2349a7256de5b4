"""Schema catalog jobs and the reset of the warehouse's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.audit import AUDIT_SCHEMA
from crease.operators.catalog import distinct_values, export_schema_json, schema_catalog, schema_json
from crease.operators.staging import staging_schema
from crease.plans.context import LeagueRun
from crease.plans.gold import MATCH_STATS_SCHEMA, PLAYER_MATCH_SCHEMA
from crease.plans.loads import LOADS
from crease.session import new_run_dir
from crease.sources.files import read_table


def dictionary_table_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    return distinct_values(read_table(spark, feed_dir, "data_dictionary"), "Table")


def catalog(spark: SparkSession, feed_dir: str) -> DataFrame:
    return schema_catalog(read_table(spark, feed_dir, "data_dictionary"))


def catalog_json(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each table's field list as one JSON document, also written as one text
    file per table in a folder per table."""
    cat = catalog(spark, feed_dir)
    export_schema_json(cat, f"{new_run_dir(spark, 'schema-json')}/schemas")
    return schema_json(cat)


def warehouse_tables() -> list[tuple[str, str, str, str]]:
    """(table, layer, DDL schema, comment) of every warehouse table."""
    out = []
    for load in LOADS.values():
        out.append((load.staging, "bronze", staging_schema(load.stage_columns),
                    f"Staged {load.feed} slices, one partition per version"))
        out.append((load.table, "silver", load.silver_schema, f"Clean {load.feed} rows"))
    out.append(("aggr_match_stats", "gold", MATCH_STATS_SCHEMA, "Results joined to the schedule"))
    out.append(("aggr_player_match", "gold", PLAYER_MATCH_SCHEMA, "Appearances with player profile and age"))
    out.append(("batch_audit_table", "audit", AUDIT_SCHEMA, "Failed load steps"))
    return out


def reset_tables(run: LeagueRun) -> DataFrame:
    """Create the database and reset every table to an empty, typed table with
    a comment and properties.  Silver and gold tables point at a new, empty
    snapshot; staging and audit tables are append-only folders and are
    registered over them.  Old snapshots are left in place."""
    spark = run.spark
    db = run.database
    tables = warehouse_tables()
    # Empty snapshots of silver and gold tables are independent writes.
    snapshots = [t for t in tables if t[1] not in ("bronze", "audit")]
    run.in_parallel([(lambda t=t: run.wh.write(spark.createDataFrame([], t[2]), t[0])) for t in snapshots])
    created = []
    for name, layer, schema, comment in tables:
        partitioned = ""
        if layer == "bronze":
            path = run.wh.path(name)
            partitioned = "PARTITIONED BY (_commit_version)"
        elif layer == "audit":
            path = run.audit.path
        else:
            path = run.wh.current(name)[1]
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` ({schema}) USING parquet {partitioned} COMMENT '{comment}' "
                  f"TBLPROPERTIES ('layer' = '{layer}', 'domain' = 'league') LOCATION '{path}'")
        created.append((name, layer, len(spark.table(f"`{db}`.`{name}`").columns), comment))
    listing = spark.createDataFrame(created, "table string, layer string, columns int, comment string")
    counts = [spark.table(f"`{db}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name, *_ in created]
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    return listing.join(rows, "table")


def table_ddl_reset(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reset the warehouse's tables; next to each, the number of columns the
    data dictionary declares for it (NULL where it describes none)."""
    run = LeagueRun.fresh(spark, feed_dir)
    run.database = f"league_{run.root.rsplit('-', 1)[-1]}"
    run.wh.database = run.database
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{run.database}` LOCATION '{run.root}/_catalog'")
    created = reset_tables(run)
    declared = (read_table(spark, feed_dir, "data_dictionary").dropDuplicates()
                .groupBy(F.col("Table").alias("table")).agg(F.count_distinct(F.trim("column")).alias("declared")))
    return created.join(declared, "table", "left")


# The same results stated in SQL (DuckDB, tables as views), used to test the jobs.

DICTIONARY_TABLE_NAMES_SQL = """
SELECT DISTINCT "Table" FROM data_dictionary
"""

SCHEMA_CATALOG_SQL = """
SELECT "Table",
       list({'name': "column", 'type': lower(trim(datatype)),
             'nullable': CASE lower(trim(nullable)) WHEN 'true' THEN true WHEN 'false' THEN false END}
            ORDER BY ordinal, "column", lower(trim(datatype)), lower(trim(nullable))) AS fields
FROM (SELECT DISTINCT * FROM data_dictionary)
GROUP BY "Table"
"""
