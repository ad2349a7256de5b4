"""The whole warehouse run, in dependency order."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.catalog import reset_tables, warehouse_tables
from crease.plans.context import LeagueRun
from crease.plans.gold import build_match_stats, build_player_match
from crease.plans.loads import LOADS, history_table, silver_table, silver_tables
from crease.streaming.jobs import refresh_gold, stream_deliveries


def full_load(run: LeagueRun) -> DataFrame:
    """Reset tables, history loads, increments in order, gold builds and the
    delivery stream with its gold refresh.  Returns each table's row count."""
    spark = run.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{run.database}` LOCATION '{run.root}/_catalog'")
    reset_tables(run)
    run.in_parallel([(lambda n=n: history_table(run, n)) for n in LOADS])
    silver_tables(run, list(LOADS))
    match_stats, player_match, paths = run.in_parallel([
        lambda: build_match_stats(run),
        lambda: build_player_match(run),
        lambda: stream_deliveries(spark, run.feed_dir, f"{run.root}/deliveries"),
    ])
    tables = {"aggr_match_stats": match_stats, "aggr_player_match": player_match}
    tables["ball_by_ball_gold"] = refresh_gold(run, paths)
    run.wh.register("ball_by_ball_bronze", paths.bronze, spark.read.parquet(paths.bronze).drop("rule").schema, ["batch"])
    # The stream's own log lists the files and partitions of silver.
    run.wh.register("ball_by_ball_silver", paths.silver, spark.read.parquet(paths.silver).schema)
    for name in LOADS:
        tables[LOADS[name].table] = silver_table(run, name)
    tables["batch_audit_table"] = run.audit.read()
    run.wh.refresh("batch_audit_table")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _named_run(spark: SparkSession, feed_dir: str) -> LeagueRun:
    """A run whose tables have names in a database of its own."""
    run = LeagueRun.fresh(spark, feed_dir)
    run.database = f"league_{run.root.rsplit('-', 1)[-1]}"
    run.wh.database = run.database
    return run


def league_full_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole warehouse from reset tables; the row count of each table."""
    return full_load(_named_run(spark, feed_dir))


DELIVERY_TABLES = ["ball_by_ball_bronze", "ball_by_ball_silver", "ball_by_ball_gold"]


def warehouse_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the whole warehouse, then count every table as its readers see it,
    by name."""
    run = _named_run(spark, feed_dir)
    full_load(run)
    counts = [spark.table(f"`{run.database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name.lower()).alias("table_name"), "rows")
              for name in [*(table[0] for table in warehouse_tables()), *DELIVERY_TABLES]]
    return functools.reduce(DataFrame.unionByName, counts)
