"""What each slice did to the silver tables: a change feed and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.staging import CHANGE, VERSION
from crease.plans.context import LeagueRun
from crease.plans.loads import (
    LOADS,
    FeedLoad,
    history_report,
    history_table,
    opening_rows,
    silver_report,
    versioned_rows,
)
from crease.sources.feeds import HISTORY_SLICE, slice_version


def table_changes(run: LeagueRun, name: str) -> DataFrame:
    """Rows that each accepted slice inserted into or changed in a merged table.

    Every version of a table row is known from the staged slices, so rows are
    compared with the version before them under their surrogate key; no
    snapshots are compared.  ``before`` is null for a new row.
    """
    load = LOADS[name]
    history = opening_rows(load, history_table(run, name))
    final = silver_report(run, name)
    columns = [c for c in load.silver_columns if c != load.surrogate_key]
    row = F.struct(*columns).alias("after")
    entries = history.select(load.surrogate_key, F.lit(1).alias(VERSION), row)
    accepted = [o for o in final.slices if o.accepted]
    if accepted:
        keyed = final.table.select(load.surrogate_key, *load.keys)
        sent = versioned_rows(run, load, accepted).join(keyed, load.keys).select(load.surrogate_key, VERSION, row)
        entries = entries.unionByName(sent.distinct())
    before = F.lag("after").over(Window.partitionBy(load.surrogate_key).orderBy(VERSION))
    return entries.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("after")))


def change_feed(changes: DataFrame, load: FeedLoad) -> DataFrame:
    """Inserts, and changed rows with their old and their new values."""
    new = F.struct(F.lit("insert").alias(CHANGE), F.col("after").alias("row"))
    old_and_new = [F.struct(F.lit("update_preimage").alias(CHANGE), F.col("before").alias("row")),
                   F.struct(F.lit("update_postimage").alias(CHANGE), F.col("after").alias("row"))]
    entries = F.when(F.col("before").isNull(), F.array(new)).otherwise(F.array(*old_and_new))
    return (changes.select(VERSION, load.surrogate_key, F.inline(entries))
            .select(VERSION, CHANGE, load.surrogate_key, "row.*"))


def schedule_change_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every change of the schedule, written by version, so that readers can
    start from any version."""
    run = LeagueRun.fresh(spark, feed_dir)
    feed = change_feed(table_changes(run, "schedule"), LOADS["schedule"])
    # Many tasks hold a few changes of each version; together they fill few files.
    kept = run.wh.write(feed.hint("rebalance", VERSION), "match_schedule_changes", partition_by=[VERSION])
    return kept.select(*feed.columns)


def snapshot_changes(run: LeagueRun, name: str) -> DataFrame:
    """The same for a table merged slice by slice, from its snapshots."""
    load = LOADS[name]
    columns = [c for c in load.silver_columns if c != load.surrogate_key]
    snapshots = [(1, history_table(run, name)), *silver_report(run, name).snapshots]
    entries = None
    for version, table in snapshots:
        rows = table.select(load.surrogate_key, F.lit(version).alias(VERSION), F.struct(*columns).alias("after"))
        entries = rows if entries is None else entries.unionByName(rows)
    before = F.lag("after").over(Window.partitionBy(load.surrogate_key).orderBy(VERSION))
    return entries.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("after")))


def load_summary(run: LeagueRun, name: str, slices: list[str]) -> DataFrame:
    """Rows received, accepted, inserted and updated by each slice of a feed."""
    load = LOADS[name]
    outcomes = {o.load_slice: o.accepted for o in [*history_report(run, name).slices, *silver_report(run, name).slices]}
    changes = (snapshot_changes if load.merge else table_changes)(run, name)
    counts = changes.groupBy(VERSION).agg(F.count_if(F.col("before").isNull()).alias("inserted"),
                                          F.count_if(F.col("before").isNotNull()).alias("updated"))
    received = run.table(load.feed).groupBy("load_slice").agg(F.count(F.lit(1)).alias("received"))
    every = run.spark.createDataFrame([(load.feed, s, slice_version(s), outcomes.get(s, True)) for s in slices],
                                      f"feed string, load_slice string, {VERSION} int, accepted boolean")
    # One row for each slice: the running total orders no more than these.
    total = F.sum("inserted").over(Window.partitionBy("feed").orderBy(VERSION))
    return (every.join(received, "load_slice", "left").join(counts, VERSION, "left")
            .na.fill(0, ["received", "inserted", "updated"]).withColumn("table_rows", total)
            .select("feed", "load_slice", "received", "accepted", "inserted", "updated", "table_rows"))


# Slices that the summary always names, also where a feed sent no rows.
SUMMARY_SLICES = [HISTORY_SLICE, "2017", "2018", "2019"]


def slice_load_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What every slice of the five feeds did to its silver table."""
    run = LeagueRun.fresh(spark, feed_dir)
    parts = run.in_parallel([(lambda n=n: load_summary(run, n, SUMMARY_SLICES)) for n in LOADS])
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary
