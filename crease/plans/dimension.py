"""Views and audits of the type-2 player dimension.

All of them partition by ``Player_Id`` only; a player holds a handful of
versions, so windows stay small and no pairs of rows are ever enumerated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.dates import OPEN_END
from crease.operators.transforms import current_rows
from crease.plans.context import LeagueRun
from crease.plans.loads import silver_table

# Date of the snapshot the as-of view shows.
AS_OF_DATE = _dt.date(2017, 6, 30)


def _dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    return silver_table(LeagueRun.fresh(spark, feed_dir), "player")


def current_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each player's open row."""
    return current_rows(_dimension(spark, feed_dir))


def team_changes(dim: DataFrame) -> DataFrame:
    """One row per pair of consecutive versions of a player."""
    order = Window.partitionBy("Player_Id").orderBy("effc_start_dt")
    has_previous = F.lag(F.lit(1)).over(order).isNotNull()
    return (dim.select("Player_Id", F.col("effc_start_dt").alias("change_date"),
                       F.lag("Player_team").over(order).alias("from_team"),
                       F.col("Player_team").alias("to_team"), has_previous.alias("__prev"))
            .where("__prev").drop("__prev"))


def player_team_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return team_changes(_dimension(spark, feed_dir))


def as_of(dim: DataFrame, day: _dt.date) -> DataFrame:
    """Rows valid on ``day`` (inclusive on both ends)."""
    d = F.lit(day)
    return dim.where((F.col("effc_start_dt") <= d) & (d <= F.col("effc_end_dt")))


def player_dimension_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    return as_of(_dimension(spark, feed_dir), AS_OF_DATE)


def validity_audit(dim: DataFrame) -> DataFrame:
    """Per player: versions, open rows, overlapping pairs, gaps, inverted periods.

    Overlapping pairs are counted by a sweep over start and end events: when a
    period starts, every period already started and not yet ended overlaps
    it.  On one day starts sweep before ends, as periods are inclusive.
    Inverted periods hold no day and take no part in the sweep.
    """
    periods = dim.select("Player_Id", F.col("effc_start_dt").alias("s"), F.col("effc_end_dt").alias("e"))
    order = Window.partitionBy("Player_Id").orderBy("s", "e")
    gaps = (periods.withColumn("__prev_end", F.lag("e").over(order))
            .select("Player_Id", (F.col("__prev_end").isNotNull()
                                  & (F.datediff("s", "__prev_end") != 1)).alias("gap")))
    per_player = (periods.groupBy("Player_Id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("e") == F.lit(OPEN_END)).alias("open_rows"),
        F.count_if(F.col("s") > F.col("e")).alias("inverted")))
    gap_counts = gaps.groupBy("Player_Id").agg(F.count_if("gap").alias("gaps"))

    events = (periods.where(F.col("s") <= F.col("e"))
              .select("Player_Id", F.explode(F.array(
                  F.struct(F.col("s").alias("day"), F.lit(0).alias("kind")),
                  F.struct(F.col("e").alias("day"), F.lit(1).alias("kind")))).alias("ev"))
              .select("Player_Id", "ev.day", "ev.kind"))
    sweep = Window.partitionBy("Player_Id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum(F.when(F.col("kind") == 0, 1).otherwise(-1)).over(sweep), F.lit(0))
    overlaps = (events.withColumn("active", active).where(F.col("kind") == 0)
                .groupBy("Player_Id").agg(F.sum("active").cast("bigint").alias("overlaps")))
    gap_counts = gap_counts.withColumnRenamed("Player_Id", "gap_player")
    overlaps = overlaps.withColumnRenamed("Player_Id", "overlap_player")
    return (per_player.join(gap_counts, F.col("Player_Id").eqNullSafe(F.col("gap_player")), "left")
            .join(overlaps, F.col("Player_Id").eqNullSafe(F.col("overlap_player")), "left")
            .select("Player_Id", "versions", "open_rows", F.coalesce("overlaps", F.lit(0)).alias("overlaps"),
                    F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), "inverted"))


def player_validity_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return validity_audit(_dimension(spark, feed_dir))
