"""Staging of the results feed as numbered versions, and reads of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators.staging import changes_since, latest_version, read_staged, stage_append
from crease.plans.context import LeagueRun
from crease.plans.loads import STATUS
from crease.sources.feeds import slice_version

# First version read back by the change-feed view.
CHANGES_FROM_VERSION = 3


def stage_all_slices(run: LeagueRun) -> DataFrame:
    """Stage every slice of the results feed under its own version."""
    feed = run.feed(STATUS.feed)
    path = run.wh.path(STATUS.staging)
    for name in feed.slices():
        stage_append(feed.read_slice(name), path, STATUS.stage_columns, slice_version(name))
    return read_staged(run.spark, path, STATUS.stage_columns)


def feed_slice_staging(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stage_all_slices(LeagueRun.fresh(spark, feed_dir))


def staged_changes_since(spark: SparkSession, feed_dir: str) -> DataFrame:
    return changes_since(stage_all_slices(LeagueRun.fresh(spark, feed_dir)), CHANGES_FROM_VERSION)


def latest_staged_version(spark: SparkSession, feed_dir: str) -> DataFrame:
    return latest_version(stage_all_slices(LeagueRun.fresh(spark, feed_dir)))


# The same results stated in SQL (DuckDB, tables as views), used to test the jobs.

STAGED_SLICES_SQL = """
SELECT TRY_CAST(regexp_extract(trim(CAST(match_id AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) AS match_id, Toss_winner, match_winner, Toss_Name, Win_Type, Outcome_Type,
       ManOfMach, Win_Margin,
       CAST(CASE load_slice WHEN 'all' THEN 1 ELSE CAST(load_slice AS INTEGER) - 2015 END AS INTEGER)
         AS _commit_version,
       'insert' AS _change_type
FROM status_feed
"""

STAGED_CHANGES_SQL = """
SELECT * FROM (""" + STAGED_SLICES_SQL + """) WHERE _commit_version >= 3
"""

LATEST_VERSION_SQL = """
SELECT max(_commit_version) AS latest_version FROM (""" + STAGED_SLICES_SQL + """)
"""
