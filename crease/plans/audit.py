"""The audit table of a full run of the batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans.context import LeagueRun
from crease.plans.loads import LOADS, history_table, silver_tables


def run_batch_loads(run: LeagueRun) -> None:
    """History loads of every feed, then each feed's increments in order."""
    run.in_parallel([(lambda n=n: history_table(run, n)) for n in LOADS])
    silver_tables(run, list(LOADS))


def batch_audit_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = LeagueRun.fresh(spark, feed_dir)
    run_batch_loads(run)
    return run.audit.read()
