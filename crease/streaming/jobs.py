"""Delivery jobs over the deliveries table, each taking ``(spark, feed_dir)``.

The deliveries table is first exported as headed CSV files into the stream's
landing folder, as the upstream system delivers them; the stream then drains
that folder in micro-batches of whatever files have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans.context import LeagueRun
from crease.plans.gold import build_match_stats
from crease.session import new_run_dir
from crease.sources.files import read_table
from crease.streaming.deliveries import (
    DeliveryPaths,
    expectation_totals,
    export_csv,
    gold_rows,
    innings_summary,
    orphan_counts,
    read_bronze,
    read_exported_csv,
    read_quarantine,
    read_silver,
    run_bronze,
    run_silver,
)

# Rows per landed CSV file (the file count grows with the data, no shuffle).
ROWS_PER_FILE = 250_000


def land_deliveries(spark: SparkSession, feed_dir: str, root: str) -> DeliveryPaths:
    """Land the deliveries as packed CSV files; as plain text they would take over ten times the space."""
    paths = DeliveryPaths(root)
    export_csv(read_table(spark, feed_dir, "deliveries"), paths.landing, rows_per_file=ROWS_PER_FILE, compression="gzip")
    return paths


def stream_deliveries(spark: SparkSession, feed_dir: str, root: str | None = None) -> DeliveryPaths:
    """Land the deliveries, then drain them through bronze and silver."""
    paths = land_deliveries(spark, feed_dir, root or new_run_dir(spark, "deliveries"))
    run_bronze(spark, paths)
    run_silver(spark, paths)
    return paths


def delivery_csv_export(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deliveries written as headed CSV and read back with inferred types."""
    paths = land_deliveries(spark, feed_dir, new_run_dir(spark, "deliveries"))
    back = read_exported_csv(spark, paths.landing)
    return back.select("MatcH_id", "Over_id", "Ball_id", "Runs_Scored", "Team_Batting", "Out_type",
                       "Match_Date", "Season")


def delivery_bronze(spark: SparkSession, feed_dir: str) -> DataFrame:
    paths = land_deliveries(spark, feed_dir, new_run_dir(spark, "deliveries"))
    run_bronze(spark, paths)
    return read_bronze(spark, paths)


def delivery_silver(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_silver(spark, stream_deliveries(spark, feed_dir))


def delivery_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    paths = land_deliveries(spark, feed_dir, new_run_dir(spark, "deliveries"))
    run_bronze(spark, paths)
    return read_quarantine(spark, paths).select("MatcH_id", "Over_id", "Ball_id", "Innings_No", "Extra_Type",
                                                "Match_Date", "rule")


def delivery_expectation_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rule totals over all batches, saved as a managed table and also
    registered as a table over the per-batch count files."""
    paths = land_deliveries(spark, feed_dir, new_run_dir(spark, "deliveries"))
    run_bronze(spark, paths)
    name = paths.root.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{paths.root}/_catalog'")
    spark.catalog.createTable(f"{name}.expectation_batches", path=paths.log, source="parquet")
    spark.catalog.recoverPartitions(f"{name}.expectation_batches")
    expectation_totals(spark, paths).write.mode("errorifexists").format("parquet").saveAsTable(
        f"{name}.expectation_log")
    return spark.table(f"{name}.expectation_log").select("rule", "action", "rows", "violations", "dropped")


def _gold_inputs(spark: SparkSession, feed_dir: str) -> tuple[LeagueRun, DeliveryPaths]:
    """Drain the delivery stream while the match lookup is built."""
    run = LeagueRun.fresh(spark, feed_dir)
    paths, _ = run.in_parallel([lambda: stream_deliveries(spark, feed_dir, f"{run.root}/deliveries"),
                                lambda: build_match_stats(run)])
    return run, paths


def refresh_gold(run: LeagueRun, paths: DeliveryPaths) -> DataFrame:
    """Overwrite gold deliveries from all of silver and the match lookup."""
    rows = gold_rows(read_silver(run.spark, paths), build_match_stats(run))
    return run.wh.write(rows, "ball_by_ball_gold", partition_by=["season"])


def delivery_gold(spark: SparkSession, feed_dir: str) -> DataFrame:
    run, paths = _gold_inputs(spark, feed_dir)
    gold = refresh_gold(run, paths)
    return gold.select("match_id", "over_id", "innings_no", "team_batting", "team_bowling", "match",
                       "runs_scored", "out_type", "match_date", "season", "match_winner")


def delivery_innings_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Balls, runs and wickets per match innings from silver deliveries."""
    return innings_summary(read_silver(spark, stream_deliveries(spark, feed_dir)))


def orphan_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    run, paths = _gold_inputs(spark, feed_dir)
    return orphan_counts(read_silver(spark, paths), build_match_stats(run))


# The same results stated in SQL (DuckDB, tables as views), used to test the jobs.

DELIVERY_QUARANTINE_SQL = """
SELECT MatcH_id, Over_id, Ball_id, Innings_No, Extra_Type, Match_Date, 'valid ball' AS rule
FROM deliveries WHERE Ball_id IS NULL OR Ball_id > 6
"""

DELIVERY_BRONZE_SQL = """
SELECT MatcH_id AS match_id, Over_id AS over_id, Ball_id, Innings_No AS innings_no,
       Team_Batting AS team_batting, Team_Bowling AS team_bowling, Striker_Batting_Position, Extra_Type,
       Runs_Scored AS runs_scored, Extra_runs, Wides, Legbyes, Byes, Noballs, Penalty, Bowler_Extras,
       Out_type AS out_type, Caught, Bowled, Run_out, LBW, Retired_hurt, Stumped, caught_and_bowled,
       hit_wicket, ObstructingFeild, Bowler_Wicket, Match_Date AS match_date, Season AS season, Striker,
       Non_Striker, Bowler, Player_Out, Fielders, Striker_match_SK, StrikerSK, NonStriker_match_SK,
       NONStriker_SK, Fielder_match_SK, Fielder_SK, Bowler_match_SK, BOWLER_SK, PlayerOut_match_SK,
       BattingTeam_SK, BowlingTeam_SK, Keeper_Catch, Player_out_sk, MatchDateSK
FROM deliveries WHERE Ball_id <= 6
"""

DELIVERY_SILVER_SQL = """
SELECT MatcH_id AS match_id, Over_id AS over_id, Innings_No AS innings_no, Team_Batting AS team_batting,
       Team_Bowling AS team_bowling, Runs_Scored AS runs_scored, Out_type AS out_type,
       Match_Date AS match_date, Season AS season
FROM deliveries WHERE Ball_id <= 6
"""

DELIVERY_EXPECTATIONS_SQL = """
SELECT 'valid ball' AS rule, 'drop' AS action, count(*) AS rows,
       count(*) FILTER (WHERE Ball_id IS NULL OR Ball_id > 6) AS violations,
       count(*) FILTER (WHERE Ball_id IS NULL OR Ball_id > 6) AS dropped FROM deliveries
UNION ALL
SELECT 'valid match', 'warn', count(*), count(*) FILTER (WHERE MatcH_id IS NULL), 0 FROM deliveries
"""

DELIVERY_CSV_EXPORT_SQL = """
SELECT CAST(MatcH_id AS INTEGER) AS MatcH_id, Over_id, Ball_id, Runs_Scored, Team_Batting, Out_type,
       Match_Date, Season
FROM deliveries
"""

INNINGS_SUMMARY_SQL = """
SELECT MatcH_id AS match_id, Innings_No AS innings_no, count(*) AS balls, sum(Runs_Scored) AS runs,
       count(*) FILTER (WHERE Out_type IS NOT NULL AND Out_type NOT IN ('Not Applicable', 'retired hurt'))
         AS wickets,
       max(Season) AS season
FROM deliveries WHERE Ball_id <= 6
GROUP BY MatcH_id, Innings_No
"""
