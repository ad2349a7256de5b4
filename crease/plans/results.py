"""Reports over the gold match table: the league table and its consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.quality import Check, enforce, greater_than, quality_report
from crease.plans.context import LeagueRun
from crease.plans.gold import build_match_stats
from crease.plans.loads import silver_table

WIN_POINTS = 2
UNDECIDED_POINTS = 1


def points_table(matches: DataFrame) -> DataFrame:
    """Matches, points and position of every team in a season.

    Each match gives a row to each of its teams, so the groups are teams of one
    season and the ranking windows are as small as a league."""
    teams = F.array_distinct(F.array_compact(F.array("Team1", "Team2")))
    sides = matches.select("Season_Year", "Team1", "Team2", "match_winner", F.explode(teams).alias("team"))
    won = F.col("match_winner").eqNullSafe(F.col("team"))
    lost = ~won & F.coalesce(F.col("match_winner").isin(F.col("Team1"), F.col("Team2")), F.lit(False))
    table = sides.groupBy("Season_Year", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(won).alias("won"), F.count_if(lost).alias("lost"),
        F.count_if(~won & ~lost).alias("undecided"))
    table = table.withColumn("points", WIN_POINTS * F.col("won") + UNDECIDED_POINTS * F.col("undecided"))
    return table.withColumn("position", F.rank().over(Window.partitionBy("Season_Year").orderBy(F.desc("points"))))


def season_points_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The league table of every season."""
    return points_table(build_match_stats(LeagueRun.fresh(spark, feed_dir)))


def consistency_report(matches: DataFrame, appearances: DataFrame) -> DataFrame:
    """Positive margins, and winners and award holders who took part.

    One row per check, also when there are no matches.  An award holder is only
    checked where the match has appearances at all.
    """
    played = appearances.groupBy(F.col("Match_Id").alias("match_id")).agg(F.collect_set("Player_Id").alias("players"))
    rows = matches.join(played, "match_id", "left")

    def took_part(name: str, column: str) -> Check:
        teams = [F.col(column).eqNullSafe(F.col(team)) for team in ("Team1", "Team2")]
        return Check(name, column, F.col(column).isNotNull() & ~teams[0] & ~teams[1])

    award = F.col("ManOfMach").isNotNull() & ~F.array_contains("players", F.col("ManOfMach").cast("bigint"))
    checks = [greater_than("Win_Margin", 0, "margin_above_zero"),
              took_part("winner_played", "match_winner"), took_part("toss_winner_played", "Toss_winner"),
              Check("award_winner_played", "ManOfMach", award)]
    found = F.when(F.col("rows") > 0, F.col("violations") > 0)
    return quality_report(rows, checks).select("check", "column", "rows", "violations", found.alias("any_violation"))


def enforce_consistency(report: DataFrame) -> None:
    """Raise when any check of the report found a violation."""
    enforce(report.withColumn("passed", ~F.coalesce("any_violation", F.lit(False))))


def result_consistency_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whether the gold match table agrees with itself and the appearances."""
    run = LeagueRun.fresh(spark, feed_dir)
    matches, appearances = run.in_parallel([lambda: build_match_stats(run), lambda: silver_table(run, "appearance")])
    return consistency_report(matches, appearances)
