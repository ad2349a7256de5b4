"""Gold-layer jobs: wide tables joined from silver, and the rows they lose.

The gold tables do not aggregate; they denormalise.  Both are kept by upsert
into a table that starts empty, so a later run replaces matched rows and adds
new ones while rows that left the join remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import OPEN_END, age_in_years, birthdays_until
from crease.operators.joins import current_dimension_join, left_lookup_join
from crease.operators.transforms import current_rows
from crease.operators.upsert import upsert
from crease.plans.context import LeagueRun
from crease.plans.loads import silver_tables
from crease.session import written
from crease.sources.files import sql_over_view

MATCH_STATS_SCHEMA = (
    "match_id bigint, Team1 string, Team2 string, match_date date, Season_Year string, Venue_Name string, "
    "City_Name string, Country_Name string, Toss_winner string, match_winner string, Toss_Name string, "
    "Win_Type string, Outcome_Type string, ManOfMach string, Win_Margin int"
)

PLAYER_MATCH_SCHEMA = (
    "Match_Player_SK bigint, Match_Id bigint, Player_Id bigint, Player_Name string, DOB date, "
    "Batting_hand string, Bowling_skill string, Country_Name string, Role_Desc string, Player_team string, "
    "Opposit_Team string, Season_year string, is_manofThematch boolean, Age_As_on_match int, "
    "IsPlayers_Team_won boolean, Batting_Status string, Bowling_Status string, Player_Captain string, "
    "Opposit_captain string, Player_keeper string, Opposite_keeper string"
)


def match_stats_rows(status: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every result joined to its schedule row, in the gold column order."""
    joined = status.drop("match_status_sk").join(schedule.drop("match_schedule_sk"), "match_id", "inner")
    return joined.select(
        "match_id", "Team1", "Team2", "match_date", "Season_Year", "Venue_Name", "City_Name", "Country_Name",
        "Toss_winner", "match_winner", "Toss_Name", "Win_Type", "Outcome_Type",
        F.col("ManOfMach").cast("string").alias("ManOfMach"), "Win_Margin")


def player_match_rows(appearances: DataFrame, players: DataFrame, schedule: DataFrame) -> DataFrame:
    """Appearances with the player's open row, the match date and age on it."""
    facts = appearances.drop("Match_Player_SK")
    profile = players.select("Player_Id", "Player_Name", "DOB", "Batting_hand", "Bowling_skill",
                             "Country_Name", "Player_team", "effc_end_dt")
    with_player = current_dimension_join(facts, profile, "Player_Id").drop("effc_end_dt")
    dated = left_lookup_join(with_player, schedule.withColumnRenamed("match_id", "Match_Id"), "Match_Id",
                             ["match_date"])
    return dated.select(
        "Match_Id", "Player_Id", "Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name",
        "Role_Desc", "Player_team", "Opposit_Team", "Season_year", "is_manofThematch",
        age_in_years("DOB", "match_date").alias("Age_As_on_match"), "IsPlayers_Team_won", "Batting_Status",
        "Bowling_Status", "Player_Captain", "Opposit_captain", "Player_keeper",
        F.col("Opposit_keeper").alias("Opposite_keeper"))


def build_match_stats(run: LeagueRun) -> DataFrame:
    """Upsert the status-schedule join into gold ``aggr_match_stats``."""
    def build() -> DataFrame:
        t = silver_tables(run, ["status", "schedule"])
        rows = written(match_stats_rows(t["status"], t["schedule"]), "match-stats")
        gold = run.wh.read("aggr_match_stats", MATCH_STATS_SCHEMA)
        return run.wh.write(upsert(gold, rows, ["match_id"]), "aggr_match_stats")
    return run.once("gold:match_stats", build)


def build_player_match(run: LeagueRun) -> DataFrame:
    """Upsert appearances with player profile into gold ``aggr_player_match``."""
    def build() -> DataFrame:
        t = silver_tables(run, ["appearance", "player", "schedule"])
        rows = written(player_match_rows(t["appearance"], t["player"], t["schedule"]), "player-match")
        gold = run.wh.read("aggr_player_match", PLAYER_MATCH_SCHEMA)
        merged = upsert(gold, rows, ["Match_Id", "Player_Id"], "Match_Player_SK")
        return run.wh.write(merged, "aggr_player_match")
    return run.once("gold:player_match", build)


def gold_match_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The wide match table after a full run of the silver loads."""
    return build_match_stats(LeagueRun.fresh(spark, feed_dir))


def gold_player_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The wide appearance table after a full run of the silver loads."""
    return build_player_match(LeagueRun.fresh(spark, feed_dir))


def with_player_periods(appearances: DataFrame, players: DataFrame, schedule: DataFrame) -> DataFrame:
    """Appearances with ``match_date`` and their player's versions.

    ``valid`` is the version of the match date, ``present`` the open one.  A
    player has few versions, so the dimension becomes one row per player and
    is joined once; Spark can then split a player with very many appearances.
    """
    version = F.struct(*[c for c in players.columns if c not in ("Player_Id", "Player_SK")])
    periods = players.groupBy("Player_Id").agg(F.collect_list(version).alias("periods"))
    dated = appearances.join(schedule.select(F.col("match_id").alias("Match_Id"), "match_date"), "Match_Id", "left")

    def first(found: Column) -> Column:
        return F.get(found, F.lit(0))

    return dated.join(periods, "Player_Id", "left").select(
        *dated.columns,
        first(F.filter("periods", lambda p: (p.effc_start_dt <= F.col("match_date"))
                       & (F.col("match_date") <= p.effc_end_dt))).alias("valid"),
        first(F.filter("periods", lambda p: p.effc_end_dt == F.lit(OPEN_END))).alias("present"))


def team_at_match(appearances: DataFrame, players: DataFrame, schedule: DataFrame) -> DataFrame:
    """Point-in-time team next to the present team, per appearance."""
    return with_player_periods(appearances.select("Match_Id", "Player_Id"), players, schedule).select(
        "Match_Id", "Player_Id", "match_date", F.col("valid.Player_team").alias("team_at_match"),
        F.col("present.Player_team").alias("present_team"),
        age_in_years("present.DOB", "match_date").alias("Age_As_on_match"))


def player_match_history_rows(appearances: DataFrame, players: DataFrame, schedule: DataFrame) -> DataFrame:
    """Appearances with the player's profile, team and age as of the match.

    Someone born on 29 February has a birthday on the 28th in common years."""
    rows = with_player_periods(appearances.drop("Match_Player_SK"), players, schedule)
    profile = ["Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name", "Player_team"]
    rows = (rows.withColumns({c: F.col(f"valid.{c}") for c in profile})
            .withColumnRenamed("Opposit_keeper", "Opposite_keeper")
            .withColumn("Age_As_on_match", birthdays_until("DOB", "match_date")))
    return rows.drop("valid", "present", "match_date")


def gold_player_match_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The wide appearance table with every player as they were on the day."""
    run = LeagueRun.fresh(spark, feed_dir)
    t = silver_tables(run, ["appearance", "player", "schedule"])
    rows = written(player_match_history_rows(t["appearance"], t["player"], t["schedule"]), "player-match-history")
    gold = run.wh.read("aggr_player_match_history", PLAYER_MATCH_SCHEMA)
    return run.wh.write(upsert(gold, rows, ["Match_Id", "Player_Id"], "Match_Player_SK"), "aggr_player_match_history")


def player_team_at_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    t = silver_tables(LeagueRun.fresh(spark, feed_dir), ["appearance", "player", "schedule"])
    return team_at_match(t["appearance"], t["player"], t["schedule"])


def appearance_problems(appearances: DataFrame, players: DataFrame, schedule: DataFrame) -> DataFrame:
    """Appearances gold drops (no open player row) or leaves undated (no schedule)."""
    open_ids = current_rows(players).select("Player_Id").distinct().withColumn("__open", F.lit(True))
    scheduled = schedule.select(F.col("match_id").alias("Match_Id")).distinct().withColumn("__sched", F.lit(True))
    flagged = (appearances.select("Match_Id", "Player_Id")
               .join(open_ids, "Player_Id", "left").join(scheduled, "Match_Id", "left"))
    reason = (F.when(F.col("__open").isNull(), "no_open_player")
              .when(F.col("__sched").isNull(), "no_schedule"))
    return (flagged.select("Match_Id", "Player_Id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def appearance_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    t = silver_tables(LeagueRun.fresh(spark, feed_dir), ["appearance", "player", "schedule"])
    return appearance_problems(t["appearance"], t["player"], t["schedule"])


def results_without_schedule(status: DataFrame, schedule: DataFrame) -> DataFrame:
    """Results whose match has no schedule row (the gold join drops them)."""
    return sql_over_view(status.sparkSession, """
        SELECT s.match_id, s.Outcome_Type, s.match_winner
        FROM {status} s LEFT ANTI JOIN {schedule} m ON s.match_id = m.match_id
    """, status=status, schedule=schedule)


def unscheduled_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    t = silver_tables(LeagueRun.fresh(spark, feed_dir), ["status", "schedule"])
    return results_without_schedule(t["status"], t["schedule"])


def season_summary(player_match: DataFrame) -> DataFrame:
    """Matches, wins and player-of-match awards per player and season.

    One grouped aggregation over the gold appearance table; a player's rows
    in a season are bounded by the fixtures, and partial aggregation folds
    them before the shuffle.
    """
    return (player_match.groupBy("Player_Id", "Season_year")
            .agg(F.max("Player_Name").alias("Player_Name"),
                 F.count(F.lit(1)).alias("matches"),
                 F.count_if("IsPlayers_Team_won").alias("wins"),
                 F.count_if("is_manofThematch").alias("awards"))
            .select("Player_Id", "Player_Name", "Season_year", "matches", "wins", "awards"))


def player_season_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return season_summary(build_player_match(LeagueRun.fresh(spark, feed_dir)))
