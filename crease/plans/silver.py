"""Silver-layer jobs: the feed loads and the cleaning steps they are built from.

Each public function takes ``(spark, feed_dir)``, where ``feed_dir`` holds the
raw feed tables as ``<name>.parquet``, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import parse_mdy
from crease.functions.numbers import flag_to_boolean, lenient_int
from crease.functions.text import name_initials
from crease.plans.context import LeagueRun
from crease.plans.loads import history_table, normalise_results, silver_table
from crease.operators.keys import keep_keys
from crease.session import new_run_dir
from crease.sources.feeds import slices_in_order
from crease.sources.files import read_table


def _run(spark: SparkSession, feed_dir: str) -> LeagueRun:
    return LeagueRun.fresh(spark, feed_dir)


def team_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``Team`` after the one-time history load."""
    return history_table(_run(spark, feed_dir), "team")


def team_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``Team`` after the history load and every increment."""
    return silver_table(_run(spark, feed_dir), "team")


def player_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-2 ``player`` dimension after the one-time history load."""
    return history_table(_run(spark, feed_dir), "player")


def player_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-2 ``player`` dimension after every increment."""
    return silver_table(_run(spark, feed_dir), "player")


def schedule_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``match_schedule`` after the one-time history load."""
    return history_table(_run(spark, feed_dir), "schedule")


def schedule_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``match_schedule`` after every increment."""
    return silver_table(_run(spark, feed_dir), "schedule")


def status_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``match_status`` after the one-time history load."""
    return history_table(_run(spark, feed_dir), "status")


def status_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``match_status`` after every increment."""
    return silver_table(_run(spark, feed_dir), "status")


def appearance_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``player_match`` after the one-time history load."""
    return history_table(_run(spark, feed_dir), "appearance")


def appearance_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ``player_match`` after every increment."""
    return silver_table(_run(spark, feed_dir), "appearance")


# --- cleaning steps over whole feeds -----------------------------------------------

def team_short_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each distinct team name with the uppercased initials of its words."""
    names = read_table(spark, feed_dir, "team_feed").select("Team_Name").where(F.col("Team_Name").isNotNull())
    return names.distinct().select("Team_Name", name_initials("Team_Name").alias("Team_Name_Short"))


def normalised_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Results with toss, win type and outcome normalised; abandoned matches dropped."""
    status = read_table(spark, feed_dir, "status_feed")
    return normalise_results(status).select("match_id", "load_slice", "Toss_Name", "Win_Type", "Outcome_Type")


def results_numeric(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Player-of-match and margin text cast leniently to integers."""
    status = read_table(spark, feed_dir, "status_feed")
    return status.select("match_id", "load_slice", lenient_int("ManOfMach", "bigint").alias("ManOfMach"),
                         lenient_int("Win_Margin", "int").alias("Win_Margin"))


def appearance_flags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The two 0/1 appearance flags as booleans (only 1 is true)."""
    rows = read_table(spark, feed_dir, "appearance_feed")
    return rows.select("Match_Id", "Player_Id", "load_slice",
                       flag_to_boolean("is_manofThematch").alias("is_manofThematch"),
                       flag_to_boolean("IsPlayers_Team_won").alias("IsPlayers_Team_won"))


def parse_match_dates(df: DataFrame) -> DataFrame:
    """``match_id, load_slice, match_date_text, match_date, valid`` per row."""
    text = F.col("match_date")
    parsed = parse_mdy(text)
    return df.select("match_id", "load_slice", text.alias("match_date_text"), parsed.alias("match_date"),
                     (text.isNull() | parsed.isNotNull()).alias("valid"))


def match_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Schedule dates parsed from month/day/year text; malformed rows are
    written to a quarantine table and flagged ``valid = false``."""
    parsed = parse_match_dates(read_table(spark, feed_dir, "schedule_feed"))
    quarantine = f"{new_run_dir(spark, 'quarantine')}/match_date"
    parsed.where(~F.col("valid")).write.mode("errorifexists").parquet(quarantine)
    return parsed


def match_keys_by_arrival(schedule: DataFrame, store: str) -> DataFrame:
    """A bigint key per match id, given slice by slice in load order.

    Keys are kept in the folder ``store``.  A match id has the key of the first
    slice that held it; ids of slices that arrive later get higher keys, and no
    key ever changes.
    """
    ids = schedule.where(F.col("match_id").isNotNull())
    order = F.array(*map(F.lit, slices_in_order(ids)))
    rank = F.array_position(order, F.col("load_slice"))
    first = ids.groupBy("match_id").agg(F.min(F.struct(rank.alias("rank"), "load_slice")).alias("first"))
    keyed = keep_keys(first.select("match_id", F.col("first.load_slice").alias("first_slice"), F.col("first.rank").alias("slice_rank")),
                      ["match_id"], "sk", store, ["slice_rank", "match_id"])
    return keyed.select("match_id", "first_slice", "sk")


def match_surrogate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keys of all matches of the schedule feed, in a new store."""
    return match_keys_by_arrival(read_table(spark, feed_dir, "schedule_feed"), new_run_dir(spark, "match-keys"))


# The same results stated in SQL (DuckDB, tables as views), used to test the jobs.

TEAM_SHORT_NAMES_SQL = """
SELECT Team_Name,
       upper(array_to_string(list_transform(list_filter(string_split(Team_Name, ' '), lambda w: w <> ''),
                                            lambda w: left(w, 1)), '')) AS Team_Name_Short
FROM (SELECT DISTINCT Team_Name FROM team_feed WHERE Team_Name IS NOT NULL)
"""

NORMALISED_RESULTS_SQL = """
SELECT match_id, load_slice, Toss_Name,
       CASE WHEN Win_Type = 'run' THEN 'runs' ELSE Win_Type END AS Win_Type, Outcome_Type
FROM (SELECT match_id, load_slice, lower(Toss_Name) AS Toss_Name,
             CASE WHEN lower(Outcome_Type) = 'tied' THEN 'tie' ELSE lower(Win_Type) END AS Win_Type,
             lower(Outcome_Type) AS Outcome_Type
      FROM status_feed)
WHERE Outcome_Type <> 'abandoned'
"""

RESULTS_NUMERIC_SQL = """
SELECT match_id, load_slice, TRY_CAST(regexp_extract(trim(CAST(ManOfMach AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) AS ManOfMach, TRY_CAST(regexp_extract(trim(CAST(Win_Margin AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS Win_Margin
FROM status_feed
"""

APPEARANCE_FLAGS_SQL = """
SELECT Match_Id, Player_Id, load_slice,
       coalesce(TRY_CAST(regexp_extract(trim(CAST(is_manofThematch AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) = 1, false) AS is_manofThematch,
       coalesce(TRY_CAST(regexp_extract(trim(CAST(IsPlayers_Team_won AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) = 1, false) AS IsPlayers_Team_won
FROM appearance_feed
"""

MATCH_DATES_SQL = """
SELECT match_id, load_slice, match_date AS match_date_text, CASE WHEN regexp_full_match(match_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(match_date, '%m/%d/%Y') AS DATE) END AS match_date,
       (match_date IS NULL OR CASE WHEN regexp_full_match(match_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(match_date, '%m/%d/%Y') AS DATE) END IS NOT NULL) AS valid
FROM schedule_feed
"""
