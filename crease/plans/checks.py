"""Quality reports over whole feeds, per slice, that never stop a load.

Each report is one aggregation grouped by slice; all checks of a feed are
evaluated in that single scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import parse_mdy
from crease.functions.numbers import is_lenient_int, lenient_int
from crease.operators.quality import allowed_values, date_in_range, min_age, not_null, quality_report
from crease.plans.loads import AGE_AS_OF, MIN_AGE, TOSS_VALUES, WIN_TYPE_VALUES, normalise_result_values
from crease.sources.feeds import HISTORY_SLICE
from crease.sources.files import read_table

# The league's date window: match dates must fall strictly inside it.
LEAGUE_FIRST_DAY = _dt.date(2008, 1, 1)
LEAGUE_AFTER_LAST_DAY = _dt.date(2020, 1, 1)


def status_quality(status: DataFrame) -> DataFrame:
    """Gates of the status loads per slice, after cleaning, without stopping."""
    cleaned = normalise_result_values(status)
    # Rows the loads drop are not checked, but their slice still reports.
    kept = F.col("Outcome_Type") != F.lit("abandoned")
    checks = [not_null("match_id"), allowed_values("Toss_Name", TOSS_VALUES),
              allowed_values("Win_Type", WIN_TYPE_VALUES)]
    return quality_report(cleaned, checks, ["load_slice"], rows_where=kept)


def status_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return status_quality(read_table(spark, feed_dir, "status_feed"))


def _passed(df: DataFrame) -> DataFrame:
    return df.withColumn("passed", F.col("violations") == 0)


def schedule_date_range(schedule: DataFrame, lo: _dt.date = LEAGUE_FIRST_DAY,
                        hi: _dt.date = LEAGUE_AFTER_LAST_DAY) -> DataFrame:
    """Per slice: parsed match dates on or outside the window violate."""
    check = date_in_range("match_date", parse_mdy("match_date"), lo, hi)
    return (quality_report(schedule, [check], ["load_slice"])
            .select("load_slice", "rows", "violations", "passed"))


def schedule_date_range_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return schedule_date_range(read_table(spark, feed_dir, "schedule_feed"))


def player_min_age(players: DataFrame, as_of: _dt.date = AGE_AS_OF, years: int = MIN_AGE) -> DataFrame:
    """Per slice: a missing or malformed birth date, or an age under ``years``, violates."""
    check = min_age("DOB", parse_mdy("DOB"), as_of, years)
    return (quality_report(players, [check], ["load_slice"])
            .select("load_slice", "rows", "violations", "passed"))


def player_min_age_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return player_min_age(read_table(spark, feed_dir, "player_feed"))


# Business keys of each batch feed.
FEED_KEYS = {
    "team_feed": ["Team_Id"],
    "player_feed": ["Player_Id"],
    "schedule_feed": ["match_id"],
    "status_feed": ["match_id"],
    "appearance_feed": ["Match_Id", "Player_Id"],
}


def key_null_report(feed: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Per (column, slice): rows, NULL keys and keys that are not integers."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        bad = F.col(c).isNotNull() & ~F.coalesce(is_lenient_int(c), F.lit(False))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count_if(bad).alias(f"b{i}")]
    counted = df.groupBy("load_slice").agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_keys"),
                                    F.col(f"b{i}").alias("bad_keys")) for i, c in enumerate(columns)])
    return (counted.select(F.lit(feed).alias("feed"), "load_slice", "rows", F.inline(per_column))
            .select("feed", "column", "load_slice", "rows", "null_keys", "bad_keys",
                    (F.col("null_keys") == 0).alias("passed")))


def feed_key_null_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    out = None
    for feed, columns in FEED_KEYS.items():
        part = key_null_report(feed, read_table(spark, feed_dir, feed), columns)
        out = part if out is None else out.unionByName(part)
    return out


# Season column of each feed that carries one.
SEASON_COLUMNS = {"player_feed": "Season_year", "schedule_feed": "Season_Year", "appearance_feed": "Season_year"}


def late_rows(feed: str, df: DataFrame, season: str) -> DataFrame:
    """Per increment: rows, rows of an earlier season, rows without a season."""
    year = lenient_int(season, "int")
    increments = df.where(F.col("load_slice") != F.lit(HISTORY_SLICE))
    slice_year = lenient_int("load_slice", "int")
    return (increments.groupBy("load_slice").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(year < slice_year).alias("late_rows"),
        F.count_if(year.isNull()).alias("unknown_season"))
        .select(F.lit(feed).alias("feed"), "load_slice", "rows", "late_rows", "unknown_season"))


def late_arrivals_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    out = None
    for feed, season in SEASON_COLUMNS.items():
        part = late_rows(feed, read_table(spark, feed_dir, feed), season)
        out = part if out is None else out.unionByName(part)
    return out
# The same results stated in SQL (DuckDB, tables as views), used to test the reports.

STATUS_QUALITY_SQL = """
WITH c AS (
  SELECT load_slice, match_id, lower(Toss_Name) AS toss, lower(Outcome_Type) AS outcome,
         CASE WHEN lower(Outcome_Type) = 'tied' THEN 'tie' ELSE lower(Win_Type) END AS w
  FROM status_feed),
d AS (
  SELECT load_slice, match_id, toss, CASE WHEN w = 'run' THEN 'runs' ELSE w END AS win,
         coalesce(outcome <> 'abandoned', false) AS kept
  FROM c),
r AS (
  SELECT load_slice, 'not_null' AS "check", 'match_id' AS "column", count(*) FILTER (WHERE kept) AS rows,
         count(*) FILTER (WHERE kept AND match_id IS NULL) AS violations FROM d GROUP BY load_slice
  UNION ALL
  SELECT load_slice, 'allowed_values', 'Toss_Name', count(*) FILTER (WHERE kept),
         count(*) FILTER (WHERE kept AND NOT coalesce(toss IN ('bat', 'field'), false)) FROM d GROUP BY load_slice
  UNION ALL
  SELECT load_slice, 'allowed_values', 'Win_Type', count(*) FILTER (WHERE kept),
         count(*) FILTER (WHERE kept AND NOT coalesce(win IN ('runs', 'wickets', 'tie', 'no result'), false))
  FROM d GROUP BY load_slice)
SELECT load_slice, "check", "column", rows, violations, violations = 0 AS passed FROM r
"""

SCHEDULE_DATE_RANGE_SQL = """
SELECT load_slice, count(*) AS rows,
       count(*) FILTER (WHERE d <= DATE '2008-01-01' OR d >= DATE '2020-01-01') AS violations,
       count(*) FILTER (WHERE d <= DATE '2008-01-01' OR d >= DATE '2020-01-01') = 0 AS passed
FROM (SELECT load_slice, CASE WHEN regexp_full_match(match_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(match_date, '%m/%d/%Y') AS DATE) END AS d FROM schedule_feed)
GROUP BY load_slice
"""

PLAYER_MIN_AGE_SQL = """
SELECT load_slice, count(*) AS rows, count(*) FILTER (WHERE bad) AS violations,
       count(*) FILTER (WHERE bad) = 0 AS passed
FROM (SELECT load_slice,
             NOT coalesce(date_sub('year', CASE WHEN regexp_full_match(DOB, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DOB, '%m/%d/%Y') AS DATE) END, DATE '2020-01-01') >= 16, false) AS bad
      FROM player_feed)
GROUP BY load_slice
"""

FEED_KEY_NULL_SQL = """
WITH k AS (
  SELECT 'team_feed' AS feed, 'Team_Id' AS "column", load_slice, CAST(Team_Id AS VARCHAR) AS v FROM team_feed
  UNION ALL SELECT 'player_feed', 'Player_Id', load_slice, CAST(Player_Id AS VARCHAR) FROM player_feed
  UNION ALL SELECT 'schedule_feed', 'match_id', load_slice, CAST(match_id AS VARCHAR) FROM schedule_feed
  UNION ALL SELECT 'status_feed', 'match_id', load_slice, match_id FROM status_feed
  UNION ALL SELECT 'appearance_feed', 'Match_Id', load_slice, Match_Id FROM appearance_feed
  UNION ALL SELECT 'appearance_feed', 'Player_Id', load_slice, Player_Id FROM appearance_feed)
SELECT feed, "column", load_slice, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_keys,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(trim(v), '[+-]?[0-9]+([.][0-9]+)?'))
         AS bad_keys,
       count(*) FILTER (WHERE v IS NULL) = 0 AS passed
FROM k GROUP BY feed, "column", load_slice
"""

LATE_ARRIVALS_SQL = """
WITH s AS (
  SELECT 'player_feed' AS feed, load_slice, TRY_CAST(regexp_extract(trim(CAST(Season_year AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS season FROM player_feed
  UNION ALL SELECT 'schedule_feed', load_slice, TRY_CAST(regexp_extract(trim(CAST(Season_Year AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) FROM schedule_feed
  UNION ALL SELECT 'appearance_feed', load_slice, TRY_CAST(regexp_extract(trim(CAST(Season_year AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) FROM appearance_feed)
SELECT feed, load_slice, count(*) AS rows,
       count(*) FILTER (WHERE season < TRY_CAST(regexp_extract(trim(CAST(load_slice AS VARCHAR)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER)) AS late_rows,
       count(*) FILTER (WHERE season IS NULL) AS unknown_season
FROM s WHERE load_slice <> 'all' GROUP BY feed, load_slice
"""
