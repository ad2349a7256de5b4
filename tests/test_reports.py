"""Reports over the loaded warehouse, the ball stream and the change feed."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

import replay_loads as ref
from conftest import data_dir, rows_of
from crease.operators.quality import GateFailed
from crease.plans import changes, gold, league, loads, results
from crease.plans.context import LeagueRun
from crease.sources.feeds import FEEDS
from crease.streaming import balls

LAST_SENT_SQL = """
SELECT * FROM ball_feed QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY file_no DESC, line_no DESC) = 1
"""


def test_every_table_is_read_by_name_and_keeps_its_comment(spark):
    path = data_dir("sf0.001")
    counts = {r.table_name: r.rows for r in league.warehouse_row_counts(spark, path).collect()}
    assert len(counts) == 16
    for load in loads.LOADS.values():
        assert counts[load.staging] == len(ref.read(path, load.feed))
    deliveries = ref.read(path, "deliveries")
    kept = sum(r["Ball_id"] is not None and r["Ball_id"] <= 6 for r in deliveries)
    assert counts["ball_by_ball_bronze"] == counts["ball_by_ball_silver"] == kept
    assert 0 < counts["ball_by_ball_gold"] <= kept
    assert counts["match_status"] == len(ref.status(path)[1]) and counts["player"] == len(ref.players(path))
    database = max((d.name for d in spark.catalog.listDatabases() if d.name.startswith("league_")),
                   key=lambda d: spark.catalog.tableExists(f"{d}.ball_by_ball_bronze"))
    silver = spark.table(f"`{database}`.ball_by_ball_silver")
    assert silver.where("season = 2017").count() == sum(
        r["Season"] == 2017 and r["Ball_id"] is not None and r["Ball_id"] <= 6 for r in deliveries)
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED `{database}`.player").collect()}
    assert described["Comment"] and "domain=league" in described["Table Properties"]


def test_changes_of_the_schedule_lead_to_its_final_table(spark):
    run = LeagueRun.fresh(spark, data_dir("sf0.01"))
    feed = changes.change_feed(changes.table_changes(run, "schedule"), loads.SCHEDULE).collect()
    assert {r["_change_type"] for r in feed} == {"insert", "update_preimage", "update_postimage"}
    last = {}
    for r in sorted((r for r in feed if r["_change_type"] != "update_preimage"), key=lambda r: r["_commit_version"]):
        last[r.match_schedule_sk] = tuple(r)[2:]
    assert sorted(last.values()) == sorted(map(tuple, loads.silver_table(run, "schedule").collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slice_summary_adds_up_to_the_final_tables(spark, folder):
    path = data_dir(folder)
    got = {(r.feed, r.load_slice): r for r in changes.slice_load_summary(spark, path).collect()}
    assert len(got) == 20
    final = {"team_feed": ref.team(path), "schedule_feed": ref.schedule(path), "status_feed": ref.status(path),
             "appearance_feed": ref.appearance(path)}
    for feed, (_, table, rejected) in final.items():
        assert got[feed, "2019"].table_rows == len(table)
        assert {s for f, s in got if f == feed and not got[f, s].accepted} == set(rejected)
    assert got["player_feed", "2019"].table_rows == len(ref.players(path))
    assert all(r.accepted or r.inserted == r.updated == 0 for r in got.values())


def test_points_table(spark):
    # Teams and results are made up for the test.
    matches = spark.createDataFrame(
        [("2018", "Reds", "Blues", "Reds"), ("2018", "Blues", "Reds", None), ("2018", "Greens", None, "Whites"),
         (None, "Reds", "Reds", "Reds")], "Season_Year string, Team1 string, Team2 string, match_winner string")
    assert {tuple(r) for r in results.points_table(matches).collect()} == {
        ("2018", "Reds", 2, 1, 0, 1, 3, 1), ("2018", "Blues", 2, 0, 1, 1, 1, 2), ("2018", "Greens", 1, 0, 0, 1, 1, 2),
        (None, "Reds", 1, 1, 0, 0, 2, 1)}


def test_consistency_report(spark):
    matches = spark.createDataFrame(
        [(1, "A", "B", "A", "B", 0, "7"), (2, "A", None, "C", None, 5, "7"), (3, "A", "B", None, "B", None, "9")],
        "match_id bigint, Team1 string, Team2 string, match_winner string, Toss_winner string, Win_Margin int, "
        "ManOfMach string")
    appearances = spark.createDataFrame([(1, 7), (2, 8)], "Match_Id bigint, Player_Id bigint")
    report = results.consistency_report(matches, appearances)
    assert {r.check: (r.rows, r.violations, r.any_violation) for r in report.collect()} == {
        "margin_above_zero": (3, 1, True), "winner_played": (3, 1, True), "toss_winner_played": (3, 0, False),
        "award_winner_played": (3, 1, True)}
    empty = results.consistency_report(matches.limit(0), appearances)
    assert [(r.rows, r.violations, r.any_violation) for r in empty.collect()] == [(0, 0, None)] * 4
    results.enforce_consistency(empty)
    with pytest.raises(GateFailed):
        results.enforce_consistency(report)


def test_profile_is_that_of_the_match_date(spark):
    players = spark.createDataFrame(
        [(1, 7, "Ann", dt.date(2000, 2, 29), "Reds", dt.date(2017, 1, 1), dt.date(2017, 12, 31)),
         (2, 7, "Ann", dt.date(2000, 2, 29), "Blues", dt.date(2018, 1, 1), dt.date(9999, 12, 31))],
        "Player_SK bigint, Player_Id bigint, Player_Name string, DOB date, Player_team string, "
        "effc_start_dt date, effc_end_dt date").withColumns(
            {c: F.lit("x") for c in ("Batting_hand", "Bowling_skill", "Country_Name")})
    schedule = spark.createDataFrame([(1, dt.date(2017, 2, 28)), (2, dt.date(2018, 2, 27))],
                                     "match_id bigint, match_date date")
    faced = spark.createDataFrame([(m, 7, "k") for m in (1, 2, 3)], "Match_Id bigint, Player_Id bigint, Opposit_keeper string")
    got = gold.player_match_history_rows(faced, players, schedule).collect()
    assert {r.Match_Id: (r.Player_team, r.Age_As_on_match) for r in got} == {
        1: ("Reds", 17), 2: ("Blues", 17), 3: (None, None)}


def test_current_balls_and_scorecards(spark):
    path = data_dir("sf0.001")
    current = balls.ball_feed_stream(spark, path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ball_feed AS SELECT * FROM '{path}/ball_feed.parquet'")
    assert rows_of(current) == sorted((tuple(r) for r in con.sql(LAST_SENT_SQL).fetchall()), key=repr)
    cards = {(r.match_id, r.player_id): r for r in balls.scorecards(current).collect()}
    rows = [r for r in current.collect() if r.match_id is not None]
    assert set(cards) == {(r.match_id, p) for r in rows for p in (r.striker, r.non_striker, r.bowler, r.player_out) if p}
    for figure, player, of in [
            ("runs", "striker", lambda r: r.runs_scored or 0), ("balls_faced", "striker", lambda r: r.extra_type != "wides"),
            ("times_out", "player_out", lambda r: 1), ("wickets", "bowler", lambda r: r.bowler_wicket or 0),
            ("balls_bowled", "bowler", lambda r: r.extra_type not in ("wides", "noballs")),
            ("runs_conceded", "bowler", lambda r: (r.runs_scored or 0) + (r.bowler_extras or 0))]:
        want = dict.fromkeys(cards, 0)
        for r in rows:
            if r[player] is not None:
                want[r.match_id, r[player]] += of(r)
        assert {k: c[figure] for k, c in cards.items()} == want


def test_late_slice_is_loaded_by_the_next_run(spark, tmp_path):
    """A season that arrives after a run is loaded by the next one, with text as it was sent."""
    folder, root = str(tmp_path / "feeds"), str(tmp_path / "run")
    # Team names are made up to hold what CSV files tend to lose.
    rows = [("1", "\\N", "all"), ("2", "Two\nLines", "all"), ("3", "", "all"), ("1", '"Q"', "2019")]
    schema = "Team_Id string, Team_Name string, load_slice string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/team_feed.parquet")
    first = LeagueRun(spark, folder, root)
    assert loads.silver_table(first, "team").count() == 3
    spark.createDataFrame([("4", "TRUE", "2018")], schema).write.mode("append").parquet(f"{folder}/team_feed.parquet")
    second = LeagueRun(spark, folder, root)
    names = {r.Team_Id: r.Team_Name for r in loads.silver_table(second, "team").collect()}
    assert names == {1: '"q"', 2: "two\nlines", 3: "", 4: "true"}
    assert second.feed("team_feed").spec is FEEDS["team_feed"]
    staged = spark.read.parquet(second.wh.path("stg_team"))
    assert {r[0] for r in staged.select("_commit_version").distinct().collect()} == {1, 3, 4}
