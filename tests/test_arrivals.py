"""Slices that arrive late, runs that are repeated, and keys that stay."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from crease.plans import gold, loads, silver
from crease.plans.context import LeagueRun
from crease.sources.files import read_table

FEEDS = ["team", "schedule", "status", "appearance"]


def without_key(run: LeagueRun, name: str) -> list:
    return rows_of(loads.silver_table(run, name).drop(loads.LOADS[name].surrogate_key))


@pytest.mark.parametrize("name", FEEDS)
def test_a_late_slice_gives_the_table_of_a_run_in_order(spark, tmp_path, name):
    feed = loads.LOADS[name].feed
    path, root = str(tmp_path / "feeds"), str(tmp_path / "run")
    source = read_table(spark, data_dir("sf0.01"), feed)
    # For the test, the keys of each 2019 row are also sent in 2018, with other values.
    changed = {c: F.concat(F.lit("older "), c) for c in ("Team_Name", "Venue_Name", "match_winner", "Role_Desc") if c in source.columns}
    keys = loads.LOADS[name].keys
    newest = source.where("load_slice = '2019'")
    older = newest.withColumns(changed).withColumn("load_slice", F.lit("2018"))
    late = older.unionByName(source.where("load_slice = '2018'").join(newest.select(*keys), keys, "left_anti").select(*source.columns))
    source.where("load_slice != '2018'").write.parquet(f"{path}/{feed}.parquet")
    loads.silver_table(LeagueRun(spark, path, root), name)
    late.write.mode("append").parquet(f"{path}/{feed}.parquet")
    again = LeagueRun(spark, path, root)
    found = without_key(again, name)
    assert [o.accepted for o in loads.silver_report(again, name).slices] == [
        o.accepted for o in loads.silver_report(LeagueRun.fresh(spark, path), name).slices]
    assert found == without_key(LeagueRun.fresh(spark, path), name)


def test_an_older_name_never_replaces_a_newer_one(spark, tmp_path):
    path, root = str(tmp_path / "feeds"), str(tmp_path / "run")
    schema = "Team_Id string, Team_Name string, load_slice string"
    for rows in ([("1", "first", "all"), ("1", "newest", "2019")], [("1", "older", "2018"), ("2", "new", "2018")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{path}/team_feed.parquet")
        table = loads.silver_table(LeagueRun(spark, path, root), "team")
    assert {r.Team_Id: r.Team_Name for r in table.collect()} == {1: "newest", 2: "new"}


def test_gold_can_run_again_over_one_warehouse(spark, tmp_path):
    path, root = str(tmp_path / "feeds"), str(tmp_path / "run")
    for feed in ("player_feed", "schedule_feed"):
        read_table(spark, data_dir("sf0.001"), feed).write.parquet(f"{path}/{feed}.parquet")
    # A second, different history row for every match and appearance, made up for the test.
    for feed, column in (("status_feed", "match_winner"), ("appearance_feed", "Role_Desc")):
        rows = read_table(spark, data_dir("sf0.001"), feed)
        other = rows.where("load_slice = 'all'").withColumn(column, F.lit("other"))
        rows.unionByName(other).write.parquet(f"{path}/{feed}.parquet")
    seen = []
    for _ in range(3):
        run = LeagueRun(spark, path, root)
        matches, players = gold.build_match_stats(run), gold.build_player_match(run)
        assert matches.select("match_id").distinct().count() == matches.count()
        assert players.select("Match_Id", "Player_Id").distinct().count() == players.count()
        seen.append((rows_of(matches), rows_of(players)))
    assert seen[0] == seen[1] == seen[2] and all(seen[0])


def test_keys_stay_when_a_slice_arrives(spark, tmp_path):
    feed, store = read_table(spark, data_dir("sf0.01"), "schedule_feed"), str(tmp_path / "keys")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        before = {r.match_id: tuple(r) for r in silver.match_keys_by_arrival(feed.where("load_slice != '2019'"), store).collect()}
        after = {r.match_id: tuple(r) for r in silver.match_keys_by_arrival(feed, store).collect()}
        again = {r.match_id: tuple(r) for r in silver.match_keys_by_arrival(feed, store).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(after) == {r[0] for r in feed.select("match_id").distinct().collect()} - {None}
    assert {i: after[i] for i in before} == before and again == after and len(after) > len(before)
    assert min(after[i][2] for i in after.keys() - before.keys()) > max(sk for *_, sk in before.values())
    assert len({sk for *_, sk in after.values()}) == len(after)
