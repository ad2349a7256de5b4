"""Gold tables and dimension views against joins of the plain-Python replays."""

import datetime as dt

import os

import pytest

import replay_loads as ref
from conftest import data_dir
from crease.plans import dimension, gold
from crease.streaming import jobs

# Folders to replay; a larger scale can be named for a slower, wider check.
FOLDERS = os.environ.get("REPLAY_FOLDERS", "sf0.01,odd").split(",")


def rows(df, drop=None):
    if drop:
        df = df.drop(drop)
    return sorted((tuple(r) for r in df.collect()), key=repr)


def srt(items):
    return sorted(items, key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def replay(request):
    path = data_dir(request.param)
    return {
        "path": path,
        "status": ref.status(path)[1],
        "schedule": ref.schedule(path)[1],
        "appearance": ref.appearance(path)[1],
        "player": ref.players(path),
    }


def test_gold_match_stats(spark, replay):
    sched = {}
    for s in replay["schedule"]:
        sched.setdefault(s["match_id"], []).append(s)
    want = []
    for st in replay["status"]:
        for s in sched.get(st["match_id"], []):
            want.append((st["match_id"], s["Team1"], s["Team2"], s["match_date"], s["Season_Year"],
                         s["Venue_Name"], s["City_Name"], s["Country_Name"], st["Toss_winner"],
                         st["match_winner"], st["Toss_Name"], st["Win_Type"], st["Outcome_Type"],
                         None if st["ManOfMach"] is None else str(st["ManOfMach"]), st["Win_Margin"]))
    assert rows(gold.gold_match_stats(spark, replay["path"])) == srt(want)


def open_rows(players):
    return {p["Player_Id"]: p for p in players if p["end"] == ref.OPEN}


def test_gold_player_match(spark, replay):
    opened = open_rows(replay["player"])
    dates = {s["match_id"]: s["match_date"] for s in replay["schedule"]}
    want = []
    for a in replay["appearance"]:
        p = opened.get(a["Player_Id"])
        if p is None:
            continue
        d = dates.get(a["Match_Id"])
        want.append((a["Match_Id"], a["Player_Id"], p["Player_Name"], p["DOB"], p["Batting_hand"],
                     p["Bowling_skill"], p["Country_Name"], a["Role_Desc"], p["Player_team"], a["Opposit_Team"],
                     a["Season_year"], a["is_manofThematch"], ref.age(p["DOB"], d), a["IsPlayers_Team_won"],
                     a["Batting_Status"], a["Bowling_Status"], a["Player_Captain"], a["Opposit_captain"],
                     a["Player_keeper"], a["Opposit_keeper"]))
    got = gold.gold_player_match(spark, replay["path"])
    assert rows(got, "Match_Player_SK") == srt(want)
    keys = [r[0] for r in got.select("Match_Player_SK").collect()]
    assert None not in keys and len(keys) == len(set(keys))


def test_team_at_match_orphans_and_unscheduled(spark, replay):
    players = replay["player"]
    opened = open_rows(players)
    dates = {s["match_id"]: s["match_date"] for s in replay["schedule"]}
    want, problems = [], []
    for a in replay["appearance"]:
        d = dates.get(a["Match_Id"])
        valid = [p for p in players if p["Player_Id"] == a["Player_Id"] and d is not None
                 and p["start"] <= d <= p["end"]]
        o = opened.get(a["Player_Id"])
        want.append((a["Match_Id"], a["Player_Id"], d, valid[0]["Player_team"] if valid else None,
                     o["Player_team"] if o else None, ref.age(o["DOB"], d) if o else None))
        if o is None:
            problems.append((a["Match_Id"], a["Player_Id"], "no_open_player"))
        elif a["Match_Id"] not in dates:
            problems.append((a["Match_Id"], a["Player_Id"], "no_schedule"))
    assert rows(gold.player_team_at_match(spark, replay["path"])) == srt(want)
    assert rows(gold.appearance_orphans(spark, replay["path"])) == srt(problems)
    unscheduled = [(s["match_id"], s["Outcome_Type"], s["match_winner"]) for s in replay["status"]
                   if s["match_id"] not in dates]
    assert rows(gold.unscheduled_results(spark, replay["path"])) == srt(unscheduled)


def test_dimension_views(spark, replay):
    players = replay["player"]
    path = replay["path"]
    cols = lambda p: tuple(p[c] for c in ref.PLAYER_ATTRS) + (p["start"], p["end"])
    assert rows(dimension.current_players(spark, path), "Player_SK") == srt(
        cols(p) for p in players if p["end"] == ref.OPEN)
    day = dt.date(2017, 6, 30)
    assert rows(dimension.player_dimension_as_of(spark, path), "Player_SK") == srt(
        cols(p) for p in players if p["start"] <= day <= p["end"])
    changes = []
    per = {}
    for p in sorted(players, key=lambda p: p["start"]):
        per.setdefault(p["Player_Id"], []).append(p)
    for pid, seq in per.items():
        for a, b in zip(seq, seq[1:]):
            changes.append((pid, b["start"], a["Player_team"], b["Player_team"]))
    assert rows(dimension.player_team_changes(spark, path)) == srt(changes)


def test_delivery_gold_and_orphans(spark, replay):
    path = replay["path"]
    silver = [r for r in ref.read(path, "deliveries") if r["Ball_id"] is not None and r["Ball_id"] <= 6]
    sched = {s["match_id"]: s for s in replay["schedule"]}
    lookup = {st["match_id"]: (sched[st["match_id"]], st) for st in replay["status"] if st["match_id"] in sched}
    want, orphans = [], {}
    for r in silver:
        hit = lookup.get(r["MatcH_id"])
        if hit is None:
            orphans[r["MatcH_id"]] = orphans.get(r["MatcH_id"], 0) + 1
            continue
        s, st = hit
        label = None if s["Team1"] is None or s["Team2"] is None else f"{s['Team1']} vs {s['Team2']}"
        want.append((r["MatcH_id"], r["Over_id"], r["Innings_No"], r["Team_Batting"], r["Team_Bowling"], label,
                     r["Runs_Scored"], r["Out_type"], r["Match_Date"], r["Season"], st["match_winner"]))
    assert rows(jobs.delivery_gold(spark, path)) == srt(want)
    assert rows(jobs.orphan_deliveries(spark, path)) == srt(orphans.items())


def test_player_season_summary(spark, replay):
    opened = open_rows(replay["player"])
    want = {}
    for a in replay["appearance"]:
        p = opened.get(a["Player_Id"])
        if p is None:
            continue
        k = (a["Player_Id"], p["Player_Name"], a["Season_year"])
        m, w, aw = want.get(k, (0, 0, 0))
        want[k] = (m + 1, w + int(a["IsPlayers_Team_won"]), aw + int(a["is_manofThematch"]))
    got = rows(gold.player_season_summary(spark, replay["path"]))
    assert got == srt(k + v for k, v in want.items())
