"""Whole runs: audit log, declared specs, schema export, table reset, audits."""

import json

import pytest

import replay_loads as ref
from conftest import data_dir
from crease.operators.audit import AuditLog
from crease.plans import audit, catalog, dimension, league, loads
from crease.plans.context import LeagueRun

HISTORY = {"team": "team_history_load", "player": "player_history_scd2", "schedule": "schedule_history_load",
           "status": "status_history_load", "appearance": "appearance_history_load"}
INCREMENT = {"team": "team_incremental_upsert", "player": "player_incremental_scd2",
             "schedule": "schedule_incremental_upsert", "status": "status_incremental_upsert",
             "appearance": "appearance_incremental_upsert"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_log_names_exactly_the_rejected_slices(spark, folder):
    path = data_dir(folder)
    want = set()
    for feed in ["team", "schedule", "status", "appearance"]:
        for name in getattr(ref, feed)(path)[2]:
            want.add(f"{HISTORY[feed] if name == 'all' else INCREMENT[feed]}:{name}")
    for name in ref.players_with_rejections(path)[1]:
        want.add(f"{HISTORY['player'] if name == 'all' else INCREMENT['player']}:{name}")
    log = audit.batch_audit_log(spark, path).collect()
    assert {r.process for r in log} == want
    ids = [r.id for r in log]
    assert len(ids) == len(set(ids)) and None not in ids
    assert all(r.error and r.message and r.createtimestamp for r in log)


def test_schema_json_round_trip(spark):
    path = data_dir("sf0.01")
    cat = {r.Table: [tuple(f) for f in r.fields] for r in catalog.catalog(spark, path).collect()}
    docs = catalog.catalog_json(spark, path).collect()
    assert len(docs) == len(cat)
    for r in docs:
        assert " " not in r.json.replace("Player_Name ", "")
        parsed = json.loads(r.json)
        assert list(parsed) == [r.Table]
        assert [(f["name"], f["type"], f["nullable"]) for f in parsed[r.Table]] == cat[r.Table]


def test_table_reset_creates_empty_typed_tables(spark):
    out = catalog.table_ddl_reset(spark, data_dir("sf0.001")).collect()
    assert len(out) == 13 and all(r.rows == 0 and r.columns > 0 and r.comment for r in out)


def test_validity_audit_of_the_loaded_dimension(spark):
    path = data_dir("sf0.01")
    players = ref.players(path)
    got = {r.Player_Id: tuple(r)[1:] for r in dimension.player_validity_audit(spark, path).collect()}
    per = {}
    for p in players:
        per.setdefault(p["Player_Id"], []).append(p)
    for pid, seq in per.items():
        seq.sort(key=lambda p: (p["start"], p["end"]))
        overlaps = sum(1 for i, a in enumerate(seq) for b in seq[i + 1:]
                       if a["start"] <= a["end"] and b["start"] <= b["end"]
                       and a["start"] <= b["end"] and b["start"] <= a["end"])
        gaps = sum(1 for a, b in zip(seq, seq[1:]) if (b["start"] - a["end"]).days != 1)
        want = (len(seq), sum(p["end"] == ref.OPEN for p in seq), overlaps, gaps,
                sum(p["start"] > p["end"] for p in seq))
        assert got[pid] == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_full_run_counts_match_replays(spark, folder):
    path = data_dir(folder)
    counts = {r.table: r.rows for r in league.league_full_load(spark, path).collect()}
    status, schedule, appearance = ref.status(path), ref.schedule(path), ref.appearance(path)
    players, player_rejects = ref.players_with_rejections(path)
    team = ref.team(path)
    assert counts["Team"] == len(team[1])
    assert counts["match_schedule"] == len(schedule[1])
    assert counts["match_status"] == len(status[1])
    assert counts["player_match"] == len(appearance[1])
    assert counts["player"] == len(players)
    scheduled = {s["match_id"] for s in schedule[1]}
    assert counts["aggr_match_stats"] == sum(1 for s in status[1] if s["match_id"] in scheduled)
    opened = {p["Player_Id"] for p in players if p["end"] == ref.OPEN}
    assert counts["aggr_player_match"] == sum(1 for a in appearance[1] if a["Player_Id"] in opened)
    rejected = len(team[2]) + len(schedule[2]) + len(status[2]) + len(appearance[2]) + len(player_rejects)
    assert counts["batch_audit_table"] == rejected
    lookup = {s["match_id"] for s in status[1] if s["match_id"] in scheduled}
    balls = [r for r in ref.read(path, "deliveries") if r["Ball_id"] is not None and r["Ball_id"] <= 6]
    assert counts["ball_by_ball_gold"] == sum(1 for r in balls if r["MatcH_id"] in lookup)


def test_stopped_run_resumes_to_the_same_table(spark):
    path = data_dir("sf0.01")
    first = LeagueRun.fresh(spark, path)
    history = loads.history_table(first, "status")
    loads.incremental_load(first, loads.STATUS, "status_incremental_upsert", history, only=["2017"])
    resumed = LeagueRun(spark, path, first.root)
    table = loads.silver_table(resumed, "status")
    again = LeagueRun(spark, path, first.root)
    same = loads.silver_table(again, "status")
    straight = loads.silver_table(LeagueRun.fresh(spark, path), "status")
    key = "match_status_sk"
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, same.collect()))
    assert sorted(map(tuple, table.drop(key).collect())) == sorted(map(tuple, straight.drop(key).collect()))
    processes = [r.process for r in again.audit.read().collect()]
    assert len(processes) == len(set(processes))


def test_history_load_refuses_a_loaded_table(spark):
    run = LeagueRun.fresh(spark, data_dir("sf0.001"))
    loads.history_load(run, loads.TEAM, "team_history_load")
    with pytest.raises(loads.TargetNotEmpty):
        loads.history_load(run, loads.TEAM, "team_history_load")


def test_audit_step_logs_then_reraises(spark, tmp_path):
    from crease.operators.audit import AuditLog
    log = AuditLog(spark, str(tmp_path / "audit"))
    # The step name and the SQL-like error text are made up for the test.
    with pytest.raises(ValueError):
        with log.step("made_up_step:2018"):
            raise ValueError("it's; DROP TABLE x -- text kept as data")
    rows = log.read().collect()
    assert [(r.id, r.process, r.error) for r in rows] == [(1, "made_up_step:2018", "ValueError")]
    assert rows[0].message.startswith("it's; DROP TABLE x")
