"""Silver loads against plain-Python replays, plus their laws."""

import os

import pytest
from pyspark.sql import functions as F

import replay_loads as ref
from conftest import data_dir
from crease.plans import dimension, silver

# Folders to replay; a larger scale can be named for a slower, wider check.
FOLDERS = os.environ.get("REPLAY_FOLDERS", "sf0.01,odd").split(",")


def without(df, column):
    return sorted((tuple(r) for r in df.drop(column).collect()), key=repr)


def as_rows(dicts, columns):
    return sorted((tuple(d[c] for c in columns) for d in dicts), key=repr)


def keys_ok(df, column):
    keys = [r[0] for r in df.select(column).collect()]
    return None not in keys and len(keys) == len(set(keys))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed,history,current,key", [
    ("team", silver.team_history, silver.team_current, "id"),
    ("schedule", silver.schedule_history, silver.schedule_current, "match_schedule_sk"),
    ("status", silver.status_history, silver.status_current, "match_status_sk"),
    ("appearance", silver.appearance_history, silver.appearance_current, "Match_Player_SK"),
])
def test_upsert_loads_match_replay(spark, folder, feed, history, current, key):
    path = data_dir(folder)
    want_history, want_final, _ = getattr(ref, feed)(path)
    hist = history(spark, path)
    final = current(spark, path)
    columns = [c for c in hist.columns if c != key]
    assert without(hist, key) == as_rows(want_history, columns)
    assert without(final, key) == as_rows(want_final, columns)
    assert keys_ok(hist, key) and keys_ok(final, key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_dimension_matches_replay(spark, folder):
    path = data_dir(folder)
    dim = silver.player_current(spark, path)
    got = sorted((tuple(r) for r in dim.drop("Player_SK").collect()), key=repr)
    want = sorted((tuple(d[c] for c in ref.PLAYER_ATTRS) + (d["start"], d["end"]) for d in ref.players(path)),
                  key=repr)
    assert got == want
    assert keys_ok(dim, "Player_SK")
    audit = dimension.validity_audit(dim)
    assert audit.where((F.col("open_rows") != 1) | (F.col("overlaps") > 0) | (F.col("inverted") > 0)).count() == 0


def test_surrogate_keys_follow_arrival(spark):
    keyed = silver.match_surrogate_keys(spark, data_dir("sf0.01")).collect()
    order = {"all": 0, "2017": 1, "2018": 2, "2019": 3}
    by_slice = {}
    for r in keyed:
        by_slice.setdefault(order[r.first_slice], []).append(r.sk)
    ranks = sorted(by_slice)
    for a, b in zip(ranks, ranks[1:]):
        assert max(by_slice[a]) < min(by_slice[b])
    assert len({r.sk for r in keyed}) == len(keyed)
