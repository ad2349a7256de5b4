"""Properties of the type-2 merge and the upsert on random small batches
(made up by hypothesis), checked against plain-Python models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease.operators.scd2 import HistoryConflict, scd2_merge
from crease.operators.upsert import upsert

OPEN = dt.date(9999, 12, 31)
TEAMS = st.sampled_from(["A", "B", "C", None])
BATCH = st.dictionaries(st.integers(1, 4), st.tuples(TEAMS, st.integers(2015, 2018)), min_size=1, max_size=4)

DIM_SCHEMA = "Player_SK bigint, Player_Id bigint, Player_team string, effc_start_dt date, effc_end_dt date"
BATCH_SCHEMA = "Player_Id bigint, Player_team string, effc_start_dt date"


def model_merge(dim, batch):
    """Apply one batch to a list of [pid, team, start, end] rows; None if rejected."""
    new = [list(r) for r in dim]
    for pid, (team, year) in batch.items():
        start = dt.date(year, 1, 1)
        mine = [r for r in new if r[0] == pid]
        opened = [r for r in mine if r[3] == OPEN]
        if not opened:
            new.append([pid, team, start, OPEN])
            continue
        o = opened[0]
        if o[1] == team:
            continue
        if start > o[2]:
            o[3] = start - dt.timedelta(days=1)
            new.append([pid, team, start, OPEN])
        elif start == o[2]:
            o[1] = team
        else:
            valid = [r for r in mine if r[2] <= start <= r[3]]
            if not valid or valid[0][1] != team:
                return None
    return new


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BATCH, min_size=1, max_size=3))
def test_merge_matches_model_and_keeps_invariants(spark, batches):
    dim = spark.createDataFrame([], DIM_SCHEMA)
    model = []
    for batch in batches:
        rows = [(pid, team, dt.date(year, 1, 1)) for pid, (team, year) in batch.items()]
        before = {(r.Player_SK, r.Player_Id, r.effc_start_dt) for r in dim.collect()}
        expected = model_merge(model, batch)
        try:
            merged = scd2_merge(dim, spark.createDataFrame(rows, BATCH_SCHEMA), "Player_Id", "Player_team",
                                "Player_SK")
            out = spark.createDataFrame(merged.collect(), DIM_SCHEMA)
        except HistoryConflict:
            assert expected is None
            continue
        assert expected is not None
        got = out.collect()
        assert sorted(((r.Player_Id, r.Player_team, r.effc_start_dt, r.effc_end_dt) for r in got), key=repr) == \
            sorted((tuple(r) for r in expected), key=repr)
        keys = [r.Player_SK for r in got]
        assert len(keys) == len(set(keys))
        kept = {(r.Player_SK, r.Player_Id, r.effc_start_dt) for r in got}
        assert before <= kept
        for pid in {r.Player_Id for r in got}:
            mine = sorted((r.effc_start_dt, r.effc_end_dt) for r in got if r.Player_Id == pid)
            assert sum(e == OPEN for _, e in mine) == 1
            assert all(a[1] < b[0] for a, b in zip(mine, mine[1:]))
        again = scd2_merge(out, spark.createDataFrame(rows, BATCH_SCHEMA), "Player_Id", "Player_team",
                           "Player_SK")
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got), key=repr)
        dim, model = out, expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(1, 8), st.one_of(st.none(), st.text("abc", max_size=2)), max_size=6),
       st.dictionaries(st.integers(1, 8), st.one_of(st.none(), st.text("abc", max_size=2)), min_size=1,
                       max_size=6))
def test_upsert_matches_a_dictionary_update(spark, target, source):
    table = spark.createDataFrame([(i + 1, k, v) for i, (k, v) in enumerate(sorted(target.items()))],
                                  "sk bigint, k int, v string")
    batch = spark.createDataFrame(sorted(source.items()), "k int, v string")
    out = upsert(table, batch, ["k"], "sk").collect()
    assert {r.k: r.v for r in out} == {**target, **source}
    assert len({r.sk for r in out}) == len(out)
    old = {k: i + 1 for i, k in enumerate(sorted(target))}
    assert all(r.sk == old[r.k] for r in out if r.k in old)
    assert all(r.sk > len(target) for r in out if r.k not in old)
