"""Upserts, surrogate keys and the type-2 dimension on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators.keys import with_surrogate_keys
from crease.operators.scd2 import HistoryConflict, scd2_initial, scd2_merge
from crease.operators.upsert import upsert
from crease.plans.dimension import validity_audit

OPEN = dt.date(9999, 12, 31)


def test_upsert_overwrites_with_nulls_and_keeps_keys(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "sk bigint, k int, v string")
    source = spark.createDataFrame([(20, None), (30, "c")], "k int, v string")
    out = upsert(target, source, ["k"], "sk")
    kept, new = (sorted(tuple(r) for r in out.where(c).collect()) for c in ("sk <= 2", "sk > 2"))
    assert kept == [(1, 10, "a"), (2, 20, None)] and [r[1:] for r in new] == [(30, "c")]
    again = upsert(out, source, ["k"], "sk")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_upsert_shuffle_path_matches_broadcast_path(spark):
    target = spark.createDataFrame([(i, i % 50, f"v{i}") for i in range(1, 41)], "sk bigint, k int, v string")
    target = target.dropDuplicates(["k"])
    source = spark.createDataFrame([(k, f"n{k}") for k in range(30, 60)], "k int, v string")
    small = sorted(tuple(r)[1:] for r in upsert(target, source, ["k"], "sk").collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = sorted(tuple(r)[1:] for r in upsert(target, source, ["k"], "sk").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert small == big


def test_surrogate_keys_are_unique_and_follow_order(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7 % 1000).alias("x"))
    keyed = with_surrogate_keys(df, "sk", 100, order_by=["x"]).collect()
    assert len({r.sk for r in keyed}) == 1000 and min(r.sk for r in keyed) == 101
    assert [r.x for r in sorted(keyed, key=lambda r: r.sk)] == list(range(1000))


def dimension(spark, rows):
    return spark.createDataFrame(rows, "Player_SK bigint, Player_Id bigint, Player_team string, "
                                       "effc_start_dt date, effc_end_dt date")


def batch(spark, pid, team, year):
    return spark.createDataFrame([(pid, team, dt.date(year, 1, 1))], "Player_Id bigint, Player_team string, "
                                                                      "effc_start_dt date")


def rows(df):
    return sorted((r.Player_Id, r.Player_team, r.effc_start_dt, r.effc_end_dt, r.Player_SK) for r in df.collect())


def test_scd2_sequence(spark):
    """Versions in turn; a version keeps its key, and new ones get larger keys."""
    dim = dimension(spark, [(1, 1, "A", dt.date(2016, 1, 1), OPEN)])
    merge = lambda d, b: spark.createDataFrame(scd2_merge(d, b, "Player_Id", "Player_team", "Player_SK").collect(),
                                               d.schema)
    versions = lambda d: [r[:4] for r in rows(d)]
    keys = lambda d: {r[:3]: r[4] for r in rows(d)}
    start = lambda year: dt.date(year, 1, 1)
    dim = merge(dim, batch(spark, 1, "B", 2017))
    assert versions(dim) == [(1, "A", start(2016), dt.date(2016, 12, 31)), (1, "B", start(2017), OPEN)]
    second = keys(dim)[1, "B", start(2017)]
    assert keys(dim)[1, "A", start(2016)] == 1 and second > 1
    assert rows(merge(dim, batch(spark, 1, "B", 2017))) == rows(dim)
    dim = merge(dim, batch(spark, 2, "A", 2017))
    assert keys(dim)[2, "A", start(2017)] > second
    dim = merge(dim, batch(spark, 1, "C", 2018))
    assert (1, "B", start(2017), dt.date(2017, 12, 31), second) in rows(dim)
    assert (1, "C", start(2018), OPEN) in versions(dim)
    third = keys(dim)[1, "C", start(2018)]
    assert third > keys(dim)[2, "A", start(2017)]
    dim = merge(dim, batch(spark, 1, "D", 2018))
    assert (1, "D", start(2018), OPEN, third) in rows(dim)
    assert rows(merge(dim, batch(spark, 1, "A", 2016))) == rows(dim)
    with pytest.raises(HistoryConflict):
        merge(dim, batch(spark, 1, "E", 2016))
    audit = validity_audit(dim).collect()
    assert all(r.open_rows == 1 and r.overlaps == 0 and r.gaps == 0 and r.inverted == 0 for r in audit)


def test_scd2_null_team_is_a_value(spark):
    dim = dimension(spark, [(1, 1, None, dt.date(2016, 1, 1), OPEN)])
    out = scd2_merge(dim, batch(spark, 1, None, 2017), "Player_Id", "Player_team", "Player_SK")
    assert rows(out) == rows(dim)


def test_scd2_replay_with_a_null_key_changes_nothing(spark):
    """An unknown player is one player, with one open row, however often it is sent."""
    day = dt.date(2017, 1, 1)
    dim = spark.createDataFrame([(1, 7, "Reds", dt.date(2016, 1, 1), OPEN), (2, None, "Blues", dt.date(2016, 1, 1), OPEN)],
                                "sk bigint, p bigint, team string, s date, e date")
    batch = spark.createDataFrame([(None, "Greens", day)], "p bigint, team string, s date")
    once = scd2_merge(dim, batch, "p", "team", "sk", "s", "e")
    twice = scd2_merge(once, batch, "p", "team", "sk", "s", "e")
    rows = sorted((tuple(r) for r in twice.collect()), key=repr)
    assert rows == sorted((tuple(r) for r in once.collect()), key=repr) and len(rows) == 3


def test_scd2_initial_collapses_runs(spark):
    seasons = spark.createDataFrame(
        [(1, "A", dt.date(y, 1, 1)) for y in (2010, 2011)] + [(1, "B", dt.date(2012, 1, 1)),
                                                              (1, "A", dt.date(2013, 1, 1)),
                                                              (2, None, dt.date(2010, 1, 1)),
                                                              (2, None, dt.date(2011, 1, 1))],
        "Player_Id bigint, Player_team string, effc_start_dt date")
    out = sorted((tuple(r) for r in scd2_initial(seasons, "Player_Id", "Player_team").collect()), key=repr)
    assert out == sorted([(1, "A", dt.date(2010, 1, 1), dt.date(2011, 12, 31)),
                          (1, "B", dt.date(2012, 1, 1), dt.date(2012, 12, 31)),
                          (1, "A", dt.date(2013, 1, 1), OPEN),
                          (2, None, dt.date(2010, 1, 1), OPEN)], key=repr)


def test_validity_audit_counts_overlaps_without_pairs(spark):
    dim = dimension(spark, [(1, 1, "A", dt.date(2010, 1, 1), dt.date(2012, 12, 31)),
                            (2, 1, "B", dt.date(2012, 1, 1), dt.date(2013, 12, 31)),
                            (3, 1, "C", dt.date(2012, 6, 1), OPEN),
                            (4, 1, "D", dt.date(2020, 1, 1), dt.date(2019, 1, 1))])
    r = validity_audit(dim).first()
    assert (r.versions, r.open_rows, r.overlaps, r.inverted) == (4, 1, 3, 1)
