"""Row transforms, unions, change detection and stream rule counts on small
rows made up for the tests."""

from pyspark.sql import functions as F

from crease.operators.joins import changed_rows
from crease.operators.transforms import (
    cast_columns,
    conditional_override,
    drop_preimages,
    exclude_value,
    recode_values,
    rename_columns,
    select_columns,
    select_rename_cast,
    single_version,
    union_all,
)
from crease.streaming.expectations import expect, expect_or_drop, expectation_counts, observe_rules


def test_projection_rename_and_lenient_casts(spark):
    df = spark.createDataFrame([(" 7 ", "x", "1.5"), ("NULL", "y", None)], "a string, b string, c string")
    out = cast_columns(rename_columns(select_columns(df, ["c", "a"]), {"a": "n"}), {"n": "int", "c": "bigint"})
    assert out.columns == ["c", "n"]
    assert [tuple(r) for r in out.collect()] == [(1, 7), (None, None)]


def test_rules_of_select_rename_cast(spark):
    df = spark.createDataFrame([("12", "x")], "a string, b string")
    assert select_rename_cast(df, None).columns == ["a", "b"]
    out = select_rename_cast(df, [{"select": "a", "new_name": "id", "cast": "int"},
                                  {"select": "b", "new_name": "label", "cast": None}])
    assert [tuple(r) for r in out.collect()] == [(12, "x")]


def test_result_cleaning_steps(spark):
    df = spark.createDataFrame([("run", "tied"), ("run", "result"), (None, "abandoned"), ("x", None)],
                               "w string, o string")
    df = recode_values(conditional_override(df, "w", "o", ["tied"], "tie"), "w", {"run": "runs"})
    assert [tuple(r) for r in exclude_value(df, "o", "abandoned").collect()] == [("tie", "tied"),
                                                                                ("runs", "result")]


def test_change_rows_and_versions(spark):
    df = spark.createDataFrame([(1, "insert"), (2, "update_preimage"), (3, "preimage"), (3, "update_postimage")],
                               "_commit_version int, _change_type string")
    assert drop_preimages(df).count() == 2
    assert single_version(df, 3).count() == 2
    assert union_all(df, df, df).count() == 12


def test_changed_rows_is_null_safe(spark):
    batch = spark.createDataFrame([(1, "A"), (2, None), (3, "C"), (4, None)], "k int, t string")
    opened = spark.createDataFrame([(1, "A"), (2, None), (3, "B"), (4, "D")], "k int, t string")
    assert sorted(r.k for r in changed_rows(batch, opened, "k", "t").collect()) == [3, 4]


def test_rule_counts_by_observation_equal_an_aggregation(spark):
    df = spark.createDataFrame([(1, 3), (None, 9), (2, None), (3, 6)], "m int, b int")
    rules = [expect_or_drop("valid ball", "b <= 6"), expect("valid match", F.col("m").isNotNull())]
    observed, counts = observe_rules(df, rules, "rules_under_test")
    observed.write.format("noop").mode("overwrite").save()
    by_observation = sorted(tuple(r) for r in counts().collect())
    assert by_observation == sorted(tuple(r) for r in expectation_counts(df, rules).collect())
    assert by_observation == [("valid ball", "drop", 4, 2, 2), ("valid match", "warn", 4, 1, 0)]
