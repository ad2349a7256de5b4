"""Quality gates on small columns made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators.quality import (
    GateFailed,
    allowed_values,
    any_violation,
    violation_count,
    date_in_range,
    enforce,
    greater_than,
    in_range,
    not_less_than,
    not_null,
    parse_check,
    quality_report,
)


@pytest.fixture()
def column(spark):
    return spark.createDataFrame([(1,), (5,), (10,), (None,)], "c int")


def violating(df, check):
    bad = df.where(F.coalesce(check.violated, F.lit(False)))
    return sorted(r.c for r in bad.collect() if r.c is not None), bad.where(F.col("c").isNull()).count()


def test_gates_on_fixture_column(spark, column):
    strings = column.select(F.col("c").cast("string").alias("c"))
    assert violating(column, not_null("c")) == ([], 1)
    assert violating(strings, allowed_values("c", ["1", "5"])) == (["10"], 1)
    assert violating(column, greater_than("c", 5)) == ([1, 5], 0)
    assert violating(column, not_less_than("c", 5)) == ([1], 0)
    assert violating(column, in_range("c", 1, 10)) == ([1, 10], 0)


def test_report_runs_all_checks_in_one_pass(spark, column):
    checks = [not_null("c"), parse_check("c", "range:1,10"), parse_check("c", "not_less_than:5"),
              parse_check("c", "greater:5")]
    rows = {(r.check, r.violations, r.rows, r.passed) for r in quality_report(column, checks).collect()}
    assert rows == {("not_null", 1, 4, False), ("range:1,10", 2, 4, False), ("not_less_than:5", 1, 4, False),
                    ("greater:5", 2, 4, False)}


def test_empty_input_passes(spark):
    empty = spark.createDataFrame([], "c int")
    report = quality_report(empty, [not_null("c")])
    assert [(r.rows, r.violations, r.passed) for r in report.collect()] == [(0, 0, True)]
    enforce(report)


def test_group_without_checked_rows_still_reports(spark):
    df = spark.createDataFrame([("a", None, False), ("b", 1, True)], "g string, c int, keep boolean")
    report = quality_report(df, [not_null("c")], ["g"], rows_where=F.col("keep"))
    assert {(r.g, r.rows, r.violations) for r in report.collect()} == {("a", 0, 0), ("b", 1, 0)}


def test_enforce_raises(spark, column):
    with pytest.raises(GateFailed):
        enforce(quality_report(column, [not_null("c")]))


def test_date_range_both_bounds_fail(spark):
    df = spark.createDataFrame([(dt.date(2008, 1, 1),), (dt.date(2008, 1, 2),), (dt.date(2020, 1, 1),), (None,)],
                               "d date")
    check = date_in_range("d", F.col("d"), dt.date(2008, 1, 1), dt.date(2020, 1, 1))
    assert quality_report(df, [check]).first().violations == 2


def test_any_violation_and_count(spark, column):
    assert any_violation(column, not_null("c")).first()[0] is True
    assert any_violation(column.limit(0), not_null("c")).first()[0] is None
    assert violation_count(column, greater_than("c", 5)).first()[0] == 2
