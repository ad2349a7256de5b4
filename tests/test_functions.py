"""Column functions on small rows; every name and value here is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.functions import (
    age_in_years,
    concat_label,
    flag_to_boolean,
    is_malformed_mdy,
    lenient_int,
    name_initials,
    parse_mdy,
    propercase_columns,
    season_start_date,
    validity_end_date,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_propercase(spark):
    df = propercase_columns(one_column(spark, ["AB de o'NEIL-smith", None]), ["v"])
    assert [r.v for r in df.collect()] == ["Ab De O'neil-smith", None]


def test_initials(spark):
    df = one_column(spark, ["kings xi punjab", "ab  cd e ", "", None, "athjü sentinels"])
    got = [r[0] for r in df.select(name_initials("v")).collect()]
    assert got == ["KXP", "ACE", "", None, "AS"]


def test_parse_mdy(spark):
    values = ["4/5/2017", "04/05/2017", None, "2/30/2017", "4/5/17", "2017-04-05", "May 4 2018", "13/5/2018",
              " 4/5/2017"]
    rows = one_column(spark, values).select(parse_mdy("v").alias("d"), is_malformed_mdy("v").alias("bad")).collect()
    assert [r.d for r in rows] == [dt.date(2017, 4, 5), dt.date(2017, 4, 5)] + [None] * 7
    assert [r.bad for r in rows] == [False, False, False, True, True, True, True, True, True]


def test_age_counts_month_ends(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2016, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2017, 2, 28)),
                                (dt.date(2000, 2, 29), None)], "dob date, d date")
    assert [r[0] for r in df.select(age_in_years("dob", "d")).collect()] == [15, 17, None]


@pytest.mark.parametrize("to,expected", [("int", [7, 1, 7, None, None, None, None, 12, -3]),
                                         ("bigint", [7, 1, 7, None, None, 99999999999, None, 12, -3])])
def test_lenient_int(spark, to, expected):
    df = one_column(spark, [" 7 ", "1.5", "7.0", "NULL", "", "99999999999", None, "012", "-3"])
    assert [r[0] for r in df.select(lenient_int("v", to)).collect()] == expected


def test_flags(spark):
    df = one_column(spark, ["1", "1.0", " 1", "0", "true", "NULL", "", None])
    assert [r[0] for r in df.select(flag_to_boolean("v")).collect()] == [True, True, True] + [False] * 5


def test_dates_of_periods(spark):
    df = spark.createDataFrame([(2017, dt.date(2018, 1, 1)), (2018, None)], "y int, nxt date")
    rows = df.select(season_start_date("y").alias("s"), validity_end_date("nxt").alias("e")).collect()
    assert rows[0].s == dt.date(2017, 1, 1) and rows[0].e == dt.date(2017, 12, 31)
    assert rows[1].e == dt.date(9999, 12, 31)


def test_concat_label_is_null_when_a_side_is(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert [r[0] for r in df.select(concat_label("a", "b")).collect()] == ["A vs B", None]


def test_initials_ignore_case_and_spacing(spark):
    df = one_column(spark, ["harbor gale eleven", "HARBOR  Gale   eleven "])
    assert {r[0] for r in df.select(name_initials(F.lower("v"))).collect()} == {"HGE"}
