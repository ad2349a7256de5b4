"""Physical plans: pushdown, partition pruning, no Python, no shuffled table."""

import contextlib
import io

from pyspark.sql import functions as F

from conftest import data_dir
from crease.functions import lenient_int, name_initials, parse_mdy
from crease.operators.staging import changes_since, read_staged, stage_append
from crease.operators.upsert import upsert
from crease.sources.feeds import TableFeed
from crease.sources.files import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_slice_filter_reaches_the_scan(spark):
    feed = TableFeed(read_table(spark, data_dir("sf0.001"), "schedule_feed"))
    text = plan(feed.read_slice("2017").select("match_id"))
    assert "EqualTo(load_slice,2017)" in text
    assert "ReadSchema: struct<match_id:bigint,load_slice:string>" in text


def test_staged_reads_prune_versions(spark, tmp_path):
    rows = spark.createDataFrame([("1", "a"), ("2", "b")], "Team_Id string, Team_Name string")
    cols = [("Team_Id", "int"), ("Team_Name", "string")]
    for v in (1, 2, 3):
        stage_append(rows, str(tmp_path / "stg"), cols, v)
    staged = changes_since(read_staged(spark, str(tmp_path / "stg"), cols), 3)
    assert "PartitionFilters: [isnotnull(_commit_version" in plan(staged)
    assert staged.count() == 2


def test_column_functions_stay_in_codegen(spark):
    df = spark.createDataFrame([("4/5/2017",)], "v string")
    text = plan(df.select(parse_mdy("v"), name_initials("v"), lenient_int("v")))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_upsert_of_a_small_batch_does_not_shuffle_the_table(spark):
    orders = read_table(spark, data_dir("sf0.01"), "orders")
    target = orders.select(F.col("o_orderkey").alias("k"), F.col("o_orderpriority").alias("v"))
    batch = orders.where("o_orderkey % 100 = 1").select(F.col("o_orderkey").alias("k"), F.lit("x").alias("v"))
    merged = upsert(target, batch, ["k"])
    text = plan(merged)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text
