"""The stream without declared types: independent of file splits, safe to restart."""

import tempfile

import pytest

from conftest import data_dir
from crease.sources.feeds import CSV_FORMAT
from crease.sources.files import read_table
from crease.streaming import inferred
from crease.streaming.deliveries import export_csv

# Made-up columns, one for each kind of value.
COLUMNS = {
    "small": ["0", "-7", "+2147483647", None, "007"],
    "large": ["1", "2147483648", None, "-9223372036854775808", "5"],
    "huge": ["1", "9223372036854775808", "2", "3", "4"],
    "decimal": ["1.5", "-.25", "3", "4.", "1.0E7"],
    "date": ["4/5/2017", "1", "2", None, "3"],
    "flag": ["true", "false", "true", "true", None],
    "blank": ["", "1", "2", None, ""],
    "spaced": [" 7", "7 ", "7", "7\n", "7"],
    "nothing": [None] * 5,
    "odd name": ['quote "x"', "line\nbreak", "a,b", "back\\slash", "\r\n"],
}
TYPES = ["int", "bigint", "double", "double", "string", "string", "string", "string", "string", "string"]


def paths(root: str | None = None) -> inferred.InferredPaths:
    root = root or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return inferred.InferredPaths(root, f"{root}/landing")


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(zip(*COLUMNS.values())), ", ".join(f"`{c}` string" for c in COLUMNS))


def test_types_and_counts_of_every_kind_of_column(spark, texts):
    at = paths()
    export_csv(texts, at.landing, files=3)
    inferred.ingest_text(spark, at, max_files_per_batch=1)
    found = [tuple(r) for r in inferred.column_profile(spark, at).collect()]
    assert found == [(c, kind, 5, v.count(None), len(set(v) - {None})) for (c, v), kind in zip(COLUMNS.items(), TYPES)]
    typed = inferred.append_typed(spark, at)
    assert [f.dataType.simpleString() for f in typed.schema] == TYPES
    assert sorted(r["odd name"] for r in typed.collect()) == sorted(COLUMNS["odd name"])


def test_profile_does_not_depend_on_files_and_a_restart_reads_new_ones_only(spark):
    source = read_table(spark, data_dir("sf0.001"), "deliveries")
    one, many = paths(), paths()
    export_csv(source, one.landing, files=1)
    inferred.ingest_text(spark, one)
    first, second = source.randomSplit([0.3, 0.7], seed=5)
    export_csv(first, many.landing, files=2)
    inferred.ingest_text(spark, many)
    inferred.append_typed(spark, many)
    export_csv(second, many.landing, files=4, mode="append")
    for _ in range(2):
        inferred.ingest_text(spark, many, max_files_per_batch=1)
        table = inferred.append_typed(spark, many)
    assert spark.read.parquet(many.evidence).select("batch").distinct().count() == 5
    found = inferred.column_profile(spark, many).collect()
    assert found == inferred.column_profile(spark, one).collect() and len(found) == 48
    assert sorted(map(repr, table.collect())) == sorted(map(repr, inferred.append_typed(spark, one).collect()))
    assert table.count() == source.count()


def test_a_wider_value_recasts_the_table_from_the_text(spark):
    at = paths()
    for values in (["007", "8"], ["x"]):
        export_csv(spark.createDataFrame([(v,) for v in values], "code string"), at.landing, files=1, mode="append")
        inferred.ingest_text(spark, at)
        table = inferred.append_typed(spark, at)
    assert sorted(r.code for r in table.collect()) == ["007", "8", "x"]


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("id", "concat('line\nbreak \"', id, '\", ', repeat('x', 100)) AS text")
    export_csv(rows, str(tmp_path / "csv"), files=1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = spark.read.schema(rows.schema).options(**CSV_FORMAT).csv(str(tmp_path / "csv"))
        assert back.rdd.getNumPartitions() >= 4
        assert back.exceptAll(rows).isEmpty() and back.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_evidence_looks_at_different_values_only_once(spark):
    def sketches(columns: int) -> int:
        text = spark.range(3).selectExpr(*[f"CAST(id AS string) AS c{i}" for i in range(columns)])
        found = inferred.column_evidence(text)
        assert [r.rows for r in found.collect()] == [3] * columns
        return found._jdf.queryExecution().optimizedPlan().toString().count("hll_sketch_agg")

    assert sketches(2) == sketches(40)


def test_a_batch_without_rows_still_names_its_columns(spark, texts):
    found = inferred.column_evidence(texts.limit(0)).orderBy("ordinal").collect()
    assert [(r.column_name, r.rows, r.nulls, r.width) for r in found] == [(c, 0, 0, None) for c in COLUMNS]
