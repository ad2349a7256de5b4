"""Laws of the delivery stream: independent of file splits, safe to restart."""

import tempfile
from pathlib import Path

from conftest import data_dir
from crease.plans.context import LeagueRun
from crease.sources.files import read_table
from crease.streaming import balls, jobs
from crease.streaming import deliveries as d
from crease.warehouse import Warehouse


def fresh_paths():
    return d.DeliveryPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_result_does_not_depend_on_batches_and_restart_adds_nothing(spark):
    source = read_table(spark, data_dir("sf0.001"), "deliveries")
    one = fresh_paths()
    d.export_csv(source, one.landing, files=1)
    d.run_bronze(spark, one)
    many = fresh_paths()
    d.export_csv(source, many.landing, files=6)
    d.run_bronze(spark, many, max_files_per_batch=1)
    d.run_bronze(spark, many, max_files_per_batch=1)

    assert d.read_log(spark, many).select("batch").distinct().count() == 6
    assert multiset(d.read_bronze(spark, one)) == multiset(d.read_bronze(spark, many))
    assert multiset(d.expectation_totals(spark, one)) == multiset(d.expectation_totals(spark, many))
    total = source.count()
    assert d.read_bronze(spark, many).count() + d.read_quarantine(spark, many).count() == total

    d.run_silver(spark, many)
    d.run_silver(spark, many)
    assert d.read_silver(spark, many).count() == d.read_bronze(spark, many).count()


def test_new_file_is_picked_up_once(spark):
    source = read_table(spark, data_dir("sf0.001"), "deliveries")
    paths = fresh_paths()
    first, second = source.randomSplit([0.5, 0.5], seed=7)
    d.export_csv(first, paths.landing, files=2)
    d.run_bronze(spark, paths)
    d.run_silver(spark, paths)
    before = d.read_silver(spark, paths).count()
    added = second.where("Ball_id <= 6").count()
    d.export_csv(second, paths.landing, files=1, mode="append")
    d.run_bronze(spark, paths)
    d.run_silver(spark, paths)
    assert d.read_silver(spark, paths).count() == before + added


def test_landed_files_are_packed_and_hold_all_rows(spark):
    def size(folder: str) -> int:
        return sum(f.stat().st_size for f in Path(folder).glob("part-*"))

    source = read_table(spark, data_dir("sf0.001"), "deliveries")
    plain = fresh_paths()
    d.export_csv(source, plain.landing)
    landed = jobs.land_deliveries(spark, data_dir("sf0.001"), fresh_paths().root)
    assert size(landed.landing) * 4 < size(plain.landing)
    d.run_bronze(spark, landed)
    assert multiset(d.read_bronze(spark, landed)) == multiset(source.where("Ball_id <= 6"))


def test_partitioned_tables_are_written_without_moving_rows(spark):
    rows = spark.range(0, 1_000, 1, numPartitions=4).selectExpr("id", "id % 2 AS season")
    table = Warehouse(spark, fresh_paths().root).write(rows, "balls", partition_by=["season"])
    assert len(table.inputFiles()) == 4 * 2
    assert multiset(table.select("id", "season")) == multiset(rows)


def test_landed_feeds_are_packed_and_hold_all_rows(spark):
    run = LeagueRun.fresh(spark, data_dir("sf0.001"))
    for name in ("appearance_feed", "player_feed"):
        feed = run.feed(name)
        slices = [feed.read_slice(s) for s in feed.slices()]
        assert all(file.endswith(".gz") for rows in slices for file in rows.inputFiles())
        assert sum(rows.count() for rows in slices) == run.table(name).where("load_slice IS NOT NULL").count()


def test_stored_deliveries_are_packed_tightly(spark):
    paths = jobs.stream_deliveries(spark, data_dir("sf0.001"), fresh_paths().root)
    gold = jobs.delivery_gold(spark, data_dir("sf0.001"))
    files = [*d.read_bronze(spark, paths).inputFiles(), *d.read_silver(spark, paths).inputFiles(), *gold.inputFiles()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_tasks_that_sort_balls_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(balls, "ROWS_PER_TASK", 100)
    rows = spark.range(1_000).selectExpr("id % 500 AS delivery_id", "id AS file_no", "1 AS line_no", "id AS runs_scored")
    last = balls.last_sent(rows)
    assert last.rdd.getNumPartitions() == 11
    assert sorted(r.runs_scored for r in last.collect()) == list(range(500, 1_000))
