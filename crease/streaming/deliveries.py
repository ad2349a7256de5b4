"""The ball-by-ball delivery stream: landing CSV -> bronze -> silver -> gold.

* Bronze reads new CSV files of the landing folder with a declared 48-column
  schema, renames nine columns, applies two row rules ('valid ball' drops,
  'valid match' only counts) and keeps per-batch rule counts.  One write sends
  each row to the bronze or the quarantine partition of its batch, so files are
  read once and nothing is cached.  The counts are written last; a replayed batch
  finds them and skips, so a restart neither loses nor repeats rows.
* Silver streams bronze's files into the nine warehouse columns with the
  built-in Parquet sink (exactly once through its commit log), partitioned
  by a chosen column.
* Gold is a batch job run after the streams drain: every silver ball joined
  to the match lookup, overwritten as a new snapshot on each run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.text import concat_label
from crease.session import read_if_present, write_completed
from crease.sources.feeds import CSV_FORMAT
from crease.streaming.expectations import broken_rule, expect, expect_or_drop, observe_rules, total_counts

DELIVERY_SCHEMA = (
    "MatcH_id bigint, Over_id int, Ball_id int, Innings_No int, Team_Batting string, Team_Bowling string, "
    "Striker_Batting_Position int, Extra_Type string, Runs_Scored int, Extra_runs int, Wides int, "
    "Legbyes int, Byes int, Noballs int, Penalty int, Bowler_Extras int, Out_type string, Caught int, "
    "Bowled int, Run_out int, LBW int, Retired_hurt int, Stumped int, caught_and_bowled int, "
    "hit_wicket int, ObstructingFeild int, Bowler_Wicket int, Match_Date string, Season int, "
    "Striker bigint, Non_Striker bigint, Bowler bigint, Player_Out bigint, Fielders bigint, "
    "Striker_match_SK bigint, StrikerSK bigint, NonStriker_match_SK bigint, NONStriker_SK bigint, "
    "Fielder_match_SK bigint, Fielder_SK bigint, Bowler_match_SK bigint, BOWLER_SK bigint, "
    "PlayerOut_match_SK bigint, BattingTeam_SK bigint, BowlingTeam_SK bigint, Keeper_Catch int, "
    "Player_out_sk bigint, MatchDateSK int"
)

# Bronze names of the nine columns the warehouse uses downstream.
RENAMES = {
    "MatcH_id": "match_id", "Over_id": "over_id", "Innings_No": "innings_no",
    "Team_Batting": "team_batting", "Team_Bowling": "team_bowling", "Runs_Scored": "runs_scored",
    "Out_type": "out_type", "Match_Date": "match_date", "Season": "season",
}

SILVER_COLUMNS = ["match_id", "over_id", "innings_no", "team_batting", "team_bowling", "runs_scored",
                  "out_type", "match_date", "season"]

# Row rules of the bronze layer, over the columns as sent.
BRONZE_RULES = [
    expect_or_drop("valid ball", "Ball_id <= 6"),
    expect("valid match", "MatcH_id IS NOT NULL"),
]

BATCH, LAYER = "batch", "layer"
LOG_SCHEMA = "rule string, action string, rows bigint, violations bigint, dropped bigint, batch int"


def bronze_schema() -> str:
    out = []
    for part in DELIVERY_SCHEMA.split(", "):
        name, typ = part.split(" ")
        out.append(f"{RENAMES.get(name, name)} {typ}")
    return ", ".join(out)


def export_csv(df: DataFrame, folder: str, files: int | None = None, mode: str = "errorifexists",
               rows_per_file: int | None = None, compression: str | None = None) -> None:
    """Write headed CSV files into ``folder``, values kept as they are.

    ``files`` reshuffles into that many files (small inputs, tests);
    ``rows_per_file`` caps file size without a shuffle, so the number of files
    grows with the data.  By default the folder must not exist yet, so
    nothing already there is ever removed; ``append`` adds new files next to
    the ones already there, as an upstream system delivering more data does.
    One task reads a file packed by ``compression``, so cap its rows as well.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode(mode).options(**CSV_FORMAT)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(folder)


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read headed CSV back, inferring the narrowest types."""
    return spark.read.options(**CSV_FORMAT).option("inferSchema", True).csv(folder)


@dataclass
class DeliveryPaths:
    """Folders of one delivery pipeline under ``root``."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def received(self) -> str:
        """All rows taken in, partitioned into bronze and quarantine."""
        return f"{self.root}/received"

    @property
    def bronze(self) -> str:
        return f"{self.received}/{LAYER}=bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.received}/{LAYER}=quarantine"

    @property
    def log(self) -> str:
        return f"{self.root}/expectations"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def run_bronze(spark: SparkSession, paths: DeliveryPaths, max_files_per_batch: int | None = None,
               schema: str = DELIVERY_SCHEMA) -> None:
    """Drain the landing folder into bronze once (``availableNow``)."""
    reader = spark.readStream.schema(schema).options(**CSV_FORMAT)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.csv(paths.landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log_part = f"{paths.log}/{BATCH}={batch_id}"
        if write_completed(spark, log_part):
            return
        # A task keeps a file open for each of the two layers instead of sorting.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
        observed, counts = observe_rules(batch, BRONZE_RULES, f"delivery_rules_{batch_id}")
        routed = observed.withColumn("rule", broken_rule(BRONZE_RULES)).withColumnsRenamed(RENAMES).withColumns({
            LAYER: F.when(F.col("rule").isNull(), "bronze").otherwise("quarantine"), BATCH: F.lit(batch_id)})
        # Partitions of this batch id are this stream's own; a replay after a
        # crash replaces what the failed attempt left.
        (routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(LAYER, BATCH).parquet(paths.received))
        counts().coalesce(1).write.mode("overwrite").parquet(log_part)

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", paths.checkpoint("bronze"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batches_in(spark: SparkSession, folder: str) -> set[int]:
    """Batches that have files in ``folder``, by their names; nothing is read."""
    files = read_if_present(spark, folder, f"{BATCH} int")
    return set() if files is None else {int(re.search(rf"/{BATCH}=([0-9]+)/", name)[1]) for name in files.inputFiles()}


def run_silver(spark: SparkSession, paths: DeliveryPaths, partition_by: str = "season") -> None:
    """Drain new bronze files into silver's nine columns (``availableNow``).

    A bronze batch that stopped half-way is written again under new file names,
    so silver waits until bronze has finished it."""
    if batches_in(spark, paths.bronze) - batches_in(spark, paths.log):
        raise RuntimeError("a bronze batch is unfinished; run bronze again first")
    bronze = (spark.readStream.schema(f"{bronze_schema()}, {BATCH} int")
              .option("basePath", paths.bronze).parquet(paths.bronze))
    query = (bronze.select(*SILVER_COLUMNS).writeStream.format("parquet").option("compression", "zstd")
             .option("path", paths.silver).option("checkpointLocation", paths.checkpoint("silver"))
             .partitionBy(partition_by).trigger(availableNow=True).start())
    query.awaitTermination()


def read_bronze(spark: SparkSession, paths: DeliveryPaths) -> DataFrame:
    return spark.read.schema(f"{bronze_schema()}, {BATCH} int").parquet(paths.bronze).drop(BATCH)


def read_quarantine(spark: SparkSession, paths: DeliveryPaths) -> DataFrame:
    """Dropped rows under their names as sent, with the rule that dropped them."""
    schema = f"{bronze_schema()}, rule string"
    rows = read_if_present(spark, paths.quarantine, schema)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    return rows.withColumnsRenamed({new: old for old, new in RENAMES.items()})


def read_log(spark: SparkSession, paths: DeliveryPaths) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(paths.log)


def read_silver(spark: SparkSession, paths: DeliveryPaths) -> DataFrame:
    return spark.read.parquet(paths.silver).select(*SILVER_COLUMNS)


def gold_rows(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver balls joined to their match: label ``Team1 vs Team2`` and winner."""
    matches = lookup.select("match_id", concat_label("Team1", "Team2").alias("match"), "match_winner")
    joined = silver.join(matches, "match_id")
    return joined.select("match_id", "over_id", "innings_no", "team_batting", "team_bowling", "match",
                         "runs_scored", "out_type", "match_date", "season", "match_winner")


def orphan_counts(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver rows per match id that the gold join loses (NULL ids included).

    Counting first shrinks every match to one row, hot matches included,
    before the anti join sees the lookup.
    """
    per_match = silver.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_match.join(lookup.select("match_id"), "match_id", "left_anti")


def expectation_totals(spark: SparkSession, paths: DeliveryPaths) -> DataFrame:
    return total_counts(read_log(spark, paths))


# Dismissal texts that do not take a wicket: no dismissal, and a batter who
# retires hurt.
NOT_WICKETS = ["Not Applicable", "retired hurt"]


def innings_summary(silver: DataFrame) -> DataFrame:
    """Balls, runs off the bat and wickets per match and innings.

    A plain grouped aggregation: partial aggregation on the map side folds
    each match's balls before the shuffle, so a match holding a large share
    of the rows costs one row per task, not a hot task.
    """
    wicket = F.col("out_type").isNotNull() & ~F.col("out_type").isin(NOT_WICKETS)
    return (silver.groupBy("match_id", "innings_no")
            .agg(F.count(F.lit(1)).alias("balls"),
                 F.sum("runs_scored").cast("bigint").alias("runs"),
                 F.count_if(wicket).alias("wickets"),
                 F.max("season").alias("season")))
