"""The scorers' ball feed: one row per ball, whatever was sent again or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import new_run_dir
from crease.sources.files import read_table

BALL = "delivery_id"
# A ball's last row is the one of the last file, and the last line in it.
SENT = ["file_no", "line_no"]

# A task sorts about so many rows.  Up to so many partitions, Spark shuffles rows
# without gathering them in memory first.
ROWS_PER_TASK, MOST_PARTITIONS = 250_000, 200


def last_sent(rows: DataFrame) -> DataFrame:
    """Each ball as it was last sent.  Rows that still tie are compared by their
    other columns, so the order of reading never matters.

    Balls are dealt to tasks before they are compared: a task then sorts a share
    of bounded size, not all that it reads of a well compressed file."""
    others = [c for c in rows.columns if c not in (BALL, *SENT)]
    partitions = min(MOST_PARTITIONS, rows.count() // ROWS_PER_TASK + 1)
    latest = rows.repartition(partitions, BALL).groupBy(BALL).agg(F.max(F.struct(*SENT, *others)).alias("ball"))
    return latest.select(BALL, "ball.*").select(*rows.columns)


def drain_balls(spark: SparkSession, feed_dir: str, root: str) -> DataFrame:
    """Take in files not seen before and write the table of current balls.

    A batch keeps only its last row of each ball, in a folder of its own number
    that a repeated batch replaces.  Taking the last of all batches is then the
    same as taking it of all rows.
    """
    schema = read_table(spark, feed_dir, "ball_feed").schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last_sent(batch).write.mode("overwrite").parquet(f"{root}/sent/batch={batch_id}")

    # The feed may be one file or a folder of them; as a pattern the name suits both.
    (spark.readStream.schema(schema).parquet(f"{feed_dir}/ball_feed.[p]arquet")
     .writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    current = new_run_dir(spark, "current-balls")
    last_sent(spark.read.schema(schema).parquet(f"{root}/sent")).write.parquet(current)
    return spark.read.schema(schema).parquet(current)


def ball_feed_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The table of current balls after the whole feed."""
    return drain_balls(spark, feed_dir, new_run_dir(spark, "balls"))


def scorecards(balls: DataFrame) -> DataFrame:
    """Batting and bowling figures of each player in each match.

    Every ball gives a row to each player it names, with what it adds to their
    figures; sums are taken before the shuffle."""
    def ball_of(player: str, **adds) -> list:
        figures = ["balls_faced", "runs", "fours", "sixes", "times_out", "balls_bowled", "runs_conceded", "wickets"]
        return F.struct(F.col(player).alias("player_id"),
                        *[F.coalesce(adds.get(f, F.lit(0)).cast("bigint"), F.lit(0)).alias(f) for f in figures])

    runs, extra = F.coalesce("runs_scored", F.lit(0)), F.coalesce("extra_type", F.lit(""))
    named = F.array(
        ball_of("striker", balls_faced=extra != "wides", runs=runs, fours=runs == 4, sixes=runs == 6),
        ball_of("non_striker"),
        ball_of("player_out", times_out=F.lit(1)),
        ball_of("bowler", balls_bowled=~extra.isin("wides", "noballs"),
                runs_conceded=runs + F.coalesce("bowler_extras", F.lit(0)), wickets=F.col("bowler_wicket")))
    rows = balls.where("match_id IS NOT NULL").select("match_id", F.inline(named)).where("player_id IS NOT NULL")
    return rows.groupBy("match_id", "player_id").agg(*[F.sum(c).alias(c) for c in rows.columns[2:]])


def player_scorecards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Scorecards from the ball feed, re-sent and corrected balls counted once."""
    return scorecards(ball_feed_stream(spark, feed_dir))
