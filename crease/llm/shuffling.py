"""Shuffle a table into shards that each hold a random part in random order.

Two passes, so that no task ever needs more than a bucket in memory: records
are first scattered over buckets by a seeded hash, then each bucket is
shuffled by itself and written.  The buckets one after the other are a random
order of the whole table, which is dealt to the shards in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from crease.llm.common import written

# Text and binary bytes that a bucket holds on average.
BUCKET_BYTES = 16 << 20


def shuffled_shards(table: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal all rows of ``table`` to ``shards`` shards in random order.

    Returns ``record`` (the row as a struct, so that its columns may have any
    names), ``shard`` (from 0) and ``slot`` (place in the shard, from 0 and
    without gaps).  Shards differ by one row at most.  The order depends on
    the rows, the seed and how the input is split, not on timing.  Repeated
    rows each get a place; an empty table gives an empty result.
    """
    widths = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in table.schema.fields
              if isinstance(f.dataType, (StringType, BinaryType))]
    total = table.agg(F.sum(sum(widths, F.lit(16)))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))

    record = F.struct("*")
    # The part of the input that a row lies in spreads rows repeated very
    # often; unlike a row number it is the same whenever a task runs again.
    scattered = (table.select(record.alias("record"),
                              F.xxhash64(F.lit(seed), record, F.spark_partition_id()).alias("draw"))
                 .withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, "bucket")
                 .sortWithinPartitions("bucket", "draw"))
    # shuffle() is a Fisher-Yates shuffle; the rows reach it in a fixed order.
    dealt = (scattered.groupBy("bucket").agg(F.collect_list("record").alias("records"))
             .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record")))
    dealt = written(dealt, "buckets")

    counts = dealt.groupBy("bucket").agg(F.count("*").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, written so that Spark knows its size when it joins.
    starts = written(counts.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")),
                     "bucket-starts")
    position = F.col("start") + F.col("place")
    return dealt.join(starts, "bucket").select(
        "record", F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
        F.floor(position / shards).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N`` under the new folder ``path``."""
    dealt.select("record.*", "shard", "slot").write.partitionBy("shard").parquet(path)
