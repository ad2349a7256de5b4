"""The delivery stream without declared types: they are found from the data.

Files are taken in as text.  Each micro-batch leaves evidence for every column:
rows, NULLs, the narrowest type that holds all its values, and a sketch of its
different values.  Evidence of any two batches can be merged, so types and
counts do not depend on how rows were split into files or batches, and a restart
looks at new files only.  The typed table gets each batch once; when a later
value widens a column, the batches are cast anew from the text that was kept.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import new_run_dir, read_if_present, write_completed
from crease.sources.feeds import CSV_FORMAT
from crease.streaming.deliveries import batches_in
from crease.streaming.jobs import land_deliveries

# From the narrowest type to the widest; a column without values is text.
TYPES = ["int", "bigint", "double", "string"]
WHOLE = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Size of the sketches: different values are counted to about half a percent.
SKETCH_BITS = 15
EVIDENCE = "ordinal int, column_name string, rows bigint, nulls bigint, width int, sketch binary"


@dataclass
class InferredPaths:
    """Folders of one stream with inferred types under ``root``."""

    root: str
    landing: str

    @property
    def text(self) -> str:
        return f"{self.root}/text"

    @property
    def evidence(self) -> str:
        return f"{self.root}/evidence"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/text"

    def typed(self, types: dict[str, str]) -> str:
        """Folder of the table with these column types."""
        return f"{self.root}/typed-{hashlib.sha256(repr(types).encode()).hexdigest()[:16]}"


def width(value: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type that holds a text; NULL for NULL."""
    whole = (F.when(value.try_cast("int").isNotNull(), 0).when(value.try_cast("bigint").isNotNull(), 1).otherwise(2))
    return F.when(value.rlike(WHOLE), whole).when(value.rlike(DECIMAL), 2).when(value.isNotNull(), 3)


def column_evidence(text: DataFrame) -> DataFrame:
    """What the values of ``text`` (all columns strings) say about each column.

    Equal values of a column are counted first, so that types and sketches look
    at each different value once."""
    names = text.columns
    cells = text.select(F.inline(F.array(*[F.struct(F.lit(i).alias("ordinal"), F.col(f"`{name}`").alias("value"))
                                           for i, name in enumerate(names)])))
    values = cells.groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("n"))
    # A column of a batch without rows leaves evidence too.
    columns = text.sparkSession.range(len(names)).selectExpr("CAST(id AS int) AS ordinal", "CAST(NULL AS string) AS value", "0L AS n")
    value = F.col("value")
    return (values.unionByName(columns).groupBy("ordinal")
            .agg(F.sum("n").alias("rows"), F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                 F.max(width(value)).alias("width"),
                 # The sketch passes over empty texts, which are values here.
                 F.hll_sketch_agg(F.concat(F.lit("="), value), F.lit(SKETCH_BITS)).alias("sketch"))
            .select("ordinal", F.element_at(F.array(*map(F.lit, names)), F.col("ordinal") + 1).alias("column_name"),
                    "rows", "nulls", "width", "sketch"))


def ingest_text(spark: SparkSession, paths: InferredPaths, max_files_per_batch: int | None = None) -> None:
    """Drain new files of the landing folder into text and evidence (``availableNow``).

    Only the header is read to name the columns; all files must have the same."""
    names = spark.read.options(**CSV_FORMAT).csv(paths.landing).columns
    reader = spark.readStream.schema(", ".join(f"`{name}` string" for name in names)).options(**CSV_FORMAT)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        evidence = f"{paths.evidence}/batch={batch_id}"
        if write_completed(spark, evidence):
            return
        # A replay after a crash replaces what the failed attempt left; the
        # evidence comes last and marks the batch as done.
        part = f"{paths.text}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(part)
        kept = spark.read.schema(batch.schema).parquet(part)
        column_evidence(kept).write.mode("overwrite").parquet(evidence)

    (reader.csv(paths.landing).writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def column_profile(spark: SparkSession, paths: InferredPaths) -> DataFrame:
    """Type, rows, NULLs and different values of every column over all batches."""
    evidence = read_if_present(spark, paths.evidence, EVIDENCE)
    if evidence is None:
        evidence = spark.createDataFrame([], EVIDENCE)
    different = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (evidence.groupBy("ordinal", "column_name")
            .agg(F.element_at(F.array(*map(F.lit, TYPES)), F.coalesce(F.max("width"), F.lit(3)) + 1).alias("inferred_type"),
                 F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), different.alias("distinct_values"))
            .orderBy("ordinal").drop("ordinal"))


def append_typed(spark: SparkSession, paths: InferredPaths) -> DataFrame:
    """Append the batches that are not there yet to the typed table and return it."""
    # One row for each column of the feed.
    types = {row["column_name"]: row["inferred_type"] for row in column_profile(spark, paths).collect()}
    target = paths.typed(types)
    for batch in sorted(batches_in(spark, paths.text)):
        part = f"batch={batch}"
        # A batch goes to its folder as it is, without being sorted by batch.
        if not write_completed(spark, f"{target}/{part}"):
            text = spark.read.schema(", ".join(f"`{name}` string" for name in types)).parquet(f"{paths.text}/{part}")
            (text.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in types.items()])
             .write.mode("overwrite").parquet(f"{target}/{part}"))
    return spark.read.schema(", ".join(f"`{name}` {kind}" for name, kind in types.items())).parquet(target).select(*[f"`{name}`" for name in types])


def delivery_inferred_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest the deliveries without declared types and describe every column."""
    root = new_run_dir(spark, "deliveries-inferred")
    paths = InferredPaths(root, land_deliveries(spark, feed_dir, root).landing)
    ingest_text(spark, paths)
    append_typed(spark, paths)
    return column_profile(spark, paths)
