"""Mix sources to target weights by Pareto order sampling.

A document's expected copies are its source's target over the source's size.
The whole part is certain.  For the rest, documents are ranked by random odds
over inclusion odds, and each source takes its lowest ranks until its target
is full, so the amount taken is fixed while every document has its chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import WORDS, row_key, rows_chosen, written

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# A document may be taken this many times at most.
MOST_COPIES = 3
# Slices of the ranks whose sizes are summed first; only the documents of the
# slice in which a source fills up are then ordered one by one.
RANK_SLICES = 65536


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Share the sum of all sizes among the sources by weight.

    ``sizes`` has ``source`` and ``size``.  Weights go to the sources in order
    of code points, null last.  No target exceeds ``most_copies`` times the
    source's size; what it would have above is shared by the others.  Returns
    ``source``, ``stratum`` (its place, from 1), ``source_size`` and ``target``.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "place")
    earlier, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(by_name))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("place") - 1) % len(weights) + 1).cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("level", F.col("most") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything).cast("double")))
    # In order of the level at which they are full, sources fill up as long as
    # raising all that are left to the same level does not exceed the total.
    full = (F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
            + F.col("level") * F.sum("weight").over(onward)) <= F.col("total")
    shares = shares.withColumn("full", full)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * rest / open_weight))
    return shares.select("source", F.col("place").alias("stratum"), "source_size", target.alias("target"))


def pareto_sample(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Choose how often each row is taken, by stratum and to a fixed size.

    ``rows`` has ``row`` (unique), ``key`` (decides the draw), ``stratum``,
    ``size`` and ``copies`` (expected copies, which may differ within a
    stratum).  Adds ``times``.  Each stratum's sum of ``times * size`` comes as
    near to the sum of ``copies * size`` as its documents allow.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / F.lit(float(1 << 53))
    odds = (draw / (1 - draw)) / (F.col("chance") / (1 - F.col("chance")))
    ranked = (rows.withColumn("chance", F.col("copies") - F.floor("copies"))
              .withColumn("rank", F.when(F.col("chance") > 0, odds))
              .withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_SLICES)))

    # The slice of ranks in which each stratum fills up, from sums by slice.
    earlier = Window.partitionBy("stratum").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stratum")
    edges = (ranked.where("rank IS NOT NULL").groupBy("stratum", "slice")
             .agg(F.sum("size").alias("slice_size"), F.sum(F.col("chance") * F.col("size")).alias("part"))
             .withColumn("below", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
             .withColumn("wanted", F.sum("part").over(whole))
             .where("below <= wanted AND wanted < below + slice_size")
             .select("stratum", F.col("slice").alias("edge"), "below", "wanted"))
    edges = written(edges, "mixing-edges")

    # Within that slice, documents are taken one by one while they fit.
    place = F.struct("rank", "key", "row")
    so_far = Window.partitionBy("stratum").orderBy("rank", "key", "row").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (ranked.join(edges, "stratum").where("slice = edge")
            .withColumn("filled", F.col("below") + F.sum("size").over(so_far))
            .where("filled <= wanted")
            .groupBy("stratum").agg(F.max(place).alias("cut"), F.max("filled").alias("filled")))
    bounds = written(edges.join(cuts, "stratum", "left")
                     .select("stratum", "edge", "cut", (F.col("wanted") - F.coalesce("filled", "below")).alias("gap")),
                     "mixing-bounds")
    fits = F.coalesce((F.col("slice") < F.col("edge")) | ((F.col("slice") == F.col("edge")) & (place <= F.col("cut"))),
                      F.lit(False))
    placed = ranked.join(bounds, "stratum", "left").withColumn("fits", fits)

    # The last place goes to the document whose size is nearest to what is left.
    off = F.abs(F.col("size") - F.col("gap"))
    last = written(placed.where(F.col("rank").isNotNull() & ~F.col("fits") & (off < F.col("gap")))
                   .groupBy("stratum").agg(F.min(F.struct(off.alias("off"), "rank", "row")).alias("last")),
                   "mixing-last")
    times = (F.floor("copies") + F.col("fits").cast("long")
             + F.coalesce(F.col("row") == F.col("last.row"), F.lit(False)).cast("long"))
    return placed.join(last, "stratum", "left").select(*rows.columns, times.alias("times"))


def mixed_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                  seed: int = 0) -> DataFrame:
    """Decide how often each row of ``docs`` enters a mix of its sources.

    ``docs`` has ``doc_id``, ``text`` and ``source``; further columns play no
    part.  A document's size is its number of words (none for a null text), and
    the mix is as large as all documents together.  Returns one row per row:
    ``doc_id``, ``row_key``, ``size``, ``source_size``, ``target`` (words wanted
    of the source) and ``times`` (copies taken).  A null source is a source of
    its own; rows repeated with id and text share their draw; an empty table
    gives an empty result.  Runs with the same seed agree.
    """
    sizes = written(docs.select("doc_id", "source", row_key().alias("row_key"),
                                F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
                    .withColumn("row", F.monotonically_increasing_id()), "mixing-sizes")
    targets = written(source_targets(sizes, weights, most_copies), "mixing-targets")
    targets = targets.withColumnRenamed("source", "name")
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("key", F.col("row_key"))
            .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    return pareto_sample(rows, seed).select("doc_id", "row_key", "size", "source_size", "target", "times")


def mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, columns as they are."""
    chosen = mixed_sources(docs, seed=seed).where("times > 0")
    # Rows repeated with id and text have a choice each; they are dealt as a group.
    chosen = chosen.groupBy("doc_id", "row_key").agg(F.sum("times").alias("times"))
    once = rows_chosen(docs, chosen).groupBy("choice").agg(F.first("row").alias("row"))
    return once.select("row", F.explode(F.sequence(F.lit(1), F.col("choice.times")))).select("row.*")
