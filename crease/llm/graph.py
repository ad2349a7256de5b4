"""Connected components by star contraction, all in joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import written


def _hooked(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the node's least neighbour.

    ``edges`` has ``node`` and ``other``.  The least neighbours are written
    apart, so that Spark knows their size and can split a hub with very many."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(written(least, "components-least"), "node")


def connected(edges: DataFrame) -> DataFrame:
    """Union of all links of ``edges`` (``a``, ``b``, both long).

    Returns ``node`` and ``component`` (the least node that links lead to) for
    every node of a link.  Each round halves the distance to the least node at
    least, and rows never exceed the number of links.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Larger neighbours go to the least one, then smaller neighbours do.
        large = _hooked(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        hooked = _hooked(written(large.where("node != other").distinct(), "components-large"))
        small = hooked.select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                                F.struct(F.col("other").alias("node"), F.col("least").alias("other"))))
                              .alias("edge")).select("edge.*")
        edges = written(small.where("node != other").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 31))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("other").alias("node")).distinct()
    return (edges.select("node", F.col("other").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
