"""Nearest neighbours over robust-pruned directed graphs.

Vectors are dealt to shards.  Each shard links its vectors in a graph: greedy
searches from a central vector propose neighbours, and relaxed distance pruning
keeps those that lead in different directions, so that few links reach any
place in few steps.  A query walks the graph of every shard with a beam, and
the nearest of all shards are its answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import written

# Vectors of a shard, and queries searched in it at a time, on average.
SHARD_VECTORS = 4000
QUERY_BLOCK = 2000
# Links that a vector keeps, width of the beam while the graph is built and
# while queries are answered, and how much farther than by
# way of a kept link a neighbour may be before its own link is dropped.
LINKS = 32
BEAM = 64
QUERY_BEAM = 200
RELAXED = 1.2
# Vectors that enter the graph together while it is built.
BATCH = 500


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for all queries at once.

    Each keeps its ``beam`` nearest vectors and visits the neighbours of the
    nearest one it has not visited, until it has visited all.  Returns places
    (-1 where there are fewer) and squared distances, nearest first."""
    count = len(queries)
    norms = np.einsum("ij,ij->i", vectors, vectors)
    found = np.full((count, beam), -1)
    found[:, 0] = start
    near = np.full((count, beam), np.inf, np.float32)
    near[:, 0] = ((queries - vectors[start]) ** 2).sum(axis=1)
    visited = np.ones((count, beam), bool)
    visited[:, 0] = False
    seen = np.zeros((count, len(vectors)), bool)
    seen[:, start] = True
    active = np.arange(count)
    while len(active):
        at = np.argmin(visited[active], axis=1)
        visited[active, at] = True
        ahead = links[found[active, at]]
        rows = active[:, None]
        new = (ahead >= 0) & ~seen[rows, ahead]
        seen[np.broadcast_to(rows, ahead.shape)[new], ahead[new]] = True
        far = norms[ahead] - 2 * np.einsum("ij,ikj->ik", queries[active], vectors[ahead])
        far += np.einsum("ij,ij->i", queries[active], queries[active])[:, None]
        far[~new] = np.inf
        all_near = np.concatenate((near[active], far), axis=1)
        order = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, axis=1)
        found[active] = np.take_along_axis(np.concatenate((found[active], np.where(new, ahead, -1)), axis=1), order, axis=1)
        visited[active] = np.take_along_axis(np.concatenate((visited[active], ~new), axis=1), order, axis=1)
        active = active[~visited[active].all(axis=1)]
    return found, near


def pruned(vectors: np.ndarray, point: int, candidates: np.ndarray, relaxed: float) -> np.ndarray:
    """Neighbours of ``point`` that no nearer kept neighbour leads to."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != point)])
    far = ((vectors[candidates] - vectors[point]) ** 2).sum(axis=1)
    order = np.argsort(far, kind="stable")
    candidates, far = candidates[order], far[order]
    others = vectors[candidates]
    kept, open_ = [], np.ones(len(candidates), bool)
    while len(kept) < LINKS and open_.any():
        at = int(np.argmax(open_))
        kept.append(candidates[at])
        open_ &= relaxed * relaxed * ((others - others[at]) ** 2).sum(axis=1) > far
        open_[at] = False
    return np.array(kept, np.int64)


def linked(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """The graph of a shard's different vectors, and the place where walks start."""
    count = len(vectors)
    random = np.random.default_rng(seed)
    links = np.full((count, LINKS), -1)
    start = int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))
    order = random.permutation(count)
    # The first vectors are linked at random, so that walks find a way.
    links[order, 0] = np.roll(order, 1)
    for column in range(1, min(LINKS // 2, count)):
        links[order, column] = random.permutation(order)
    for relaxed in (1.0, RELAXED):
        for at in range(0, count, BATCH):
            points = order[at:at + BATCH]
            found, _ = beam_search(vectors, links, start, vectors[points], BEAM)
            back: dict[int, list[int]] = {}
            for point, near in zip(points.tolist(), found):
                kept = pruned(vectors, point, np.concatenate((near, links[point])), relaxed)
                links[point] = -1
                links[point, :len(kept)] = kept
                for other in kept.tolist():
                    back.setdefault(other, []).append(point)
            for other, more in back.items():
                all_links = np.union1d(links[other][links[other] >= 0], more)
                if len(all_links) > LINKS:
                    all_links = pruned(vectors, other, all_links, relaxed)
                links[other] = -1
                links[other, :len(all_links)] = all_links
    return links, start


def _matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    return np.array([x.values.to_numpy(zero_copy_only=False) for x in column], kind)


def graph_index(vectors: DataFrame, shards: int) -> DataFrame:
    """A graph for each shard: every row with its links to places in the shard.

    ``vectors`` has ``ids`` and ``vector``.  Adds ``shard``, ``place``, ``links``
    and ``start``."""
    def build(table: pa.Table) -> pa.Table:
        order = np.argsort(table["first"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        links, start = linked(_matrix(table["vector"], np.float32))
        return pa.table({"shard": table["shard"], "place": pa.array(np.arange(len(order)), pa.int32()),
                         "ids": table["ids"], "vector": table["vector"],
                         "links": pa.array(list(links.astype(np.int32)), pa.list_(pa.int32())),
                         "start": pa.array(np.full(len(order), start), pa.int32())})

    dealt = vectors.withColumn("first", F.element_at("ids", 1)).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))
    # A graph takes long to build, so each has a task of its own.
    return dealt.repartitionById(shards, "shard").groupBy("shard").applyInArrow(
        build, "shard int, place int, ids array<long>, vector array<double>, links array<int>, start int")


def _each(count: int) -> Column:
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` (both
    ``vec_id``, ``embedding``) by Euclidean distance, but for the row itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact
    distance); ties go to the smaller id.  Found are nearly all of the true
    ones.  Rows that are null, zero, or hold null or non-finite components, and
    rows without id, take no part; all others must have one length.  Equal
    vectors are one place of the graph, however many.  Where there are fewer
    than ``k`` other rows, all are returned; further columns play no part.
    """
    def usable(rows: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True))
                       & F.exists("vector", lambda x: x != 0)))

    # Of equal vectors, the k + 1 smallest ids are all that an answer can name.
    vectors = usable(vectors)
    by_vector = Window.partitionBy("vector", "part").orderBy("vec_id")
    parts = (vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
             .withColumn("order", F.row_number().over(by_vector)).where(F.col("order") <= k + 1))
    places = written(parts.groupBy("vector").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids")),
                     "vectors")
    shards = places.count() // shard_vectors + 1
    index = written(graph_index(places, shards), "vector-graphs")

    asked = written(usable(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct(), "vector-queries")
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", _each(shards)))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if graph.num_rows and asked.num_rows:
            graph = graph.take(pa.array(np.argsort(graph["place"].to_numpy())))
            vectors, queries = _matrix(graph["vector"]), _matrix(asked["vector"])
            links = _matrix(graph["links"], np.int64)
            found, _ = beam_search(vectors.astype(np.float32), links, graph["start"][0].as_py(), queries.astype(np.float32),
                                   max(QUERY_BEAM, 4 * k))
            ids = graph["ids"].to_pylist()
            for query, vector, near in zip(asked["query_id"].to_pylist(), queries, found):
                near = near[near >= 0]
                far = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                answers = sorted((d, i) for d, place in zip(far.tolist(), near.tolist()) for i in ids[place] if i != query)
                for distance, vec_id in answers[:k]:
                    for name, value in zip(out, (query, vec_id, distance)):
                        out[name].append(value)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    graphs = index.withColumn("block", _each(blocks))
    found = (graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
