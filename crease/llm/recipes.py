"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, each chunk gets an identifier,
and two texts are equal when their ordered identifier lists are.  A chunk's
bytes move once, to check that no two different chunks share an identifier;
from then on only the short lists move, however long the documents are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import row_key, rows_chosen, text_blocks, written

# Bytes of a chunk: none is cut shorter (but a text's last) or longer, and
# between the two a cut comes about every MEAN_CHUNK bytes.
SHORTEST_CHUNK = 512
MEAN_CHUNK = 2048
LONGEST_CHUNK = 16384
# Bytes before a place that decide whether it is a cut.
WINDOW = 32

_BYTE_VALUES = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def normalised(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of white space replaced by one space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    follows = np.zeros(len(data), bool)
    follows[1:] = space[:-1]
    starts = bounds[:-1]
    follows[starts[starts < len(data)]] = False
    keep = ~(space & follows)
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return np.where(space, np.uint8(32), data)[keep], kept[bounds]


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    """Where the chunks of each text end.  Equal texts get equal cuts."""
    rolling = _BYTE_VALUES[data]
    step = 1
    while step < WINDOW:
        shifted = rolling.copy()
        shifted[step:] += rolling[:-step] << np.uint32(step)
        rolling = shifted
        step *= 2
    places = np.flatnonzero(rolling < np.uint32((1 << 32) // MEAN_CHUNK)) + 1
    first = np.searchsorted(places, bounds[:-1], side="right")
    last = np.searchsorted(places, bounds[1:], side="left")
    ends = []
    for begin, end, a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first.tolist(), last.tolist()):
        cuts, at = [], begin
        for place in [*places[a:b].tolist(), end]:
            while place - at > LONGEST_CHUNK:
                at += LONGEST_CHUNK
                cuts.append(at)
            if place - at >= SHORTEST_CHUNK and place < end:
                at = place
                cuts.append(at)
        if at < end:
            cuts.append(end)
        ends.append(cuts)
    return ends


def _chunked(batches: Iterable[pa.RecordBatch], digest_bytes: int) -> Iterator[tuple]:
    for rows, data, bounds in text_blocks(batches):
        data, bounds = normalised(data, bounds)
        whole = data.tobytes()
        texts = []
        for begin, cuts in zip(bounds[:-1].tolist(), chunk_ends(data, bounds)):
            chunks = [whole[a:b] for a, b in zip([begin, *cuts], cuts)]
            texts.append([(hashlib.blake2b(c, digest_size=digest_bytes).digest(), c) for c in chunks])
        yield rows, whole, bounds.tolist(), texts


def chunk_table(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """Every different chunk of the texts with its identifier, once each."""
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, texts in _chunked(batches, digest_bytes):
            pairs = {pair for text in texts for pair in text}
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.binary()),
                                              pa.array([p[1] for p in pairs], pa.binary())], ["chunk_id", "chunk"])

    return docs.select("text").mapInArrow(chunks, "chunk_id binary, chunk binary").distinct()


def recipe_table(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """Per row: id, row key, SHA-256 of the normalised text and its recipe."""
    def recipes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, whole, bounds, texts in _chunked(batches, digest_bytes):
            digests = [hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
            lists = pa.array([[chunk_id for chunk_id, _ in text] for text in texts], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(digests, pa.string()), lists],
                                             ["doc_id", "row_key", "text_sha256", "recipe"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(
        recipes, f"doc_id {ids}, row_key long, text_sha256 string, recipe array<binary>")


def exact_duplicates(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """Find the rows of ``docs`` (``doc_id``, ``text``) whose texts are equal
    when every run of white space counts as one space.

    Returns one row per row of ``docs``: ``doc_id``, ``row_key``, ``keep_id``
    (smallest id of the group), ``group_size``, ``kept`` (true for one row of
    each group: the smallest id's, or one of its rows if it is repeated) and
    ``text_sha256``.  A null text counts as empty, a null id as the largest.
    Further columns play no part.  An empty table gives an empty result.

    Identifiers are verified: should two different chunks share one, all get
    identifiers of twice the length, until each stands for one content.
    """
    while not chunk_table(docs, digest_bytes).groupBy("chunk_id").count().where("count > 1").isEmpty():
        digest_bytes *= 2
    rows = written(recipe_table(docs, digest_bytes).withColumn("row", F.monotonically_increasing_id()), "recipes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    # Written apart from the join, so that Spark can split a text held by very many rows.
    groups = written(rows.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("group_size")), "recipe-groups")
    return rows.join(groups, "recipe").select(
        "doc_id", "row_key", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns as they are."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "row_key")
    found = rows_chosen(docs, kept)
    # Rows repeated with id and text share one choice; one of them stays.
    return found.groupBy("choice").agg(F.first("row").alias("row")).select("row.*")
