"""Helpers the operators share: written stages, row keys and byte views of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import new_run_dir

# Bytes of text that a task looks at in one go; longer texts come alone.
BLOCK_BYTES = 4 << 20

# Bits of a bitmap, as a power of two as Spark has it, and how many bits a key gets on
# average.  All bitmaps together take 8 MB at most.
BITMAP_BITS = 15
BITS_FOR_A_KEY = 16
MOST_BITMAPS = 2048

# White space that separates words: space and the control characters 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table written to the shared folder: it cuts the lineage, and
    its rows stay as they are when executors are lost."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Key of a document row by its id and whole text, to find the row again."""
    return F.xxhash64("doc_id", "text")


def rows_chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose (``doc_id``, ``row_key``) is in ``chosen``, once
    each, with the further columns of ``chosen`` in the struct ``choice``.

    The choices are written first, so Spark knows their size: below its
    broadcast threshold they go to the texts, above it both sides are shuffled."""
    chosen = written(chosen, "choices")
    left = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    right = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("row_key").alias("chosen_key"),
                          F.struct("*").alias("choice"))
    found = left.join(right, (F.col("row_key") == F.col("chosen_key"))
                      & F.col("row.doc_id").eqNullSafe(F.col("chosen_id")))
    return found.select("row", "choice")


def rows_sifted(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``row_key`` is not in ``chosen``; no chosen row is lost.

    Each chosen key sets one bit of a few bitmaps, which go to the texts.  Where few
    rows are chosen, a join by key then moves few texts.  Above the greatest number
    of bitmaps more rows pass."""
    count = min(MOST_BITMAPS, chosen.count() * BITS_FOR_A_KEY // (1 << BITMAP_BITS) + 1)
    bitmap, bit = F.pmod("row_key", F.lit(count)), F.shiftrightunsigned("row_key", 64 - BITMAP_BITS)
    bitmaps = chosen.select(bitmap.alias("bitmap"), bit.alias("bit")).groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("row_key")).withColumns({"bitmap": bitmap, "bit": bit})
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return keyed.join(F.broadcast(bitmaps), "bitmap").where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("row.*")


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into blocks of about ``limit`` bytes of text.

    Yields the rows of a block, the UTF-8 bytes of all their texts, and the
    bounds of each text in these bytes.  A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = pc.fill_null(texts, pa.scalar("", texts.type)).cast(pa.large_string())
        _, offsets, data = texts.buffers()
        if len(texts) == 0:
            continue
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), raw[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last
    # The worker waits for further tasks; what this one freed goes back to the system.
    pa.default_memory_pool().release_unused()


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; for many random integers, several times
    faster than `np.unique`, which hashes them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
