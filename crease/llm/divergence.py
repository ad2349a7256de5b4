"""How the vocabulary of each source differs within a language.

Texts are factored into chunks between white space.  Chunks are counted per
block of documents, each different chunk is cut into terms once, and its terms
are joined back to the counts.  Rare chunks keep the numbers of their
documents, so that a term whose chunks overlap in documents is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import text_blocks, written

# Terms are runs of letters; all characters beyond ASCII count as letters.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
# Text whose chunks are counted at a time.
BLOCK_BYTES = 32 << 20
# Probabilities are whole numbers of billionths.
SCALE = 1_000_000_000


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def _chunks(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, first_id: int, few: int) -> pa.RecordBatch | None:
    """Chunks of one block per language, with their counts per source."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    starts[begins] = inside[begins]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    if len(starts) == 0:
        return None
    offsets = np.append(0, np.cumsum(ends - starts + 1))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()

    # Documents are numbered by language and source: one sort of (chunk, document)
    # then puts a chunk's languages, sources and documents next to each other.
    langs, sources = (rows.column(i).dictionary_encode() for i in (0, 1))
    lang, source = langs.indices.to_numpy(), sources.indices.to_numpy()
    order = np.lexsort((source, lang))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    document = np.repeat(number, np.diff(np.searchsorted(starts, bounds)))
    held = np.sort(words.indices.to_numpy().astype(np.int64) * len(order) + document)
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    times = np.diff(np.append(first, len(held)))
    chunk, document = np.divmod(held[first], len(order))
    document = order[document]

    new_lang = np.append(True, (chunk[1:] != chunk[:-1]) | (lang[document][1:] != lang[document][:-1]))
    new_source = new_lang | np.append(True, source[document][1:] != source[document][:-1])
    row, part = np.flatnonzero(new_lang), np.flatnonzero(new_source)
    documents = np.diff(np.append(row, len(chunk)))
    parts = np.diff(np.append(np.searchsorted(part, row), len(part)))
    rare = documents < few
    # Rows of one language and source that follow each other take less space when shuffled.
    alike = pa.array(np.argsort(number[document[row]], kind="stable"))
    return pa.RecordBatch.from_arrays([
        langs.dictionary.take(pa.array(lang[document[row]])),
        words.dictionary.take(pa.array(chunk[row])).cast(pa.string()),
        pa.array(documents),
        _lists(pa.array(first_id + document[np.repeat(rare, documents)]), np.where(rare, documents, 0)),
        _lists(sources.dictionary.take(pa.array(source[document[part]])), parts),
        _lists(pa.array(np.add.reduceat(times, part)), parts),
    ], ["lang", "chunk", "documents", "ids", "sources", "times"]).take(alike)


def _counted_chunks(docs: DataFrame, few: int) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        for rows, data, bounds in text_blocks(batches, limit=BLOCK_BYTES):
            found = _chunks(rows, data, bounds, next_id, few)
            next_id += rows.num_rows
            if found is not None:
                yield found

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, chunk string, documents long, ids array<long>, sources array<string>, times array<long>")


def _occurrences(chunks: DataFrame, held: DataFrame, terms: DataFrame, least: int) -> DataFrame:
    """Counted chunks of each language with their terms that ``least`` of its
    documents hold; ``held`` are the documents of each chunk.

    The documents of a term's most frequent chunk are a lower bound, those of all
    its chunks together an upper one.  Only terms in between need their documents
    compared; all chunks of such a term are rare and list them."""
    bounds = written(held.join(terms, "chunk").groupBy("lang", "term")
                     .agg(F.max("documents").alias("low"), F.sum("documents").alias("high"))
                     .where(F.col("high") >= least), "divergence-bounds")
    possible = written(bounds.join(terms, "term").select("lang", "term", "chunk", "inside", (F.col("low") >= least).alias("sure")),
                       "divergence-possible")
    # The counts are moved once for both uses: comparing documents and adding up.
    met = written(chunks.drop("documents").join(possible, ["lang", "chunk"])
                  .select("lang", "term", "inside", "sure", F.when(~F.col("sure"), F.col("ids")).alias("ids"), "sources", "times"),
                  "divergence-met")
    unsure = met.where(~F.col("sure"))
    exact = written(unsure.select("lang", "term", F.explode("ids").alias("id")).distinct()
                    .groupBy("lang", "term").agg(F.count("*").alias("documents")).where(F.col("documents") >= least),
                    "divergence-exact")
    return met.where("sure").unionByName(unsure.join(exact, ["lang", "term"], "left_semi")).drop("sure", "ids")


def _share(times: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, exact for counts of any size."""
    wide = [F.lit(SCALE).cast("decimal(10,0)"), (times + 2).cast("decimal(20,0)"), (total + 2 * terms).cast("decimal(20,0)")]
    return F.call_function("div", wide[0] * wide[1], wide[2]) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def divergence(docs: DataFrame, top: int = 10, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    A language keeps the terms (runs of letters, A-Z lower-cased) that at least
    ``least`` of its documents hold.  Two distributions over them differ by the sum
    of (p - q)^2 / (p + q), in billionths.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: with part ``pair`` the difference to every
    other source of the language, with part ``term`` the ``top`` terms that the
    source has more of than its language, by what they add to the difference.

    Null texts, languages and sources count as empty.  Sources without kept terms
    differ by 0 or by the even share of every term; an empty table gives an empty
    result.  Repeated rows count each time, texts of any length are counted whole,
    and further columns play no part.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    chunks = written(_counted_chunks(docs, least), "divergence-chunks")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.translate("chunk", letters, letters.lower()), F.lit(TERM), F.lit(0))
    held = written(chunks.groupBy("lang", "chunk").agg(F.sum("documents").alias("documents")), "divergence-held")
    terms = written(held.select("chunk").distinct().select("chunk", F.explode(found).alias("term"))
                    .groupBy("chunk", "term").agg(F.count("*").alias("inside")), "divergence-factors")
    counts = written(_occurrences(chunks, held, terms, least)
                     .select("lang", "term", "inside", F.explode(F.arrays_zip("sources", "times")).alias("of"))
                     .groupBy("lang", F.col("of.sources").alias("source"), "term")
                     .agg(F.sum(F.col("of.times") * F.col("inside")).alias("times")), "divergence-counts")
    # Each kept term occurs somewhere.
    kept = written(counts.select("lang", "term").distinct(), "divergence-terms")

    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = written(docs.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
                     .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                             F.coalesce("total", F.lit(0)).alias("total")), "divergence-groups")
    shares = written(kept.join(groups, "lang").join(counts, ["lang", "source", "term"], "left")
                     .select("lang", "source", "term", "times",
                             _share(F.coalesce("times", F.lit(0)), F.col("total"), F.col("terms")).alias("p")), "divergence-shares")

    other = shares.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"))
    sums = (shares.select("lang", "term", "source", "p").join(other, ["lang", "term"]).where("source < other")
            .groupBy("lang", "source", "other").agg(F.sum(_difference(F.col("p"), F.col("q"))).alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang")
             .where("source != other").join(both, ["lang", "source", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))

    whole = (counts.groupBy("lang", "term").agg(F.sum("times").alias("times"))
             .join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
             .select("lang", "term", _share(F.col("times"), F.col("total"), F.col("terms")).alias("q")))
    marks = (shares.where("times > 0").join(whole, ["lang", "term"]).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _difference(F.col("p"), F.col("q")).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(marks)
