"""Near duplicates by an exact Jaccard join of word n-grams.

The n-grams of all texts have one global order, which is cut into fragments.
The first fragment alone rules out nearly all documents: one that holds too
many n-grams there which no other document has cannot reach the similarity
with any.  What is left is gathered into groups that share rare n-grams.  Each
fragment of a group is counted by itself, in whatever task it falls to, and the
partial overlaps are then summed per pair.  Only links that connect something
leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import row_key, rows_chosen, rows_sifted, sorted_distinct, text_blocks, written
from crease.llm.graph import connected

# Sets and n-grams that one side of a comparison in a task holds on average;
# a larger group is compared in pairs of such blocks.
BLOCK_SETS = 512
BLOCK_NGRAMS = 1_000_000
# Text that is hashed at a time; each of its bytes takes up to fifty in between.
HASHED_BYTES = 1 << 20
# Fragments of the n-gram order, as a power of two, whose overlaps are counted apart.
FRAGMENT_BITS = 2
# N-grams of a fragment that one matrix holds.
MATRIX_NGRAMS = 4096

_random = np.random.default_rng(7)
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for each word, A-Z lower-cased, and each text's first word."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    letter = (data != 32) & ((data < 9) | (data > 13))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = letter[begins]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    values = _BYTE_VALUES[data] * _powers(_BASE, len(data) - 1) * letter
    words = np.add.reduceat(values, starts) * _powers(_BASE_INVERSE, len(data) - 1)[starts]
    return _mixed(words), np.searchsorted(starts, bounds)


def ngram_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The set of word n-grams of each text, as sorted 64-bit values.

    A text of fewer words has its whole sequence as the only one; a text
    without words has none."""
    words, firsts = word_hashes(data, bounds)
    joined = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        joined += words[k:k + len(joined)] * _FACTORS[k]
    joined = _mixed(joined)
    for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
        if b - a >= n:
            yield sorted_distinct(joined[a:b - n + 1])
        elif b > a:
            yield _mixed((words[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + _FACTORS[n + b - a])
        else:
            yield np.zeros(0, np.uint64)


def least_overlap(size: Column, percent: int) -> Column:
    """N-grams that a set of this size shares with any partner at least."""
    return F.ceil(size * percent / 100)


def _set_table(docs: DataFrame, n: int) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, limit=HASHED_BYTES):
            sizes, digests = [], []
            for values in ngram_sets(data, bounds, n):
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(digests, pa.binary())], ["doc_id", "row_key", "size", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(
        sets, f"doc_id {kind}, row_key long, size long, digest binary")


def _first_fragment(docs: DataFrame, n: int, share: float) -> DataFrame:
    """N-grams of the first ``share`` of the order, with the start of their set's digest."""
    def fragment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint64(int(share * (1 << 64)))
        for _, data, bounds in text_blocks(batches, limit=HASHED_BYTES):
            parts, owners = [], []
            for values in ngram_sets(data, bounds, n):
                part = values[:np.searchsorted(values, end)]
                owner = hashlib.blake2b(values.tobytes(), digest_size=16).digest()[:8]
                parts.append(part)
                owners.append(np.full(len(part), int.from_bytes(owner, "big", signed=True)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)),
                                              pa.array(np.concatenate(owners))], ["ngram", "owner"])

    return docs.select("text").mapInArrow(fragment, "ngram long, owner long")


def _full_sets(texts: DataFrame, n: int) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, limit=HASHED_BYTES):
            found = [values.view(np.int64) for values in ngram_sets(data, bounds, n)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["class", "ngrams"])

    return texts.mapInArrow(sets, "class long, ngrams array<long>")


def _spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect all that ``linked`` does, without those that close a ring."""
    a, b = [], []
    rows_left, columns_left = np.ones(len(left), bool), np.ones(len(right), bool)
    for seed in range(len(left)):
        waiting = [seed] if rows_left[seed] else []
        rows_left[seed] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & columns_left):
                columns_left[column] = False
                a.append(left[row]), b.append(right[column])
                more = np.flatnonzero(linked[:, column] & rows_left)
                rows_left[more] = False
                a.extend(left[more]), b.extend([right[column]] * len(more))
                waiting.extend(more.tolist())
    return a, b


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of each pair of sets, as a matrix."""
    order = sorted_distinct(np.concatenate(left))
    order = order[np.isin(order, np.concatenate(right), assume_unique=False)]
    total = np.zeros((len(left), len(right)), np.float32)

    def incidence(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owners, values = np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)
        places = np.minimum(np.searchsorted(order, values), len(order) - 1)
        shared = order[places] == values
        by_place = np.argsort(places[shared], kind="stable")
        return owners[shared][by_place], places[shared][by_place]

    if len(order) == 0:
        return total
    sides = [incidence(left), incidence(right)]
    for start in range(0, len(order), MATRIX_NGRAMS):
        matrices = []
        for (owners, places), count in zip(sides, total.shape):
            a, b = np.searchsorted(places, [start, start + MATRIX_NGRAMS])
            matrix = np.zeros((count, MATRIX_NGRAMS), np.float32)
            matrix[owners[a:b], places[a:b] - start] = 1
            matrices.append(matrix)
        total += matrices[0] @ matrices[1].T
    return total


def _partial_overlaps(candidates: DataFrame) -> DataFrame:
    """Overlaps of all sets of two blocks of a group in one fragment of the order.

    Every set is in every fragment, if only with no n-grams, so the matrices of two
    blocks have the same rows and columns in all: ``left`` and ``right``."""
    sizes = candidates.groupBy("group").agg(F.count("*").alias("sets"), F.sum(F.size("ngrams")).alias("all_ngrams"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("all_ngrams") / BLOCK_NGRAMS))
    sizes = written(sizes.where("sets > 1").select("group", blocks.cast("int").alias("blocks")), "jaccard-groups")
    placed = (candidates.join(sizes, "group").withColumn("size", F.size("ngrams").cast("long"))
              .withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
              .withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))))
              .withColumn("ngrams", F.filter("ngrams", lambda x: F.shiftrightunsigned(x, 64 - FRAGMENT_BITS) == F.col("fragment")))
              .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "partner")).withColumn("high", F.greatest("own", "partner"))
              .select("group", "low", "high", "fragment", "own", "class", "size", "ngrams"))
    numbers = pa.list_(pa.int64())
    columns = pa.schema([("group", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("left", numbers), ("right", numbers),
                         ("left_sizes", numbers), ("right_sizes", numbers), ("common", pa.binary())])

    def count(table: pa.Table) -> pa.Table:
        own, classes, sizes = (table[name].to_numpy() for name in ("own", "class", "size"))
        pair = [table[name][0].as_py() for name in ("group", "low", "high")]
        order = np.argsort(classes)
        a, b = (order[own[order] == block] for block in pair[1:])
        if len(a) == 0 or len(b) == 0:
            return columns.empty_table()
        sets = [x.values.to_numpy() for x in table["ngrams"]]
        common = _overlaps([sets[i] for i in a], [sets[i] for i in b]).astype(np.int32)
        row = [*pair, classes[a], classes[b], sizes[a], sizes[b], common.tobytes()]
        return pa.Table.from_arrays([pa.array([x], kind) for x, kind in zip(row, columns.types)], schema=columns)

    return placed.groupBy("group", "low", "high", "fragment").applyInArrow(
        count, "group long, low int, high int, left array<long>, right array<long>, "
               "left_sizes array<long>, right_sizes array<long>, common binary")


def verified_links(candidates: DataFrame, percent: int) -> DataFrame:
    """Links among ``candidates`` (``group``, ``class``, ``ngrams``) that reach the similarity."""
    def link(table: pa.Table) -> pa.Table:
        left, right, left_sizes, right_sizes = (table[name][0].values.to_numpy()
                                                for name in ("left", "right", "left_sizes", "right_sizes"))
        common = np.zeros(len(left) * len(right), np.int64)
        for part in table["common"]:
            common += np.frombuffer(part.as_buffer(), np.int32)
        common = common.reshape(len(left), len(right))
        linked = 100 * common >= percent * (left_sizes[:, None] + right_sizes[None, :] - common)
        a, b = _spanning_links(linked, left, right)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (_partial_overlaps(candidates).groupBy("group", "low", "high")
            .applyInArrow(link, "a long, b long").where("a != b"))


def leading_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """The first n-grams of each of ``sets`` (``class``, ``ngrams``), rarest first:
    so many that two similar sets share one.  Those of one set alone are left out."""
    ngrams = sets.select("class", F.explode("ngrams").alias("ngram"))
    counts = written(ngrams.groupBy("ngram").agg(F.count("*").alias("holders")).where("holders > 1"), "jaccard-counts")
    size = F.size("ngrams")
    shared = (ngrams.join(counts, "ngram").groupBy("class")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "ngram"))).alias("shared")))
    leading = size - least_overlap(size, percent) + 1 - (size - F.size("shared"))
    return (sets.join(shared, "class").where(leading > 0)
            .select("class", F.explode(F.slice("shared", F.lit(1), leading.cast("int"))).alias("key"))
            .select("class", "key.ngram"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose word n-gram sets
    have a Jaccard similarity of ``percent`` or more, directly or over others.

    Words are split at white space and A-Z count as a-z.  Returns one row per
    row: ``doc_id``, ``row_key``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id of its group) and ``kept`` (true for one row
    of each group).  Texts without words, null ones included, link with
    nothing.  Texts with equal sets are compared once.  A null id counts as the
    largest.  Further columns play no part; an empty table gives an empty
    result.  No link is left out: every rule that skips a comparison proves
    that it cannot reach the similarity.
    """
    rows = written(_set_table(docs, n).withColumn("row", F.monotonically_increasing_id()), "jaccard-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "row_key")).alias("first")
    classes = written(rows.where("size > 0").groupBy("digest", "size").agg(first)
                      .withColumn("class", F.monotonically_increasing_id()), "jaccard-classes")

    # N-grams that only one set has, in the first fragment of the order.
    spare = F.col("size") - least_overlap(F.col("size"), percent)
    single = (_first_fragment(docs, n, min(1.0, 1.5 * (1 - percent / 100)))
              .groupBy("ngram").agg(F.min("owner").alias("owner"), F.max("owner").alias("other")).where("owner = other")
              .groupBy("owner").agg(F.count("*").alias("single")))
    owner = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    able = written(classes.withColumn("owner", owner).join(single, "owner", "left")
                   .where(F.coalesce("single", F.lit(0)) <= spare)
                   .select("class", "first.doc_id", "first.row_key"), "jaccard-able")
    sets = rows_chosen(rows_sifted(docs.select("doc_id", "text"), able), able).select("choice.class", "row.text")
    sets = written(_full_sets(sets, n).dropDuplicates(["class"]), "jaccard-sets")

    keys = written(leading_ngrams(sets, percent), "jaccard-keys")
    hubs = written(keys.groupBy("ngram").agg(F.min("class").alias("hub")), "jaccard-hubs")
    groups = connected(keys.join(hubs, "ngram").select(F.col("class").alias("a"), F.col("hub").alias("b")).where("a != b"))
    candidates = sets.join(groups.select(F.col("node").alias("class"), F.col("component").alias("group")), "class")

    links = connected(written(verified_links(candidates, percent), "jaccard-links"))
    members = classes.join(links, F.col("class") == F.col("node"), "left").select(
        "digest", "first", F.coalesce("component", "class").alias("component"))
    leaders = written(members.groupBy("component").agg(F.min("first").alias("leader")), "jaccard-leaders")
    members = written(members.join(leaders, "component").select("digest", "leader"), "jaccard-members")
    return rows.join(members, "digest", "left").select(
        "doc_id", "row_key", F.col("size").alias("n_shingles"),
        F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        F.coalesce(F.col("leader.row") == F.col("row"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, columns as they are."""
    kept = near_duplicates(docs, n, percent).where("kept").groupBy("doc_id", "row_key").agg(F.count("*").alias("times"))
    once = rows_chosen(docs, kept).groupBy("choice").agg(F.first("row").alias("row"))
    return once.select("row", F.explode(F.sequence(F.lit(1), F.col("choice.times")))).select("row.*")
