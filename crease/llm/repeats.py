"""Find and remove byte strings that occur more than once, with suffix arrays.

Every string of LENGTH bytes contains one anchor: the place where the hash of
the next bytes is least.  Equal strings have equal anchors at the same offset,
so only surroundings of anchors that occur twice can hold a repeat.  These,
each different one once, are dealt to shards by anchor; each shard sorts its
suffixes by repeated refinement (Larsson-Sadakane) down to LENGTH bytes, where
suffixes of one rank are equal strings.  No repeat lies across two shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import text_blocks, written

# Bytes that an anchor's hash covers.
ANCHOR = 64
# Bytes of surroundings that a shard holds on average.
SHARD_BYTES = 1 << 20
# Places or spans (4 to 16 bytes each) that are sent to every executor, which
# leaves the texts where they are; more of them are joined by shuffle.
BROADCAST_PLACES = 8_000_000
# Bytes of text in work at a time.
BYTES_AT_ONCE = 1 << 20

_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)


def text_id() -> Column:
    """Key of a text's whole content."""
    return F.xxhash64("text")


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text: hash and place of each anchor, and the first and last start of
    the strings of ``length`` bytes that have it."""
    rolling = _BYTE_VALUES[data]
    step = 1
    while step < ANCHOR:
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint64(step))
        step *= 2
    rolling = (rolling ^ (rolling >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    rolling ^= rolling >> np.uint64(29)
    hashes = rolling[ANCHOR - 1:]
    # The least hash of the next places, the last place first among equals.
    low = np.uint64((1 << 32) - 1)
    least = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    span, covered = length - ANCHOR + 1, 1
    while covered * 2 <= span:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < span:
        least = np.minimum(least[:covered - span], least[span - covered:])
    places = (low - (least & low)).astype(np.int64)
    none = np.zeros(0, np.int64)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin < length:
            yield none.view(np.uint64), none, none, none
            continue
        own = places[begin:end - length + 1]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        last = np.concatenate((first[1:], [len(own)])) - 1
        yield hashes[own[first]], own[first] - begin, first, last


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, limit=BYTES_AT_ONCE):
            if len(data) < length:
                continue
            found = list(anchors(data, bounds, length))
            ids = np.repeat(rows.column(0).to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[0] for f in found]).view(np.int64)), pa.array(ids),
                 pa.array(np.concatenate([f[1] for f in found]).astype(np.int32))], ["anchor", "text_id", "place"])

    return docs.select(text_id().alias("text_id"), "text").mapInArrow(find, "anchor long, text_id long, place int")


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """The strings around the anchors at ``places`` of each text."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, limit=BYTES_AT_ONCE):
            whole, columns = data.tobytes(), ([], [], [], [], [])
            for number, (hashes, places, first, last) in enumerate(anchors(data, bounds, length)):
                wanted = np.isin(places, rows.column(2)[number].values.to_numpy())
                begin = int(bounds[number])
                for h, place, a, b in zip(*(x[wanted].tolist() for x in (hashes.view(np.int64), places, first, last))):
                    around = whole[begin + a:begin + b + length]
                    offset = (place - a).to_bytes(4, "big")
                    key = int.from_bytes(hashlib.blake2b(around + offset, digest_size=8).digest(), "big", signed=True)
                    for column, value in zip(columns, (h, key, around, rows.column(0)[number].as_py(), a)):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["anchor", "around_id", "around", "text_id", "start"])

    return texts.mapInArrow(cut, "anchor long, around_id long, around binary, text_id long, start int")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix by its first ``length`` bytes (8 or more); equal
    strings share a rank.  Ranks of suffixes that are shorter mean nothing.

    Each round sorts only suffixes that are not yet alone in their rank."""
    words = np.ndarray(max(len(data) - 7, 0), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(words, kind="stable")
    depth = 8
    ranks = np.zeros(len(data), np.int64)

    def number(order: np.ndarray, changes: np.ndarray, base: np.ndarray | int = 0) -> np.ndarray:
        places = np.flatnonzero(changes)
        return np.repeat(places, np.diff(np.append(places, len(order))))

    if len(words):
        sorted_words = words[order]
        ranks[order] = number(order, np.concatenate(([True], sorted_words[1:] != sorted_words[:-1])))
    while depth < length:
        ahead = min(depth, length - depth)
        size = np.bincount(ranks[:len(words)], minlength=len(data))
        open_ = np.flatnonzero(size[ranks[:len(words)]] > 1)
        if len(open_) == 0:
            break
        after = ranks[np.minimum(open_ + ahead, len(data) - 1)]
        keys = ranks[open_] * (len(data) + 1) + after
        order = np.argsort(keys, kind="stable")
        keys, open_ = keys[order], open_[order]
        groups = keys // (len(data) + 1)
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        first_of_group = np.concatenate(([True], groups[1:] != groups[:-1]))
        start = number(open_, first_of_group)
        updated = ranks.copy()
        updated[open_] = groups + number(open_, new) - start
        ranks, depth = updated, depth + ahead
    return ranks


def _repeated_parts(around: DataFrame, length: int) -> DataFrame:
    """Parts of each surrounding covered by strings that another one holds too."""
    def sort_suffixes(table: pa.Table) -> pa.Table:
        texts = table["around"].to_pylist()
        bounds = np.cumsum([0, *map(len, texts)])
        ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds, bounds[1:])])
        often = np.bincount(ranks[starts], minlength=len(ranks))[ranks[starts]] > 1
        hits = starts[often]
        owner = np.searchsorted(bounds, hits, side="right") - 1
        # Starts next to each other in one surrounding make one part.
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits) > 1) | (np.diff(owner) > 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hits))[:len(first)] - 1
        own = owner[first]
        return pa.table({"anchor": table["anchor"].take(pa.array(own)), "around_id": table["around_id"].take(pa.array(own)),
                         "a": pa.array(hits[first] - bounds[own], pa.int32()),
                         "b": pa.array(hits[last] - bounds[own] + length, pa.int32())})

    size = around.agg(F.sum(F.length("around"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1))
    return (around.withColumn("shard", shard).groupBy("shard")
            .applyInArrow(sort_suffixes, "anchor long, around_id long, a int, b int"))


def _merged(parts: Column) -> Column:
    """Sorted parts with those that touch or overlap made one."""
    def add(runs: Column, part: Column) -> Column:
        last = F.element_at(runs, -1)
        joined = F.struct(last["a"].alias("a"), F.greatest(last["b"], part["b"]).alias("b"))
        return (F.when(part["a"] > last["b"], F.concat(runs, F.array(part)))
                .otherwise(F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(joined))))

    return F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.slice(parts, 1, 1), add)


def _beside(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``found`` (``text_id`` and an array) to the documents by text."""
    places = found.agg(F.sum(F.size(found.columns[1]) + 2)).first()[0] or 0
    found = F.broadcast(found) if places <= BROADCAST_PLACES else found
    return docs.join(found, "text_id", how)


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``docs`` (``doc_id``, ``text``) that lies in a string
    of ``length`` bytes which also starts anywhere else, in any document.

    Returns one row per row: ``doc_id``, ``kept`` (the bytes that are left, which
    may end inside a character), ``n_bytes`` and ``spans`` (start and end of each
    removed run).  Texts count as UTF-8 bytes, a null text as empty; matches
    never cross documents; repeated rows repeat each other.  Further columns
    play no part; an empty table gives an empty result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", text_id())
    long = docs.where(F.octet_length("text") >= length)
    copied = (long.groupBy("text_id", F.xxhash64(F.lit(1), "text").alias("check")).agg(F.count("*").alias("copies"))
              .where("copies > 1").select("text_id").distinct())

    table = _anchor_table(docs, length)
    again = written(table.groupBy("anchor").agg(
        F.min("text_id").alias("a"), F.max("text_id").alias("b"), F.min("place").alias("c"), F.max("place").alias("d"))
        .where("a != b OR c != d").select("anchor"), "repeats-anchors")
    places = written(table.join(again, "anchor").groupBy("text_id").agg(F.collect_set("place").alias("places")),
                     "repeats-places")
    texts = _beside(long.select("text_id", "text"), places, "inner").select("text_id", "text", "places")
    around = written(_surroundings(texts, length), "repeats-around")

    # Surroundings that two places share are repeated as a whole.
    different = written(around.groupBy("anchor", "around_id", "around").agg(
        F.min("text_id").alias("a"), F.max("text_id").alias("b"), F.min("start").alias("c"), F.max("start").alias("d")),
        "repeats-different")
    shared = different.where("a != b OR c != d").select(
        "anchor", "around_id", F.lit(0).alias("a"), F.length("around").alias("b"))
    parts = written(shared.unionByName(_repeated_parts(different.select("anchor", "around_id", "around"), length)),
                    "repeats-parts")
    part = F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))
    spans = (around.select("anchor", "around_id", "text_id", "start").join(parts, ["anchor", "around_id"])
             .select("text_id", part.alias("part"))
             .unionByName(copied.select("text_id", F.struct(F.lit(0).alias("a"), F.lit((1 << 31) - 1).alias("b")).alias("part")))
             .groupBy("text_id").agg(F.sort_array(F.collect_set("part")).alias("parts")))
    spans = written(spans.select("text_id", _merged(F.col("parts")).alias("parts")), "repeats-spans")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, limit=BYTES_AT_ONCE):
            kept, spans = [], []
            for number, (begin, end) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                text, runs = data[begin:end].tobytes(), []
                for part in rows.column(2)[number].as_py() or []:
                    a, b = part["a"], min(part["b"], len(text))
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(b, runs[-1][1])
                    else:
                        runs.append([a, b])
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(kept, pa.binary()), pa.array(np.diff(bounds)),
                                              pa.array(spans, kind)], ["doc_id", "kept", "n_bytes", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _beside(docs, spans, "left").select("doc_id", "text", "parts").mapInArrow(
        remove, f"doc_id {kind}, kept binary, n_bytes long, spans array<struct<start:int,end:int>>")
