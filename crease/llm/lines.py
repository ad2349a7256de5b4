"""Near-duplicate lines by MinHash.

A line's signature is the least values of its character shingles under many
hash functions.  A few of them make a band; lines that share a band are
compared by the exact Jaccard similarity of their shingles, and a union of the
links leaves one line of each component.  In a band of many lines, first two
of them are compared with all others.  Lines that this leaves apart meet again
by their rarest shingles, of which two similar lines always share one.
Signatures, equal bands and similarities are found with numpy over Arrow data,
all else with joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import sorted_distinct, text_blocks, written
from crease.llm.graph import connected
from crease.llm.jaccard import leading_ngrams, verified_links

# Characters of a shingle.
SHINGLE = 5
# Bands of a line and hashes of a band.  Two lines that are 80 % alike share no
# band with a probability of (1 - 0.8 ** 6) ** 32, one in 16,000.
BANDS, BAND = 32, 6
# Lines that are all compared with each other where they meet.
FEW = 8
# Bands that are looked through at a time for equal ones, on average.
BANDS_OF_A_SHARE = 250_000
# Bytes of text whose signatures are in work at a time, so that they fit a cache.
SIGNED_AT_ONCE = 1 << 18

_FACTORS = np.random.default_rng(11).integers(0, 1 << 64, SHINGLE, dtype=np.uint64) | np.uint64(1)
_HASHES = np.random.default_rng(12).integers(0, 1 << 32, (BANDS, BAND), dtype=np.uint32) | np.uint32(1)


def _characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts of a block, and the bounds of each text in them."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    characters_before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return codes, characters_before[bounds]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _shingle_values(codes: np.ndarray, places: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit value for the ``width`` characters from each place on, or as many as its text has."""
    values = np.zeros(len(places), np.uint64)
    for k in range(width):
        at = places + k
        inside = at < ends
        values += (codes[np.where(inside, at, 0)].astype(np.uint64) + np.uint64(1)) * inside * _FACTORS[k]
    return _mixed(values)


def _whole_shingle_values(codes: np.ndarray) -> np.ndarray:
    """The same value for the SHINGLE characters from every place on, whatever text they are of."""
    numbers = codes.astype(np.uint64) + np.uint64(1)
    values = numbers * _FACTORS[0]
    for k in range(1, SHINGLE):
        values[:-k] += numbers[k:] * _FACTORS[k]
    return _mixed(values)


def _distinct(owners: np.ndarray, values: np.ndarray, count: int) -> tuple[np.ndarray, np.uint64]:
    """Sorted keys of the different values of each of ``count`` owners: the owner,
    then as much of the value as 64 bits hold.  Also returns how many bits that is."""
    bits = np.uint64(max(count, 2).bit_length())
    keys = owners.astype(np.uint64) << (np.uint64(64) - bits) | values >> bits
    return sorted_distinct(keys), np.uint64(64) - bits


def _line_shingles(codes: np.ndarray, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each line from ``first`` to ``end`` has, and their values
    one line after the other; a line shorter than a shingle is one of its own."""
    short = np.flatnonzero(end - first < SHINGLE)
    values[first[short]] = _shingle_values(codes, first[short], end[short], SHINGLE)
    counts = np.maximum(end - first - SHINGLE + 1, 1)
    return counts, values[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]


def line_bands(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hashes of the bands of each line of a block, a row for each line."""
    codes, begins = _characters(data, bounds)
    counts, values = _line_shingles(codes, _whole_shingle_values(codes), begins[:-1], begins[1:])
    values, firsts = (values >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
    bands, hashed = np.empty((len(counts), BANDS), np.uint64), np.empty_like(values)
    for number, factors in enumerate(_HASHES):
        band = np.full(len(counts), number + 1, np.uint64)
        for factor in factors:
            np.multiply(values, factor, out=hashed)
            band = _mixed(band * _FACTORS[0] + np.minimum.reduceat(hashed, firsts))
        bands[:, number] = band
    return bands


def alike(data: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Whether the two lines of each text, parted by a line break, reach the
    Jaccard similarity; a line shorter than a shingle is one of its own."""
    codes, begins = _characters(data, bounds)
    breaks = np.flatnonzero(codes == 10)
    values = _whole_shingle_values(codes)
    sides = []
    for first, end in ((begins[:-1], breaks), (breaks + 1, begins[1:])):
        counts, shingles = _line_shingles(codes, values, first, end)
        keys, bits = _distinct(np.repeat(np.arange(len(counts)), counts), shingles, len(counts))
        sides.append(keys)
    both = np.sort(np.concatenate(sides), kind="stable")
    common = both[1:][both[1:] == both[:-1]]
    left, right, common = (np.bincount((keys >> bits).astype(np.int64), minlength=len(breaks)) for keys in (*sides, common))
    return common * 100 >= percent * (left + right - common)


def _banded(lines: DataFrame, shares: int) -> DataFrame:
    """Bands of all lines, dealt to ``shares`` by their value.

    What one batch gives to a share is one row: the upper half of each band, and
    the line that has it, packed in bytes.  A row for each band would take twice
    the space."""
    def bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [(rows.column(0).to_numpy(), line_bands(data, bounds).ravel())
                      for rows, data, bounds in text_blocks([batch], "content", SIGNED_AT_ONCE)]
            if not blocks:
                continue
            ids, values = np.repeat(np.concatenate([b[0] for b in blocks]), BANDS), np.concatenate([b[1] for b in blocks])
            share = (values % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            found, firsts = np.unique(share[order], return_index=True)
            upper = np.split((values[order] >> np.uint64(32)).astype(np.uint32), firsts[1:])
            yield pa.RecordBatch.from_pydict({
                "share": found, "bands": pa.array([x.tobytes() for x in upper], pa.binary()),
                "lines": pa.array([x.tobytes() for x in np.split(ids[order], firsts[1:])], pa.binary())})

    return lines.select("line_id", "content").mapInArrow(bands, "share long, bands binary, lines binary")


def _sharing_a_band(lines: DataFrame) -> DataFrame:
    """Groups of different lines that share a band, each as its ``lines`` in order.

    Bands that differ may be taken for one in rare cases; links are verified anyway."""
    def groups(table: pa.Table) -> pa.Table:
        bands, ids = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("bands", np.uint32), ("lines", np.int64)))
        order = np.lexsort((ids, bands))
        bands, ids = bands[order], ids[order]
        new_band = np.append(True, bands[1:] != bands[:-1])
        different = new_band | np.append(True, ids[1:] != ids[:-1])
        ids, firsts = ids[different], np.flatnonzero(new_band[different])
        sizes = np.diff(np.append(firsts, len(ids)))
        ids, sizes = ids[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        return pa.table({"lines": pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), ids).cast(pa.list_(pa.int64()))})

    shares = lines.count() * BANDS // BANDS_OF_A_SHARE + 1
    return _banded(lines, shares).groupBy("share").applyInArrow(groups, "lines array<long>").distinct()


def _shingle_sets(lines: DataFrame) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, "content", SIGNED_AT_ONCE):
            codes, begins = _characters(data, bounds)
            counts, values = _line_shingles(codes, _whole_shingle_values(codes), begins[:-1], begins[1:])
            found = [sorted_distinct(x).view(np.int64) for x in np.split(values, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_pydict({"class": rows.column(0), "ngrams": pa.array(found, pa.list_(pa.int64()))})

    return lines.select("line_id", "content").mapInArrow(sets, "class long, ngrams array<long>")


def _pairs_of_few(groups: DataFrame) -> DataFrame:
    """All pairs of the lines of each group of few; ``lines`` are in order."""
    return (groups.where(F.size("lines") <= FEW).select("lines", F.posexplode("lines").alias("place", "a"))
            .select("a", F.explode(F.slice("lines", F.col("place") + 2, FEW)).alias("b")).distinct())


def _linked(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose lines reach the similarity."""
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, "both"):
            yield rows.select(["a", "b"]).filter(pa.array(alike(data, bounds, percent)))

    one, other = (lines.select(F.col("line_id").alias(name), F.col("content").alias(f"line_{name}")) for name in "ab")
    return (written(pairs, "line-pairs").join(one, "a").join(other, "b")
            .select("a", "b", F.concat_ws("\n", "line_a", "line_b").alias("both")).mapInArrow(links, "a long, b long"))


def _links_left(crowds: DataFrame, components: DataFrame, lines: DataFrame, percent: int) -> DataFrame | None:
    """Links between lines of one crowd that are in different components so far."""
    members = (crowds.select(F.monotonically_increasing_id().alias("crowd"), F.explode("lines").alias("node"))
               .join(components, "node", "left").select("crowd", "node", F.coalesce("component", "node").alias("component")))
    members = written(members, "line-crowds")
    apart = members.groupBy("crowd").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = written(members.join(apart, "crowd").select(F.col("node").alias("line_id"), "component").distinct(), "lines-apart")
    if apart.isEmpty():
        return None
    sets = written(_shingle_sets(lines.join(apart, "line_id")), "line-sets")
    groups = (leading_ngrams(sets, percent).join(apart.withColumnRenamed("line_id", "class"), "class").groupBy("ngram")
              .agg(F.sort_array(F.collect_list("class")).alias("lines"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low != high").select("lines").distinct())
    groups = written(groups, "line-groups")
    many = groups.where(F.size("lines") > FEW).select(F.monotonically_increasing_id().alias("group"), F.explode("lines").alias("class"))
    return _linked(_pairs_of_few(groups), lines, percent).unionByName(verified_links(written(many, "line-many").join(sets, "class"), percent))


def near_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Say for every line of ``docs`` (``doc_id``, ``text``) whether it stays.

    Lines whose shingles have a Jaccard similarity of ``percent`` or more,
    directly or over others, are one component; its first line by document and
    place stays.  Returns ``doc_id``, ``line`` (from 0), ``component`` and
    ``kept``.  Blank lines stay and have no component.  Equal lines are
    compared once.  A null text has no lines; a null id counts as the first.
    Further columns play no part; an empty table gives an empty result.
    Every link is verified.  Lines that are 80 % alike are missed with a
    probability of one in 16,000, more similar ones with a far lower one.
    """
    every = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    blank = F.trim("content") == ""
    line_id = F.when(~blank, F.xxhash64("content"))
    places = written(every.select("doc_id", "line", line_id.alias("line_id")), "line-places")
    different = written(every.where(~blank).select("content").distinct().withColumn("line_id", F.xxhash64("content")),
                        "lines-different")

    groups = written(_sharing_a_band(different), "line-bands")
    crowds = groups.where(F.size("lines") > FEW)
    hubs = (crowds.select("lines", F.explode("lines").alias("line_id"))
            .select("line_id", F.explode(F.array(F.element_at("lines", 1), F.element_at("lines", -1))).alias("hub"))
            .where("line_id != hub").select(F.least("line_id", "hub").alias("a"), F.greatest("line_id", "hub").alias("b")))
    links = written(_linked(_pairs_of_few(groups).unionByName(hubs).distinct(), different, percent), "line-links")
    components = written(connected(links), "line-components")
    left = _links_left(crowds, components, different, percent)
    if left is not None:
        known = components.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected(written(known.unionByName(left), "line-links"))

    members = places.join(components, F.col("line_id") == F.col("node"), "left").select(
        "doc_id", "line", F.coalesce("component", "line_id").alias("component"))
    members = members.withColumn("row", F.monotonically_increasing_id())
    members = written(members, "line-members")
    firsts = written(members.where("component IS NOT NULL").groupBy("component")
                     .agg(F.min(F.struct("doc_id", "line", "row")).alias("first")), "line-firsts")
    return members.join(firsts, "component", "left").select(
        "doc_id", "line", "component", F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"))
