"""Toxicity of texts whose words may be disguised.

A disguised word is seen as a message through a noisy channel: letters written
as digits or signs, letters repeated, letters set apart.  All ways to read it
make a lattice, and the reading that a language model of characters finds most
likely (Viterbi) is scored in its place.  The score weighs words and word
beginnings by how much more often toxic texts hold them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import text_blocks

# Labelled rows that the weights are learnt from, at most.
TRAINING_ROWS = 20_000
# A feature counts, however rare, if so uneven a split between toxic and clean
# texts (twice the log likelihood ratio) is hardly chance, even among hundreds of
# thousands of features.
LEAST_EVIDENCE = 25.0
# Log odds that a text without any feature falls below the share of toxic texts,
# so that one weak feature does not decide.
WITHOUT_FEATURES = 3.0
# Lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
# Text that is looked at in one go.
READ_BYTES = 1 << 20
# Words that a task remembers before it starts anew.
REMEMBERED = 200_000

# Letters that digits and signs are written for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
# What it costs to read a sign as a letter, and to leave a repeated letter or a
# separator out, beside the language model's cost.
READ_COST, SKIP_COST = 1.0, 0.5

# Words that may be disguised: all with a digit, a sign or a doubled character,
# but for plain numbers and prices.
_DISGUISED = re.compile(r"[\W\d_]|(.)\1")
_NUMBER = re.compile(r"[$€+-]?[\d.,:/-]+[$€%+]?")
_SET_APART = re.compile(r"(?<!\S)[\w@$!|+](?:[ .*_-][\w@$!|+]){3,}(?!\S)")
_EDGES = " \t\n\r\v\f.,;:!?\"'()[]{}<>"

# Bytes as the language model sees them: 0 for what is no letter, a number for
# each of a-z, and 32 for the bytes of other letters.
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 32
_ALPHABET = 64


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts of ``docs``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_ALPHABET ** 3, np.int64)
        for _, data, _ in text_blocks(batches, limit=READ_BYTES):
            s = _SYMBOLS[data]
            total += np.bincount((s[:-2] * _ALPHABET + s[1:-1]) * _ALPHABET + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["symbols", "times"])

    counts = np.zeros(_ALPHABET ** 3)
    # At most one row for each three symbols comes back.
    for row in (docs.select("text").mapInArrow(count, "symbols long, times long")
                .groupBy("symbols").agg(F.sum("times").alias("times")).collect()):
        counts[row["symbols"]] = row["times"]
    return counts


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log likelihood of a symbol after two others."""
    table = counts.reshape(_ALPHABET, _ALPHABET, _ALPHABET) + 0.1
    return -np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def restored(word: str, costs: np.ndarray) -> str:
    """The likeliest reading of a lower-case word that may be disguised."""
    paths = {(0, 0): (0.0, "")}
    for character in word:
        readings = [(r, READ_COST) for r in READINGS.get(character, "")]
        if character.isalpha() or not readings and character.isdigit():
            readings.append((character, 0.0))
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            options = [(cost + extra + float(costs[a, b, s := int(_SYMBOLS[r.encode()[-1]])]), text + r, (b, s))
                       for r, extra in readings]
            if not readings or text.endswith(character) or text and text[-1] in READINGS.get(character, ""):
                options.append((cost + SKIP_COST, text, (a, b)))
            for total, read, state in options:
                if state not in step or total < step[state][0]:
                    step[state] = (total, read)
        paths = step
    return min((cost + float(costs[a, b, 0]), text) for (a, b), (cost, text) in paths.items())[1]


class WordReader:
    """Features of words, read through their disguise, and remembered."""

    def __init__(self, costs: np.ndarray, select: Callable[[list[str]], tuple[str, ...]]):
        self.costs, self.select = costs, select
        self.seen: dict[str, tuple[str, ...]] = {}

    def _read(self, word: str) -> tuple[str, ...]:
        # A "!" or "(" at an edge is punctuation or a letter.
        names: dict[str, None] = {}
        for plain in {word.strip(_EDGES), word.strip(_EDGES.replace("!", "").replace("(", ""))}:
            if _DISGUISED.search(plain) and not _NUMBER.fullmatch(plain):
                plain = restored(plain, self.costs)
            names.update(dict.fromkeys([plain, *(plain[:n] + "*" for n in BEGINNINGS if len(plain) >= n)]))
        return self.select(list(names))

    def features(self, text: str) -> set[str]:
        text = text.lower()
        words = set(text.split())
        words.update(re.sub(r"[ .*_-]", "", apart) for apart in _SET_APART.findall(text))
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        found: set[str] = set()
        for word in words:
            known = self.seen.get(word)
            if known is None:
                known = self.seen[word] = self._read(word)
            if known:
                found.update(known)
        return found


def learnt_weights(labelled: DataFrame, costs: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of features, and the score's start, from ``text`` and ``toxic`` (0 or 1).

    A feature counts once for all texts whose long words may be nearly the same
    (by MinHash), so that copies of one text do not make its words look toxic."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(costs, tuple)
        toxic, clean = Counter(), Counter()
        family, found = None, set()
        for rows, data, bounds in text_blocks(batches, limit=READ_BYTES):
            whole = data.tobytes()
            for a, b, *row in zip(bounds.tolist(), bounds[1:].tolist(), rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                if row != family:
                    family, found = row, set()
                new = reader.features(whole[a:b].decode()) - found
                found |= new
                (toxic if row[0] else clean).update(new)
        names = list(toxic)
        yield pa.RecordBatch.from_arrays([pa.array(names + [n for n in clean if n not in toxic], pa.string()),
                                          pa.array([toxic[n] for n in names] + [0] * len(clean.keys() - toxic.keys()), pa.int64()),
                                          pa.array([clean[n] for n in names] + [c for n, c in clean.items() if n not in toxic], pa.int64())],
                                         ["feature", "toxic", "clean"])

    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.length(w) >= 8)
    alike = F.coalesce(F.array_min(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    labelled = labelled.select("text", "toxic", alike.alias("alike")).cache()
    size = {row["toxic"]: row["families"] for row in
            labelled.groupBy("toxic").agg(F.countDistinct("alike").alias("families")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    weight = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / both * ((toxic + clean) / max(toxic, 1)))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both * ((toxic + clean) / max(clean, 1))))
                    .otherwise(0.0))
    families = labelled.repartition("alike").sortWithinPartitions("alike", "toxic")
    telling = (families.mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where("toxic > 0").withColumn("weight", weight).withColumn("evidence", evidence)
               .where((F.col("weight") > 2) & (F.col("evidence") >= LEAST_EVIDENCE)).collect())
    labelled.unpersist()
    start = math.log((toxic + 1) / (toxic + clean + 2)) - WITHOUT_FEATURES
    return {row["feature"]: row["weight"] for row in telling}, start


def toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic``) says which texts to learn from; at most
    ``training_rows`` of them are used, chosen by a hash of the id.  The
    language model is counted over all texts.  Returns every row and column of
    ``docs`` in the struct ``row``, with ``score`` (0 to 1) and ``hits`` (the
    words and beginnings that speak for it).  A null or empty text has no hits
    and the lowest score; without labels every text has.  Rows may repeat.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    costs = character_costs(character_counts(docs))
    weights, start = learnt_weights(docs.select("doc_id", "text").where("text IS NOT NULL")
                                    .join(F.broadcast(sample), "doc_id").select("text", "toxic"), costs)

    packed = docs.select(F.struct("*").alias("row"))
    place = docs.columns.index("text")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(costs, lambda names: tuple(n for n in names if n in weights))
        # The text is taken from the row, so that it is sent to the worker once.
        read = (pa.RecordBatch.from_arrays([b.column(0).field(place), b.column(0)], ["text", "row"]) for b in batches)
        for rows, data, bounds in text_blocks(read, limit=READ_BYTES):
            whole = data.tobytes()
            hits = [sorted(reader.features(whole[a:b].decode())) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            sums = [start + sum(weights[h] for h in found) for found in hits]
            yield pa.RecordBatch.from_arrays([rows.column(1), pa.array([1 / (1 + math.exp(-x)) for x in sums], pa.float64()),
                                              pa.array(hits, pa.list_(pa.string()))], ["row", "score", "hits"])

    return packed.mapInArrow(score, f"row {packed.schema['row'].dataType.simpleString()}, score double, hits array<string>")
