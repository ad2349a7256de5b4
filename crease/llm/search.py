"""Ranked lexical search, one term at a time with limited accumulators.

Each task indexes its documents block by block and scores every item there.
An item's terms are taken rarest first.  A document gets an accumulator when a
term finds it, until the terms left could not lift a new document to the score
that k documents already have; from then on only existing accumulators grow.
The scores are whole numbers, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import text_blocks

# Bytes of items that are searched for in one pass over the documents.
ITEM_BYTES = 8 << 20
# Bytes of text that are indexed at a time.
INDEX_BYTES = 8 << 20

# Bytes of terms (ASCII letters and digits, and all bytes of other characters)
# with A-Z lower-cased; other bytes become spaces.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(_TERM_BYTES).split()


def _collection(docs: DataFrame, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each of ``known``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(known) + 2, np.int64)
        for _, data, bounds in text_blocks(batches, limit=INDEX_BYTES):
            whole = data.tobytes().translate(_TERM_BYTES)
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                found = whole[a:b].split()
                holders[[known[t] for t in known.keys() & set(found)]] += 1
                holders[-2] += len(found) > 0
                holders[-1] += len(found)
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(holders[seen])], ["term", "holders"])

    total = np.zeros(len(known) + 2, np.int64)
    # At most one row for each term of the items comes back.
    for row in docs.select("text").mapInArrow(count, "term long, holders long").groupBy("term").agg(
            F.sum("holders").alias("holders")).collect():
        total[row["term"]] = row["holders"]
    return int(total[-2]), int(total[-1]), total[:-2]


class _Postings:
    """Which documents of a block hold each term, and what it adds to their scores."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, known: dict[bytes, int],
                 weights: np.ndarray, documents: int, all_terms: int):
        whole, rows = data.tobytes().translate(_TERM_BYTES), len(bounds) - 1
        lengths, places = np.zeros(rows, np.int64), []
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            found = whole[a:b].split()
            lengths[i] = len(found)
            places.append(np.array([t for t in map(known.get, found) if t is not None], np.int64) * rows + i)
        places, times = np.unique(np.concatenate(places), return_counts=True)
        terms, self.documents = np.divmod(places, rows)
        length = 50 + 50 * lengths * documents // max(all_terms, 1)
        self.gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[self.documents]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.starts[held])

    def scores(self, terms: np.ndarray, rows: int, k: int, reached: int) -> np.ndarray:
        """Scores for ``terms`` (rarest first).  Exact for every document that can be
        among the best ``k`` with more than the score ``reached`` before."""
        scores = np.zeros(rows, np.int64)
        left = np.cumsum(self.most[terms][::-1])[::-1]
        growing = True
        for term, bound in zip(terms.tolist(), left.tolist()):
            found = slice(self.starts[term], self.starts[term + 1])
            documents, gains = self.documents[found], self.gains[found]
            if growing and rows > k:
                reached = max(reached, int(np.partition(scores, rows - k)[rows - k]))
            if growing and bound < reached:
                growing = False
            if not growing:
                known = scores[documents] > 0
                documents, gains = documents[known], gains[known]
            scores[documents] += gains
        return scores


def _best(docs: DataFrame, items: list, k: int, kind: str) -> DataFrame:
    """The best ``k`` rows of each task for ``items`` (id and terms)."""
    known = {term: i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    documents, all_terms, holders = _collection(docs, known)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
    wanted = []
    for _, terms in items:
        places = np.array(sorted(known[t] for t in terms), np.int64)
        wanted.append(places[np.argsort(-weights[places], kind="stable")])
    names = pa.array([item for item, _ in items])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for rows, data, bounds in text_blocks(batches, limit=INDEX_BYTES):
            ids = rows.column(0).fill_null(_NO_ID).to_numpy()
            postings = _Postings(data, bounds, known, weights, documents, all_terms)
            for i, terms in enumerate(wanted):
                reached = int(best[i][0][-1]) if len(best[i][0]) == k else 0
                scores = postings.scores(terms, len(ids), k, reached)
                found = np.flatnonzero(scores >= max(reached, 1))
                if len(found):
                    both = [np.concatenate(x) for x in zip(best[i], (scores[found], ids[found]))]
                    order = np.lexsort((both[1], -both[0]))[:k]
                    best[i] = both[0][order], both[1][order]
        owners = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        ids = np.concatenate([ids for _, ids in best])
        yield pa.RecordBatch.from_arrays([names.take(pa.array(owners)), pa.array(ids, mask=ids == _NO_ID),
                                          pa.array(np.concatenate([scores for scores, _ in best]))], ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) that fit each of ``items``
    (``item_id``, ``text``) best.

    A term is a run of letters and digits with A-Z lower-cased; all characters
    beyond ASCII belong to terms.  A rare term weighs more, a further occurrence
    adds less, and long documents count less.  Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``; equal scores stand by ascending id, a null id
    last.  Documents that share no term with an item are left out, so null and
    empty texts give no row on either side, and nor do empty tables.  Repeated
    documents are ranked one by one; rows of ``items`` with one id are one item.
    Very long texts are indexed whole.  Items are searched for in blocks, so any
    number will do; further columns play no part.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in range(blocks):
        terms: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            terms.setdefault(row["item_id"], set()).update(terms_of((row["text"] or "").encode()))
        if any(terms.values()):
            found = found.unionByName(_best(docs, list(terms.items()), k, kind))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
