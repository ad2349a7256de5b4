"""Ranked search and source divergence on small made-up rows, against brute force."""

import collections
import math
import random
import re

import pytest

from crease.llm import divergence, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = [f"{a}{b}" for a in ("Ri", "sto", "ÜB", "lan", "漢") for b in ("ver", "ne", "er", "tern", "字", "x7")]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(VOCABULARY[:chosen.randint(2, len(VOCABULARY))]) + chosen.choice(["", "", ",", "!\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and long texts, repeated rows and equal texts under several ids."""
    found = [(i, prose(i, 5 + i % 60), f"s{i % 4}" if i % 9 else None, f"l{i % 3}" if i % 7 else "") for i in range(240)]
    found += [(500 + i, prose(3, 30), "s1", "l1") for i in range(70)]
    return [*found, (900, None, "s9", "l1"), (901, "", "s1", None), (902, " \t", None, None), (903, prose(4, 30_000), "s2", "l2"), found[5]]


def frame(spark, rows: list):
    """Documents with columns that have the operators' own names."""
    data = [(*row, "own", 1, None) for row in rows]
    return spark.createDataFrame(data, "doc_id long, text string, source string, lang string, term string, rank int, score long").repartition(5)


def ranking(rows: list, items: dict, k: int) -> set:
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, collections.Counter(terms.findall((text or "").translate(LOWER)))) for i, text, *_ in rows]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items.items():
        wanted, scores = set(terms.findall((text or "").translate(LOWER))), []
        for i, c in counts:
            length = 50 + 50 * sum(c.values()) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in wanted if t in c)
            scores += [(-score, i)] if score else []
        found |= {(item, n + 1, i, -score) for n, (score, i) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("k", [1, 7, 400])
def test_ranking_equals_scoring_every_document(spark, rows, k, monkeypatch):
    monkeypatch.setattr(search, "INDEX_BYTES", 3000)
    items = {1: prose(50, 12), 2: "RIVER stox7 unknown", 3: None, 4: "...", 5: prose(51, 200), None: "lantern"}
    table = spark.createDataFrame([(i, t, "own") for i, t in items.items()], "item_id long, text string, doc_id string")
    found = search.ranked(frame(spark, rows), table, k).collect()
    assert {tuple(r) for r in found} == ranking(rows, items, k) and len(found) == len({tuple(r)[:2] for r in found})


def test_items_in_several_blocks_give_the_same(spark, rows, monkeypatch):
    table = spark.createDataFrame([(f"i{n}", prose(n, 6)) for n in range(9)], "item_id string, text string")
    whole = {tuple(r) for r in search.ranked(frame(spark, rows), table, 5).collect()}
    monkeypatch.setattr(search, "ITEM_BYTES", 150)
    assert {tuple(r) for r in search.ranked(frame(spark, rows), table, 5).collect()} == whole and len(whole) == 45


def test_empty_tables_rank_nothing(spark, rows):
    table = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.ranked(frame(spark, []), table).count() == 0
    assert search.ranked(frame(spark, rows), table.limit(0)).count() == 0


def compared(rows: list, top: int, least: int) -> set:
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    held, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, source, lang in rows:
        found = collections.Counter(terms.findall((text or "").translate(LOWER)))
        held[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    result = set()
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        for s in sources:
            pairs = [(-sum((share[s][t] - share[o][t]) ** 2 // (share[s][t] + share[o][t]) for t in kept), o) for o in sources if o != s]
            marks = [(-((share[s][t] - whole[t]) ** 2 // (share[s][t] + whole[t])), t) for t in kept
                     if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                result |= {(lang, s, part, item, -value, n + 1) for n, (value, item) in enumerate(values)}
    return result


@pytest.mark.parametrize("least", [2, 10, 33, 1000])
def test_divergence_equals_counting_terms_directly(spark, rows, least, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 2500)
    found = divergence.divergence(frame(spark, rows), top=4, least=least).collect()
    wanted = compared(rows, 4, least)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_chunk_counts_of_one_language_and_source_follow_each_other(spark):
    rows = [("en", "a", "one two"), ("de", "b", "eins zwei"), ("en", "b", "three"), ("en", "a", "four"), ("de", "b", "drei one")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1)
    found = [(r.lang, r.sources[0]) for r in divergence._counted_chunks(docs, 10).collect()]
    changes = [one for one, before in zip(found, [None, *found]) if one != before]
    assert len(found) == 8 and sorted(changes) == [("de", "b"), ("en", "a"), ("en", "b")]


def test_divergence_of_an_empty_table(spark):
    assert divergence.divergence(frame(spark, [])).count() == 0
