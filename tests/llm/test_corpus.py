"""The corpus operators on small made-up rows, against brute force."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crease.llm import bpe, common, graph, jaccard, lines, mixing, neighbours, recipes, repeats, shuffling, toxicity, transducer

SCHEMA = "doc_id long, text string, source string, kept string, size string"
WORDS = "river stone cloud amber field north glass copper winter lantern harbour meadow".split()
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def texts() -> list:
    """Nulls, empty, blank and very long texts, exact and near copies, odd characters."""
    base = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 20))
    edited = [base.replace(f"amber{k}", f"changed{k}") for k in (3, 15, 27)]
    return [None, "", "  \t", "one", "One", "two\nlines", base, base.replace(" ", "\n "), *edited, "ñandú 漢字 😀 'll 'r " * 9,
            prose(1, 40), prose(1, 40), prose(2, 60_000), "x" * 70_000, "a\\N\"b", prose(3, 90) + base[:900]]


def table(spark, rows: list):
    """Rows with columns that have the operators' own names, a repeated row and null keys."""
    data = [(i, text, f"s{i % 4}" if i % 5 else None, "kept", None) for i, text in enumerate(rows)]
    return spark.createDataFrame([*data, *data[6:7], (None, "no id", None, None, None)] if data else [], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, texts()).cache()


def squeezed(text) -> str:
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_sifting_loses_no_chosen_row_and_few_others_pass(spark, docs):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    chosen = rows.where("doc_id % 10 = 0").select("doc_id", common.row_key().alias("row_key"))
    found = [r.doc_id for r in common.rows_sifted(rows, chosen).collect()]
    assert len(set(found)) == len(found) < 5_000 and set(range(0, 20_000, 10)) <= set(found)
    every = docs.select("doc_id", common.row_key().alias("row_key"))
    assert common.rows_sifted(docs, every).count() == docs.count()
    assert common.rows_sifted(docs, every.limit(0)).count() == 0


def test_exact_duplicates_match_grouping(docs):
    groups = collections.defaultdict(list)
    for row in docs.collect():
        groups[squeezed(row.text)].append(row.doc_id)
    found = recipes.exact_duplicates(docs).collect()
    assert len(found) == docs.count() and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)


def test_chunk_identifiers_grow_until_they_are_unique(docs):
    short = {(r.doc_id, r.keep_id, r.group_size) for r in recipes.exact_duplicates(docs, digest_bytes=1).collect()}
    assert short == {(r.doc_id, r.keep_id, r.group_size) for r in recipes.exact_duplicates(docs).collect()}


def test_filters_keep_columns_and_one_row_of_each_group(docs):
    left = recipes.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(squeezed, (r.text for r in left.collect()))) == sorted({squeezed(r.text) for r in docs.collect()})
    near = jaccard.without_near_duplicates(docs, n=4, percent=85)
    assert near.columns == docs.columns
    assert near.count() == sum(r.kept for r in jaccard.near_duplicates(docs, n=4, percent=85).collect())


def test_shards_hold_every_row_once(docs):
    dealt = shuffling.shuffled_shards(docs, 5, bucket_bytes=20_000).collect()
    assert sorted(map(repr, (r.record for r in dealt))) == sorted(map(repr, docs.collect()))
    slots = collections.defaultdict(list)
    for row in dealt:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_written_shards_read_back(docs, tmp_path):
    shuffling.write_shards(shuffling.shuffled_shards(docs.select("doc_id", "text"), 3), str(tmp_path / "out"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "out")).count() == docs.count()


def water_filled(sizes: dict) -> dict:
    """Targets by repeated sharing of what capped sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_and_amounts_of_a_mix(spark):
    rows = [(i, prose(i, 20 + i % 50), f"s{i % 7 if i % 7 < 5 else 0}" if i % 11 else None, None, None) for i in range(900)]
    frame = spark.createDataFrame(rows, SCHEMA)
    sizes = collections.Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(text.split())
    found = mixing.mixed_sources(frame).collect()
    wanted = water_filled(sizes)
    source = {r[0]: r[2] for r in rows}
    taken = collections.Counter()
    for row in found:
        assert row.target == pytest.approx(wanted[source[row.doc_id]]) and 0 <= row.times <= 3
        taken[source[row.doc_id]] += row.times * row["size"]
    assert all(abs(taken[s] - wanted[s]) <= 20 for s in wanted)
    assert sorted(map(repr, found)) == sorted(map(repr, mixing.mixed_sources(frame).collect()))
    assert mixing.mixture(frame).count() == sum(r.times for r in found)


def test_a_source_may_be_tiny_or_empty(docs):
    assert len(mixing.mixed_sources(docs).collect()) == docs.count()


def test_encoding_equals_the_rank_library_and_decodes(docs):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    wanted = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.decoded(bpe.encoded(docs, RANKS, with_starts=True), RANKS).collect():
        assert row.ids == library.encode_ordinary(wanted[row.doc_id])
        assert bytes(row.decoded) == wanted[row.doc_id].encode()
        lengths = [len(library.decode_single_token_bytes(i)) for i in row.ids]
        assert row.starts == [sum(lengths[:k]) for k in range(len(lengths))][:len(lengths)] if len(lengths) < 2000 else True


def test_digests_of_a_round_trip(docs):
    wanted = sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect())
    ids = sorted(hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest() for r in bpe.encoded(docs, RANKS).collect())
    found = bpe.round_trip(docs, RANKS).collect()
    assert sorted(r.decoded_sha256 for r in found) == wanted
    assert sorted(r.ids_sha256 for r in found) == ids


def test_a_round_trip_encodes_with_starts_and_decodes(docs, monkeypatch):
    calls = []
    for name in ("encoded", "decoded"):
        def noted(*given, operator=getattr(bpe, name), name=name, **named):
            calls.append((name, named))
            return operator(*given, **named)
        monkeypatch.setattr(bpe, name, noted)
    assert bpe.round_trip(docs, RANKS).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert calls == [("encoded", {"with_starts": True}), ("decoded", {})]


def test_a_round_trip_has_one_python_worker_at_a_time(docs, capsys):
    bpe.round_trip(docs, RANKS).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_a_round_trip_stores_no_ids_in_between(docs, monkeypatch):
    stored = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *_, **__: stored.append(path))
    bpe.round_trip(docs, RANKS)
    assert stored == []


def test_the_last_stage_returns_tokens(docs):
    wanted = {r.doc_id: (r.ids, r.starts) for r in bpe.encoded(docs, RANKS, with_starts=True).collect()}
    found = corpus_pipeline.encode(docs.sparkSession, docs, "").collect()
    assert len(found) == docs.count() and all((r.ids, r.starts) == wanted[r.doc_id] for r in found)


def test_transducers_count_as_the_library_does():
    library, counter = Tokenizer.from_file(VOCABULARY), transducer.TextCounter(*transducer.vocabulary(VOCABULARY))
    draw = random.Random(5)
    pool = [*"abcdefgrstlvme''''  \n\t　\xa0é1²漢!?-_😀\x1c\x85\r", "'re", "'ll", "<|endoftext|>", "the", "aaaa", "  "]
    odd = ["", "'r", "x'l", "a" * 3000, "aab" * 900] + ["".join(draw.choices(pool, k=draw.randint(1, 50))) for _ in range(3000)]
    wanted = [len(e.ids) for e in library.encode_batch(odd, add_special_tokens=False)]
    assert counter.counts(odd).tolist() == wanted


def test_token_counts_of_odd_rows(docs):
    library = Tokenizer.from_file(VOCABULARY)
    wanted = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    found = transducer.token_counts(docs, VOCABULARY).collect()
    assert len(found) == docs.count() and all(r.n_tokens == wanted[r.doc_id] for r in found)


def components(nodes, links) -> dict:
    least = {n: n for n in nodes}

    def find(n):
        while least[n] != n:
            n = least[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        least[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)]
    links = [(a, b) for a, b in links if a != b]
    found = {r.node: r.component for r in graph.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({n for link in links for n in link}, links)


def shingle_set(text, n: int) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) or frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("blocks", [512, 9])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", blocks)
    draw, rows = random.Random(4), list(texts())
    base = [f"w{i}" for i in range(150)]
    for _ in range(60):  # near copies of one text, some of them alike only over others
        copy = list(base)
        for _ in range(draw.randrange(1, 7)):
            copy[draw.randrange(150)] = f"e{draw.randrange(10 ** 6)}"
        rows.append(" ".join(copy))
    frame = table(spark, rows)
    sets = {i: shingle_set(text, 4) for i, text in enumerate(rows)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    wanted = components(sets, links)
    found = [r for r in jaccard.near_duplicates(frame, n=4, percent=85).collect() if r.doc_id is not None]
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.component_id == wanted[r.doc_id] for r in found)
    assert len(links) > 100


def test_repeated_strings_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect() if len(r.text or "") < 30_000]
    frame = docs.where("coalesce(length(text), 0) < 30000")
    starts = collections.Counter(b[i:i + 200] for _, b in rows for i in range(len(b) - 199))
    wanted = {}
    for doc_id, b in rows:
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if starts[b[i:i + 200]] > 1:
                covered[i:i + 200] = True
        wanted[doc_id] = bytes(np.frombuffer(b, np.uint8)[~covered])
    found = repeats.without_repeats(frame).collect()
    assert len(found) == len(rows) and all(bytes(r.kept) == wanted[r.doc_id] for r in found)
    assert any(r.spans for r in found)


def test_lines_that_are_alike_leave_one(spark):
    line = "The quick brown fox jumps over the lazy dog near the quiet river bank today"
    rows = [(1, f"{line}\nsomething else entirely here\n\n"), (2, f"{line}!\n漢字漢字\nx"), (3, None), (4, "x\n" + line)]
    found = {(r.doc_id, r.line): r.kept for r in lines.near_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 0): True, (1, 1): True, (1, 2): True, (1, 3): True, (2, 0): False, (2, 1): True, (2, 2): True,
                     (4, 0): False, (4, 1): False}


def test_alike_lines_equal_brute_force(spark):
    rng = random.Random(5)
    made_up = [" ".join("".join(rng.choices("abcdefghijklmnoé漢", k=rng.randint(2, 9))) for _ in range(rng.randint(1, 30)))
               for _ in range(150)]
    edited = [x[:at] + "#" + x[at + rng.randint(0, 2):] for x in made_up * 2 for at in [rng.randint(0, len(x))]]
    every = sorted({*made_up, *edited, "abc", "abcd", "a" * 70_000, "a" * 69_000, "\t"})
    sets = [{x[i:i + 5] for i in range(max(len(x) - 4, 1))} for x in every]
    links = [(i, j) for j in range(len(every)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    data = [f"{every[i]}\n{every[j]}".encode() for i in range(0, len(every), 7) for j in range(len(every))]
    found = lines.alike(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), 80).reshape(-1, len(every))
    assert {(i * 7, j) for i, j in np.argwhere(found) if i * 7 < j} == {(i, j) for i, j in links if i % 7 == 0}

    class_of = list(range(len(every)))
    for i, j in links:
        class_of = [class_of[i] if c == class_of[j] else c for c in class_of]
    rows = lines.near_duplicate_lines(spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")).collect()
    component = {r.doc_id: r.component for r in rows}
    assert all(len({class_of[i] for i in component if component[i] == c}) == 1 for c in set(component.values()))
    together = [component[i] == component[j] for i, j in links]
    assert sum(together) >= 0.97 * len(links) > 100


def made_up_names(count: int) -> list:
    draw = random.Random(8)
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(count)]


def lines_kept(spark, stems: list) -> list:
    """Ids of the lines that stay of two for each stem, which differ in their last digit."""
    rows = [(2 * i + k, f"{stem}{k + 1}") for i, stem in enumerate(stems) for k in (0, 1)]
    return sorted(r.doc_id for r in lines.near_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.kept)


def test_bands_travel_packed_and_equal_ones_meet(spark):
    every = [prose(k % 90, 12) + "." * (k // 90) for k in range(300)]
    frame = spark.createDataFrame(list(enumerate(every)), "line_id long, content string").coalesce(1)
    assert lines._banded(frame, 3).count() == 3
    data = [line.encode() for line in every]
    bands = lines.line_bands(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    holders = collections.defaultdict(list)
    for line, row in enumerate(bands.tolist()):
        for band in row:
            holders[band].append(line)
    wanted = {tuple(found) for found in holders.values() if len(found) > 1}
    assert wanted and sorted(tuple(r.lines) for r in lines._sharing_a_band(frame).collect()) == sorted(wanted)


def test_lines_of_few_words_meet_their_like(spark):
    names = made_up_names(400)
    assert lines_kept(spark, [f"{a} {b} " for a, b in zip(names[::2], names[1::2])]) == list(range(0, 400, 2))


def test_lines_of_one_template_meet_their_like(spark):
    # The addresses are made up for the test.
    names = made_up_names(900)
    stems = [f"https://{a}.example/{b}/page?p=" for a, b in zip(names[:300], names[300:])]
    stems += [f"https://archive.example/collections/public/{a}/page?p=" for a in names[600:]]
    assert lines_kept(spark, stems) == list(range(0, 1200, 2))


def test_nearest_vectors_and_odd_ones(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(900, 16))
    points[500:560] = points[7]  # many copies of one vector
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] * 16, "x"), (2003, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=10, shard_vectors=300).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 900, 20):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        true = [int(i) for i in np.lexsort((np.arange(900), far)) if i != query][:10]
        hits += len({i for i, _ in found[query]} & set(true))
        assert all(score == pytest.approx(far[i]) for i, score in found[query])
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.9 * 450


def test_toxic_words_are_read_through_disguise(spark):
    # The texts are made up for the test; "zogwit" stands for an insult.
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=40)) + f" word{i}lengthy" + (" you zogwit" if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    extra = [(1000, "what a z0gwit you are"), (1001, "zooogwiiit"), (1002, ""), (1003, None), (1004, "a plain river stone")]
    frame = spark.createDataFrame([(i, t) for i, t, _ in rows] + extra, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows if i % 5] + [(7, None), (None, 1)], "doc_id long, toxic int")
    score = {r.row.doc_id: r.score for r in toxicity.toxicity(frame, labels).collect()}
    assert all((score[i] >= 0.5) == toxic for i, _, toxic in rows)
    assert score[1000] >= 0.5 and score[1001] >= 0.5 and max(score[1002], score[1003], score[1004]) < 0.5


def test_every_disguise_is_read(spark):
    # The texts are made up for the test; "zogwit" stands for an insult.
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=40)) + f" word{i}lengthy" + (" you zogwit" if i % 4 == 0 else "")) for i in range(400)]
    disguised = ["zogwi7", "zogwi+", "z0gw17", "zzogwit", "zoggwit", "zog.wit", "zogw!t!", "(zogwit!)", "zogwit*"]
    frame = spark.createDataFrame(rows + [(1000 + i, f"river {word} stone") for i, word in enumerate(disguised)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    score = {r.row.doc_id: r.score for r in toxicity.toxicity(frame, labels).collect()}
    assert [word for i, word in enumerate(disguised) if score[1000 + i] < 0.5] == []


@pytest.mark.parametrize("operator", [
    recipes.exact_duplicates, recipes.without_exact_duplicates, jaccard.near_duplicates, mixing.mixed_sources,
    lines.near_duplicate_lines, repeats.without_repeats, lambda d: shuffling.shuffled_shards(d, 4),
    lambda d: bpe.round_trip(d, RANKS), lambda d: transducer.token_counts(d, VOCABULARY),
    lambda d: toxicity.toxicity(d, d.selectExpr("doc_id", "1 AS toxic"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0
