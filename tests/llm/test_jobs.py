"""The jobs over a folder of tables, column by column, on made-up documents."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crease.llm import queries

WORDS = ("amber basin cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north orchard pond quarry "
         "river stone tundra upland valley willow yard").split()
TEXT = re.compile("[^\x20\x09-\x0d]+")


def documents() -> list:
    """Clean texts, toxic ones ("zogwit" stands for an insult), copies, a shared passage, empty texts."""
    draw = random.Random(4)
    prose = [" ".join(draw.choices(WORDS, k=45)) + f" word{i}lengthy" for i in range(160)]
    texts = [f"{t} you zogwit" if i % 4 == 0 else t for i, t in enumerate(prose)]
    passage = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 2))
    texts += [prose[1], prose[1].replace(" ", "\n "), f"{prose[2]} {passage} ñ", f"{passage} {prose[3]}",
              " ".join(draw.choices(WORDS, k=1500)), "", None]
    return [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return {i: (text or "", source) for i, text, _, source in documents()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents(), "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("zogwit" in (t or ""))) for i, t, *_ in documents()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = np.random.default_rng(5).normal(size=(250, 8)).tolist()
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def by_id(df) -> dict:
    found = df.collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def test_groups_of_equal_texts(spark, folder, rows):
    same = collections.defaultdict(list)
    for i, (text, _) in rows.items():
        same[re.sub("[\x20\x09-\x0d]+", " ", text)].append(i)
    wanted = {i: (i, min(ids), len(ids), i == min(ids), sha(text.encode())) for text, ids in same.items() for i in ids}
    assert {i: tuple(r) for i, r in by_id(queries.exact_duplicates(spark, folder)).items()} == wanted


def test_shuffled_documents(spark, folder, rows):
    found = by_id(queries.shuffled_documents(spark, folder))
    for i, (text, _) in rows.items():
        data = text.encode()
        assert (found[i]["size"], found[i].text_crc32, found[i].law, found[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    slots = collections.defaultdict(list)
    for r in found.values():
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mixed_documents(spark, folder, rows):
    found = by_id(queries.mixed_documents(spark, folder))
    sizes, taken = collections.Counter(), collections.Counter()
    for i, (text, source) in rows.items():
        assert found[i]["size"] == len(TEXT.findall(text)) and 0 <= found[i].taken <= 3 * found[i]["size"]
        sizes[source] += found[i]["size"]
        taken[source] += found[i].taken
    largest = max(r["size"] for r in found.values())
    for i, (_, source) in rows.items():
        assert found[i].source_size == sizes[source] and abs(taken[source] - found[i].target) <= largest
    assert sum({s: found[i].target for i, (_, s) in rows.items()}.values()) == pytest.approx(sum(sizes.values()))


def test_documents_without_repeats(spark, folder, rows):
    data = {i: text.encode() for i, (text, _) in rows.items()}
    starts = collections.Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    found = by_id(queries.documents_without_repeats(spark, folder))
    for i, b in data.items():
        covered = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if starts[b[k:k + 200]] > 1:
                covered[k:k + 200] = True
        spans = int((covered[1:] & ~covered[:-1]).sum() + covered[0])
        kept = bytes(np.frombuffer(b, np.uint8)[~covered[:-1]])
        assert tuple(found[i])[:5] == (i, len(b), int(covered.sum()), spans, sha(kept))
    assert any(r.n_spans for r in found.values())


def test_counted_and_encoded_documents(spark, folder, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted, encoded = by_id(queries.counted_documents(spark, folder)), by_id(queries.encoded_documents(spark, folder))
    for i, (text, _) in rows.items():
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (counted[i].n_bytes, counted[i].n_tokens, counted[i].over_limit) == (len(text.encode()), tokens, tokens > 1024)
        assert encoded[i].decoded_sha256 == sha(text.encode())
    assert {r.over_limit for r in counted.values()} == {True, False}


def test_toxic_documents(spark, folder, rows):
    found = by_id(queries.toxic_documents(spark, folder))
    for i, (text, _) in rows.items():
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert found[i].predicted == (found[i].score >= 0.5) == ("zogwit" in text)


def test_similar_vectors(spark, folder):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = collections.defaultdict(list)
    for r in queries.similar_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id))
        assert r.score == pytest.approx(float(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])), rel=1e-12)
    for query in (0, 100, 200):
        near = sorted((float(np.linalg.norm(vectors[query] - v)), i) for i, v in vectors.items() if i != query)[:10]
        assert found.pop(query) == [(rank, i) for rank, (_, i) in enumerate(near, 1)]
    assert not found


def test_pipeline_drops_toxic_texts_and_copies(spark, folder, rows):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert ids and not any("zogwit" in rows[i][0] for i in ids)
    assert len(ids & {1, 160, 161}) <= 1
    assert all(r.decoded_sha256 == sha(rows[r.doc_id][0].encode()) for r in found)
