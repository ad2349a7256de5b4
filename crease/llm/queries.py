"""Jobs over the tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (bpe, divergence, jaccard, lines, mixing, neighbours, privacy, recipes, repeats, search, shuffling,
                        toxicity, transducer)

# Shards of the shuffled documents.
SHARDS = 16
# Tokens that fit the context of a model.
CONTEXT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = recipes.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to shards of equal row counts, in random order."""
    dealt = shuffling.shuffled_shards(_table(spark, folder, "documents"), SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    return dealt.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of sources by weight."""
    mixed = mixing.mixed_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and digests of its ids and of the decoded text."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are 85 % alike."""
    found = jaccard.near_duplicates(_table(spark, folder, "documents"), n=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def _held_out():
    """Every fifth document by a checksum of its id: no label of these is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by labels of documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.toxicity(docs, _table(spark, folder, "labels").where(~_held_out()))
    return (scored.select("row.doc_id", "score", "hits").withColumn("held_out", F.coalesce(_held_out(), F.lit(False)))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes found elsewhere."""
    left = repeats.without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it is too long for the context."""
    counts = transducer.token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of the documents stay when near duplicates of a line go."""
    return lines.near_duplicate_lines(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: how many identifiers of each kind, and where."""
    found = privacy.sanitised(_table(spark, folder, "documents")).select("row.doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    identifiers = F.filter("spans", lambda s: s["kind"].isin(*privacy.KINDS))
    return found.select("doc_id", *map(counted, privacy.KINDS), F.sha2(listed(identifiers), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return divergence.divergence(_table(spark, folder, "documents"))
