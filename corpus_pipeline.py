"""From raw documents to training tokens, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import bpe, jaccard, mixing, recipes, toxicity
from crease.llm.common import written
from crease.llm.queries import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as the labels have it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.toxicity(docs, labels).where("score < 0.5").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return recipes.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are 80 % alike."""
    return jaccard.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each document into token ids and the bytes at which tokens start, with
    digests that prove the round trip."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return bpe.digested(bpe.encoded(docs, ranks, with_starts=True), ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
