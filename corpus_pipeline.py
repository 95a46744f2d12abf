"""Raw documents to training shards.

Each stage takes the documents that the one before it kept, written as
Parquet and read again, and returns those it keeps with their columns; the
last one adds each document's shard and its place there.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.partitionBy("shard").parquet("/data/training")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.llm import decontamination, language, mixing, near_duplicates, shards
from caselens.session import stored

# Bytes of text that a shard should hold.
SHARD_BYTES = 256 << 20


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages of the corpus."""
    return language.with_known_language(docs, language.fit(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources reach their weights."""
    return mixing.mixed(docs)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and its place in it."""
    return shards.with_shards(docs, shards.fit_tree(docs, target_bytes=SHARD_BYTES))


STAGES = [
    ("known_language", known_language),
    ("distinct_documents", distinct_documents),
    ("free_of_benchmarks", free_of_benchmarks),
    ("mixed_sources", mixed_sources),
    ("training_shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
