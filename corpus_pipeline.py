"""From raw documents to a training mix: the stages, in order, and a function that runs them.

Each stage takes ``(spark, docs, data_dir)`` and returns documents. Between
stages the documents are written as Parquet below the session's checkpoint
folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.llm.decontaminate import without_benchmark
from logwarden.llm.mixing import mixed_documents
from logwarden.llm.secrets import redact_secrets
from logwarden.llm.simhash import one_per_group
from logwarden.llm.toxicity import without_toxic
from logwarden.session import scratch_dir
from logwarden.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity chain rejects."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials and keys within the texts."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents by source, some of them twice, to meet the target weights."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the training mix."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
