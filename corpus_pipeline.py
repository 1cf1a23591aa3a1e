"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which ``run`` stores
and hands to the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trilha.llm import decontamination, packing, passages, quality, simhash
from trilha.llm.queries import byte_tokenizer
from trilha.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the base rule or a cutoff certified on the quality labels."""
    return quality.keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first(docs, shingle=4, max_distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more from all documents but the first that has them."""
    return passages.cut_repeats(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of at most 1024."""
    return packing.pack_documents(docs, byte_tokenizer(), end_id=2, capacity=1024)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
