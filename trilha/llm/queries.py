"""Each operator applied to the whole tables of a folder: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.llm import (decontamination, maxent, negatives, packing, quality, ranking, secret_scan, sharding, simhash,
                        token_blocks, toxicity, warc)
from trilha.llm.storage import new_folder, stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def byte_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs certified on the quality labels."""
    docs = _table(spark, source_dir, "documents")
    measured = stored(docs.select("doc_id", "lang", quality.measures(F.col("text")).alias("counts")), "measured")
    cutoffs = quality.fit_cutoffs(measured, _table(spark, source_dir, "labels"))
    return measured.select("doc_id", *[f"counts.{name}" for name in quality.COUNTS[:5]],
                           quality.base_failed("counts").alias("base_failed"), quality.kept(cutoffs).alias("kept"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes; equal texts lie together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, source_dir, "documents").select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"),
                                                         F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + 16).cast("long").alias("size"))
    placed = sharding.shard(docs, key=F.col("text_hash"), size=F.col("size"), tie=F.col("doc_id"), shards=40)
    return placed.select("record.doc_id", "size", "record.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), byte_tokenizer(), end_id=2, capacity=1024)


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the token ids of all documents in compressed blocks and lists what the files hold."""
    folder = new_folder(spark, "token-ids")
    token_blocks.write_tokens(_table(spark, source_dir, "documents"), folder, byte_tokenizer(), end_id=0)
    return token_blocks.read_tokens(spark, folder)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the captures that these hold."""
    folder = new_folder(spark, "archives")
    warc.write_archives(_table(spark, source_dir, "pages"), folder, date="2025-01-01T00:00:00Z")
    told = lambda name: F.element_at("metadata.fields", name).cast("long")
    return warc.assemble(warc.read_records(spark, folder)).select(
        told("page-id").alias("page_id"), F.coalesce("response.payload_bytes", told("payload-length")).alias("payload_bytes"),
        "response.payload_digest", F.col("response.type").alias("record_type"), told("refers-to-page").alias("refers_to"), "url")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how many of its words match."""
    found = decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "matched_words", "item_words")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences; a third of the ids is held out from training."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"), F.col("t.sentences").alias("offending_sentences"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = maxent.score(_table(spark, source_dir, "documents"), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern, a digest of these spans, and all spans as text."""
    docs = _table(spark, source_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"].isin(*secret_scan.PATTERNS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    return docs.select("doc_id", *counts, F.sha2(joined(by_pattern).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranking.best_texts(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), top=10)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; each seventh label is moved on by one, so that labels and vectors disagree at times."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = negatives.hard_negatives(_table(spark, source_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
                        "positive_score", "negative_score")
