"""The operators applied to whole tables: each function takes a session and the folder of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import (benchmark_overlap, html_text, mixing, near_duplicates, quality_rules, secret_scan, sharding,
                           token_alignment, unigram_tokenizer, vector_search)

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*", "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 equal shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS, [1.0]), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    return vector_search.top_k(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per secret found in a document: where it is and the forest's score."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return found.select("doc_id", F.inline("secrets"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, and how often, once the sources are mixed to their target weights."""
    return mixing.mix(_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    vocabulary = unigram_tokenizer.load_pieces()
    encoded = unigram_tokenizer.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = unigram_tokenizer.decode_texts(encoded, vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                          F.coalesce("text", F.lit("")).eqNullSafe(F.col("decoded")).alias("round_trip"))


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    n_hit = benchmark_overlap.hit_words()
    ids = F.col("overlap.item_ids")
    return benchmark_overlap.find_overlaps(docs, _table(spark, folder, "benchmark")).select(
        "doc_id", "overlap.n_words", n_hit.alias("n_hit"), F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        "overlap.longest")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies fall together in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_alignment.align_documents(docs, token_alignment.TokenizerPair.load()).select("doc_id", "alignment.*")
