"""Turn a table of documents into training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns a table; ``run`` writes every result as Parquet
below the shared checkpoint folder and hands it to the next stage. All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import mixing, near_duplicates, quality_rules, secret_scan, unigram_tokenizer
from cellforge.session import work_path, write_and_read


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are too short, repetitive or incompressible go."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keys and tokens are blotted out of the texts; all documents stay."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of small sources come more than once and some of large sources not at all, to meet the weights."""
    return mixing.mix_in_order(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts become token ids."""
    encoded = unigram_tokenizer.encode_texts(docs, unigram_tokenizer.load_pieces())
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("secrets", redact_credentials),
    ("source mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), work_path(spark, name.replace(" ", "-")))
    return docs
