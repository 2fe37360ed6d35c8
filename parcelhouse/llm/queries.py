"""Corpus jobs over the tables of a folder, each ``(spark, source_dir)``.

Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm import (
    clustering, divergence, fingerprints, mixing, packing, quality, repeats, secrets, sharding, simhash, token_files, urls, vectors,
)
from parcelhouse.llm.common import read_table
from parcelhouse.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
SITE_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), vocabulary())


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as compressed token files, then read back."""
    path = scratch_path(spark, "llm/token-files")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), vocabulary(), path)
    return token_files.document_index(token_files.read_token_files(spark, path))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    return repeats.removal_report(read_table(spark, source_dir, "documents"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited copies."""
    return fingerprints.fingerprint_documents(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts."""
    return sharding.shard_documents(read_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents by rules learnt from the labelled ones."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_documents(read_table(spark, source_dir, "documents"), labels)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in all documents, with how many owners carry them."""
    return secrets.secret_report(read_table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vectors.nearest_vectors(read_table(spark, source_dir, "embeddings"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order in which documents are read at the mix's source weights."""
    return mixing.mixing_plan(read_table(spark, source_dir, "documents"), vocabulary())


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to allow or block, by the site rules and their addresses."""
    return urls.judge_addresses(read_table(spark, source_dir, "pages"), SITE_RULES)


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return divergence.divergence_report(read_table(spark, source_dir, "documents"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return clustering.cluster_vectors(read_table(spark, source_dir, "embeddings"))
