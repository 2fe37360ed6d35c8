"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, source_dir)``; its result is written as
Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm import mixing, packing, quality, secrets, simhash
from parcelhouse.llm.common import file_place, read_table, store, temporary_tables
from parcelhouse.llm.queries import vocabulary


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, labels)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs, place=file_place(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with live-looking credentials masked."""
    return secrets.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated as the sources' target weights ask."""
    return mixing.mixed_documents(docs, vocabulary(), place=file_place(docs))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_secrets),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table of documents.  Work tables of a stage are
    removed once its result is stored."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        with temporary_tables(spark):
            docs = store(stage(spark, docs, source_dir), name.replace(" ", "-"), keep=True)
    return STAGES[-1][1](spark, docs, source_dir)
