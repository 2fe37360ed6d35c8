"""Streaming reports: the raw layer is landed by the ingest job and then
consumed as a file stream until no new files remain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.plans.ingest import ingest_entity
from parcelhouse.plans.warehouse import warehouse
from parcelhouse.schemas import CUSTOMERS, DELIVERIES
from parcelhouse.session import scratch_path
from parcelhouse.streaming import jobs

FILES_PER_BATCH = 128


def delivery_stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream_daily_counts")
    ingest_entity(spark, source_dir, DELIVERIES, raw_root=f"{work}/raw")
    return jobs.delivery_daily_counts(spark, f"{work}/raw", work, FILES_PER_BATCH)


def delivery_stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream_fact_load")
    ingest_entity(spark, source_dir, DELIVERIES, raw_root=f"{work}/raw")
    loaded, _ = jobs.delivery_fact_stream(spark, f"{work}/raw", warehouse(spark, source_dir).dims(), work, FILES_PER_BATCH)
    return loaded


def customer_feed_stream_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream_customer_scd2")
    ingest_entity(spark, source_dir, CUSTOMERS, raw_root=f"{work}/raw")
    dim = jobs.customer_dimension_stream(spark, f"{work}/raw", work, FILES_PER_BATCH)
    return dim.select(
        "customer_key", "customer_id", "customer_name", "phone", "email", "province", "loyalty_level", "is_active",
        "effective_date", "expiry_date", "is_current",
    )
