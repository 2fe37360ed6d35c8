"""Ingest jobs: land every extract in the raw layer.

Each job reads one extract table, flattens document extracts to one row
per listed element, stamps ``ingestion_timestamp``, ``ingestion_date`` and
``source_system``, writes Parquet partitioned by ``ingestion_date`` with
dynamic partition overwrite (a rerun of a date replaces only that date) and
returns the landed layer read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators.profiling import profile_landed
from parcelhouse.schemas import CUSTOMERS, DELIVERIES, DRIVERS, PACKAGES, ROUTES, VEHICLES, WAREHOUSES, Entity
from parcelhouse.session import apply_recommended_conf, scratch_path
from parcelhouse.sources.extracts import extract_rows, read_extract_table, read_source_files
from parcelhouse.sources.raw import land_raw, read_raw, stamp_ingest


def ingest_entity(spark: SparkSession, source_dir: str, entity: Entity, raw_root: str | None = None,
                  run_ts: dt.datetime | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Land an entity's extracts (all dates, or only ``dates``) and return
    the whole raw layer for it."""
    apply_recommended_conf(spark)
    path = raw_root or scratch_path(spark, f"raw_{entity.name}")
    extract = read_extract_table(spark, source_dir, entity.source_table)
    if dates is not None:
        extract = extract.where(extract["extract_date"].isin(list(dates)))
    land_raw(stamp_ingest(extract_rows(extract, entity), entity, run_ts), path)
    return read_raw(spark, path, entity)


def ingest_customers_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, CUSTOMERS)


def ingest_drivers_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, DRIVERS)


def ingest_vehicles_api(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, VEHICLES)


def ingest_packages_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, PACKAGES)


def ingest_routes_db(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, ROUTES)


def ingest_warehouses_db(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, WAREHOUSES)


def ingest_deliveries_db(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_entity(spark, source_dir, DELIVERIES)


def land_files(spark: SparkSession, files_dir: str, raw_root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Land a folder of CSV feeds and JSON documents in the raw layer,
    ``<raw_root>/<entity>``, and profile every landed column by date."""
    apply_recommended_conf(spark)
    profile = None
    for entity in (CUSTOMERS, DRIVERS, VEHICLES, PACKAGES):
        path = f"{raw_root}/{entity.name}"
        land_raw(stamp_ingest(extract_rows(read_source_files(spark, files_dir, entity), entity), entity, run_ts), path)
        columns = profile_landed(read_raw(spark, path, entity), entity)
        profile = columns if profile is None else profile.unionByName(columns)
    return profile
