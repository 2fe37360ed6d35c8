"""Staging reports: the cleaned staging tables of every extract date, the
per-day quality counts and the quarantined rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators import cleaning
from parcelhouse.plans.warehouse import warehouse
from parcelhouse.schemas import ALL_ENTITIES, CUSTOMERS, DELIVERIES, DRIVERS, PACKAGES, ROUTES, VEHICLES, WAREHOUSES, Entity
from parcelhouse.sources.layouts import read_conformed


def staged_table(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    return cleaning.staged_output(warehouse(spark, source_dir).staged(entity), entity)


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, CUSTOMERS)


def stage_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, DRIVERS)


def stage_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, VEHICLES)


def stage_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, PACKAGES)


def stage_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, ROUTES)


def stage_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, WAREHOUSES)


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_table(spark, source_dir, DELIVERIES)


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, null keys and duplicates removed, rows kept and retention
    per entity and extract date."""
    wh = warehouse(spark, source_dir)
    parts = [cleaning.quality_report(wh.extract(e), e) for e in ALL_ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def staging_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed by staging, by entity, date, key and reason."""
    wh = warehouse(spark, source_dir)
    parts = [cleaning.quarantine(wh.extract(e), e) for e in ALL_ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def stage_as_received(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """The staging table of extracts stored in the layouts they came in."""
    return cleaning.staged_output(cleaning.stage(read_conformed(spark, path, entity), entity), entity)
