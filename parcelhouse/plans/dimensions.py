"""Dimension reports: the six Type 2 dimensions and the calendar built from
every extract date, their integrity checks, change log and the bulk
history rebuild."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators import scd2
from parcelhouse.plans.warehouse import warehouse
from parcelhouse.schemas import BY_DIMENSION, CUSTOMERS


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension("customer")


def dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension("driver")


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension("vehicle")


def dim_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension("route")


def dim_package(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension("package")


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension("warehouse")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_date()


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invariant violations of every Type 2 dimension (all zero when sound)."""
    wh = warehouse(spark, source_dir)
    parts = [scd2.integrity_checks(wh.dimension(d), e) for d, e in BY_DIMENSION.items()]
    return reduce(DataFrame.unionByName, parts)


def scd2_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tracked-column change between consecutive versions."""
    wh = warehouse(spark, source_dir)
    parts = [scd2.change_log(wh.dimension(d), e) for d, e in BY_DIMENSION.items()]
    return reduce(DataFrame.unionByName, parts)


def scd2_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension rebuilt from all staged snapshots in one pass,
    straight from the staged rows (not from the stored dimension)."""
    wh = warehouse(spark, source_dir)
    return scd2.build_history(wh.staged(CUSTOMERS), CUSTOMERS)
