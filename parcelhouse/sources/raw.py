"""The raw layer: full extracts stamped at ingest and stored as Parquet
partitioned by ``ingestion_date``.

Writes use dynamic partition overwrite, so landing a day again replaces that
day's partition and leaves every other day untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from parcelhouse.functions import day_ts
from parcelhouse.schemas import Entity
from parcelhouse.sources.storage import cluster_for_write, path_exists

METADATA_COLUMNS = ("ingestion_timestamp", "ingestion_date", "source_system")


def raw_schema_with_metadata(entity: Entity) -> StructType:
    return StructType(
        entity.raw_schema.fields
        + [
            StructField("ingestion_timestamp", TimestampType(), True),
            StructField("ingestion_date", DateType(), True),
            StructField("source_system", StringType(), True),
        ]
    )


def stamp_ingest(rows: DataFrame, entity: Entity, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add ingest metadata to extract rows (from :func:`extract_rows`).

    ``ingestion_date`` is the extract date; ``ingestion_timestamp`` is the run
    time, or midnight of the extract date when no run time is given.
    """
    ts: Column = F.lit(run_ts).cast("timestamp") if run_ts is not None else day_ts(F.col("extract_date"))
    return rows.select(
        *entity.raw_columns,
        ts.alias("ingestion_timestamp"),
        F.col("extract_date").alias("ingestion_date"),
        F.lit(entity.source_system).alias("source_system"),
    )


def land_raw(stamped: DataFrame, path: str) -> None:
    """Write stamped rows partitioned by ``ingestion_date``, replacing only
    the dates present in ``stamped``."""
    (
        cluster_for_write(stamped, ("ingestion_date",)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(path)
    )


def read_raw(spark: SparkSession, path: str, entity: Entity, as_of: dt.date | str | None = None) -> DataFrame:
    """Read the raw layer, or one day of it.

    Reading a day that has no partition is an error, not an empty result.
    Columns come back in landing order with the declared types.
    """
    schema = raw_schema_with_metadata(entity)
    if as_of is not None:
        day = str(as_of)
        if not path_exists(spark, f"{path}/ingestion_date={day}"):
            raise FileNotFoundError(f"no raw partition for {entity.name} on {day} under {path}")
        df = spark.read.schema(schema).parquet(path).where(F.col("ingestion_date") == F.lit(day).cast("date"))
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])
