"""Builders for small typed inputs used across tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.schemas import Entity


def raw_rows(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    """Raw extract rows of ``entity``; missing columns are null and each row
    dict must carry ``extract_date``."""
    cols = entity.raw_columns
    data = [tuple(r.get(c) for c in cols) + (r["extract_date"],) for r in rows]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entity.raw_schema.fields) + ", extract_date date"
    return spark.createDataFrame(data, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
