"""Extracts whose layout changes over time.

Each extract is stored as it came, one folder per extract date, and is
brought to the entity's declared columns when it is read.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelhouse.schemas import Entity
from parcelhouse.sources.storage import cluster_for_write, list_children, path_exists


def _declared_columns(extract: DataFrame, entity: Entity) -> dict[str, str]:
    """The extract's name of each declared column it has, in any case."""
    found = defaultdict(list)
    for name in extract.columns:
        found[name.lower()].append(name)
    names = {}
    for column in entity.raw_columns:
        if len(found[column]) > 1:
            raise ValueError(f"{entity.name} extract has several columns named {column}: {found[column]}")
        if found[column]:
            names[column] = found[column][0]
    if entity.key not in names:
        raise ValueError(f"{entity.name} extract has no {entity.key}")
    return names


def conform(extract: DataFrame, entity: Entity) -> DataFrame:
    """The declared columns, plus ``extract_date``, of an extract in any layout.

    An absent column takes its declared default in every row, nulls of a
    present column stay, and undeclared columns are dropped.  An extract
    without the business key is refused.
    """
    names = _declared_columns(extract, entity)
    cols = []
    for f in entity.raw_schema.fields:
        value = F.col(f"`{names[f.name]}`").try_cast(f.dataType) if f.name in names else F.lit(
            entity.defaults.get(f.name)).cast(f.dataType)
        cols.append(value.alias(f.name))
    return extract.select(*cols, "extract_date")


def store_as_received(extract: DataFrame, entity: Entity, path: str) -> None:
    """Store an extract in its own layout, replacing only its dates."""
    _declared_columns(extract, entity)
    cluster_for_write(extract, ("extract_date",)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(path)


def read_conformed(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """All extracts stored by :func:`store_as_received`, conformed.  Dates
    that share a layout are read together."""
    folders = [f"{path}/{name}" for name in list_children(spark, path) if name.startswith("extract_date=")]
    if not folders:
        raise FileNotFoundError(f"no extracts of {entity.name} under {path}")
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda folder: spark.read.parquet(folder).schema.json(), folders))
    by_layout = defaultdict(list)
    for folder, schema in zip(folders, schemas):
        by_layout[schema].append(folder)
    rows = None
    for schema, dates in by_layout.items():
        layout = StructType.fromJson(json.loads(schema)).add("extract_date", "date")
        part = spark.read.option("basePath", path).schema(layout).parquet(*dates)
        rows = conform(part, entity) if rows is None else rows.unionByName(conform(part, entity))
    return rows


def read_conformed_day(spark: SparkSession, path: str, entity: Entity, day: dt.date) -> DataFrame | None:
    """One date's extract stored by :func:`store_as_received`, conformed, or
    None if there is none.  Only that date's folder is opened."""
    folder = f"{path}/extract_date={day}"
    if not path_exists(spark, folder):
        return None
    return conform(spark.read.parquet(folder).withColumn("extract_date", F.lit(day)), entity)
