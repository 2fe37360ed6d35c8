"""Readers for the source extracts.

Every reader takes a declared schema: nothing is inferred, so postal code
``01234`` stays text and an unparseable date stays as written until staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructField, StructType

from parcelhouse.schemas import Entity


def read_extract_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one extract table stored as Parquet (``<folder>/<table>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _with_date(schema: StructType, extract_date: str | None) -> StructType:
    """The schema to read: files of many dates lie in ``extract_date=`` folders."""
    return schema if extract_date is not None else StructType(schema.fields + [StructField("extract_date", DateType(), True)])


def read_csv_extract(spark: SparkSession, path: str, entity: Entity, extract_date: str | None = None) -> DataFrame:
    """Read CSV extract files with a header and the entity's all-text schema.

    Quoted values may hold commas, doubled quotes and line breaks; spaces
    stay.  ``extract_date`` stamps the rows when the files belong to one day;
    without it the files must sit in ``extract_date=yyyy-MM-dd`` folders.
    """
    df = spark.read.schema(_with_date(entity.raw_schema, extract_date)).csv(
        path, header=True, multiLine=True, quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return df if extract_date is None else df.withColumn("extract_date", F.lit(extract_date).cast("date"))


def read_json_documents(spark: SparkSession, path: str, entity: Entity, extract_date: str | None = None) -> DataFrame:
    """Read JSON documents, one per file over any number of lines, whose
    ``entity.nested`` array holds the rows.  A document that cannot be parsed
    fails the read, so that no date lands in part."""
    rows = StructType([StructField(entity.nested, ArrayType(entity.raw_schema), True)])
    df = spark.read.schema(_with_date(rows, extract_date)).json(path, multiLine=True, mode="FAILFAST")
    return df if extract_date is None else df.withColumn("extract_date", F.lit(extract_date).cast("date"))


def read_source_files(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """An entity's source files in
    ``<folder>/<source table>/extract_date=<yyyy-MM-dd>``: JSON documents for
    nested entities, CSV for the others."""
    read = read_csv_extract if entity.nested is None else read_json_documents
    return read(spark, f"{folder.rstrip('/')}/{entity.source_table}", entity)


def read_jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    entity: Entity,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Extract a database table, in parallel ranges of ``partition_column``
    when bounds are given, and conform it to the entity's raw schema.

    The ranges only split the read; every row is read exactly once whatever
    the split, so the result does not depend on it.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.raw_schema.fields])


def extract_rows(extract: DataFrame, entity: Entity) -> DataFrame:
    """Rows of an extract in the entity's raw layout plus ``extract_date``.

    Document extracts are flattened: one row per element of the nested
    array; a null or empty array contributes nothing, and the envelope is
    dropped.
    """
    if entity.nested is None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.raw_schema.fields]
        return extract.select(*cols, "extract_date")
    flat = extract.select(F.col("extract_date"), F.inline(F.col(entity.nested)))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.raw_schema.fields]
    return flat.select(*cols, "extract_date")
