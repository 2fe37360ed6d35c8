"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.session import scratch_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the corpus tables below ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Tables that :func:`store` writes in this block are removed at its end,
    unless they are kept.  Store what is still needed of them before."""
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def store(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later jobs then start from the stored rows: nothing is computed twice,
    ids given to rows stay as they are, and a lost executor costs only its
    own tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"llm/{name}")
    if not keep and _TEMPORARY.get() is not None:
        _TEMPORARY.get().append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_place(docs: DataFrame) -> Column | None:
    """Where each row of a table read from Parquet files lies: file and row
    number.  None for DataFrames of another kind."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        return None
    return place


def with_places(docs: DataFrame, place: Column | None, name: str) -> DataFrame:
    """``doc`` (all columns of a row) and ``place``, which is different in
    every row and the same whenever the rows are read.  Without a ``place``
    a copy of the rows is stored."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    if place is None:
        return store(docs.select(row, F.monotonically_increasing_id().alias("place")), name)
    return docs.select(row, place.alias("place"))


def own_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    return base if base.lower() not in {c.lower() for c in df.columns} else f"{base}_{uuid.uuid4().hex[:8]}"


def text_or_empty(text: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
