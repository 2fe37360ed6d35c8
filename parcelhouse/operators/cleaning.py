"""Staging: clean each extract date's raw rows into one typed row per key.

Per extract date: strip spaces from both ends of every text value, turn
empty text into null, drop rows without a key, keep one row per key (the
least cleaned row comparing columns in source order, nulls first), then
apply the entity's validation rules and type conversions.

Deduplication is a grouped ``min`` over a struct of the row, so Spark
combines map-side before shuffling and a repeated key never collects its
rows into one task.  Few keys repeat within a day: when the caller passes
those (:func:`repeated_keys`), only their rows are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelhouse.functions import blank_to_null, day_ts, ratio, strip_spaces
from parcelhouse.schemas import EMAIL_PATTERN, PHONE_STRIP_PATTERN, Entity

_ROW = "_row"
_KEY = "_ph_key"

#: Up to so many repeated keys are sent to every task.
FEW_KEYS = 2_000_000


def clean_text(rows: DataFrame, entity: Entity) -> DataFrame:
    """Trim spaces and null out blanks in every text column of raw rows
    (``entity.raw_columns`` plus ``extract_date``)."""
    cols = []
    for f in entity.raw_schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = blank_to_null(strip_spaces(c))
        cols.append(c.alias(f.name))
    return rows.select(*cols, "extract_date")


def _row_struct(entity: Entity) -> Column:
    return F.struct(*[F.col(c) for c in entity.raw_columns])


def _keyed(cleaned: DataFrame, entity: Entity) -> DataFrame:
    return cleaned.where(F.col(entity.key).isNotNull()).withColumn(_KEY, F.xxhash64("extract_date", entity.key))


def repeated_keys(rows: DataFrame, entity: Entity) -> DataFrame:
    """Hashes of the (extract_date, key) pairs that more than one raw row has.
    Pairs that only share a hash are listed too, which costs a little work."""
    return _keyed(clean_text(rows, entity), entity).groupBy(_KEY).count().where("count > 1").select(_KEY)


def dedupe_per_day(cleaned: DataFrame, entity: Entity, repeated: DataFrame | None = None) -> DataFrame:
    """One cleaned row per (extract_date, key) with a non-null key.  With
    ``repeated`` (:func:`repeated_keys`) all other rows stay where they are."""
    if repeated is not None:
        keyed, few = _keyed(cleaned, entity), F.broadcast(repeated)
        single = keyed.join(few, _KEY, "left_anti").select("extract_date", *entity.raw_columns)
        return single.unionByName(dedupe_per_day(keyed.join(few, _KEY, "left_semi"), entity))
    key = entity.key
    return (
        cleaned.where(F.col(key).isNotNull())
        .groupBy("extract_date", key)
        .agg(F.min(_row_struct(entity)).alias(_ROW))
        .select("extract_date", *[F.col(f"{_ROW}.{c}").alias(c) for c in entity.raw_columns])
    )


def apply_rules(deduped: DataFrame, entity: Entity) -> DataFrame:
    """Validation rules and type conversions on deduplicated rows."""
    cols = []
    for c in entity.staged_columns:
        e = F.col(c)
        if entity.email_rule and c == "email":
            e = F.when(e.rlike(EMAIL_PATTERN), e)
        if entity.phone_rule and c == "phone":
            e = F.regexp_replace(e, PHONE_STRIP_PATTERN, "")
        conv = entity.conversions.get(c)
        if conv is not None:
            e = conv(e)
        cols.append(e.alias(c))
    return deduped.select("extract_date", *cols)


def stage(rows: DataFrame, entity: Entity, run_ts: dt.datetime | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Staged rows of every extract date present in ``rows``.

    Returns the entity's staged columns, ``load_timestamp`` (the run time, or
    midnight of the extract date), ``source_file`` (``HDFS-<date>``) and
    ``extract_date``.
    """
    typed = apply_rules(dedupe_per_day(clean_text(rows, entity), entity, repeated), entity)
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else day_ts(F.col("extract_date"))
    return typed.select(
        *entity.staged_columns,
        ts.alias("load_timestamp"),
        F.concat(F.lit("HDFS-"), F.date_format("extract_date", "yyyy-MM-dd")).alias("source_file"),
        "extract_date",
    )


def staged_output(staged: DataFrame, entity: Entity) -> DataFrame:
    """The staging table's published columns."""
    return staged.select(*entity.staged_columns, "load_timestamp", "source_file")


def key_counts(rows: DataFrame, entity: Entity) -> DataFrame:
    """Rows per (extract_date, cleaned key), null key included, with the
    number of distinct cleaned rows behind each key."""
    cleaned = clean_text(rows, entity)
    return cleaned.groupBy("extract_date", entity.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(_row_struct(entity)).alias("versions"),
    )


def quality_report(rows: DataFrame, entity: Entity) -> DataFrame:
    """Per extract date: rows read, null keys removed, duplicates removed,
    rows kept and the retained percentage."""
    key = entity.key
    per_key = clean_text(rows, entity).groupBy("extract_date", key).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_key.groupBy("extract_date").agg(
        F.sum("n").alias("initial_records"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count(key).alias("final_records"),
    )
    return per_day.select(
        F.lit(entity.name).alias("entity"),
        "extract_date",
        F.col("initial_records").cast("long"),
        F.col("null_keys").cast("long"),
        (F.col("initial_records") - F.col("null_keys") - F.col("final_records")).cast("long").alias("duplicates"),
        F.col("final_records").cast("long"),
        ratio(F.col("final_records"), F.col("initial_records"), 5, 2, factor=100).alias("retention_pct"),
    )


def quarantine(rows: DataFrame, entity: Entity) -> DataFrame:
    """Rows staging removes, grouped by reason: null keys, and for each key
    seen more than once a day the removed copies and distinct versions."""
    counts = key_counts(rows, entity)
    key = F.col(entity.key)
    return counts.where(key.isNull() | (F.col("n") > 1)).select(
        F.lit(entity.name).alias("entity"),
        "extract_date",
        key.alias("key_value"),
        F.when(key.isNull(), F.lit("null_key")).otherwise(F.lit("duplicate")).alias("reason"),
        F.when(key.isNull(), F.col("n")).otherwise(F.col("n") - 1).cast("long").alias("removed_rows"),
        F.when(key.isNotNull(), F.col("versions")).cast("long").alias("distinct_versions"),
    )
