"""Streams stopped halfway and resumed from their checkpoint give the batch
results."""

import os
import tempfile

from pyspark.sql import functions as F

from parcelhouse.operators import scd2
from parcelhouse.plans import daily
from parcelhouse.plans.ingest import ingest_entity
from parcelhouse.plans.warehouse import Warehouse
from parcelhouse.schemas import CUSTOMERS, DELIVERIES
from parcelhouse.streaming import jobs


def _canon(df):
    cols = sorted(df.columns)
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_streams_resume_to_batch_results(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="parcelhouse-swh-"))
    dates = daily.extract_dates(spark, src)
    half = dates[: len(dates) // 2]
    rest = dates[len(dates) // 2:]

    work = tempfile.mkdtemp(prefix="parcelhouse-stream-")
    raw_d, raw_c = f"{work}/raw_deliveries", f"{work}/raw_customers"
    ingest_entity(spark, src, DELIVERIES, raw_root=raw_d, dates=half)
    ingest_entity(spark, src, CUSTOMERS, raw_root=raw_c, dates=half)
    jobs.delivery_daily_counts(spark, raw_d, f"{work}/counts", files_per_batch=16)
    jobs.customer_dimension_stream(spark, raw_c, f"{work}/cust", files_per_batch=16)
    ingest_entity(spark, src, DELIVERIES, raw_root=raw_d, dates=rest)
    ingest_entity(spark, src, CUSTOMERS, raw_root=raw_c, dates=rest)
    counts = jobs.delivery_daily_counts(spark, raw_d, f"{work}/counts", files_per_batch=16)
    dim = jobs.customer_dimension_stream(spark, raw_c, f"{work}/cust", files_per_batch=16)

    staged = wh.staged(DELIVERIES)
    first = staged.groupBy("delivery_id").agg(F.min("extract_date").alias("extract_date")).join(
        staged, ["delivery_id", "extract_date"]
    )
    assert _canon(counts) == _canon(jobs.daily_counts(first))
    expected = scd2.build_history(wh.staged(CUSTOMERS), CUSTOMERS).drop("created_at", "updated_at")
    assert _canon(dim.drop("created_at", "updated_at")) == _canon(expected)


def test_fact_stream_equals_batch_fact(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="parcelhouse-swh-"))
    work = tempfile.mkdtemp(prefix="parcelhouse-fstream-")
    ingest_entity(spark, src, DELIVERIES, raw_root=f"{work}/raw")
    loaded, rejects = jobs.delivery_fact_stream(spark, f"{work}/raw", wh.dims(), work, files_per_batch=32)
    assert _canon(loaded) == _canon(wh.fact().select(*jobs.STREAM_FACT_COLUMNS))
    assert _canon(rejects) == _canon(wh.rejects())
