"""Delivery streams store each batch's rows once and correct earlier batches."""

import datetime as dt

from helpers import d, raw_rows

from parcelhouse.schemas import DELIVERIES, FACT_REFERENCES
from parcelhouse.sources.raw import land_raw, stamp_ingest
from parcelhouse.streaming import jobs

DAYS = [d("2025-01-01"), d("2025-01-02"), d("2025-01-03")]


def _land(spark, path, days):
    """Each day brings a new delivery and sends "a" again, picked up on that day."""
    rows = [{"delivery_id": i, "pickup_time": f"{day} 08:00:00", "departure_time": f"{day} 09:00:00", "delivery_time": f"{day} 10:00:00",
             "total_delivery_cost": 10.0 + day.day, "delivery_status": "Delivered", "extract_date": day,
             **{key: "known" if i == "a" or day != DAYS[1] else "unknown" for _, key in FACT_REFERENCES}}
            for day in days for i in ("a", f"new {day.day}")]
    land_raw(stamp_ingest(raw_rows(spark, DELIVERIES, rows), DELIVERIES), path)


def test_counts_take_back_what_a_later_first_row_replaces(spark, tmp_root):
    raw, work = f"{tmp_root}/raw", f"{tmp_root}/work"
    _land(spark, raw, DAYS[1:])
    jobs.delivery_daily_counts(spark, raw, work, files_per_batch=1)
    _land(spark, raw, DAYS[:1])  # the earliest day comes last
    counts = jobs.delivery_daily_counts(spark, raw, work, files_per_batch=1)
    assert sorted((r.pickup_date, r.deliveries, r.delivered, float(r.revenue)) for r in counts.collect()) == [
        (DAYS[0], 2, 2, 22.0), (DAYS[1], 1, 1, 12.0), (DAYS[2], 1, 1, 13.0)]
    stored = [spark.read.parquet(f"{work}/first_rows/v={v}").count() for v in range(3)]
    assert stored == [2, 2, 2]  # no batch stores earlier rows again


def test_facts_of_a_batch_replace_earlier_ones(spark, tmp_root):
    raw, work = f"{tmp_root}/raw", f"{tmp_root}/work"
    dims = {dim: spark.createDataFrame([(7, "known", DAYS[0], dt.date(9999, 12, 31))],
                                       f"{dim}_key long, {key} string, effective_date date, expiry_date date")
            for dim, key in FACT_REFERENCES}
    _land(spark, raw, DAYS[1:])
    jobs.delivery_fact_stream(spark, raw, dims, work, files_per_batch=1)
    _land(spark, raw, DAYS[:1])
    loaded, rejects = jobs.delivery_fact_stream(spark, raw, dims, work, files_per_batch=1)
    assert sorted((r.delivery_id, r.date_key) for r in loaded.collect()) == [("a", 20250101), ("new 1", 20250101), ("new 3", 20250103)]
    assert [(r.extract_date, r.delivery_id) for r in rejects.collect()] == [(DAYS[1], "new 2")]
    stored = [spark.read.parquet(f"{work}/staged_days/v={v}").count() for v in range(3)]
    assert stored == [2, 2, 2]
