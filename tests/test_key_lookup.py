"""Surrogate keys looked up for deliveries that crowd on one customer, and
numbers given to wide rows."""

import datetime as dt

from helpers import d
from pyspark.sql import functions as F

from parcelhouse.operators import facts
from parcelhouse.operators.keys import number_rows
from parcelhouse.schemas import FACT_REFERENCES

DAYS = [d("2025-01-01") + dt.timedelta(days=n) for n in range(12)]
END = d("9999-12-31")


def _versions(spark, dimension, rows):
    return spark.createDataFrame(rows, f"{dimension}_id string, {dimension}_key long, effective_date date, expiry_date date")


def test_half_of_the_deliveries_belong_to_one_customer(spark):
    customers = [("busy", 1, DAYS[1], DAYS[4]), ("busy", 2, DAYS[4], DAYS[5]), ("busy", 3, DAYS[5], END)]
    customers += [(f"c{n}", 10 + n, DAYS[n % 3], END) for n in range(40)]
    dims = {dim: _versions(spark, dim, [("x", 7, DAYS[0], END)]) for dim, _ in FACT_REFERENCES}
    dims["customer"] = _versions(spark, "customer", customers)

    def customer(n):
        return "busy" if n % 2 else None if n % 10 == 0 else f"c{n % 50}"

    rows = [(DAYS[n % 12], f"d{n}", customer(n), *["x"] * 5, dt.datetime(2025, 1, 9)) for n in range(3000)]
    ids = ", ".join(f"{key} string" for _, key in FACT_REFERENCES)
    staged = spark.createDataFrame(rows, f"extract_date date, delivery_id string, {ids}, delivery_time timestamp_ntz")

    busy = {dim: {r["id"]: r["_ph_parts"] for r in ids.collect()} for dim, ids in facts.busy_ids(staged, 100).items()}
    assert busy.pop("customer") == {"busy": 15, None: 3}
    assert busy == {dim: {"x": 30} for dim, _ in FACT_REFERENCES if dim != "customer"}
    assert facts.busy_ids(staged) == {}
    resolved = facts.resolve_keys(staged, dims, part_rows=100)
    assert resolved.exceptAll(facts.resolve_keys(staged, dims)).isEmpty()
    assert resolved.columns[:len(staged.columns)] == staged.columns
    got = {r.delivery_id: (r.customer_key, r.driver_key, r.date_key) for r in resolved.collect()}
    expected = {}
    for day, delivery, who, *_ in rows:
        valid = [key for name, key, start, end in customers if name == who and start <= day < end]
        expected[delivery] = (valid[0] if valid else None, 7, 20250109)
    assert resolved.count() == len(rows) and got == expected
    assert None in {key for key, _, _ in got.values()}


def test_numbers_follow_the_identity_and_skip_what_is_not_chosen(spark):
    rows = spark.createDataFrame([(f"k{n:03}", "wide" * n) for n in range(50)], "id string, text string").repartition(7)
    numbered = number_rows(rows, ["id"], "number", start=100, chosen=rows.where(F.col("id") >= "k010"))
    assert sorted((r.number, r.id, r.text) for r in numbered.collect()) == [
        (91 + n, f"k{n:03}", "wide" * n) for n in range(10, 50)]


def test_small_dimensions_are_broadcast_to_busy_ids(spark, tmp_root):
    ids = ", ".join(f"{key} string" for _, key in FACT_REFERENCES)
    rows = [(DAYS[1], f"d{n}", *["x"] * 6, dt.datetime(2025, 1, 9)) for n in range(300)]
    staged = spark.createDataFrame(rows, f"extract_date date, delivery_id string, {ids}, delivery_time timestamp_ntz")
    dims = {}
    for dim, _ in FACT_REFERENCES:
        _versions(spark, dim, [("x", 7, DAYS[0], END)]).write.parquet(f"{tmp_root}/{dim}")
        dims[dim] = spark.read.parquet(f"{tmp_root}/{dim}")
    plan = facts.resolve_keys(staged, dims, part_rows=100)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
