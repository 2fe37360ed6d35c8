"""IDs and rows that the bulk build shuffles in a shorter form, or not at all."""

import datetime as dt

from helpers import d, raw_rows
from pyspark.sql import functions as F

from parcelhouse.functions import pack_id, unpack_id
from parcelhouse.operators import cleaning, facts, reports, scd2
from parcelhouse.schemas import CUSTOMERS, DELIVERIES, FACT_REFERENCES

UUID = "00716fe3-858c-4128-b90f-65535bc1fdc4"


def test_packed_ids_keep_every_text_apart(spark):
    ids = [UUID, UUID.upper(), UUID.replace("-", ""), UUID + "\n", "", "C-1", "é" * 7, "é" * 8, "x" * 15, "x" * 16, "\0" + "x" * 15, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", pack_id(F.col("id")))
    back = rows.select("id", unpack_id(F.col("packed")).alias("back"), F.octet_length("packed").alias("size")).collect()
    assert [r.back for r in back] == ids
    assert back[0].size == 16 and sum(r.size == 16 for r in back) == 1
    assert rows.select("packed").distinct().count() == len(ids)


def test_only_returning_keys_are_compared_with_their_past(spark):
    days = [d("2025-01-01") + dt.timedelta(days=n) for n in range(3)]
    seen = [("a", "x", 0), ("a", "y", 1), ("a", "y", 2), ("b", "x", 0), ("b", "x", 2), ("c", None, 1)]
    raw = raw_rows(spark, CUSTOMERS, [{"customer_id": i, "customer_name": name, "extract_date": days[n]} for i, name, n in seen])
    staged = cleaning.stage(raw, CUSTOMERS)
    returning = scd2.returning_keys(staged, CUSTOMERS)
    assert returning.count() == 2
    versions = scd2.all_versions(staged, CUSTOMERS, returning=returning)
    assert versions.columns == scd2.all_versions(staged, CUSTOMERS).columns
    assert sorted(map(str, versions.collect())) == sorted(map(str, scd2.all_versions(staged, CUSTOMERS).collect()))
    assert versions.count() == 4


def test_deliveries_stay_in_place_for_dimensions_much_smaller_than_they_are(spark):
    dims = {dim: spark.range(3).withColumnRenamed("id", f"{dim}_key") for dim, _ in FACT_REFERENCES}
    dims["package"] = spark.range(30)
    assert facts.small_dimensions(dims, 100) == {dim for dim, _ in FACT_REFERENCES} - {"package"}
    assert facts.small_dimensions(dims, 14) == set()


def test_repeated_ids_are_counted_in_packed_form(spark):
    rows = spark.createDataFrame([(i,) for i in [UUID, UUID, UUID, UUID.upper(), "C-1", "C-1", None]], "delivery_id string")
    found = reports.unique_key_check({"fact": (rows, ["delivery_id"])})
    assert [tuple(r) for r in found.collect()] == [("fact", "delivery_id", 2, 3, 1)]
    assert "unhex" in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_reload_keeps_what_it_reads_several_times(spark, tmp_root):
    day = d("2025-01-01")
    raw = raw_rows(spark, DELIVERIES, [
        {"delivery_id": f"d{n}", "delivery_time": "2025-01-01 10:00:00", "extract_date": day, **{key: "x" for _, key in FACT_REFERENCES}}
        for n in range(4)])
    dims = {dim: spark.createDataFrame([("x", 7, day, d("9999-12-31"))],
                                       f"{dim}_id string, {dim}_key long, effective_date date, expiry_date date") for dim, _ in FACT_REFERENCES}
    late = dims | {"customer": dims["customer"].where("customer_id = 'y'")}
    rejected = facts.rejected_rows(facts.resolve_keys(cleaning.stage(raw, DELIVERIES), late))
    stored, kept = spark.createDataFrame([("d1",)], "delivery_id string"), {}

    def store(name, rows):
        rows.write.parquet(f"{tmp_root}/{name}")
        kept[name] = spark.read.parquet(f"{tmp_root}/{name}")
        return kept[name]

    found = facts.recover(rejected, dims, stored, day, None, 10, store)
    assert sorted((r.fact_delivery_id, r.delivery_id, r.customer_key) for r in found.collect()) == [(11, "d0", 7), (12, "d2", 7), (13, "d3", 7)]
    assert {name: rows.count() for name, rows in kept.items()} == {"waiting": 3, "found": 3}
