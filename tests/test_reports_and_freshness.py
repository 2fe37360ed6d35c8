"""Report dates, malformed text, changed sources and approximate reports."""

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from parcelhouse.functions import columns
from parcelhouse.operators import approx, views
from parcelhouse.plans import reports
from parcelhouse.plans.warehouse import warehouse


def test_text_with_a_final_newline_is_malformed(spark):
    row = spark.createDataFrame([("2025-01-01 10:00:00\n", "2025-01-01\n", "12\n", "1.5\n")], "t string, d string, i string, n string").select(
        columns.parse_timestamp_text(F.col("t")), columns.parse_date_text(F.col("d")),
        columns.parse_int_text(F.col("i")), columns.parse_decimal_text(F.col("n"), 10, 2)).first()
    assert list(row) == [None] * 4


def test_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    small = spark.range(49).selectExpr("1 date_key", "id driver_key", "id % 7 vehicle_key", "1 customer_key")
    large = spark.range(30_000).selectExpr("2 date_key", "id driver_key", "id % 600 vehicle_key", "id % 5000 customer_key")
    dates = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "date_key int, full_date date")
    few, many = approx.approx_daily_distinct_counts(small.unionByName(large), dates).orderBy("date_value").collect()
    assert list(few)[1:] == [49, 49, 7, 1]
    assert many["total_deliveries"] == 30_000
    for got, exact in zip(list(many)[2:], (30_000, 600, 5000), strict=True):
        assert abs(got - exact) <= 0.05 * exact


def test_top_customers_find_the_heavy_ones(spark):
    fact = spark.range(50_000).selectExpr("2025 year", "3 month", "case when id % 10 = 0 then 0 when id % 50 = 1 then 1 else id end customer_key")
    dims = spark.range(50_000).selectExpr("id customer_key", "concat('c', id) customer_id")
    exact = Counter({"c0": 5000, "c1": 1000})
    rows = approx.approx_top_customers(fact, dims).orderBy("position").collect()
    assert [r["customer_id"] for r in rows[:2]] == ["c0", "c1"] and len(rows) <= 10
    assert all(exact[r["customer_id"]] <= r["count_est"] <= exact[r["customer_id"]] + 50 for r in rows[:2])


def test_utilization_uses_rounded_hours(spark):
    fact = spark.createDataFrame([(1, 1, 100, dt.datetime(2025, 1, 1, 9))], "driver_key int, vehicle_key int, delivery_duration_min int, delivery_time timestamp_ntz")
    members = spark.createDataFrame([(1, 1, True), (2, 2, True)], "driver_key int, vehicle_key int, is_current boolean")
    rows = views.resource_utilization(fact, members, members).where("resource_type = 'DRIVER'").orderBy("resource_key").collect()
    assert [str(rows[0][c]) for c in ("total_working_hours", "utilization_rate")] == ["1.67", "20.88"]
    assert rows[1]["utilization_rate"] is None


def test_reports_follow_their_date_and_their_sources(spark, data_dir, tmp_root):
    folder = f"{tmp_root}/extracts"
    shutil.copytree(os.path.join(data_dir, "sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    day = dt.date(2025, 12, 31)
    ages = reports.payment_status_aging(spark, folder, as_of=day)
    assert ages.columns == reports.payment_status_aging(spark, folder).columns
    before = warehouse(spark, folder)
    assert warehouse(spark, folder) is before
    path = f"{folder}/routes.parquet"
    more = spark.read.parquet(path).limit(1).withColumn("extract_date", F.lit(dt.date(2026, 6, 1))).toPandas()
    more.to_parquet(f"{folder}/new.parquet")
    spark.read.parquet(path, f"{folder}/new.parquet").toPandas().to_parquet(path)
    assert warehouse(spark, folder) is not before
