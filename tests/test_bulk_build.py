"""Steps of the bulk build that leave wide rows where they are."""

import datetime as dt

from helpers import d, raw_rows
from pyspark.sql import functions as F

from parcelhouse.operators import cleaning, marts
from parcelhouse.operators.keys import number_placed, place_rows
from parcelhouse.schemas import CUSTOMERS


def test_only_rows_with_repeated_keys_are_grouped(spark):
    day, ids = d("2025-01-01"), ["a", " a ", "b", "c", None, "", "c", "c"]
    rows = [{"customer_id": i, "customer_name": f"name {n}", "extract_date": day + dt.timedelta(days=n // 7)} for n, i in enumerate(ids)]
    raw = raw_rows(spark, CUSTOMERS, rows)
    repeated = cleaning.repeated_keys(raw, CUSTOMERS)
    assert repeated.count() == 2  # "a" and "c" on the first day
    expected = cleaning.stage(raw, CUSTOMERS)
    staged = cleaning.stage(raw, CUSTOMERS, repeated=repeated)
    assert staged.schema.names == expected.schema.names
    assert sorted(map(str, staged.collect())) == sorted(map(str, expected.collect()))
    assert staged.count() == 4


def test_stored_rows_are_numbered_by_place(spark, tmp_root):
    rows = spark.range(500).select(F.format_string("k%03d", F.pmod(F.col("id") * 7, F.lit(500))).alias("id"), (F.col("id") % 3).alias("part"))
    placed = place_rows(rows.repartition(9), ["id"])
    placed.write.partitionBy("part").parquet(f"{tmp_root}/rows")
    numbered = number_placed(spark.read.parquet(f"{tmp_root}/rows"), "number")
    assert sorted((r.number, r.id) for r in numbered.collect()) == [(n + 1, f"k{n:03}") for n in range(500)]
    none = place_rows(rows.limit(0), ["id"])
    assert number_placed(none, "number").count() == 0


def test_customers_count_once_a_month_whatever_their_routes(spark):
    money = ", ".join(f"{c} decimal(15,2)" for c in marts.MONEY)
    accounts = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 4), (None, 1)]
    per_account = spark.createDataFrame(
        [(c, r, 2025, 1, 1, 1, *[None] * len(marts.MONEY)) for c, r in accounts],
        f"customer_key long, route_key long, year int, month int, n long, completed long, {money}")
    customers = spark.createDataFrame([(1, "P", "T", True), (2, "P", "U", True)],
                                      "customer_key long, province string, customer_type string, is_current boolean")
    routes = spark.createDataFrame([(1, "N", True), (2, "N", True), (3, "S", True)], "route_key long, region string, is_current boolean")
    rollups = marts.account_rollups(per_account, customers, routes)
    assert {r.dimension_key: (r.total_deliveries, r.customer_count) for r in rollups.collect()} == {
        "P": (5, 2), "T": (3, 1), "U": (2, 1), "N": (4, 2), "S": (1, 1)}
    assert "distinct" not in rollups._jdf.queryExecution().analyzed().toString()
