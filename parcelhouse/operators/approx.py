"""Approximate aggregates for large-scale reporting.

* Distinct counts use HyperLogLog sketches, which hold small sets exactly.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``), which
  return observed values with a bounded rank error.
* Heavy hitters use mergeable frequent-item sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_daily_distinct_counts(fact: DataFrame, dim_date: DataFrame, precision: int = 14) -> DataFrame:
    """Per delivery date: exact deliveries and estimated distinct drivers,
    vehicles and customers.  A sketch of 2^14 cells has a standard error
    below 1% and counts a few hundred keys or fewer exactly."""
    dates = dim_date.select("date_key", F.col("full_date").alias("date_value"))
    distinct = lambda key: F.hll_sketch_estimate(F.hll_sketch_agg(key, precision))
    counted = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        distinct("driver_key").alias("drivers_est"), distinct("vehicle_key").alias("vehicles_est"), distinct("customer_key").alias("customers_est"),
    )
    return counted.join(dates, "date_key").select("date_value", "total_deliveries", "drivers_est", "vehicles_est", "customers_est")


def approx_duration_quantiles(fact: DataFrame, dim_route: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile delivery duration per route region and
    month (rank error at most 1/accuracy of the group size)."""
    regions = dim_route.select("route_key", "region")
    timed = fact.where(F.col("delivery_duration_min").isNotNull()).join(regions, "route_key", "left")
    g = timed.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("timed"),
        F.percentile_approx("delivery_duration_min", [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select(
        "region", "year", "month", F.col("timed").cast("long"),
        F.col("_q")[0].cast("int").alias("p50_min"), F.col("_q")[1].cast("int").alias("p95_min"),
    )


def approx_top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10, tracked: int = 20_000) -> DataFrame:
    """Up to ``k`` heaviest customers per month.

    A sketch that tracks ``tracked`` customers overcounts by at most about
    4 / ``tracked`` of the month's facts and never undercounts, so every
    customer above 1% of a month is found.
    """
    ids = dim_customer.select("customer_key", "customer_id")
    months = fact.select("year", "month", "customer_key").join(ids, "customer_key").groupBy("year", "month").agg(
        F.expr(f"approx_top_k(customer_id, {int(k)}, {int(tracked)})").alias("top"))
    each = months.select("year", "month", F.explode("top").alias("top"))
    order = Window.partitionBy("year", "month").orderBy(F.desc("count_est"), F.asc("customer_id"))  # at most k rows each
    return each.select("year", "month", F.col("top.item").alias("customer_id"), F.col("top.count").alias("count_est")).select(
        "year", "month", F.row_number().over(order).alias("position"), "customer_id", "count_est")
