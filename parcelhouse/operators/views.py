"""Dashboard views over the marts and the extensions that fill the marts'
empty columns (period grains, rank, growth, market share, utilisation)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions import ratio
from parcelhouse.operators.keys import assign_keys
from parcelhouse.operators.marts import performance_aggregates, performance_measures


def executive_summary(daily: DataFrame, resources: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The one-row executive dashboard for ``as_of``."""
    day = F.lit(as_of).cast("date")
    d = daily.where(F.col("date_type") == "DAILY").agg(
        F.sum(F.when(F.col("date_value") == day, F.col("total_deliveries"))).cast("long").alias("today_deliveries"),
        F.sum(F.when(F.col("date_value") == day, F.col("total_revenue"))).cast("decimal(18,2)").alias("today_revenue"),
        F.sum(F.when(F.col("date_value") >= F.date_sub(day, 30), F.col("on_time_percentage"))).alias("_rate_sum"),
        F.count(F.when(F.col("date_value") >= F.date_sub(day, 30), F.col("on_time_percentage"))).alias("_rate_n"),
    )
    r = resources.agg(
        F.count_if((F.col("resource_type") == "DRIVER") & (F.col("status") == "Active")).alias("active_drivers"),
        F.count_if((F.col("resource_type") == "VEHICLE") & (F.col("status") == "Available")).alias("available_vehicles"),
    )
    c = customers.agg(
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.count_if(F.col("days_since_last_order") > 90).alias("inactive_customers"),
    )
    return d.crossJoin(r).crossJoin(c).select(
        day.alias("report_date"),
        "today_deliveries",
        "today_revenue",
        ratio(F.col("_rate_sum"), F.col("_rate_n"), 5, 2).alias("monthly_on_time_rate"),
        F.col("active_drivers").cast("long"),
        F.col("available_vehicles").cast("long"),
        F.col("active_customers").cast("long"),
        F.col("inactive_customers").cast("long"),
    )


def top_performers(resources: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest active drivers and available vehicles."""
    order = [
        F.col("total_deliveries").desc(),
        F.col("on_time_percentage").desc_nulls_last(),
        F.col("resource_type").asc(),
        F.col("resource_key").asc(),
    ]
    top = resources.where(F.col("status").isin("Active", "Available")).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "resource_type", "resource_key", "resource_name", "total_deliveries", "on_time_percentage",
        "total_revenue", "avg_rating", "performance_tier",
    )


def financial_summary(financial: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly financial rows of the run year, numbered in report order."""
    rows = financial.where((F.col("period_type") == "MONTHLY") & (F.col("year") == as_of.year)).select(
        "analysis_dimension", "dimension_name", "dimension_key", "year", "month", "total_revenue", "total_cost",
        "gross_profit", "gross_margin_pct", "revenue_per_delivery",
    )
    order = [
        F.col("year").asc(), F.col("month").asc(), F.col("total_revenue").desc_nulls_last(),
        F.col("analysis_dimension").asc(), F.col("dimension_name").asc(), F.col("dimension_key").asc(),
    ]
    numbered = assign_keys(rows, order, "ordinal")
    return numbered.select(
        F.col("ordinal").cast("int"), "analysis_dimension", "dimension_name", "year", "month", "total_revenue",
        "total_cost", "gross_profit", "gross_margin_pct", "revenue_per_delivery",
    )


def inactive_customers(customers: DataFrame) -> DataFrame:
    """Customers who ordered before but not within the last 90 days."""
    return customers.where(F.col("days_since_last_order") > 90).select(
        "customer_key", "customer_id", "customer_name", "loyalty_level", "last_order_date",
        "days_since_last_order", "total_deliveries", "total_spent",
    )


PERIOD_COLUMNS = [
    "date_type", "date_value", "year", "quarter", "month", "total_deliveries", "completed_deliveries",
    "on_time_deliveries", "late_deliveries", "on_time_percentage", "completion_rate", "total_distance_km",
    "avg_delivery_time_min", "active_drivers", "active_vehicles", "avg_deliveries_per_driver",
    "total_revenue", "gross_profit", "profit_margin_pct",
]


def delivery_performance_periods(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly and quarterly delivery performance straight from the facts,
    in one grouping-sets pass (distinct counts do not add up over days)."""
    dates = dim_date.select("date_key", "year", "quarter", "month")
    base = fact.drop("year", "month").join(dates, "date_key", "inner")
    agg = base.groupingSets([["year", "month"], ["year", "quarter"]], "year", "quarter", "month").agg(
        *performance_aggregates(), F.grouping("month").alias("_gm")
    )
    monthly = F.col("_gm") == 0
    start = F.when(monthly, F.make_date("year", "month", F.lit(1))).otherwise(
        F.make_date("year", (F.col("quarter") - 1) * 3 + 1, F.lit(1))
    )
    out = agg.select(
        F.when(monthly, F.lit("MONTHLY")).otherwise(F.lit("QUARTERLY")).alias("date_type"),
        start.alias("date_value"),
        "year",
        F.when(monthly, F.quarter(start)).otherwise(F.col("quarter")).alias("quarter"),
        F.when(monthly, F.col("month")).alias("month"),
        "total_deliveries", "completed_deliveries", "on_time_deliveries", "late_deliveries",
        "total_distance_km", "active_drivers", "active_vehicles", "total_revenue",
        *performance_measures(),
    )
    return out.select(
        "date_type", "date_value", F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
        *PERIOD_COLUMNS[5:],
    )


def resource_rank(resources: DataFrame) -> DataFrame:
    """Competition rank within each resource type by deliveries, then
    on-time percentage (nulls last); ties share a rank.

    Ranks are computed on the distinct (deliveries, percentage) values with
    their row counts, so no task ever holds a whole resource type.
    """
    resources = resources.select("resource_type", "resource_key", "total_deliveries", "on_time_percentage")
    values = resources.groupBy("resource_type", "total_deliveries", "on_time_percentage").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("resource_type").orderBy(
        F.col("total_deliveries").desc(), F.col("on_time_percentage").desc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        F.col("resource_type").alias("_rt"), F.col("total_deliveries").alias("_td"), F.col("on_time_percentage").alias("_pct"),
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("performance_rank"),
    )
    joined = resources.join(
        ranked,
        (F.col("resource_type") == F.col("_rt"))
        & (F.col("total_deliveries") == F.col("_td"))
        & F.col("on_time_percentage").eqNullSafe(F.col("_pct")),
        "inner",
    )
    return joined.select("resource_type", "resource_key", "total_deliveries", "on_time_percentage", "performance_rank")


def financial_growth(financial: DataFrame) -> DataFrame:
    """Month-over-month growth against the same dimension value's row for
    the immediately preceding calendar month (an equi-join, no window)."""
    cur = financial.select(
        "analysis_dimension", "dimension_key", "year", "month", "total_revenue", "total_deliveries", "total_cost",
        F.when(F.col("month") == 1, F.col("year") - 1).otherwise(F.col("year")).alias("_py"),
        F.when(F.col("month") == 1, F.lit(12)).otherwise(F.col("month") - 1).alias("_pm"),
    )
    prev = financial.select(
        F.col("analysis_dimension").alias("_pd"), F.col("dimension_key").alias("_pk"),
        F.col("year").alias("_y"), F.col("month").alias("_m"),
        F.col("total_revenue").alias("_rev"), F.col("total_deliveries").alias("_vol"), F.col("total_cost").alias("_cost"),
    )
    j = cur.join(
        prev,
        (cur["analysis_dimension"] == prev["_pd"]) & (cur["dimension_key"] == prev["_pk"])
        & (cur["_py"] == prev["_y"]) & (cur["_pm"] == prev["_m"]),
        "left",
    )

    def growth(now: str, before: str):
        return ratio(F.col(now) - F.col(before), F.col(before), 10, 2, 100)

    return j.select(
        "analysis_dimension", "dimension_key", "year", "month",
        growth("total_revenue", "_rev").alias("revenue_growth_pct"),
        growth("total_deliveries", "_vol").alias("volume_growth_pct"),
        growth("total_cost", "_cost").alias("cost_growth_pct"),
    )


def market_share(financial: DataFrame) -> DataFrame:
    """Each row's share of its analysis dimension's monthly revenue."""
    totals = financial.groupBy("analysis_dimension", "year", "month").agg(F.sum("total_revenue").alias("_all"))
    return financial.join(totals, ["analysis_dimension", "year", "month"], "inner").select(
        "analysis_dimension", "dimension_key", "year", "month", "total_revenue",
        ratio(F.col("total_revenue"), F.col("_all"), 5, 2, 100).alias("market_share_pct"),
    )


def resource_utilization(fact: DataFrame, dim_driver: DataFrame, dim_vehicle: DataFrame, shift_hours: float = 8) -> DataFrame:
    """Working hours from delivery durations and utilisation over active
    days times a shift length, per current driver and vehicle."""
    def per(key: str, dim: DataFrame, label: str) -> DataFrame:
        agg = fact.groupBy(F.col(key).alias("resource_key")).agg(
            F.sum("delivery_duration_min").alias("_min"),
            F.count_distinct(F.to_date("delivery_time")).alias("active_days"),
        )
        members = dim.where(F.col("is_current")).select(F.col(key).alias("resource_key"))
        j = members.join(agg, "resource_key", "left")
        minutes = F.coalesce(F.col("_min"), F.lit(0))
        days = F.coalesce(F.col("active_days"), F.lit(0))
        return j.select(
            F.lit(label).alias("resource_type"),
            "resource_key",
            ratio(minutes, F.lit(60), 10, 2).alias("total_working_hours"),
            days.cast("long").alias("active_days"),
            ratio(ratio(minutes, F.lit(60), 10, 2), days * F.lit(shift_hours), 10, 2, 100).alias("utilization_rate"),
        )

    return per("driver_key", dim_driver, "DRIVER").unionByName(per("vehicle_key", dim_vehicle, "VEHICLE"))
