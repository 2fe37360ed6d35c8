"""The four published marts.

Each mart aggregates the fact before joining to dimensions, so every join
sees one row per member.  Sums of money stay decimal; ratios use exact
half-up rounding (:func:`parcelhouse.functions.ratio`).  Status literals
are arguments with the warehouse's values as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions import ratio

COMPLETED = "Delivered"
FAILED = "Failed"
PENDING = "Pending"
IN_TRANSIT = "In Transit"


def _stamp(run_ts: dt.datetime | None, as_of: dt.date) -> Column:
    return F.lit(run_ts or dt.datetime.combine(as_of, dt.time())).cast("timestamp")


def _sum(c: str, p: int = 18) -> Column:
    return F.sum(c).cast(f"decimal({p},2)")


def _status_count(value: str) -> Column:
    return F.count_if(F.col("delivery_status") == F.lit(value))


# ---------------------------------------------------------------- customers

CUSTOMER_MART_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "province", "country", "customer_type",
    "loyalty_level", "total_deliveries", "completed_deliveries", "failed_deliveries",
    "returned_deliveries", "on_time_deliveries", "damaged_deliveries", "total_spent",
    "avg_order_value", "max_order_value", "min_order_value", "first_order_date", "last_order_date",
    "days_since_last_order", "preferred_payment", "is_active", "avg_days_between_orders",
    "created_at", "updated_at",
]


def customer_metrics(fact: DataFrame, by: str = "customer_key", completed: str = COMPLETED, failed: str = FAILED) -> DataFrame:
    """Per-customer delivery counts, spend and order dates."""
    return fact.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        _status_count(completed).alias("completed_deliveries"),
        _status_count(failed).alias("failed_deliveries"),
        F.count_if(F.col("returned_flag")).alias("returned_deliveries"),
        F.count_if(F.col("on_time_flag")).alias("on_time_deliveries"),
        F.count_if(F.col("damaged_flag")).alias("damaged_deliveries"),
        F.sum("total_delivery_cost").alias("_spent"),
        F.count("total_delivery_cost").alias("_priced"),
        F.max("total_delivery_cost").alias("max_order_value"),
        F.min("total_delivery_cost").alias("min_order_value"),
        F.min(F.to_date("delivery_time")).alias("first_order_date"),
        F.max(F.to_date("delivery_time")).alias("last_order_date"),
    )


def preferred_payment(fact: DataFrame, by: str = "customer_key") -> DataFrame:
    """Most frequent payment method; null is a candidate; ties go to the
    smallest method with null last."""
    return most_frequent_payment(fact.groupBy(by, "payment_method").agg(F.count(F.lit(1)).alias("_n")), by)


def most_frequent_payment(counts: DataFrame, by: str = "customer_key") -> DataFrame:
    """:func:`preferred_payment` from counts ``_n`` per payment method."""
    order = F.struct((-F.col("_n")).alias("a"), F.col("payment_method").isNull().alias("b"), F.col("payment_method").alias("c"))
    return counts.groupBy(by).agg(F.min_by("payment_method", order).alias("preferred_payment"))


def customer_measures(metrics: DataFrame, as_of: dt.date) -> list[Column]:
    """Derived customer measures over :func:`customer_metrics` columns,
    zero-filled for customers without facts."""
    has = F.col("total_deliveries").isNotNull()

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return [
        z("total_deliveries"), z("completed_deliveries"), z("failed_deliveries"),
        z("returned_deliveries"), z("on_time_deliveries"), z("damaged_deliveries"),
        F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
        F.when(has, ratio(F.col("_spent"), F.col("_priced"), 18, 2)).alias("avg_order_value"),
        F.col("max_order_value").cast("decimal(15,2)").alias("max_order_value"),
        F.col("min_order_value").cast("decimal(15,2)").alias("min_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
        "preferred_payment",
        F.when(
            F.col("total_deliveries") > 1,
            ratio(F.datediff("last_order_date", "first_order_date"), F.col("total_deliveries") - 1, 10, 2),
        ).alias("avg_days_between_orders"),
    ]


def mart_customer_analytics(fact: DataFrame, dim_customer: DataFrame, as_of: dt.date,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per current customer version with its delivery metrics."""
    return finish_customers(customer_metrics(fact), preferred_payment(fact), dim_customer, as_of, run_ts)


def finish_customers(metrics: DataFrame, payments: DataFrame, dim_customer: DataFrame, as_of: dt.date,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """The customer mart from sums and preferred payments per customer."""
    current = dim_customer.where(F.col("is_current")).select(
        "customer_key", "customer_id", "customer_name", "province", "country", "customer_type",
        "loyalty_level", "is_active",
    )
    joined = current.join(metrics, "customer_key", "left").join(payments, "customer_key", "left")
    stamp = _stamp(run_ts, as_of)
    out = joined.select(
        "customer_key", "customer_id", "customer_name", "province", "country", "customer_type",
        "loyalty_level", *customer_measures(joined, as_of), "is_active",
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    return out.select(*CUSTOMER_MART_COLUMNS)


# ---------------------------------------------------------- daily operations

DELIVERY_MART_COLUMNS = [
    "date_type", "date_value", "year", "month", "month_name", "quarter", "day_of_week",
    "total_deliveries", "completed_deliveries", "pending_deliveries", "in_transit_deliveries",
    "failed_deliveries", "returned_deliveries", "on_time_deliveries", "late_deliveries",
    "damaged_deliveries", "on_time_percentage", "completion_rate", "damage_rate",
    "total_distance_km", "total_fuel_used_liters", "avg_delivery_time_min", "avg_fuel_efficiency",
    "active_drivers", "active_vehicles", "avg_deliveries_per_driver", "avg_deliveries_per_vehicle",
    "total_revenue", "total_fuel_cost", "total_toll_cost", "total_insurance_cost",
    "total_operating_cost", "gross_profit", "profit_margin_pct", "created_at", "updated_at",
]


def performance_aggregates() -> list[Column]:
    """Delivery performance aggregates shared by daily and period marts."""
    return [
        F.count(F.lit(1)).alias("total_deliveries"),
        _status_count(COMPLETED).alias("completed_deliveries"),
        _status_count(PENDING).alias("pending_deliveries"),
        _status_count(IN_TRANSIT).alias("in_transit_deliveries"),
        _status_count(FAILED).alias("failed_deliveries"),
        F.count_if(F.col("returned_flag")).alias("returned_deliveries"),
        F.count_if(F.col("on_time_flag")).alias("on_time_deliveries"),
        F.count_if(~F.col("on_time_flag")).alias("late_deliveries"),
        F.count_if(F.col("damaged_flag")).alias("damaged_deliveries"),
        _sum("distance_km").alias("total_distance_km"),
        _sum("fuel_used_liters").alias("total_fuel_used_liters"),
        F.sum("delivery_duration_min").alias("_dur_sum"),
        F.count("delivery_duration_min").alias("_dur_n"),
        F.count_distinct("driver_key").alias("active_drivers"),
        F.count_distinct("vehicle_key").alias("active_vehicles"),
        _sum("total_delivery_cost").alias("total_revenue"),
        _sum("fuel_cost").alias("total_fuel_cost"),
        _sum("toll_cost").alias("total_toll_cost"),
        _sum("insurance_cost").alias("total_insurance_cost"),
    ]


def performance_measures() -> list[Column]:
    """Rates and profit derived from :func:`performance_aggregates`."""
    total = F.col("total_deliveries")
    cost = F.col("total_fuel_cost") + F.col("total_toll_cost") + F.col("total_insurance_cost")
    profit = F.col("total_revenue") - cost
    return [
        ratio(F.col("on_time_deliveries"), total, 5, 2, 100).alias("on_time_percentage"),
        ratio(F.col("completed_deliveries"), total, 5, 2, 100).alias("completion_rate"),
        ratio(F.col("damaged_deliveries"), total, 5, 2, 100).alias("damage_rate"),
        ratio(F.col("_dur_sum"), F.col("_dur_n"), 10, 2).alias("avg_delivery_time_min"),
        ratio(F.col("total_distance_km"), F.col("total_fuel_used_liters"), 10, 2).alias("avg_fuel_efficiency"),
        ratio(total, F.col("active_drivers"), 10, 2).alias("avg_deliveries_per_driver"),
        ratio(total, F.col("active_vehicles"), 10, 2).alias("avg_deliveries_per_vehicle"),
        cost.cast("decimal(18,2)").alias("total_operating_cost"),
        profit.cast("decimal(18,2)").alias("gross_profit"),
        ratio(profit, F.col("total_revenue"), 5, 2, 100).alias("profit_margin_pct"),
    ]


def mart_delivery_performance(fact: DataFrame, dim_date: DataFrame, as_of: dt.date,
                              run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per delivery date with volumes, counts, costs and rates."""
    return finish_delivery(fact.groupBy("date_key").agg(*performance_aggregates()), dim_date, as_of, run_ts)


def finish_delivery(per_day: DataFrame, dim_date: DataFrame, as_of: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """The daily mart from the sums of each delivery date."""
    dates = dim_date.select(
        "date_key", F.col("full_date").alias("date_value"), "year", "month", "month_name", "quarter",
        F.col("day_name").alias("day_of_week"),
    )
    joined = per_day.join(dates, "date_key", "inner")
    stamp = _stamp(run_ts, as_of)
    out = joined.select(
        F.lit("DAILY").alias("date_type"), "*", *performance_measures(),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    return out.select(*DELIVERY_MART_COLUMNS)


# ----------------------------------------------------------------- resources

RESOURCE_MART_COLUMNS = [
    "resource_type", "resource_key", "resource_identifier", "resource_name", "category", "status",
    "base_location", "total_deliveries", "completed_deliveries", "failed_deliveries",
    "on_time_deliveries", "damaged_deliveries", "total_distance_km", "total_fuel_used_liters",
    "total_revenue", "total_cost", "avg_rating", "on_time_percentage", "completion_rate",
    "avg_fuel_efficiency", "profit_contribution", "total_working_hours", "utilization_rate",
    "customer_complaints", "performance_rank", "performance_tier", "created_at", "updated_at",
]

_RESOURCE_COUNTS = ["total_deliveries", "completed_deliveries", "failed_deliveries", "on_time_deliveries", "damaged_deliveries"]
_RESOURCE_SUMS = ["total_distance_km", "total_fuel_used_liters", "total_revenue", "total_cost"]


def resource_metrics(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(F.col(key).alias("resource_key")).agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        _status_count(COMPLETED).alias("completed_deliveries"),
        _status_count(FAILED).alias("failed_deliveries"),
        F.count_if(F.col("on_time_flag")).alias("on_time_deliveries"),
        F.count_if(F.col("damaged_flag")).alias("damaged_deliveries"),
        _sum("distance_km").alias("total_distance_km"),
        _sum("fuel_used_liters").alias("total_fuel_used_liters"),
        _sum("total_delivery_cost").alias("total_revenue"),
        F.sum(F.col("fuel_cost") + F.col("toll_cost") + F.col("insurance_cost")).cast("decimal(18,2)").alias("total_cost"),
    )


def performance_tier(total: Column) -> Column:
    return (
        F.when(total >= 100, "High Performer")
        .when(total >= 50, "Medium Performer")
        .when(total >= 1, "Low Performer")
        .otherwise("No Activity")
    )


def _resource_rows(members: DataFrame, metrics: DataFrame) -> DataFrame:
    joined = members.join(metrics, "resource_key", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in _RESOURCE_COUNTS]
    filled += [F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in _RESOURCE_SUMS]
    return joined.select(*[c for c in members.columns], *filled)


def mart_resource_performance(fact: DataFrame, dim_driver: DataFrame, dim_vehicle: DataFrame,
                              as_of: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per current driver and current vehicle."""
    return finish_resources(resource_metrics(fact, "driver_key"), resource_metrics(fact, "vehicle_key"), dim_driver, dim_vehicle, as_of, run_ts)


def finish_resources(by_driver: DataFrame, by_vehicle: DataFrame, dim_driver: DataFrame, dim_vehicle: DataFrame,
                     as_of: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """The resource mart from sums per driver and per vehicle (``resource_key``)."""
    drivers = dim_driver.where(F.col("is_current")).select(
        F.lit("DRIVER").alias("resource_type"),
        F.col("driver_key").alias("resource_key"),
        F.col("driver_id").alias("resource_identifier"),
        F.col("driver_name").alias("resource_name"),
        F.col("license_type").alias("category"),
        "status",
        F.col("base_city").alias("base_location"),
        F.col("rating").cast("decimal(3,2)").alias("avg_rating"),
    )
    vehicles = dim_vehicle.where(F.col("is_current")).select(
        F.lit("VEHICLE").alias("resource_type"),
        F.col("vehicle_key").alias("resource_key"),
        F.col("vehicle_id").alias("resource_identifier"),
        F.concat_ws(" ", "brand", "model").alias("resource_name"),
        F.col("vehicle_type").alias("category"),
        "status",
        F.lit(None).cast("string").alias("base_location"),
        F.lit(None).cast("decimal(3,2)").alias("avg_rating"),
    )
    rows = _resource_rows(drivers, by_driver).unionByName(_resource_rows(vehicles, by_vehicle))
    stamp = _stamp(run_ts, as_of)
    total = F.col("total_deliveries")
    out = rows.select(
        "*",
        ratio(F.col("on_time_deliveries"), total, 5, 2, 100).alias("on_time_percentage"),
        ratio(F.col("completed_deliveries"), total, 5, 2, 100).alias("completion_rate"),
        ratio(F.col("total_distance_km"), F.col("total_fuel_used_liters"), 10, 2).alias("avg_fuel_efficiency"),
        (F.col("total_revenue") - F.col("total_cost")).cast("decimal(18,2)").alias("profit_contribution"),
        F.lit(None).cast("decimal(10,2)").alias("total_working_hours"),
        F.lit(None).cast("decimal(5,2)").alias("utilization_rate"),
        F.lit(0).cast("int").alias("customer_complaints"),
        F.lit(None).cast("int").alias("performance_rank"),
        performance_tier(total).alias("performance_tier"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    return out.select(*RESOURCE_MART_COLUMNS)


# ----------------------------------------------------------------- financial

FINANCIAL_MART_COLUMNS = [
    "analysis_dimension", "dimension_key", "dimension_name", "year", "month", "quarter",
    "period_type", "total_deliveries", "completed_deliveries", "total_revenue", "base_revenue",
    "additional_charges", "revenue_per_delivery", "total_cost", "fuel_cost", "toll_cost",
    "insurance_cost", "maintenance_cost", "labor_cost", "overhead_cost", "cost_per_delivery",
    "gross_profit", "gross_margin_pct", "operating_profit", "operating_margin_pct", "ebitda",
    "ebitda_margin_pct", "revenue_growth_pct", "volume_growth_pct", "cost_growth_pct",
    "market_share_pct", "customer_count", "avg_customer_value", "created_at", "updated_at",
]

ANALYSIS_DIMENSIONS = (("PROVINCE", "province"), ("CUSTOMER_TYPE", "customer_type"), ("REGION", "region"))


#: Money columns of the fact and their names in the mart.
MONEY = {"total_delivery_cost": "total_revenue", "base_cost": "base_revenue", "fuel_cost": "fuel_cost",
         "toll_cost": "toll_cost", "insurance_cost": "insurance_cost"}


def financial_rollups(fact: DataFrame, dim_customer: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Monthly sums by current customer province, customer type and route
    region.  The fact is summed per customer, route and month before it meets
    the dimensions, so a busy customer costs one row per route and month."""
    per_account = fact.groupBy("customer_key", "route_key", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), _status_count(COMPLETED).alias("completed"), *[F.sum(c).alias(c) for c in MONEY])
    return account_rollups(per_account, dim_customer, dim_route)


def account_rollups(per_account: DataFrame, dim_customer: DataFrame, dim_route: DataFrame) -> DataFrame:
    """:func:`financial_rollups` from sums per customer, route and month."""
    customers = dim_customer.where(F.col("is_current")).select("customer_key", "province", "customer_type")
    routes = dim_route.where(F.col("is_current")).select("route_key", "region")
    # One row of a customer's month counts the customer, and one of each region: nothing distinct is left to count.
    month = Window.partitionBy("customer_key", "year", "month").orderBy("region")
    known, first = F.col("customer_key").isNotNull(), F.row_number().over(month) == 1
    base = per_account.join(customers, "customer_key", "left").join(routes, "route_key", "left").select(
        "*", (known & first).alias("_in_month"),
        (known & (first | ~F.col("region").eqNullSafe(F.lag("region").over(month)))).alias("_in_region"))
    sets = [[col, "year", "month"] for _, col in ANALYSIS_DIMENSIONS]
    agg = base.groupingSets(sets, "province", "customer_type", "region", "year", "month").agg(
        F.sum("n").alias("total_deliveries"),
        F.sum("completed").alias("completed_deliveries"),
        *[_sum(c).alias(name) for c, name in MONEY.items()],
        F.count_if("_in_month").alias("_by_customer"),
        F.count_if("_in_region").alias("_by_region"),
        F.grouping("province").alias("_gp"),
        F.grouping("customer_type").alias("_gt"),
    )
    label = F.when(F.col("_gp") == 0, "PROVINCE").when(F.col("_gt") == 0, "CUSTOMER_TYPE").otherwise("REGION")
    value = F.when(F.col("_gp") == 0, F.col("province")).when(F.col("_gt") == 0, F.col("customer_type")).otherwise(F.col("region"))
    count = F.when((F.col("_gp") == 0) | (F.col("_gt") == 0), F.col("_by_customer")).otherwise(F.col("_by_region"))
    return agg.select(label.alias("analysis_dimension"), value.alias("dimension_key"), "*", count.alias("customer_count")).where(
        F.col("dimension_key").isNotNull()
    ).drop("province", "customer_type", "region", "_gp", "_gt", "_by_customer", "_by_region")


def mart_financial_analytics(fact: DataFrame, dim_customer: DataFrame, dim_route: DataFrame,
                             as_of: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """Monthly revenue, cost and profit per analysis dimension value."""
    return finish_finance(financial_rollups(fact, dim_customer, dim_route), as_of, run_ts)


def finish_finance(r: DataFrame, as_of: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """The financial mart from its monthly sums."""
    revenue = F.col("total_revenue")
    cost = F.col("fuel_cost") + F.col("toll_cost") + F.col("insurance_cost")
    profit = revenue - cost
    margin = ratio(profit, revenue, 5, 2, 100)
    zero = F.lit(0).cast("decimal(18,2)")
    none = F.lit(None).cast("decimal(5,2)")
    stamp = _stamp(run_ts, as_of)
    out = r.select(
        "analysis_dimension", "dimension_key", F.col("dimension_key").alias("dimension_name"),
        "year", "month", (F.floor((F.col("month") - 1) / 3) + 1).cast("int").alias("quarter"),
        F.lit("MONTHLY").alias("period_type"),
        F.col("total_deliveries").cast("long"), F.col("completed_deliveries").cast("long"),
        "total_revenue", "base_revenue",
        (revenue - F.col("base_revenue")).cast("decimal(18,2)").alias("additional_charges"),
        ratio(revenue, F.col("total_deliveries"), 15, 2).alias("revenue_per_delivery"),
        cost.cast("decimal(18,2)").alias("total_cost"),
        "fuel_cost", "toll_cost", "insurance_cost",
        zero.alias("maintenance_cost"), zero.alias("labor_cost"), zero.alias("overhead_cost"),
        ratio(cost, F.col("total_deliveries"), 15, 2).alias("cost_per_delivery"),
        profit.cast("decimal(18,2)").alias("gross_profit"), margin.alias("gross_margin_pct"),
        profit.cast("decimal(18,2)").alias("operating_profit"), margin.alias("operating_margin_pct"),
        profit.cast("decimal(18,2)").alias("ebitda"), margin.alias("ebitda_margin_pct"),
        none.alias("revenue_growth_pct"), none.alias("volume_growth_pct"),
        none.alias("cost_growth_pct"), none.alias("market_share_pct"),
        F.col("customer_count").cast("long"),
        ratio(revenue, F.col("customer_count"), 18, 2).alias("avg_customer_value"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    return out.select(*FINANCIAL_MART_COLUMNS)
