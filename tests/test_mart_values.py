"""Values of the marts on a few deliveries made up here, with nulls, zero
denominators and a superseded version."""

import datetime as dt
from decimal import Decimal as D

import pytest

from parcelhouse.operators import calendar, marts

from helpers import d

AS_OF = d("2025-02-10")
FACT = ("customer_key long, driver_key long, vehicle_key long, route_key long, date_key int, year int, month int, "
        "delivery_time timestamp_ntz, delivery_status string, payment_method string, on_time_flag boolean, "
        "damaged_flag boolean, returned_flag boolean, distance_km decimal(10,2), fuel_used_liters decimal(10,2), "
        "base_cost decimal(15,2), fuel_cost decimal(15,2), toll_cost decimal(15,2), insurance_cost decimal(15,2), "
        "total_delivery_cost decimal(15,2), delivery_duration_min int")


@pytest.fixture(scope="module")
def fact(spark):
    def row(customer, driver, day, status, on_time, km, liters, total, minutes, route=1):
        money = [D(x) for x in ("5.00", "1.00", "0.50", "0.25")]
        return (customer, driver, 1, route, 20250100 + day, 2025, 1, dt.datetime(2025, 1, day, 9), status, "Cash",
                on_time, False, None, D(km), D(liters), *money, None if total is None else D(total), minutes)

    return spark.createDataFrame([
        row(1, 1, 1, "Delivered", True, "10", "2", "10.00", 30),
        row(1, 1, 4, "delivered", False, "20", "4", "20.00", None),
        row(1, 2, 4, "Failed", None, "5", "0", None, 45),
        row(2, 3, 4, "Delivered", True, "1", "0", "8.00", 60, route=2),
    ], FACT)


def test_customer_mart(spark, fact):
    dim = spark.createDataFrame([(1, "c1", True), (2, "c2", False), (3, "c3", True)], "customer_key long, customer_id string, is_current boolean")
    dim = dim.selectExpr("*", *[f"'x' AS {c}" for c in ("customer_name", "province", "country", "customer_type", "loyalty_level")], "true AS is_active")
    rows = {r.customer_id: r for r in marts.mart_customer_analytics(fact, dim, AS_OF).collect()}
    assert set(rows) == {"c1", "c3"}
    r = rows["c1"]
    assert (r.total_deliveries, r.completed_deliveries, r.failed_deliveries, r.on_time_deliveries) == (3, 1, 1, 1)
    assert (r.total_spent, r.avg_order_value, r.min_order_value) == (D("30.00"), D("15.00"), D("10.00"))
    assert (r.last_order_date, r.days_since_last_order, r.avg_days_between_orders) == (d("2025-01-04"), 37, D("1.50"))
    assert (rows["c3"].total_deliveries, rows["c3"].last_order_date) == (0, None)


def test_daily_mart(spark, fact):
    dates = calendar.build_dim_date(fact.selectExpr("delivery_time", "DATE'2025-01-05' AS extract_date"))
    r = {r.date_value: r for r in marts.mart_delivery_performance(fact, dates, AS_OF).collect()}[d("2025-01-04")]
    assert (r.total_deliveries, r.completed_deliveries, r.on_time_deliveries, r.late_deliveries) == (3, 1, 1, 1)
    assert (r.on_time_percentage, r.avg_delivery_time_min, r.active_drivers) == (D("33.33"), D("52.50"), 3)
    assert (r.total_revenue, r.total_operating_cost, r.gross_profit) == (D("28.00"), D("5.25"), D("22.75"))
    assert (r.profit_margin_pct, r.avg_fuel_efficiency) == (D("81.25"), D("6.50"))


def test_resource_mart(spark, fact):
    driver = spark.createDataFrame([(k, f"d{k}", k != 3) for k in (1, 2, 3, 4)], "driver_key long, driver_id string, is_current boolean").selectExpr(
        "*", "'n' AS driver_name", "'C' AS license_type", "'Active' AS status", "'x' AS base_city", "4.5 AS rating")
    vehicle = spark.createDataFrame([(1, "v1", True)], "vehicle_key long, vehicle_id string, is_current boolean").selectExpr(
        "*", "'b' AS brand", "CAST(NULL AS STRING) AS model", "'Van' AS vehicle_type", "'In Use' AS status")
    rows = {r.resource_identifier: r for r in marts.mart_resource_performance(fact, driver, vehicle, AS_OF).collect()}
    assert set(rows) == {"d1", "d2", "d4", "v1"}
    a, b, idle, van = (rows[k] for k in ("d1", "d2", "d4", "v1"))
    assert (a.total_revenue, a.total_cost, a.profit_contribution) == (D("30.00"), D("3.50"), D("26.50"))
    assert (a.on_time_percentage, a.completion_rate, a.avg_fuel_efficiency) == (D("50.00"), D("50.00"), D("5.00"))
    assert (b.total_revenue, b.avg_fuel_efficiency, b.profit_contribution) == (D("0.00"), None, D("-1.75"))
    assert (idle.total_deliveries, idle.on_time_percentage, idle.performance_tier) == (0, None, "No Activity")
    assert (van.total_deliveries, van.resource_name, van.category) == (4, "b", "Van")


def test_financial_mart(spark, fact):
    customer = spark.createDataFrame([(1, "P", "Individual", True), (2, "P", None, True)],
                                     "customer_key long, province string, customer_type string, is_current boolean")
    route = spark.createDataFrame([(1, "North", True), (2, "South", False)], "route_key long, region string, is_current boolean")
    rows = {(r.analysis_dimension, r.dimension_key): r for r in marts.mart_financial_analytics(fact, customer, route, AS_OF).collect()}
    assert set(rows) == {("PROVINCE", "P"), ("CUSTOMER_TYPE", "Individual"), ("REGION", "North")}
    p = rows[("PROVINCE", "P")]
    assert (p.year, p.month, p.quarter, p.total_deliveries, p.completed_deliveries, p.customer_count) == (2025, 1, 1, 4, 2, 2)
    assert (p.total_revenue, p.base_revenue, p.total_cost, p.gross_profit) == (D("38.00"), D("20.00"), D("7.00"), D("31.00"))
    assert (p.revenue_per_delivery, p.gross_margin_pct, p.avg_customer_value) == (D("9.50"), D("81.58"), D("19.00"))
    assert (rows[("REGION", "North")].total_revenue, rows[("REGION", "North")].customer_count) == (D("30.00"), 1)


def test_financial_facts_are_summed_before_the_join(spark, fact):
    customer = spark.createDataFrame([(1, "P", "T", True)], "customer_key long, province string, customer_type string, is_current boolean")
    route = spark.createDataFrame([(1, "North", True)], "route_key long, region string, is_current boolean")
    plan = marts.financial_rollups(fact, customer, route)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [customer_key" in plan[plan.index("Join"):]
