"""Values of dashboard views, reports and constraint checks on a few rows made
up here, with ties, nulls, gaps between months and violated rules."""

import datetime as dt
from decimal import Decimal as D

import pytest

from parcelhouse.operators import reports, scd2, views
from parcelhouse.schemas import CUSTOMERS, FACT_REFERENCES

from helpers import d

END = d("9999-12-31")


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def resources(spark):
    rows = [("DRIVER", 1, "Active", 10, D("90.00")), ("DRIVER", 2, "Active", 10, None), ("DRIVER", 3, "Active", 10, D("90.00")),
            ("DRIVER", 4, "On Leave", 99, D("99.00")), ("VEHICLE", 1, "Available", 10, D("90.00")), ("VEHICLE", 2, "Available", 12, None)]
    df = spark.createDataFrame(rows, "resource_type string, resource_key long, status string, total_deliveries long, on_time_percentage decimal(5,2)")
    return df.selectExpr("*", "'n' AS resource_name", "1.00 AS total_revenue", "4.5 AS avg_rating", "'Low' AS performance_tier")


def test_top_performers_skip_the_absent_and_break_ties(resources):
    got = [(r.position, r.resource_type, r.resource_key) for r in views.top_performers(resources, 4).collect()]
    assert sorted(got) == [(1, "VEHICLE", 2), (2, "DRIVER", 1), (3, "DRIVER", 3), (4, "VEHICLE", 1)]


def test_ranks_are_shared_by_ties(resources):
    got = {(r.resource_type, r.resource_key): r.performance_rank for r in views.resource_rank(resources).collect()}
    assert got == {("DRIVER", 4): 1, ("DRIVER", 1): 2, ("DRIVER", 3): 2, ("DRIVER", 2): 4, ("VEHICLE", 2): 1, ("VEHICLE", 1): 2}


@pytest.fixture(scope="module")
def financial(spark):
    rows = [("REGION", "a", 2024, 12, "100.00", 10, "50.00"), ("REGION", "a", 2025, 1, "150.00", 5, "0.00"),
            ("REGION", "a", 2025, 3, "30.00", 5, "1.00"), ("REGION", "b", 2025, 1, "50.00", 1, "1.00"),
            ("REGION", "b", 2025, 2, None, 2, "2.00"), ("TYPE", "a", 2025, 1, "0.00", 1, "1.00")]
    rows = [(*r[:4], None if r[4] is None else D(r[4]), r[5], D(r[6])) for r in rows]
    df = spark.createDataFrame(rows, "analysis_dimension string, dimension_key string, year int, month int, "
                                     "total_revenue decimal(18,2), total_deliveries long, total_cost decimal(18,2)")
    return df.selectExpr("*", "'MONTHLY' AS period_type", "upper(dimension_key) AS dimension_name", "1.00 AS gross_profit",
                         "1.00 AS gross_margin_pct", "1.00 AS revenue_per_delivery")


def test_financial_summary_numbers_the_year_in_order(financial):
    rows = sorted(views.financial_summary(financial, d("2025-03-31")).collect(), key=lambda r: r.ordinal)
    assert [(r.ordinal, r.analysis_dimension, r.dimension_name, r.month) for r in rows] == [
        (1, "REGION", "A", 1), (2, "REGION", "B", 1), (3, "TYPE", "A", 1), (4, "REGION", "B", 2), (5, "REGION", "A", 3)]


def test_growth_needs_the_month_before(financial):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in views.financial_growth(financial).collect()}
    assert got[("REGION", "a", 2025, 1)] == (D("50.00"), D("-50.00"), D("-100.00"))
    assert got[("REGION", "a", 2025, 3)] == (None, None, None)
    assert got[("REGION", "b", 2025, 2)] == (None, D("100.00"), D("100.00"))
    assert len(got) == 6


def test_market_share_within_dimension_and_month(financial):
    got = {tuple(r)[:4]: r.market_share_pct for r in views.market_share(financial).collect()}
    assert (got[("REGION", "a", 2025, 1)], got[("REGION", "b", 2025, 1)]) == (D("75.00"), D("25.00"))
    assert got[("REGION", "b", 2025, 2)] is None and got[("TYPE", "a", 2025, 1)] is None


def test_executive_summary_of_a_day_and_its_month(spark, resources):
    daily = spark.createDataFrame(
        [("DAILY", d("2025-03-31"), 4, D("40.00"), D("50.00")), ("DAILY", d("2025-03-01"), 1, D("1.00"), D("75.00")),
         ("DAILY", d("2025-02-28"), 9, D("9.00"), D("0.00")), ("DAILY", d("2025-03-30"), 1, D("1.00"), None)],
        "date_type string, date_value date, total_deliveries long, total_revenue decimal(18,2), on_time_percentage decimal(5,2)")
    customers = spark.createDataFrame([(True, 91), (True, None)], "is_active boolean, days_since_last_order int")
    assert values(views.executive_summary(daily, resources, customers, d("2025-03-31"))) == [
        (d("2025-03-31"), 4, D("40.00"), D("62.50"), 3, 2, 2, 1)]


@pytest.fixture(scope="module")
def fact(spark):
    """Customer c1 has two versions (keys 1 and 2), c2 one; route keys likewise."""
    def row(n, customer, day, cost, status="Delivered", method="Cash", minutes=30, on_time=True):
        time = None if day is None else dt.datetime.combine(d(day), dt.time(9))
        return (n, f"d{n}", customer, customer, customer, customer, customer, time, time, D(cost), status, method, minutes, on_time,
                D("10.00"), None if day is None else int(day[:4]), None if day is None else int(day[5:7]))

    rows = spark.createDataFrame(
        [row(1, 1, "2025-01-10", "10.00"), row(2, 1, "2025-02-20", "20.00", "Failed", "Card", None, None),
         row(3, 2, "2025-02-20", "30.00", "Delivered", "Card", 50, False), row(4, 3, "2025-02-01", "5.00")],
        "fact_delivery_id long, delivery_id string, customer_key long, driver_key long, vehicle_key long, route_key long, "
        "warehouse_key long, pickup_time timestamp_ntz, delivery_time timestamp_ntz, total_delivery_cost decimal(15,2), "
        "delivery_status string, payment_method string, delivery_duration_min int, on_time_flag boolean, "
        "distance_km decimal(10,2), year int, month int")
    return rows.selectExpr("*", "false AS returned_flag", "false AS damaged_flag")


def versions(spark, name, columns, *attributes):
    rows = [(1, f"{name[0]}1", d("2025-01-01"), d("2025-02-15"), False), (2, f"{name[0]}1", d("2025-02-15"), END, True),
            (3, f"{name[0]}2", d("2025-02-10"), END, True)]
    return spark.createDataFrame([r + a for r, a in zip(rows, attributes)],
                                 f"{name}_key long, {name}_id string, effective_date date, expiry_date date, is_current boolean, {columns}")


def test_customer_version_on_the_delivery_date(spark, fact):
    dim = versions(spark, "customer", "loyalty_level string, customer_type string, province string", ("Silver", "t", "p"), ("Gold", "t", "p"), ("Gold", "u", "q"))
    assert values(reports.dimension_as_of(fact, dim)) == [
        (1, "d1", "c1", 1, 1, "Silver", "t", "p"), (2, "d2", "c1", 1, 2, "Gold", "t", "p"),
        (3, "d3", "c1", 2, 2, "Gold", "t", "p"), (4, "d4", "c2", 3, None, None, None, None)]


def test_lapsed_papers_of_vehicles_and_drivers(spark, fact):
    vehicles = versions(spark, "vehicle", "insurance_expiry date, next_service_date date",
                        (d("2025-01-10"), d("2025-01-07")), (d("2025-02-10"), d("2025-02-19")), (None, None))
    assert values(reports.vehicle_compliance_check(fact, vehicles)) == [
        (1, "v1", d("2025-01-10"), False, True, 3), (2, "v1", d("2025-02-20"), True, True, 10), (3, "v1", d("2025-02-20"), True, True, 10)]
    drivers = versions(spark, "driver", "license_expiry date, status string", (d("2025-01-10"), "Active"), (d("2025-02-19"), None), (None, "Active"))
    assert values(reports.driver_license_check(fact, drivers)) == [
        (2, "d1", d("2025-02-20"), True, True, None), (3, "d1", d("2025-02-20"), True, True, None)]


def test_routes_and_warehouses_over_all_versions(spark, fact):
    routes = versions(spark, "route", "average_time_min int, origin_province string, destination_province string", (1, "p", "q"), (35, "p", "q"), (40, "p", "p"))
    assert values(reports.route_duration_vs_plan(fact, routes)) == [
        ("r1", 3, 2, D("40.00"), D("35.00"), D("5.00"), D("50.00")), ("r2", 1, 1, D("30.00"), D("40.00"), D("-10.00"), D("0.00"))]
    assert values(reports.province_pair_flows(fact, routes)) == [
        ("p", "p", 2025, 2, 1, D("10.00"), D("10.00"), D("5.00"), True), ("p", "q", 2025, 1, 1, D("10.00"), D("10.00"), D("10.00"), False),
        ("p", "q", 2025, 2, 2, D("20.00"), D("10.00"), D("50.00"), False)]
    warehouses = versions(spark, "warehouse", "capacity_packages int", (10,), (8,), (0,))
    assert values(reports.warehouse_daily_throughput(fact, warehouses)) == [
        ("w1", d("2025-01-10"), 1, 1, D("10.00"), 10, D("10.00")), ("w1", d("2025-02-20"), 2, 1, D("50.00"), 8, D("25.00")),
        ("w2", d("2025-02-01"), 1, 1, D("5.00"), None, None)]


def test_customers_over_all_their_versions(spark, fact):
    dim = versions(spark, "customer", "customer_name string, province string, customer_type string, loyalty_level string, is_active boolean",
                   *[("n", "p", "t", level, True) for level in ("Silver", "Gold", "Gold")])
    rows = {r.customer_id: r for r in reports.customer_analytics_by_business_key(fact, dim, d("2025-03-01")).collect()}
    r = rows["c1"]
    assert (r.versions, r.total_deliveries, r.completed_deliveries, r.failed_deliveries, r.loyalty_level) == (2, 3, 2, 1, "Gold")
    assert (r.total_spent, r.avg_order_value, r.preferred_payment) == (D("60.00"), D("20.00"), "Card")
    assert (r.first_order_date, r.last_order_date, r.days_since_last_order) == (d("2025-01-10"), d("2025-02-20"), 9)
    assert values(reports.customer_cohort_activity(fact, dim)) == [
        (d("2025-01-01"), d("2025-01-01"), 0, 1, 1, D("100.00")), (d("2025-01-01"), d("2025-02-01"), 1, 1, 1, D("100.00")),
        (d("2025-02-01"), d("2025-02-01"), 0, 1, 1, D("100.00"))]


def test_open_payments_age(spark, fact):
    latest = fact.selectExpr("*", "CASE fact_delivery_id WHEN 1 THEN 'Paid' WHEN 4 THEN NULL ELSE 'Pending' END AS payment_status")
    assert values(reports.payment_status_aging(latest, d("2025-03-01"))) == [
        (2025, 1, "Paid", 1, D("10.00"), None, D("100.00")), (2025, 2, "Pending", 2, D("50.00"), 9, D("90.91")),
        (2025, 2, None, 1, D("5.00"), None, D("9.09"))]


def test_inactive_customers_after_ninety_days(spark):
    rows = spark.createDataFrame([(1, 90), (2, 91), (3, None)], "customer_key long, days_since_last_order int").selectExpr(
        "*", "'c' AS customer_id", "'n' AS customer_name", "'Gold' AS loyalty_level", "DATE'2025-01-01' AS last_order_date",
        "1L AS total_deliveries", "1.00 AS total_spent")
    assert [r.customer_key for r in views.inactive_customers(rows).collect()] == [2]


def test_references_that_come_late_or_never(spark):
    ids = ", ".join(f"{key} string" for _, key in FACT_REFERENCES)
    deliveries = spark.createDataFrame([(d("2025-01-01"), k, *["x"] * 5) for k in ("late", "late", "never", None, "x")], f"extract_date date, {ids}")
    staged = {dim: spark.createDataFrame([("x", d("2025-01-01")), ("late", d("2025-01-04"))], f"{key} string, extract_date date") for dim, key in FACT_REFERENCES}
    first = FACT_REFERENCES[0][0]
    assert values(reports.orphan_references(deliveries, staged)) == [
        (first, "late", 2, 1, 3), (first, "missing", 1, 0, None), (first, "never", 1, 1, None)]


def test_violated_constraints_are_counted(spark, fact, monkeypatch):
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", None), ("c", 1)], "id string, part int")
    assert values(reports.unique_key_check({"t": (keys, ["id", "part"])})) == [("t", "id,part", 1, 2, 1)]
    monkeypatch.setattr(reports, "REQUIRED_COLUMNS", {"t": [("id", True, 2), ("part", True, None), ("note", False, 3)]})
    table = spark.createDataFrame([("é€", 1, "four"), ("abc", None, None), (None, None, "ok")], "id string, part int, note string")
    assert values(reports.required_column_check({"t": table})) == [("t", "id", 1, 1), ("t", "note", 0, 1), ("t", "part", 2, 0)]
    dims = {dim: spark.createDataFrame([(1,), (2,), (3,)], f"{dim}_key long") for dim, _ in FACT_REFERENCES}
    dims["customer"] = dims["customer"].where("customer_key < 3")
    rows = fact.selectExpr("*", "IF(fact_delivery_id = 2, NULL, 1L) AS package_key", "20250101 AS date_key")
    assert values(reports.fact_foreign_key_check(rows, dims, spark.createDataFrame([(20250101,)], "date_key int"))) == [
        ("customer", 4, 3), ("package", 2, None)]


def test_broken_history_is_reported(spark):
    rows = [(1, "a", d("2025-01-01"), d("2025-01-05"), False), (1, "a", d("2025-01-06"), END, False),
            (2, "b", d("2025-01-01"), d("2024-12-31"), True)]
    dim = spark.createDataFrame(rows, "customer_key long, customer_id string, effective_date date, expiry_date date, is_current boolean")
    assert {r.check_name: r.violations for r in scd2.integrity_checks(dim, CUSTOMERS).collect()} == {
        "current_not_one": 1, "interval_gap": 1, "interval_order": 1, "open_not_current": 2, "duplicate_surrogate": 1}


def test_load_summary_counts_one_date(spark):
    day, other = d("2025-01-02"), d("2025-01-01")
    dated = lambda *days: spark.createDataFrame([(x,) for x in days], "extract_date date")
    dim = spark.createDataFrame([(day, END), (other, day), (other, END)], "effective_date date, expiry_date date")
    fact = spark.createDataFrame([(day,), (other,)], "load_date date")
    got = reports.load_summary(day, {"customers": dated(day, day, other), "deliveries": dated(day, day, day)},
                               {"customers": dated(day), "deliveries": dated(day, day, other)}, {"customers": dim}, fact, dated(day, other))
    assert values(got) == [(day, "customers", 2, 1, 1, 1, 0), (day, "deliveries", 3, 2, 1, 0, 1), (day, "total", 5, 3, 2, 1, 1)]
