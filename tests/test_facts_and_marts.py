import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelhouse.functions import ratio
from parcelhouse.operators import calendar, facts, marts, views


def test_duration_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 1, 59)),
         (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 9, 58, 30)),
         (dt.datetime(2025, 1, 1, 10, 0, 0), None)],
        "departure_time timestamp_ntz, delivery_time timestamp_ntz",
    )
    others = ["extract_date", "delivery_id"] + [c for c in facts.KEY_COLUMNS + facts._MEASURES if c not in df.columns]
    resolved = df.select("*", *[F.lit(None).cast("string").alias(c) for c in others])
    assert [r.delivery_duration_min for r in facts.fact_body(resolved).collect()] == [1, -1, None]


def test_exact_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (-1, 8), (1, 0), (None, 3)], "n long, m long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("m"), 10, 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.67"), Decimal("-0.13"), None, None]
    pct = df.select(ratio(F.col("n"), F.col("m"), 5, 2, 100)).collect()[0][0]
    assert pct == Decimal("12.50")


def test_calendar_rules(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 9), dt.date(2024, 1, 8)), (dt.datetime(2024, 12, 30, 9), dt.date(2025, 1, 1))],
                               "delivery_time timestamp_ntz, extract_date date")
    rows = {r.full_date: r for r in calendar.build_dim_date(df).collect()}
    a, b = rows[dt.date(2024, 1, 7)], rows[dt.date(2024, 12, 30)]
    assert a.day_of_week == 1 and a.is_weekend and a.day_name == "Sunday" and a.date_key == 20240107
    assert b.week_of_year == 1 and b.year == 2024 and b.month_name == "December"


def _fact(spark, rows):
    schema = ("customer_key long, payment_method string, delivery_status string, total_delivery_cost decimal(15,2), "
              "delivery_time timestamp_ntz, on_time_flag boolean, damaged_flag boolean, returned_flag boolean")
    return spark.createDataFrame(rows, schema)


def test_preferred_payment_ties_and_nulls(spark):
    t = dt.datetime(2025, 1, 1)
    f = _fact(spark, [
        (1, "Cash", "Delivered", Decimal("1"), t, True, False, False),
        (1, "Cash", "Delivered", Decimal("1"), t, True, False, False),
        (1, "Bank Transfer", "Delivered", Decimal("1"), t, True, False, False),
        (1, "Bank Transfer", "Delivered", Decimal("1"), t, True, False, False),
        (2, None, "Delivered", Decimal("1"), t, True, False, False),
        (2, None, "Delivered", Decimal("1"), t, True, False, False),
        (2, "Cash", "Delivered", Decimal("1"), t, True, False, False),
        (3, None, "Delivered", Decimal("1"), t, True, False, False),
        (3, "Cash", "Delivered", Decimal("1"), t, True, False, False),
    ])
    got = {r.customer_key: r.preferred_payment for r in marts.preferred_payment(f).collect()}
    assert got == {1: "Bank Transfer", 2: None, 3: "Cash"}


def test_performance_tiers(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 49, 50, 99, 100)], "n long")
    got = [r[0] for r in df.select(marts.performance_tier(F.col("n"))).collect()]
    assert got == ["No Activity", "Low Performer", "Low Performer", "Medium Performer", "Medium Performer", "High Performer"]


def test_missing_keys_listed_in_order(spark):
    df = spark.createDataFrame(
        [(None, 1, None, 1, 1, 1, None), (1, 1, 1, 1, 1, 1, 20250101)],
        "customer_key long, driver_key long, vehicle_key long, route_key long, package_key long, warehouse_key long, date_key int",
    )
    got = [r[0] for r in df.select(facts.missing_keys(df)).collect()]
    assert got == ["customer,vehicle,date", ""]


def test_executive_summary_inactive_boundary(spark):
    customers = spark.createDataFrame([(90, True), (91, False), (None, True)], "days_since_last_order int, is_active boolean")
    daily = spark.createDataFrame([], "date_type string, date_value date, total_deliveries long, total_revenue decimal(18,2), on_time_percentage decimal(5,2)")
    resources = spark.createDataFrame([("DRIVER", "Active"), ("VEHICLE", "Available"), ("VEHICLE", "In Use")], "resource_type string, status string")
    r = views.executive_summary(daily, resources, customers, dt.date(2025, 1, 1)).collect()[0]
    assert r.inactive_customers == 1 and r.active_customers == 2
    assert r.active_drivers == 1 and r.available_vehicles == 1
    assert r.today_deliveries is None and r.monthly_on_time_rate is None
