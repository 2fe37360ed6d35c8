import datetime as dt

from helpers import d, raw_rows
from pyspark.sql import functions as F

from parcelhouse.operators import cleaning, scd2
from parcelhouse.schemas import CUSTOMERS

DAY1, DAY2, DAY3 = d("2025-01-01"), d("2025-01-02"), d("2025-01-03")


def _customers(spark):
    base = {"customer_name": "N", "province": "P", "loyalty_level": "Gold", "registration_date": "2020-01-01"}
    day1 = [dict(base, customer_id=k, extract_date=DAY1) for k in "ABCDE"]
    day1[2]["province"] = None
    day2 = [
        dict(base, customer_id="A", extract_date=DAY2),
        dict(base, customer_id="B", loyalty_level="Silver", extract_date=DAY2),
        dict(base, customer_id="C", extract_date=DAY2),
        dict(base, customer_id="D", registration_date="2021-05-05", extract_date=DAY2),
        dict(base, customer_id="F", extract_date=DAY2),
    ]
    return raw_rows(spark, CUSTOMERS, day1 + day2)


def _rows(df):
    cols = [c for c in CUSTOMERS.dimension_columns]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_history_rules(spark):
    staged = cleaning.stage(_customers(spark), CUSTOMERS)
    dim = scd2.build_history(staged, CUSTOMERS)
    assert dim.count() == 8
    assert dim.where("is_current").count() == 6
    by = {(r.customer_id, r.effective_date): r for r in dim.collect()}
    assert by[("B", DAY1)].expiry_date == DAY2 and not by[("B", DAY1)].is_current
    assert by[("B", DAY2)].loyalty_level == "Silver" and by[("B", DAY2)].is_current
    assert by[("C", DAY2)].province == "P"
    assert ("D", DAY2) not in by and by[("D", DAY1)].is_current
    assert by[("E", DAY1)].is_current
    assert by[("F", DAY2)].customer_key == 8
    keys = [r.customer_key for r in dim.orderBy("effective_date", "customer_id").collect()]
    assert keys == list(range(1, 9))


def test_bulk_equals_day_by_day_and_rerun_is_noop(spark):
    staged = cleaning.stage(_customers(spark), CUSTOMERS)
    bulk = scd2.build_history(staged, CUSTOMERS)
    day1 = staged.where(F.col("extract_date") == DAY1)
    day2 = staged.where(F.col("extract_date") == DAY2)
    snap1, _, _ = scd2.merge_day(None, day1, CUSTOMERS, DAY1)
    snap1 = spark.createDataFrame(snap1.collect(), snap1.schema)
    snap2, opened, expired = scd2.merge_day(snap1, day2, CUSTOMERS, DAY2, max_key=5)
    snap2 = spark.createDataFrame(snap2.collect(), snap2.schema)
    assert opened.count() == 3 and expired.count() == 2
    assert _rows(bulk) == _rows(snap2)
    again, opened2, expired2 = scd2.merge_day(snap2, day2, CUSTOMERS, DAY2, max_key=8)
    assert opened2.count() == 0 and expired2.count() == 0
    assert _rows(again) == _rows(snap2)


def test_change_and_change_back_gives_three_versions(spark):
    rows = [
        {"customer_id": "X", "loyalty_level": "Gold", "extract_date": DAY1},
        {"customer_id": "X", "loyalty_level": "Silver", "extract_date": DAY2},
        {"customer_id": "X", "loyalty_level": "Gold", "extract_date": DAY3},
    ]
    dim = scd2.build_history(cleaning.stage(raw_rows(spark, CUSTOMERS, rows), CUSTOMERS), CUSTOMERS)
    got = [(r.loyalty_level, r.effective_date, r.expiry_date) for r in dim.orderBy("customer_key").collect()]
    assert got == [("Gold", DAY1, DAY2), ("Silver", DAY2, DAY3), ("Gold", DAY3, dt.date(9999, 12, 31))]


def test_integrity_and_change_log(spark):
    dim = scd2.build_history(cleaning.stage(_customers(spark), CUSTOMERS), CUSTOMERS)
    checks = {r.check_name: r.violations for r in scd2.integrity_checks(dim, CUSTOMERS).collect()}
    assert set(checks) == {"current_not_one", "interval_gap", "interval_order", "open_not_current", "duplicate_surrogate"}
    assert all(v == 0 for v in checks.values())
    log = {(r.business_id, r.column_name): (r.old_value, r.new_value) for r in scd2.change_log(dim, CUSTOMERS).collect()}
    assert log == {("B", "loyalty_level"): ("Gold", "Silver"), ("C", "province"): (None, "P")}


def test_age_uses_365_day_years(spark):
    rows = [{"customer_id": "Y", "date_of_birth": "2000-01-01", "extract_date": d("2019-12-28")}]
    dim = scd2.build_history(cleaning.stage(raw_rows(spark, CUSTOMERS, rows), CUSTOMERS), CUSTOMERS)
    assert dim.collect()[0].age == 20
