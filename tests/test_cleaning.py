import datetime as dt
from decimal import Decimal

from helpers import d, raw_rows

from parcelhouse.operators import cleaning
from parcelhouse.schemas import CUSTOMERS, DELIVERIES, DRIVERS
from parcelhouse.sources.extracts import read_csv_extract


def test_keys_trimmed_nulled_and_deduplicated(spark):
    day = d("2025-01-01")
    rows = [{"customer_id": k, "customer_name": n, "extract_date": day}
            for k, n in [("a", "x"), ("a", "y"), (" a ", "z"), ("", "w"), (None, "v"), ("b", "u")]]
    df = raw_rows(spark, CUSTOMERS, rows)
    staged = cleaning.stage(df, CUSTOMERS).orderBy("customer_id").collect()
    assert [r.customer_id for r in staged] == ["a", "b"]
    # least cleaned row wins: names x, y, z for key a -> x
    assert staged[0].customer_name == "x"
    q = cleaning.quality_report(df, CUSTOMERS).collect()[0]
    assert (q.initial_records, q.null_keys, q.duplicates, q.final_records) == (6, 2, 2, 2)
    assert q.retention_pct == Decimal("33.33")


def test_quality_report_of_empty_input_is_empty(spark):
    df = raw_rows(spark, CUSTOMERS, [])
    assert cleaning.quality_report(df, CUSTOMERS).count() == 0


def test_least_row_prefers_nulls_first(spark):
    day = d("2025-01-01")
    df = raw_rows(spark, CUSTOMERS, [
        {"customer_id": "k", "customer_name": "b", "extract_date": day},
        {"customer_id": "k", "customer_name": None, "gender": "F", "extract_date": day},
    ])
    r = cleaning.stage(df, CUSTOMERS).collect()[0]
    assert r.customer_name is None and r.gender == "F"


def test_email_and_phone_rules(spark):
    day = d("2025-01-01")
    df = raw_rows(spark, CUSTOMERS, [
        {"customer_id": "1", "email": "x@y.co", "phone": "+1 (555) 010.2000x12", "extract_date": day},
        {"customer_id": "2", "email": "x@y", "extract_date": day},
        {"customer_id": "3", "email": " x@y.co ", "extract_date": day},
    ])
    out = {r.customer_id: r for r in cleaning.stage(df, CUSTOMERS).collect()}
    assert out["1"].email == "x@y.co"
    assert out["1"].phone == "+1 (555) 010200012"
    assert out["2"].email is None
    assert out["3"].email == "x@y.co"


def test_typed_conversions(spark):
    day = d("2025-01-01")
    df = raw_rows(spark, CUSTOMERS, [
        {"customer_id": "1", "date_of_birth": "junk", "registration_date": "31/02/1990", "is_active": "TRUE", "extract_date": day},
        {"customer_id": "2", "date_of_birth": "1990-02-28", "is_active": "yes", "postal_code": "01234", "extract_date": day},
    ])
    out = {r.customer_id: r for r in cleaning.stage(df, CUSTOMERS).collect()}
    assert out["1"].date_of_birth is None and out["1"].registration_date is None
    assert out["1"].is_active is True and out["2"].is_active is None
    assert out["2"].date_of_birth == dt.date(1990, 2, 28)
    assert out["2"].postal_code == "01234"


def test_driver_rating_and_experience(spark):
    day = d("2025-01-01")
    df = raw_rows(spark, DRIVERS, [
        {"driver_id": "1", "rating": "4.125", "experience_years": "12", "extract_date": day},
        {"driver_id": "2", "rating": "5,0", "experience_years": "12.0", "extract_date": day},
        {"driver_id": "3", "rating": "n/a", "extract_date": day},
    ])
    out = {r.driver_id: r for r in cleaning.stage(df, DRIVERS).collect()}
    assert out["1"].rating == Decimal("4.13") and out["1"].experience_years == 12
    assert out["2"].rating is None and out["2"].experience_years is None
    assert out["3"].rating is None


def test_delivery_times_money_and_flags(spark):
    day = d("2025-03-01")
    df = raw_rows(spark, DELIVERIES, [
        {"delivery_id": "1", "pickup_time": "2025-02-30 10:00:00", "departure_time": "NULL",
         "arrival_time": "2025/03/04 10:22", "delivery_time": "2025-03-01 23:59:59",
         "total_delivery_cost": 12.345, "on_time_flag": 1, "damaged_flag": 0, "returned_flag": None,
         "delivery_status": " delivered ", "extract_date": day},
    ])
    r = cleaning.stage(df, DELIVERIES).collect()[0]
    assert r.pickup_time is None and r.departure_time is None and r.arrival_time is None
    assert r.delivery_time == dt.datetime(2025, 3, 1, 23, 59, 59)
    assert r.total_delivery_cost == Decimal("12.35")
    assert (r.on_time_flag, r.damaged_flag, r.returned_flag) == (True, False, None)
    assert r.delivery_status == "delivered"
    assert r.source_file == "HDFS-2025-03-01"


def test_quarantine_accounts_for_removed_rows(spark):
    day = d("2025-01-01")
    rows = [{"customer_id": k, "customer_name": n, "extract_date": day}
            for k, n in [("a", "x"), ("a", "x"), ("a", "y"), (None, "v"), ("", "w"), ("b", "u")]]
    df = raw_rows(spark, CUSTOMERS, rows)
    q = {(r.key_value, r.reason): r for r in cleaning.quarantine(df, CUSTOMERS).collect()}
    assert q[("a", "duplicate")].removed_rows == 2 and q[("a", "duplicate")].distinct_versions == 2
    assert q[(None, "null_key")].removed_rows == 2
    assert ("b", "duplicate") not in q


def test_csv_reader_keeps_text(spark, tmp_root):
    path = f"{tmp_root}/customers.csv"
    with open(path, "w") as fh:
        fh.write(",".join(CUSTOMERS.raw_columns) + "\n")
        fh.write("c1,Name,M,junk,123,a@b.co,addr,com,dis,prov,ctry,01234,Individual,2020-01-01,Gold,Email,True\n")
    df = read_csv_extract(spark, path, CUSTOMERS, extract_date="2025-01-01")
    r = df.collect()[0]
    assert r.postal_code == "01234" and r.date_of_birth == "junk"
    assert r.extract_date == dt.date(2025, 1, 1)
