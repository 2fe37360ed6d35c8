"""Fleet demand, volume forecasts, revenue reconciliation, source files and
changed layouts, on small rows made up here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators import planning, reconciliation
from parcelhouse.plans.ingest import land_files
from parcelhouse.schemas import CUSTOMERS, DELIVERIES, DRIVERS, PACKAGES, VEHICLES
from parcelhouse.sources.layouts import read_conformed, store_as_received
from parcelhouse.sources.raw import read_raw

from helpers import d


def t(text):
    return dt.datetime.fromisoformat(text)


def test_fleet_peak_demand(spark):
    dim = spark.createDataFrame([
        (1, "a", "Van", d("2025-01-01"), d("2025-01-03")), (2, "a", "Truck", d("2025-01-03"), d("9999-12-31")),
        (3, "b", "Van", d("2025-01-01"), d("9999-12-31")), (4, "c", None, d("2025-01-02"), d("9999-12-31")),
    ], "vehicle_key long, vehicle_id string, vehicle_type string, effective_date date, expiry_date date")
    fact = spark.createDataFrame([
        (1, t("2025-01-01 08:00:00"), t("2025-01-01 10:00:00")),
        (1, t("2025-01-01 09:00:00"), t("2025-01-01 11:00:00")),  # same vehicle, same time: one vehicle
        (3, t("2025-01-01 11:00:00"), t("2025-01-01 12:00:00")),  # starts as the other ends
        (3, t("2025-01-01 23:00:00"), t("2025-01-03 00:00:00")),  # all of the 2nd, nothing of the 3rd
        (1, t("2025-01-02 05:00:00"), t("2025-01-02 06:00:00")),
        (4, t("2025-01-01 05:00:00"), t("2025-01-01 06:00:00")),
        (3, t("2025-01-05 05:00:00"), t("2025-01-05 05:00:00")),
        (3, None, t("2025-01-06 05:00:00")),
    ], "vehicle_key long, departure_time timestamp_ntz, delivery_time timestamp_ntz")
    got = {tuple(r) for r in planning.fleet_peak_demand(fact, dim).collect()}
    assert got == {
        ("Van", d("2025-01-01"), 2, 1, t("2025-01-01 08:00:00"), 2),
        ("Van", d("2025-01-02"), 2, 2, t("2025-01-02 05:00:00"), 2),
        (None, d("2025-01-01"), 1, 1, t("2025-01-01 05:00:00"), 0),
    }


def test_volume_forecast_follows_level_and_weekday(spark):
    first, as_of = d("2025-01-06"), d("2025-06-29")  # a Monday, a Sunday
    days = [first + dt.timedelta(i) for i in range((as_of - first).days + 1)]
    rows = [(w, day, k * (40 if day.weekday() < 5 else 20) * (2 if day >= d("2025-04-07") else 1))
            for day in days for w, k in (("a", 1), ("b", 3))]
    volumes = spark.createDataFrame(rows, "warehouse_id string, day date, n long")
    got = {(r.warehouse_id, r.forecast_date): r.expected_deliveries for r in planning.forecast_volumes(volumes, as_of).collect()}
    assert len(got) == 2 * 28
    assert got[("a", d("2025-06-30"))] == pytest.approx(80) and got[("b", d("2025-07-05"))] == pytest.approx(120)
    for r in planning.forecast_error(volumes, as_of).collect():
        assert r.forecast_mae < 1e-6 < r.baseline_mae


def test_revenue_reconciliation_explains_what_marts_miss(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 10.0), (2, 1, 1, 2, 5.0), (3, 2, 1, 1, 1.0), (3, 2, 1, 1, None)],
                                 "customer_key long, driver_key long, vehicle_key long, route_key long, cost double").select(
        "*", F.col("cost").cast("decimal(15,2)").alias("total_delivery_cost"))
    dims = {
        "customer": spark.createDataFrame([(1, False, "P", "T"), (2, True, None, "T"), (3, True, "P", "T")],
                                          "customer_key long, is_current boolean, province string, customer_type string"),
        "driver": spark.createDataFrame([(1, True), (2, True)], "driver_key long, is_current boolean"),
        "vehicle": spark.createDataFrame([(1, True)], "vehicle_key long, is_current boolean"),
        "route": spark.createDataFrame([(1, True, "R"), (2, True, "R")], "route_key long, is_current boolean, region string"),
    }

    def mart(label, value, rows):
        return spark.createDataFrame(rows, f"{label} string, {value} double")

    got = {r.view: [float(v) for v in r[1:]] for r in reconciliation.revenue_reconciliation(
        fact, dims, mart("x", "total_revenue", [("d", 16.0)]), mart("x", "total_spent", [("2", 5.0), ("3", 1.0)]),
        mart("resource_type", "total_revenue", [("DRIVER", 15.0), ("DRIVER", 1.0), ("VEHICLE", 12.0)]),
        mart("analysis_dimension", "total_revenue", [("PROVINCE", 1.0), ("CUSTOMER_TYPE", 6.0), ("REGION", 16.0)]),
    ).collect()}
    assert got == {
        "DAILY": [16, 16, 0, 0, 0], "CUSTOMER": [16, 6, 10, 0, 0], "DRIVER": [16, 16, 0, 0, 0],
        "VEHICLE": [16, 12, 0, 0, 4],  # a mart that lost revenue
        "PROVINCE": [16, 1, 10, 5, 0], "CUSTOMER_TYPE": [16, 6, 10, 0, 0], "REGION": [16, 16, 0, 0, 0],
    }


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_source_files_land_unchanged(spark, tmp_root):
    files, raw = f"{tmp_root}/files", f"{tmp_root}/raw"
    odd = [' two, "quoted" ', "line\nbreak", "crlf\r\nbreak", "back\\slash\\", "é ü", "007", ""]
    for day in ("2025-01-01", "2025-01-02"):
        for entity in (CUSTOMERS, DRIVERS):
            quoted = ['"' + v.replace('"', '""') + '"' for v in odd] + [""] * (len(entity.raw_columns) - len(odd))
            row = ",".join(quoted) + "\n"
            _write(f"{files}/{entity.source_table}/extract_date={day}/part.csv", ",".join(entity.raw_columns) + "\n" + row * 2)
        for entity in (VEHICLES, PACKAGES):
            folder = f"{files}/{entity.source_table}/extract_date={day}"
            _write(f"{folder}/1.json", json.dumps({"total": 2, entity.nested: [{entity.key: " x\n"}, {entity.key: None}]}, indent=2))
            _write(f"{folder}/2.json", json.dumps({"status": "error", entity.nested: None}, indent=2))
            _write(f"{folder}/3.json", json.dumps({"status": "success", entity.nested: []}, indent=2))
    profile = {(r.entity, str(r.ingestion_date), r.column_name): tuple(r[3:]) for r in land_files(spark, files, raw).collect()}
    assert profile[("customers", "2025-01-01", "customer_id")] == ("CSV", 2, 0, 1)
    assert profile[("customers", "2025-01-02", "is_active")] == ("CSV", 2, 2, 0)
    assert profile[("vehicles", "2025-01-01", "vehicle_id")] == ("API_JSON", 2, 1, 1)
    landed = read_raw(spark, f"{raw}/customers", CUSTOMERS, "2025-01-01").first()
    assert list(landed[:len(odd)]) == odd[:-1] + [None]
    assert read_raw(spark, f"{raw}/packages", PACKAGES).where("package_id = ' x\n'").count() == 2


def test_extracts_keep_their_layout_and_are_conformed(spark, tmp_root):
    path = f"{tmp_root}/deliveries"
    old = spark.createDataFrame([("a", None, 1, d("2025-01-01"))], "delivery_id string, returned_flag int, on_time_flag int, extract_date date")
    new = spark.createDataFrame([(False, "note", "b", d("2025-01-02")), (None, "note", "c", d("2025-01-02"))],
                                "ON_TIME_FLAG boolean, COURIER_NOTE string, DELIVERY_ID string, extract_date date")
    for extract in (old, new, new):  # storing a date again replaces it
        store_as_received(extract, DELIVERIES, path)
    rows = read_conformed(spark, path, DELIVERIES)
    assert rows.columns == DELIVERIES.raw_columns + ["extract_date"]
    got = {r.delivery_id: (r.on_time_flag, r.returned_flag, r.damaged_flag, r.payment_method) for r in rows.collect()}
    assert got == {"a": (1, None, 0, None), "b": (0, 0, 0, None), "c": (None, 0, 0, None)}
    assert "COURIER_NOTE" in spark.read.parquet(f"{path}/extract_date=2025-01-02").columns
    with pytest.raises(ValueError, match="delivery_id"):
        store_as_received(new.drop("DELIVERY_ID"), DELIVERIES, path)
