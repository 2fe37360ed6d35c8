"""Spark results equal the reference SQL run by DuckDB over the same
extract tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from parcelhouse.plans import audits_sql, dimensions, dimensions_sql, reports, staging, staging_sql
from parcelhouse.schemas import ALL_ENTITIES

TABLES = sorted({e.source_table for e in ALL_ENTITIES})


def _norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    src = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    return src, con


CASES = [
    ("stage_customers", staging.stage_customers, staging_sql.STAGED_TABLE_SQL["customers"]),
    ("stage_drivers", staging.stage_drivers, staging_sql.STAGED_TABLE_SQL["drivers"]),
    ("stage_vehicles", staging.stage_vehicles, staging_sql.STAGED_TABLE_SQL["vehicles"]),
    ("stage_packages", staging.stage_packages, staging_sql.STAGED_TABLE_SQL["packages"]),
    ("stage_routes", staging.stage_routes, staging_sql.STAGED_TABLE_SQL["routes"]),
    ("stage_warehouses", staging.stage_warehouses, staging_sql.STAGED_TABLE_SQL["warehouses"]),
    ("stage_deliveries", staging.stage_deliveries, staging_sql.STAGED_TABLE_SQL["deliveries"]),
    ("staging_quality_report", staging.staging_quality_report, staging_sql.STAGING_QUALITY_REPORT_SQL),
    ("package_doc_audit", reports.package_doc_audit, audits_sql.PACKAGE_DOC_AUDIT_SQL),
    ("vehicle_api_response_audit", reports.vehicle_api_response_audit, audits_sql.VEHICLE_API_RESPONSE_AUDIT_SQL),
    ("delivery_cost_check", reports.delivery_cost_check, audits_sql.DELIVERY_COST_CHECK_SQL),
    ("delivery_timeline_check", reports.delivery_timeline_check, audits_sql.DELIVERY_TIMELINE_CHECK_SQL),
    ("delivery_status_updates", reports.delivery_status_updates, audits_sql.DELIVERY_STATUS_UPDATES_SQL),
    ("late_arrival_report", reports.late_arrival_report, audits_sql.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_delivery_report", reports.duplicate_delivery_report, audits_sql.DUPLICATE_DELIVERY_REPORT_SQL),
    ("package_measure_check", reports.package_measure_check, audits_sql.PACKAGE_MEASURE_CHECK_SQL),
    ("dim_customer", dimensions.dim_customer, dimensions_sql.DIMENSION_SQL["customer"]),
    ("dim_driver", dimensions.dim_driver, dimensions_sql.DIMENSION_SQL["driver"]),
    ("dim_vehicle", dimensions.dim_vehicle, dimensions_sql.DIMENSION_SQL["vehicle"]),
    ("dim_route", dimensions.dim_route, dimensions_sql.DIMENSION_SQL["route"]),
    ("dim_package", dimensions.dim_package, dimensions_sql.DIMENSION_SQL["package"]),
    ("dim_warehouse", dimensions.dim_warehouse, dimensions_sql.DIMENSION_SQL["warehouse"]),
    ("dim_date", dimensions.dim_date, dimensions_sql.DIM_DATE_SQL),
    ("fact_delivery", reports.fact_delivery, dimensions_sql.FACT_DELIVERY_SQL),
    ("fact_rejects", reports.fact_rejects, dimensions_sql.FACT_REJECTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, source, name, query, sql):
    src, con = source
    df = query(spark, src)
    got = _rows(df.collect())
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    want = _rows(cur.fetchall())
    assert len(got) == len(want)
    assert got == want
