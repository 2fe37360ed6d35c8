"""Fact, mart, dashboard and operational reports over the stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.operators import approx, facts, marts, models, planning, reconciliation, reports, views
from parcelhouse.plans.warehouse import Warehouse, warehouse
from parcelhouse.schemas import ALL_ENTITIES, DELIVERIES, PACKAGES
from parcelhouse.sources.storage import write_table


# ------------------------------------------------------------------- fact

def fact_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact().select(*facts.FACT_COLUMNS)


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).rejects()


def fact_delivery_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).latest().select(*facts.LATEST_COLUMNS)


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.fact_foreign_key_check(wh.fact(), wh.dims(), wh.dim_date())


def dimension_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.dimension_as_of(wh.fact(), wh.dimension("customer"))


# ------------------------------------------------------------------ marts

# Reports take the day they describe as ``as_of``; without it, that is the
# newest extract date.

def _customer_mart(wh: Warehouse, as_of: dt.date | None) -> DataFrame:
    if as_of in (None, wh.as_of):
        return wh.mart_customer()
    return marts.mart_customer_analytics(wh.fact(), wh.dimension("customer"), as_of, wh.run_ts)


def mart_customer_analytics(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return _customer_mart(warehouse(spark, source_dir), as_of)


def mart_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).mart_delivery()


def mart_resource_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).mart_resource()


def mart_financial_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).mart_financial()


def executive_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return views.executive_summary(wh.mart_delivery(), wh.mart_resource(), _customer_mart(wh, as_of), as_of or wh.as_of)


def top_performers(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.top_performers(warehouse(spark, source_dir).mart_resource())


def financial_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return views.financial_summary(wh.mart_financial(), as_of or wh.as_of)


def inactive_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return views.inactive_customers(_customer_mart(warehouse(spark, source_dir), as_of))


def customer_analytics_by_business_key(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.customer_analytics_by_business_key(wh.fact(), wh.dimension("customer"), as_of or wh.as_of)


# ------------------------------------------------------------- extensions

def delivery_performance_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return views.delivery_performance_periods(wh.fact(), wh.dim_date())


def resource_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.resource_rank(warehouse(spark, source_dir).mart_resource())


def financial_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.financial_growth(warehouse(spark, source_dir).mart_financial())


def market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.market_share(warehouse(spark, source_dir).mart_financial())


def resource_utilization(spark: SparkSession, source_dir: str, shift_hours: float = 8) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return views.resource_utilization(wh.fact(), wh.dimension("driver"), wh.dimension("vehicle"), shift_hours)


def fleet_peak_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles on the road at once per type and date, against the fleet."""
    wh = warehouse(spark, source_dir)
    return planning.fleet_peak_demand(wh.fact(), wh.dimension("vehicle"))


def delivery_volume_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 12, 3)) -> DataFrame:
    """Expected deliveries per warehouse for the four weeks after ``as_of``.
    The error of the forecast made four weeks earlier is stored beside the
    warehouse's models."""
    wh = warehouse(spark, source_dir)
    volumes = planning.daily_volumes(wh.fact(), wh.dimension("warehouse")).where(F.col("day") <= F.lit(as_of))
    write_table(planning.forecast_error(volumes, as_of), f"{wh.root}/models/delivery_volume_error/as_of={as_of}")
    return planning.forecast_volumes(volumes, as_of).drop("baseline")


def mart_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each mart's revenue against the fact's, with what explains the gap."""
    wh = warehouse(spark, source_dir)
    return reconciliation.revenue_reconciliation(
        wh.fact(), wh.dims(), wh.mart_delivery(), wh.mart_customer(), wh.mart_resource(), wh.mart_financial()
    )


# ---------------------------------------------------------------- reports

def warehouse_daily_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.warehouse_daily_throughput(wh.fact(), wh.dimension("warehouse"))


def route_duration_vs_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.route_duration_vs_plan(wh.fact(), wh.dimension("route"))


def province_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.province_pair_flows(wh.fact(), wh.dimension("route"))


def payment_status_aging(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.payment_status_aging(wh.latest(), as_of or wh.as_of)


def customer_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.customer_cohort_activity(wh.fact(), wh.dimension("customer"))


def delivery_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_status_updates(warehouse(spark, source_dir).staged(DELIVERIES))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(warehouse(spark, source_dir).staged(DELIVERIES))


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.duplicate_delivery_report(wh.source_table(DELIVERIES.source_table), DELIVERIES.raw_columns)


def delivery_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_cost_check(warehouse(spark, source_dir).staged(DELIVERIES))


def delivery_timeline_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_timeline_check(warehouse(spark, source_dir).staged(DELIVERIES))


def vehicle_api_response_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vehicle_api_response_audit(warehouse(spark, source_dir).source_table("vehicle_api"))


def package_doc_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.package_doc_audit(warehouse(spark, source_dir).source_table("package_docs"))


def package_measure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.package_measure_check(warehouse(spark, source_dir).staged(PACKAGES))


def vehicle_compliance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.vehicle_compliance_check(wh.fact(), wh.dimension("vehicle"))


def driver_license_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.driver_license_check(wh.fact(), wh.dimension("driver"))


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    staged = {d: wh.staged(e) for d, e in (
        ("customer", "customers"), ("driver", "drivers"), ("vehicle", "vehicles"), ("route", "routes"),
        ("package", "packages"), ("warehouse", "warehouses"),
    )}
    return reports.orphan_references(wh.staged(DELIVERIES), staged)


# ----------------------------------------------------------------- checks

def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    tables = {f"dim_{d}": df for d, df in wh.dims().items()}
    tables["dim_date"] = wh.dim_date()
    tables["fact_delivery"] = wh.fact()
    return reports.required_column_check(tables)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    tables = {f"dim_{d}": (df, [f"{d}_key"]) for d, df in wh.dims().items()}
    tables["dim_date"] = (wh.dim_date(), ["date_key"])
    fact = wh.fact()
    checks = [(k, v) for k, v in tables.items()]
    checks.append(("fact_delivery", (fact, ["fact_delivery_id"])))
    checks.append(("fact_delivery#delivery_id", (fact, ["delivery_id"])))
    checks.append(("mart_customer_analytics", (wh.mart_customer(), ["customer_key"])))
    checks.append(("mart_delivery_performance", (wh.mart_delivery(), ["date_type", "date_value"])))
    checks.append(("mart_resource_performance", (wh.mart_resource(), ["resource_type", "resource_key"])))
    checks.append(("mart_financial_analytics", (wh.mart_financial(), ["analysis_dimension", "dimension_key", "year", "month"])))
    out = None
    for name, (df, keys) in checks:
        part = reports.unique_key_check({name.split("#")[0]: (df, keys)})
        out = part if out is None else out.unionByName(part)
    return out



# ------------------------------------------------------------ approximate

def approx_daily_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return approx.approx_daily_distinct_counts(wh.fact(), wh.dim_date())


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return approx.approx_duration_quantiles(wh.fact(), wh.dimension("route"))


def approx_top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return approx.approx_top_customers(wh.fact(), wh.dimension("customer"), k)


# ----------------------------------------------------------------- models

def on_time_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time probability for every fact from a model fitted on earlier
    deliveries; the model and its held-out metrics are stored beside the
    warehouse."""
    wh = warehouse(spark, source_dir)
    scores, _ = models.on_time_risk(spark, wh.fact(), wh.dims(), f"{wh.root}/models/on_time_risk")
    return scores


def delivery_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted delivery duration at dispatch for every fact."""
    wh = warehouse(spark, source_dir)
    preds, _ = models.duration_model(spark, wh.fact(), wh.dims(), f"{wh.root}/models/delivery_duration")
    return preds


def load_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Layer counts for one extract date."""
    wh = warehouse(spark, source_dir)
    entities = ALL_ENTITIES
    raw = {e.name: wh.extract(e) for e in entities}
    staged = {e.name: wh.staged(e) for e in entities}
    dims = {e.name: wh.dimension(e.dimension) for e in entities if e is not DELIVERIES}
    return reports.load_summary(as_of or wh.as_of, raw, staged, dims, wh.fact(), wh.rejects())
