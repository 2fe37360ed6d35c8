"""Operational reports and data-quality checks over staged, dimension and
fact tables.

Reports over the fact aggregate first (by surrogate key, which Spark
combines map-side) and only then join the small aggregated result to
dimensions, so a heavily used customer or route never funnels its raw
rows through one join task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelhouse.functions import pack_id, ratio, unpack_id
from parcelhouse.operators.marts import COMPLETED, customer_metrics, preferred_payment
from parcelhouse.schemas import FACT_REFERENCES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _valid_version(rows: DataFrame, dim: DataFrame, id_col: str, day: str, cols: list[str], prefix: str) -> DataFrame:
    """Left-join each row to the version of ``id_col`` valid on ``day``
    (``effective_date <= day < expiry_date``); version columns get ``prefix``."""
    v = dim.select(
        F.col(id_col).alias(f"{prefix}id"), F.col("effective_date").alias(f"{prefix}eff"),
        F.col("expiry_date").alias(f"{prefix}exp"), *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    cond = (rows[id_col] == v[f"{prefix}id"]) & (v[f"{prefix}eff"] <= rows[day]) & (rows[day] < v[f"{prefix}exp"])
    return rows.join(v, cond, "left").drop(f"{prefix}id", f"{prefix}eff", f"{prefix}exp")


def _named_version(rows: DataFrame, dim: DataFrame, key: str, id_col: str, day: str, cols: list[str], how: str) -> DataFrame:
    """Join each row to the ID its surrogate ``key`` names and, in ``_v``, to
    that ID's version valid on ``day`` (null if there is none).  The versions
    are listed per surrogate key first, so rows are shuffled once at most."""
    versions = dim.groupBy(id_col).agg(F.collect_list(F.struct("effective_date", "expiry_date", *cols)).alias("_v"))
    valid = F.filter("_v", lambda v: (v["effective_date"] <= F.col(day)) & (F.col(day) < v["expiry_date"]))
    return rows.join(dim.select(key, id_col).join(versions, id_col), key, how).withColumn("_v", F.get(valid, F.lit(0)))


def _key_to_id(dim: DataFrame, dimension: str, business_key: str, *extra: str) -> DataFrame:
    return dim.select(f"{dimension}_key", business_key, *extra)


# ------------------------------------------------------------ staged checks

def orphan_references(staged_deliveries: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """Delivery references that are missing, never staged for their entity,
    or staged only after the delivery row arrived."""
    parts = []
    for dimension, business_key in FACT_REFERENCES:
        refs = staged_deliveries.groupBy(F.col(business_key).alias("_id"), "extract_date").agg(F.count(F.lit(1)).alias("_n"))
        first = staged[dimension].groupBy(F.col(business_key).alias("_id")).agg(F.min("extract_date").alias("_first"))
        j = refs.join(first, "_id", "left")
        status = (
            F.when(F.col("_id").isNull(), "missing")
            .when(F.col("_first").isNull(), "never")
            .when(F.col("_first") > F.col("extract_date"), "late")
            .otherwise("ok")
        )
        parts.append(
            j.withColumn("status", status).where(F.col("status") != "ok").groupBy("status").agg(
                F.sum("_n").cast("long").alias("delivery_rows"),
                F.count_distinct("_id").cast("long").alias("distinct_ids"),
                F.max(F.when(F.col("status") == "late", F.datediff("_first", "extract_date"))).cast("int").alias("max_wait_days"),
            ).select(F.lit(dimension).alias("entity"), "*")
        )
    return _union(parts)


def package_measure_check(staged_packages: DataFrame) -> DataFrame:
    """Staged packages with non-positive measures or an inconsistent volume."""
    product = F.col("length_cm") * F.col("width_cm") * F.col("height_cm")
    expected = F.round(product, 2).try_cast("decimal(20,2)")
    rows = staged_packages.withColumn("expected_volume", expected)
    problems = F.concat_ws(
        ",",
        F.when(F.col("weight_kg") <= 0, F.lit("weight_not_positive")),
        F.when((F.col("length_cm") <= 0) | (F.col("width_cm") <= 0) | (F.col("height_cm") <= 0), F.lit("dimension_not_positive")),
        F.when(F.abs(F.col("volume_cm3") - F.col("expected_volume")) > 1, F.lit("volume_mismatch")),
        F.when(F.col("volume_cm3").isNull() & F.col("expected_volume").isNotNull(), F.lit("volume_missing")),
    )
    return rows.select("extract_date", "package_id", "weight_kg", "volume_cm3", "expected_volume", problems.alias("problems")).where(
        F.col("problems") != ""
    )


def delivery_cost_check(staged_deliveries: DataFrame) -> DataFrame:
    """Staged deliveries whose total is not the exact sum of its parts, or
    that carry a negative cost."""
    parts = ["base_cost", "fuel_cost", "toll_cost", "insurance_cost"]
    five = parts + ["total_delivery_cost"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in five])
    expected = F.when(complete, reduce(lambda a, b: a + b, [F.col(c) for c in parts])).cast("decimal(18,2)")
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in five])
    rows = staged_deliveries.select(
        "extract_date", "delivery_id", "total_delivery_cost",
        expected.alias("expected_total"),
        negative.alias("negative_component"),
    ).withColumn("difference", (F.col("total_delivery_cost") - F.col("expected_total")).cast("decimal(18,2)"))
    return rows.where((F.col("difference") != 0) | F.col("negative_component")).select(
        "extract_date", "delivery_id", "total_delivery_cost", "expected_total", "difference", "negative_component"
    )


def delivery_timeline_check(staged_deliveries: DataFrame) -> DataFrame:
    """Staged deliveries whose timestamps run backwards."""
    def before(a: str, b: str, name: str) -> Column:
        return F.when(F.col(a) < F.col(b), F.lit(name))

    v = F.concat_ws(
        ",",
        before("departure_time", "pickup_time", "departure_before_pickup"),
        before("arrival_time", "departure_time", "arrival_before_departure"),
        before("delivery_time", "arrival_time", "delivery_before_arrival"),
        before("delivery_time", "departure_time", "delivery_before_departure"),
    )
    return staged_deliveries.select("extract_date", "delivery_id", v.alias("violations")).where(F.col("violations") != "")


def delivery_status_updates(staged_deliveries: DataFrame) -> DataFrame:
    """Deliveries re-sent later with a different status, payment status or
    delivery time."""
    s = F.struct("extract_date", "delivery_status", "payment_status", "delivery_time")
    g = staged_deliveries.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("extracts"), F.min(s).alias("_f"), F.max(s).alias("_l")
    )
    differs = (
        ~F.col("_f.delivery_status").eqNullSafe(F.col("_l.delivery_status"))
        | ~F.col("_f.payment_status").eqNullSafe(F.col("_l.payment_status"))
        | ~F.col("_f.delivery_time").eqNullSafe(F.col("_l.delivery_time"))
    )
    return g.where((F.col("extracts") >= 2) & differs).select(
        "delivery_id",
        F.col("_f.extract_date").alias("first_extract"), F.col("_l.extract_date").alias("last_extract"),
        F.col("extracts").cast("long"),
        F.col("_f.delivery_status").alias("first_status"), F.col("_l.delivery_status").alias("last_status"),
        F.col("_f.payment_status").alias("first_payment_status"), F.col("_l.payment_status").alias("last_payment_status"),
        F.col("_f.delivery_time").alias("first_delivery_time"), F.col("_l.delivery_time").alias("last_delivery_time"),
    )


def late_arrival_report(staged_deliveries: DataFrame) -> DataFrame:
    """How many days after pickup delivery rows reach the warehouse."""
    rows = staged_deliveries.where(F.col("pickup_time").isNotNull()).select(
        "delivery_id", "extract_date", F.to_date("pickup_time").alias("pickup_date"),
    ).withColumn("lag", F.datediff("extract_date", "pickup_date"))
    lag = F.col("lag")
    per_day = rows.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(lag == 0).alias("same_day"),
        F.count_if(lag == 1).alias("next_day"),
        F.count_if((lag >= 2) & (lag <= 7)).alias("within_week"),
        F.count_if((lag >= 8) & (lag <= 30)).alias("within_month"),
        F.count_if(lag > 30).alias("later"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    first = rows.groupBy("delivery_id").agg(F.min(F.struct("extract_date", "pickup_date", "lag")).alias("_r"))
    late = first.where(F.col("_r.lag") > 1).groupBy(F.col("_r.pickup_date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("first_seen_late")
    )
    return per_day.join(late, "pickup_date", "left").select(
        "pickup_date", *[F.col(c).cast("long") for c in ("staged_rows", "same_day", "next_day", "within_week", "within_month", "later")],
        "max_lag_days", F.coalesce(F.col("first_seen_late"), F.lit(0)).cast("long").alias("first_seen_late"),
    )


# ------------------------------------------------------------- raw audits

def duplicate_delivery_report(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Per extract date: exact repeats, conflicting keys and null, blank and
    padded keys in the raw delivery extract (``columns`` are the source
    columns, ``delivery_id`` first)."""
    key = F.col("delivery_id")
    trimmed = F.trim(key)
    exact = raw.groupBy("extract_date", *columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = exact.groupBy("extract_date").agg(
        F.sum("_n").alias("raw_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(key.isNull(), F.col("_n"))).alias("null_keys"),
        F.sum(F.when(key.isNotNull() & (trimmed == ""), F.col("_n"))).alias("blank_keys"),
        F.sum(F.when((trimmed != "") & (trimmed != key), F.col("_n"))).alias("padded_keys"),
    )
    others = [c for c in columns if c != "delivery_id"]
    versions = (
        exact.where(trimmed != "")
        .select("extract_date", trimmed.alias("_k"), *others)
        .distinct()
        .groupBy("extract_date", "_k")
        .agg(F.count(F.lit(1)).alias("_v"))
        .groupBy("extract_date")
        .agg(F.count_if(F.col("_v") >= 2).alias("conflicting_keys"), F.count(F.lit(1)).alias("distinct_keys"))
    )
    j = counts.join(versions, "extract_date", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select(
        "extract_date", z("raw_rows"), (F.col("raw_rows") - F.col("_distinct")).cast("long").alias("exact_repeats"),
        z("null_keys"), z("blank_keys"), z("padded_keys"), z("conflicting_keys"), z("distinct_keys"),
    )


def vehicle_api_response_audit(responses: DataFrame) -> DataFrame:
    """Per extract date: failed calls, declared versus received records and
    vehicles listed more than once across pages."""
    failed = ~F.col("status").eqNullSafe("success") | F.col("data").isNull()
    per_day = responses.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(failed).alias("failed_responses"),
        F.max(F.when(~failed, F.col("total_records"))).alias("declared_total"),
    )
    elements = responses.where(~failed).select("extract_date", F.inline("data")).select("extract_date", "vehicle_id")
    listed = elements.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("received_records"),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        F.count_if(F.col("vehicle_id").isNull()).alias("_null_ids"),
    )
    j = per_day.join(listed, "extract_date", "left")
    received = F.coalesce(F.col("received_records"), F.lit(0))
    distinct = F.coalesce(F.col("distinct_vehicles"), F.lit(0))
    return j.select(
        "extract_date", F.col("responses").cast("long"), F.col("failed_responses").cast("long"),
        F.col("declared_total").cast("long"), received.cast("long").alias("received_records"),
        distinct.cast("long").alias("distinct_vehicles"),
        (received - distinct - F.coalesce(F.col("_null_ids"), F.lit(0))).cast("long").alias("overlap_records"),
        (F.col("declared_total") == distinct).alias("complete"),
    )


def package_doc_audit(documents: DataFrame) -> DataFrame:
    """Declared versus actual package counts of every document."""
    ids = F.array_compact("packages.package_id")
    count = lambda values: F.coalesce(F.when(F.col("packages").isNotNull(), F.size(values)), F.lit(0)).cast("long")
    actual = count("packages")
    return documents.select(
        "doc_id", "extract_date", F.col("total").cast("long").alias("declared_total"), actual.alias("actual_count"),
        F.col("packages").isNull().alias("null_list"), (F.col("total") != actual).alias("mismatch"),
        count(F.array_distinct(ids)).alias("distinct_packages"),
    )


# ------------------------------------------------------------- fact reports

def fact_foreign_key_check(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Fact rows whose key is null or names no row of its dimension."""
    targets = [(d, f"{d}_key", dims[d].select(f"{d}_key")) for d, _ in FACT_REFERENCES]
    targets.append(("date", "date_key", dim_date.select("date_key")))
    parts = [
        fact.select("fact_delivery_id", key).join(dim, key, "left_anti").select(
            F.lit(name).alias("dimension"), "fact_delivery_id", F.col(key).cast("long").alias("missing_key")
        )
        for name, key, dim in targets
    ]
    return _union(parts)


def dimension_as_of(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each fact with the customer version valid on its delivery date."""
    rows = fact.select("fact_delivery_id", "delivery_id", "customer_key", F.to_date("delivery_time").alias("_day"))
    v = _named_version(rows, dim_customer, "customer_key", "customer_id", "_day",
                       ["customer_key", "loyalty_level", "customer_type", "province"], "left")
    return v.select(
        "fact_delivery_id", "delivery_id", "customer_id", F.col("customer_key").alias("loaded_key"),
        F.col("_v.customer_key").alias("customer_key_at_delivery"),
        F.col("_v.loyalty_level").alias("loyalty_level_at_delivery"),
        F.col("_v.customer_type").alias("customer_type_at_delivery"),
        F.col("_v.province").alias("province_at_delivery"),
    )


def vehicle_compliance_check(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Deliveries made with lapsed insurance or an overdue service."""
    rows = fact.where(F.col("delivery_time").isNotNull()).select(
        "fact_delivery_id", "vehicle_key", F.to_date("delivery_time").alias("delivery_date")
    )
    v = _named_version(rows, dim_vehicle, "vehicle_key", "vehicle_id", "delivery_date", ["insurance_expiry", "next_service_date"], "inner")
    v = v.where(F.col("_v").isNotNull())
    lapsed = F.coalesce(F.col("_v.insurance_expiry") < F.col("delivery_date"), F.lit(False))
    overdue = F.coalesce(F.col("_v.next_service_date") < F.col("delivery_date"), F.lit(False))
    days = F.greatest(
        F.when(lapsed, F.datediff("delivery_date", "_v.insurance_expiry")),
        F.when(overdue, F.datediff("delivery_date", "_v.next_service_date")),
    )
    return v.where(lapsed | overdue).select(
        "fact_delivery_id", "vehicle_id", "delivery_date", lapsed.alias("insurance_lapsed"),
        overdue.alias("service_overdue"), days.cast("int").alias("days_past"),
    )


def driver_license_check(fact: DataFrame, dim_driver: DataFrame) -> DataFrame:
    """Deliveries by a driver with an expired licence or not Active."""
    rows = fact.where(F.col("delivery_time").isNotNull()).select(
        "fact_delivery_id", "driver_key", F.to_date("delivery_time").alias("delivery_date")
    )
    v = _named_version(rows, dim_driver, "driver_key", "driver_id", "delivery_date", ["license_expiry", "status"], "inner")
    v = v.where(F.col("_v").isNotNull())
    expired = F.coalesce(F.col("_v.license_expiry") < F.col("delivery_date"), F.lit(False))
    inactive = ~F.coalesce(F.col("_v.status") == "Active", F.lit(False))
    return v.where(expired | inactive).select(
        "fact_delivery_id", "driver_id", "delivery_date", expired.alias("license_expired"),
        inactive.alias("not_active"), F.col("_v.status").alias("status"),
    )


def warehouse_daily_throughput(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Deliveries per warehouse and pickup day against declared capacity."""
    per_key = fact.groupBy("warehouse_key", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("delivery_status") == COMPLETED).alias("_c"),
        F.sum("total_delivery_cost").alias("_r"),
    )
    per_id = per_key.join(_key_to_id(dim_warehouse, "warehouse", "warehouse_id"), "warehouse_key", "inner").groupBy(
        "warehouse_id", "pickup_date"
    ).agg(F.sum("_n").alias("deliveries"), F.sum("_c").alias("completed"), F.sum("_r").alias("revenue"))
    v = _valid_version(per_id, dim_warehouse, "warehouse_id", "pickup_date", ["capacity_packages"], "_v_")
    return v.select(
        "warehouse_id", "pickup_date", F.col("deliveries").cast("long"), F.col("completed").cast("long"),
        F.col("revenue").cast("decimal(18,2)"), F.col("_v_capacity_packages").alias("capacity_packages"),
        ratio(F.col("deliveries"), F.col("_v_capacity_packages"), 10, 2, 100).alias("load_pct"),
    )


def route_duration_vs_plan(fact: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Actual durations per route against its current planned time."""
    per_key = fact.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count("delivery_duration_min").alias("_t"),
        F.sum("delivery_duration_min").alias("_s"), F.count_if(~F.col("on_time_flag")).alias("_late"),
        F.count("on_time_flag").alias("_flagged"),
    )
    per_id = per_key.join(_key_to_id(dim_route, "route", "route_id"), "route_key", "inner").groupBy("route_id").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_t", "_s", "_late", "_flagged")]
    )
    planned = dim_route.where(F.col("is_current")).select("route_id", F.col("average_time_min").alias("planned_min"))
    j = per_id.join(planned, "route_id", "left")
    actual = ratio(F.col("_s"), F.col("_t"), 10, 2)
    return j.select(
        "route_id", F.col("_n").cast("long").alias("deliveries"), F.col("_t").cast("long").alias("timed"),
        actual.alias("avg_actual_min"), F.col("planned_min").cast("decimal(10,2)"),
        (actual - F.col("planned_min")).try_cast("decimal(10,2)").alias("avg_delay_min"),
        ratio(F.col("_late"), F.col("_flagged"), 5, 2, 100).alias("late_share_pct"),
    )


def province_pair_flows(fact: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Monthly flows between origin and destination provinces."""
    per_key = fact.groupBy("route_key", "year", "month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("distance_km").alias("_d"), F.count("distance_km").alias("_dn"),
        F.sum("total_delivery_cost").alias("_r"),
    )
    routes = _key_to_id(dim_route, "route", "route_id", "origin_province", "destination_province")
    g = per_key.join(routes, "route_key", "inner").groupBy("origin_province", "destination_province", "year", "month").agg(
        F.sum("_n").alias("_n"), F.sum("_d").alias("_d"), F.sum("_dn").alias("_dn"), F.sum("_r").alias("_r")
    )
    return g.select(
        "origin_province", "destination_province", "year", "month", F.col("_n").cast("long").alias("deliveries"),
        F.col("_d").cast("decimal(18,2)").alias("total_distance_km"), ratio(F.col("_d"), F.col("_dn"), 10, 2).alias("avg_distance_km"),
        F.col("_r").cast("decimal(18,2)").alias("total_revenue"),
        (F.col("origin_province") == F.col("destination_province")).alias("same_province"),
    )


def payment_status_aging(latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Billed value per delivery month and latest payment status."""
    g = latest.groupBy("year", "month", "payment_status").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("total_delivery_cost").alias("_amt"),
        F.min(F.to_date("delivery_time")).alias("_oldest"),
    )
    month = g.groupBy("year", "month").agg(F.sum("_amt").alias("_month"))
    j = g.join(month, ["year", "month"], "inner")
    open_ = F.col("payment_status").isin("Pending", "Overdue")
    return j.select(
        "year", "month", "payment_status", F.col("deliveries").cast("long"), F.col("_amt").cast("decimal(18,2)").alias("amount"),
        F.when(open_, F.datediff(F.lit(as_of), F.col("_oldest"))).cast("int").alias("oldest_open_days"),
        ratio(F.col("_amt"), F.col("_month"), 5, 2, 100).alias("share_pct"),
    )


def customer_cohort_activity(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Cohorts by month of first delivery and their activity in later months."""
    months = fact.select("customer_key", F.trunc(F.to_date("delivery_time"), "month").alias("_m")).where(
        F.col("_m").isNotNull()
    ).distinct()
    active = months.join(_key_to_id(dim_customer, "customer", "customer_id"), "customer_key", "inner").select(
        "customer_id", "_m"
    ).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("_m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = active.join(cohorts, "customer_id", "inner").groupBy("cohort_month", F.col("_m").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    j = grid.join(sizes, "cohort_month", "inner")
    months_since = (F.year("activity_month") - F.year("cohort_month")) * 12 + F.month("activity_month") - F.month("cohort_month")
    return j.select(
        "cohort_month", "activity_month", months_since.cast("int").alias("months_since"),
        F.col("cohort_size").cast("long"), F.col("active_customers").cast("long"),
        ratio(F.col("active_customers"), F.col("cohort_size"), 5, 2, 100).alias("retention_pct"),
    )


def customer_analytics_by_business_key(fact: DataFrame, dim_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer analytics over all versions of each customer ID.

    Facts are first aggregated per surrogate key, then the per-key partial
    results are mapped to customer IDs and combined.  IDs stay packed until
    the end.
    """
    dim_customer = dim_customer.withColumn("customer_id", pack_id(F.col("customer_id")))
    ids = _key_to_id(dim_customer, "customer", "customer_id")
    per_key = customer_metrics(fact).join(ids, "customer_key", "inner")
    m = per_key.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("total_deliveries", "completed_deliveries", "failed_deliveries", "_spent", "_priced")],
        F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
    )
    pay = (
        fact.groupBy("customer_key", "payment_method").agg(F.count(F.lit(1)).alias("_n"))
        .join(ids, "customer_key", "inner")
        .groupBy("customer_id", "payment_method").agg(F.sum("_n").alias("_n"))
    )
    order = F.struct((-F.col("_n")).alias("a"), F.col("payment_method").isNull().alias("b"), F.col("payment_method").alias("c"))
    pref = pay.groupBy("customer_id").agg(F.min_by("payment_method", order).alias("preferred_payment"))
    versions = dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    current = dim_customer.where(F.col("is_current")).select(
        "customer_id", "customer_name", "province", "customer_type", "loyalty_level", "is_active"
    )
    j = current.join(versions, "customer_id", "left").join(m, "customer_id", "left").join(pref, "customer_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select(
        unpack_id(F.col("customer_id")).alias("customer_id"), "customer_name", "province", "customer_type", "loyalty_level", "is_active",
        F.col("versions").cast("long"), z("total_deliveries"), z("completed_deliveries"), z("failed_deliveries"),
        F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
        F.when(F.col("total_deliveries").isNotNull(), ratio(F.col("_spent"), F.col("_priced"), 18, 2)).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
        "preferred_payment",
    )


# -------------------------------------------------------- table constraints

# Columns the warehouse schema declares NOT NULL and the declared text
# lengths (VARCHAR(n)), per table: (column, not_null, max_length).
REQUIRED_COLUMNS = {
    "dim_date": [
        ("date_key", True, None), ("full_date", True, None), ("day", True, None), ("day_name", True, 20),
        ("day_of_week", True, None), ("day_of_year", True, None), ("week_of_year", True, None),
        ("month", True, None), ("month_name", True, 20), ("quarter", True, None), ("year", True, None),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "dim_customer": [
        ("customer_id", True, 50), ("customer_name", True, 200), ("gender", False, 20), ("phone", False, 50),
        ("email", False, 200), ("commune", False, 100), ("district", False, 100), ("province", False, 100),
        ("country", False, 100), ("postal_code", False, 20), ("customer_type", False, 50),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "dim_driver": [
        ("driver_id", True, 50), ("driver_name", True, 200), ("gender", False, 20), ("phone", False, 50),
        ("license_number", False, 50), ("license_type", False, 20), ("emergency_contact", False, 200),
        ("employment_type", False, 50), ("status", False, 50), ("base_city", False, 100),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "dim_vehicle": [
        ("vehicle_id", True, 50), ("plate_number", False, 50), ("vehicle_type", False, 50), ("brand", False, 50),
        ("model", False, 100), ("fuel_type", False, 50), ("status", False, 50),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "dim_route": [
        ("route_id", True, 50), ("origin_country", False, 100), ("origin_province", False, 100),
        ("destination_country", False, 100), ("destination_province", False, 100), ("road_type", False, 50),
        ("region", False, 100),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "dim_package": [
        ("package_id", True, 50), ("package_type", False, 50),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "dim_warehouse": [
        ("warehouse_id", True, 50), ("warehouse_name", True, 200), ("province", False, 100), ("country", False, 100),
        ("manager_name", False, 200), ("operational_status", False, 50),
        ("effective_date", True, None), ("expiry_date", True, None),
    ],
    "fact_delivery": [
        ("delivery_id", True, 50), ("date_key", True, None), ("customer_key", True, None), ("driver_key", True, None),
        ("vehicle_key", True, None), ("route_key", True, None), ("package_key", True, None),
        ("warehouse_key", True, None), ("payment_status", False, 50),
        ("delivery_status", False, 50),
    ],
}


def required_column_check(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL and declared-length violations per table column, one
    aggregation pass per table."""
    parts = []
    for table, rules in REQUIRED_COLUMNS.items():
        aggs = []
        for col, not_null, length in rules:
            nulls = F.count_if(F.col(col).isNull()) if not_null else F.lit(0)
            longs = F.count_if(F.char_length(F.col(col)) > length) if length else F.lit(0)
            aggs.append(F.struct(F.lit(col).alias("column_name"), nulls.cast("long").alias("null_violations"),
                                 longs.cast("long").alias("length_violations")).alias(f"_r{len(aggs)}"))
        wide = tables[table].agg(*aggs)
        parts.append(
            wide.select(F.inline(F.array(*[F.col(f"_r{i}") for i in range(len(aggs))]))).select(
                F.lit(table).alias("table_name"), "column_name", "null_violations", "length_violations"
            )
        )
    return _union(parts)


def unique_key_check(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Primary and unique key violations: duplicated key values, rows beyond
    the first for them, and rows with a null key part."""
    parts = []
    for table, (df, keys) in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        texts = [k for k in keys if df.schema[k].dataType == StringType()]
        packed = df.select(*keys).withColumns({k: pack_id(F.col(k)) for k in texts})
        g = packed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
        parts.append(
            g.agg(
                F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n") - 1)), F.lit(0)).alias("excess_rows"),
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                F.col("duplicate_keys").cast("long"), F.col("excess_rows").cast("long"), F.col("null_keys").cast("long"),
            )
        )
    return _union(parts)


def load_summary(as_of: dt.date, raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                 dims: dict[str, DataFrame], fact: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows read, staged, opened, closed and rejected per entity on one run
    date, plus a total row.  ``raw``/``staged`` are keyed by entity name and
    carry ``extract_date``; ``dims`` by entity name too."""
    day = F.lit(as_of).cast("date")
    parts = []
    for name in raw:
        r = raw[name].where(F.col("extract_date") == day).agg(F.count(F.lit(1)).alias("raw_rows"))
        s = staged[name].where(F.col("extract_date") == day).agg(F.count(F.lit(1)).alias("staged_rows"))
        if name in dims:
            v = dims[name].agg(
                F.count_if(F.col("effective_date") == day).alias("new_versions"),
                F.count_if(F.col("expiry_date") == day).alias("expired_versions"),
            ).withColumn("rejected", F.lit(0))
        else:
            v = fact.agg(F.count_if(F.col("load_date") == day).alias("new_versions")).withColumn(
                "expired_versions", F.lit(0)
            ).crossJoin(rejected.where(F.col("extract_date") == day).agg(F.count(F.lit(1)).alias("rejected")))
        parts.append(r.crossJoin(s).crossJoin(v).select(F.lit(name).alias("entity"), "*"))
    rows = _union(parts)
    counts = ["raw_rows", "staged_rows", "new_versions", "expired_versions", "rejected"]
    total = rows.agg(*[F.sum(c).alias(c) for c in counts]).select(F.lit("total").alias("entity"), *counts)
    return rows.unionByName(total).select(day.alias("as_of"), "entity", *[F.col(c).cast("long") for c in counts])
