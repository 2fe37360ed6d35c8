"""Reference SQL (DuckDB dialect) for the Type 2 dimensions and the
calendar, built over the staging reference SQL."""

from __future__ import annotations

from parcelhouse.plans.staging_sql import staged_sql
from parcelhouse.schemas import BY_DIMENSION, DELIVERIES, Entity

_DERIVED = {
    "age": "CAST(floor(datediff('day', date_of_birth, extract_date) / 365) AS INTEGER)",
    "vehicle_age": "CAST(year(extract_date) - manufacture_year AS INTEGER)",
}


def dimension_sql(entity: Entity) -> str:
    key = entity.key
    w = f"PARTITION BY {key} ORDER BY extract_date"
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER ({w})" for c in entity.tracked)
    cols = []
    for c in entity.staged_columns:
        cols.append(c)
        cols.extend(f"{_DERIVED[d]} AS {d}" for d, after in entity.derived if after == c)
    return (
        f"WITH s AS ({staged_sql(entity, keep_date=True)}), "
        f"m AS (SELECT *, lag(extract_date) OVER ({w}) AS prev_day, ({changed}) AS changed FROM s), "
        f"v AS (SELECT *, lead(extract_date) OVER ({w}) AS next_day FROM m WHERE prev_day IS NULL OR changed) "
        f"SELECT CAST(row_number() OVER (ORDER BY extract_date, {key}) AS BIGINT) AS {entity.surrogate_key}, "
        f"{', '.join(cols)}, extract_date AS effective_date, "
        f"coalesce(next_day, DATE '9999-12-31') AS expiry_date, next_day IS NULL AS is_current, "
        f"CAST(extract_date AS TIMESTAMP) AS created_at, CAST(coalesce(next_day, extract_date) AS TIMESTAMP) AS updated_at "
        f"FROM v"
    )


DIMENSION_SQL = {d: dimension_sql(e) for d, e in BY_DIMENSION.items()}

DIM_DATE_SQL = f"""
WITH s AS ({staged_sql(DELIVERIES, keep_date=True)}),
d AS (SELECT CAST(delivery_time AS DATE) AS full_date, min(extract_date) AS first_extract
      FROM s WHERE delivery_time IS NOT NULL GROUP BY 1)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(day(full_date) AS INTEGER) AS day, dayname(full_date) AS day_name,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(month(full_date) AS INTEGER) AS month,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(year(full_date) AS INTEGER) AS year, dayofweek(full_date) IN (0, 6) AS is_weekend, false AS is_holiday,
       CAST(year(full_date) AS INTEGER) AS fiscal_year, CAST(quarter(full_date) AS INTEGER) AS fiscal_quarter,
       first_extract AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM d
"""


def _resolved_sql() -> str:
    dims = ", ".join(f"d_{d} AS ({dimension_sql(e)})" for d, e in BY_DIMENSION.items())
    joins = " ".join(
        f"LEFT JOIN d_{d} ON s.{e.key} = d_{d}.{e.key} AND d_{d}.effective_date <= s.extract_date "
        f"AND s.extract_date < d_{d}.expiry_date"
        for d, e in BY_DIMENSION.items()
    )
    keys = ", ".join(f"d_{d}.{d}_key" for d in BY_DIMENSION)
    return (
        f"WITH s AS ({staged_sql(DELIVERIES, keep_date=True)}), {dims}, "
        f"r AS (SELECT s.*, {keys}, CAST(strftime(s.delivery_time, '%Y%m%d') AS INTEGER) AS date_key FROM s {joins})"
    )


_FACT_MEASURES = (
    "pickup_time, departure_time, arrival_time, delivery_time, distance_km, fuel_used_liters, base_cost, fuel_cost, "
    "toll_cost, insurance_cost, total_delivery_cost, payment_method, payment_status, delivery_status, on_time_flag, "
    "damaged_flag, returned_flag"
)
_ALL_KEYS = " AND ".join(f"{k} IS NOT NULL" for k in [f"{d}_key" for d in ("customer", "driver", "vehicle", "route", "package", "warehouse")] + ["date_key"])

FACT_DELIVERY_SQL = f"""
{_resolved_sql()},
a AS (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY extract_date) AS rn FROM r WHERE {_ALL_KEYS})
SELECT CAST(row_number() OVER (ORDER BY extract_date, delivery_id) AS BIGINT) AS fact_delivery_id, delivery_id, date_key,
       customer_key, driver_key, vehicle_key, route_key, package_key, warehouse_key, {_FACT_MEASURES},
       CAST(trunc(epoch(delivery_time - departure_time) / 60) AS INTEGER) AS delivery_duration_min,
       CAST(year(delivery_time) AS INTEGER) AS year, CAST(month(delivery_time) AS INTEGER) AS month,
       CAST(extract_date AS TIMESTAMP) AS created_at
FROM a WHERE rn = 1
"""

FACT_REJECTS_SQL = f"""
{_resolved_sql()}
SELECT extract_date, delivery_id,
       concat_ws(',', CASE WHEN customer_key IS NULL THEN 'customer' END, CASE WHEN driver_key IS NULL THEN 'driver' END,
                 CASE WHEN vehicle_key IS NULL THEN 'vehicle' END, CASE WHEN route_key IS NULL THEN 'route' END,
                 CASE WHEN package_key IS NULL THEN 'package' END, CASE WHEN warehouse_key IS NULL THEN 'warehouse' END,
                 CASE WHEN date_key IS NULL THEN 'date' END) AS missing
FROM r WHERE NOT ({_ALL_KEYS})
"""
