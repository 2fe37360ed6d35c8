"""Reference SQL (DuckDB dialect) for the raw audits and the staged-row
checks, written independently of the DataFrame code."""

from parcelhouse.plans.staging_sql import staged_sql
from parcelhouse.schemas import DELIVERIES, PACKAGES

PACKAGE_DOC_AUDIT_SQL = """
SELECT doc_id, extract_date, CAST(total AS BIGINT) AS declared_total,
       CAST(coalesce(len(packages), 0) AS BIGINT) AS actual_count,
       packages IS NULL AS null_list,
       total <> coalesce(len(packages), 0) AS mismatch,
       CAST(coalesce(len(list_distinct(list_filter(list_transform(packages, lambda x: x.package_id), lambda y: y IS NOT NULL))), 0) AS BIGINT)
           AS distinct_packages
FROM package_docs
"""

VEHICLE_API_RESPONSE_AUDIT_SQL = """
WITH r AS (SELECT *, (status <> 'success' OR data IS NULL) AS failed FROM vehicle_api),
days AS (
  SELECT extract_date, CAST(count(*) AS BIGINT) AS responses,
         CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_responses,
         CAST(max(total_records) FILTER (WHERE NOT failed) AS BIGINT) AS declared_total
  FROM r GROUP BY extract_date),
e AS (SELECT extract_date, u.vehicle_id AS vehicle_id
      FROM (SELECT extract_date, unnest(data) AS u FROM r WHERE NOT failed)),
l AS (SELECT extract_date, count(*) AS received, count(DISTINCT vehicle_id) AS vehicles,
             count(*) FILTER (WHERE vehicle_id IS NULL) AS null_ids
      FROM e GROUP BY extract_date)
SELECT d.extract_date, d.responses, d.failed_responses, d.declared_total,
       CAST(coalesce(l.received, 0) AS BIGINT) AS received_records,
       CAST(coalesce(l.vehicles, 0) AS BIGINT) AS distinct_vehicles,
       CAST(coalesce(l.received, 0) - coalesce(l.vehicles, 0) - coalesce(l.null_ids, 0) AS BIGINT) AS overlap_records,
       d.declared_total = coalesce(l.vehicles, 0) AS complete
FROM days d LEFT JOIN l USING (extract_date)
"""

# The checks below run over the staged rows (with their extract date) of the
# staging reference SQL.
_STAGED_DELIVERIES = staged_sql(DELIVERIES, keep_date=True)
_STAGED_PACKAGES = staged_sql(PACKAGES, keep_date=True)

DELIVERY_COST_CHECK_SQL = f"""
WITH s AS ({_STAGED_DELIVERIES}),
c AS (
  SELECT extract_date, delivery_id, total_delivery_cost,
         CASE WHEN base_cost IS NOT NULL AND fuel_cost IS NOT NULL AND toll_cost IS NOT NULL
                   AND insurance_cost IS NOT NULL AND total_delivery_cost IS NOT NULL
              THEN CAST(base_cost + fuel_cost + toll_cost + insurance_cost AS DECIMAL(18,2)) END AS expected_total,
         coalesce(base_cost < 0, false) OR coalesce(fuel_cost < 0, false) OR coalesce(toll_cost < 0, false)
           OR coalesce(insurance_cost < 0, false) OR coalesce(total_delivery_cost < 0, false) AS negative_component
  FROM s)
SELECT extract_date, delivery_id, total_delivery_cost, expected_total,
       CAST(total_delivery_cost - expected_total AS DECIMAL(18,2)) AS difference, negative_component
FROM c WHERE total_delivery_cost - expected_total <> 0 OR negative_component
"""

DELIVERY_TIMELINE_CHECK_SQL = f"""
WITH s AS ({_STAGED_DELIVERIES}),
v AS (
  SELECT extract_date, delivery_id,
         concat_ws(',',
           CASE WHEN departure_time < pickup_time THEN 'departure_before_pickup' END,
           CASE WHEN arrival_time < departure_time THEN 'arrival_before_departure' END,
           CASE WHEN delivery_time < arrival_time THEN 'delivery_before_arrival' END,
           CASE WHEN delivery_time < departure_time THEN 'delivery_before_departure' END) AS violations
  FROM s)
SELECT extract_date, delivery_id, violations FROM v WHERE violations <> ''
"""

DELIVERY_STATUS_UPDATES_SQL = f"""
WITH s AS ({_STAGED_DELIVERIES}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY extract_date) AS rf,
            row_number() OVER (PARTITION BY delivery_id ORDER BY extract_date DESC) AS rl,
            count(*) OVER (PARTITION BY delivery_id) AS n
  FROM s)
SELECT f.delivery_id, f.extract_date AS first_extract, l.extract_date AS last_extract, CAST(f.n AS BIGINT) AS extracts,
       f.delivery_status AS first_status, l.delivery_status AS last_status,
       f.payment_status AS first_payment_status, l.payment_status AS last_payment_status,
       f.delivery_time AS first_delivery_time, l.delivery_time AS last_delivery_time
FROM r f JOIN r l ON f.delivery_id = l.delivery_id AND f.rf = 1 AND l.rl = 1
WHERE f.n >= 2 AND (f.delivery_status IS DISTINCT FROM l.delivery_status
                    OR f.payment_status IS DISTINCT FROM l.payment_status
                    OR f.delivery_time IS DISTINCT FROM l.delivery_time)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH s AS ({_STAGED_DELIVERIES}),
r AS (SELECT delivery_id, extract_date, CAST(pickup_time AS DATE) AS pickup_date,
             datediff('day', CAST(pickup_time AS DATE), extract_date) AS lag
      FROM s WHERE pickup_time IS NOT NULL),
d AS (SELECT pickup_date, count(*) AS staged_rows, count(*) FILTER (WHERE lag = 0) AS same_day,
             count(*) FILTER (WHERE lag = 1) AS next_day, count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS within_week,
             count(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS within_month, count(*) FILTER (WHERE lag > 30) AS later,
             max(lag) AS max_lag_days
      FROM r GROUP BY pickup_date),
f AS (SELECT arg_min(pickup_date, extract_date) AS pickup_date, arg_min(lag, extract_date) AS lag FROM r GROUP BY delivery_id),
l AS (SELECT pickup_date, count(*) AS n FROM f WHERE lag > 1 GROUP BY pickup_date)
SELECT d.pickup_date, CAST(staged_rows AS BIGINT) AS staged_rows, CAST(same_day AS BIGINT) AS same_day,
       CAST(next_day AS BIGINT) AS next_day, CAST(within_week AS BIGINT) AS within_week,
       CAST(within_month AS BIGINT) AS within_month, CAST(later AS BIGINT) AS later,
       CAST(max_lag_days AS INTEGER) AS max_lag_days, CAST(coalesce(l.n, 0) AS BIGINT) AS first_seen_late
FROM d LEFT JOIN l USING (pickup_date)
"""

_DELIVERY_OTHERS = ", ".join(c for c in DELIVERIES.raw_columns if c != "delivery_id")

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM deliveries GROUP BY ALL),
c AS (SELECT extract_date, sum(n) AS raw_rows, count(*) AS distinct_rows,
             sum(n) FILTER (WHERE delivery_id IS NULL) AS null_keys,
             sum(n) FILTER (WHERE delivery_id IS NOT NULL AND trim(delivery_id, ' ') = '') AS blank_keys,
             sum(n) FILTER (WHERE trim(delivery_id, ' ') <> '' AND trim(delivery_id, ' ') <> delivery_id) AS padded_keys
      FROM g GROUP BY extract_date),
v AS (SELECT extract_date, k, count(*) AS versions
      FROM (SELECT DISTINCT extract_date, trim(delivery_id, ' ') AS k, {_DELIVERY_OTHERS}
            FROM deliveries WHERE trim(delivery_id, ' ') <> '')
      GROUP BY extract_date, k),
w AS (SELECT extract_date, count(*) FILTER (WHERE versions >= 2) AS conflicting_keys, count(*) AS distinct_keys
      FROM v GROUP BY extract_date)
SELECT c.extract_date, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(raw_rows - distinct_rows AS BIGINT) AS exact_repeats,
       CAST(coalesce(null_keys, 0) AS BIGINT) AS null_keys, CAST(coalesce(blank_keys, 0) AS BIGINT) AS blank_keys,
       CAST(coalesce(padded_keys, 0) AS BIGINT) AS padded_keys, CAST(coalesce(conflicting_keys, 0) AS BIGINT) AS conflicting_keys,
       CAST(coalesce(distinct_keys, 0) AS BIGINT) AS distinct_keys
FROM c LEFT JOIN w USING (extract_date)
"""

PACKAGE_MEASURE_CHECK_SQL = f"""
WITH s AS ({_STAGED_PACKAGES}),
x AS (SELECT extract_date, package_id, weight_kg, volume_cm3, length_cm, width_cm, height_cm,
             CAST(round(length_cm * width_cm * height_cm, 2) AS DECIMAL(20,2)) AS expected_volume
      FROM s),
p AS (SELECT extract_date, package_id, weight_kg, volume_cm3, expected_volume,
             concat_ws(',',
               CASE WHEN weight_kg <= 0 THEN 'weight_not_positive' END,
               CASE WHEN length_cm <= 0 OR width_cm <= 0 OR height_cm <= 0 THEN 'dimension_not_positive' END,
               CASE WHEN abs(volume_cm3 - expected_volume) > 1 THEN 'volume_mismatch' END,
               CASE WHEN volume_cm3 IS NULL AND expected_volume IS NOT NULL THEN 'volume_missing' END) AS problems
      FROM x)
SELECT * FROM p WHERE problems <> ''
"""
