"""Reference SQL (DuckDB dialect) for the staging tables and the staging
quality report, written independently of the DataFrame code so the two can
be compared.  Extract tables are expected as views named like the tables."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from parcelhouse.schemas import ALL_ENTITIES, Entity

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
       "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_BOOL = "CASE WHEN lower({c}) = 'true' THEN true WHEN lower({c}) = 'false' THEN false END"
_FLAG = "CASE WHEN {c} = 1 THEN true WHEN {c} = 0 THEN false END"
_RATING = "CASE WHEN regexp_full_match({c}, '[0-9]+([.][0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(3,2)) END"
_EMAIL = "CASE WHEN regexp_full_match({c}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{{2,}}') THEN {c} END"
_PHONE = "regexp_replace({c}, '[^0-9+\\-()\\s]', '', 'g')"

# Staged type of every converted column, per entity.
_TYPED = {
    "customers": {"date_of_birth": _DATE, "registration_date": _DATE, "is_active": _BOOL},
    "drivers": {"date_of_birth": _DATE, "license_expiry": _DATE, "hire_date": _DATE, "experience_years": _INT,
                "rating": _RATING},
    "vehicles": {"manufacture_year": "TRY_CAST({c} AS INTEGER)", "capacity_kg": "TRY_CAST({c} AS DECIMAL(10,2))",
                 "capacity_volume_m3": "TRY_CAST({c} AS DECIMAL(10,2))", "fuel_efficiency": "TRY_CAST({c} AS DECIMAL(10,2))",
                 "last_service_date": _DATE, "next_service_date": _DATE, "insurance_expiry": _DATE},
    "packages": {**{c: "TRY_CAST({c} AS DECIMAL(10,2))" for c in ("weight_kg", "length_cm", "width_cm", "height_cm", "volume_cm3")},
                 "insurance_value": "TRY_CAST({c} AS DECIMAL(15,2))"},
    "routes": {"distance_km": "TRY_CAST({c} AS DECIMAL(10,2))", "average_time_min": "TRY_CAST({c} AS DECIMAL(10,2))",
               "toll_required": _FLAG},
    "warehouses": {},
    "deliveries": {**{c: _TS for c in ("pickup_time", "departure_time", "arrival_time", "delivery_time")},
                   "distance_km": "TRY_CAST({c} AS DECIMAL(10,2))", "fuel_used_liters": "TRY_CAST({c} AS DECIMAL(10,2))",
                   **{c: "TRY_CAST({c} AS DECIMAL(15,2))" for c in ("base_cost", "fuel_cost", "toll_cost", "insurance_cost", "total_delivery_cost")},
                   **{c: _FLAG for c in ("on_time_flag", "damaged_flag", "returned_flag")}},
}

_DUCK_TYPES = {StringType: "VARCHAR", DoubleType: "DOUBLE", IntegerType: "INTEGER", LongType: "BIGINT", BooleanType: "BOOLEAN"}


def _source(entity: Entity) -> str:
    if entity.nested is None:
        return f"SELECT {', '.join(entity.raw_columns)}, extract_date FROM {entity.source_table}"
    cols = ", ".join(f"e.{c} AS {c}" for c in entity.raw_columns)
    return (f"SELECT {cols}, extract_date FROM (SELECT extract_date, unnest({entity.nested}) AS e "
            f"FROM {entity.source_table})")


def _cleaned(entity: Entity) -> str:
    cols = []
    for f in entity.raw_schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(f"NULLIF(trim({f.name}, ' '), '') AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)}, extract_date FROM ({_source(entity)})"


def staged_sql(entity: Entity, keep_date: bool = False) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in entity.raw_columns)
    typed = []
    for c in entity.staged_columns:
        e = c
        if entity.email_rule and c == "email":
            e = _EMAIL.format(c=e)
        if entity.phone_rule and c == "phone":
            e = _PHONE.format(c=e)
        conv = _TYPED[entity.name].get(c)
        if conv is not None:
            e = conv.format(c=e)
        typed.append(f"{e} AS {c}")
    return (
        f"WITH cleaned AS ({_cleaned(entity)}), "
        f"ranked AS (SELECT *, row_number() OVER (PARTITION BY extract_date, {entity.key} ORDER BY {order}) AS rn "
        f"FROM cleaned WHERE {entity.key} IS NOT NULL) "
        f"SELECT {', '.join(typed)}, CAST(extract_date AS TIMESTAMP) AS load_timestamp, "
        f"'HDFS-' || strftime(extract_date, '%Y-%m-%d') AS source_file"
        f"{', extract_date' if keep_date else ''} FROM ranked WHERE rn = 1"
    )


def quality_sql(entity: Entity) -> str:
    return (
        f"SELECT '{entity.name}' AS entity, extract_date, CAST(count(*) AS BIGINT) AS initial_records, "
        f"CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_keys, "
        f"CAST(count(k) - count(DISTINCT k) AS BIGINT) AS duplicates, CAST(count(DISTINCT k) AS BIGINT) AS final_records, "
        f"CAST(CAST((20000 * CAST(count(DISTINCT k) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) "
        f"AS retention_pct FROM (SELECT extract_date, NULLIF(trim({entity.key}, ' '), '') AS k FROM ({_source(entity)})) "
        f"GROUP BY extract_date"
    )


STAGED_TABLE_SQL = {e.name: staged_sql(e) for e in ALL_ENTITIES}
STAGING_QUALITY_REPORT_SQL = " UNION ALL ".join(quality_sql(e) for e in ALL_ENTITIES)
