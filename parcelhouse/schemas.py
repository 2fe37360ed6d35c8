"""Declarative entity specifications.

One :class:`Entity` per source entity names its raw layout, key, staging
conversions and the columns its Type 2 dimension tracks.  Ingest, staging
and dimension jobs are generic and read everything they need from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from parcelhouse.functions import (
    parse_bool_text,
    parse_date_text,
    parse_decimal_text,
    parse_flag,
    parse_int_text,
    parse_timestamp_text,
    to_decimal,
)

# Whole-match pattern a staged email must satisfy, otherwise it becomes null.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
# Characters removed from phone numbers: all but digits, + - ( ) and whitespace.
PHONE_STRIP_PATTERN = r"[^0-9+\-\(\)\s]"


def _struct(cols: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


def _text(*names: str) -> list[tuple[str, DataType]]:
    return [(n, StringType()) for n in names]


Conversion = Callable[[Column], Column]


@dataclass(frozen=True)
class Entity:
    """Everything the generic jobs need to know about one entity."""

    name: str                 # plural entity name used in reports, e.g. "customers"
    dimension: str            # singular name, e.g. "customer"
    source_table: str         # extract table name
    key: str                  # business key column
    source_system: str        # stamp written at ingest
    raw_schema: StructType    # columns as landed in the raw layer (no metadata)
    nested: str | None = None  # array column holding the rows in a document
    drop: tuple[str, ...] = ()  # source columns not staged
    conversions: dict[str, Conversion] = field(default_factory=dict)
    email_rule: bool = False
    phone_rule: bool = False
    untracked: tuple[str, ...] = ()  # staged columns a dimension does not track
    derived: tuple[tuple[str, str], ...] = ()  # (column, placed after) added when a version opens
    defaults: dict[str, object] = field(default_factory=dict)  # raw values of columns an extract lacks; others are null

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    @property
    def staged_columns(self) -> list[str]:
        return [c for c in self.raw_columns if c not in self.drop]

    @property
    def business_columns(self) -> list[str]:
        return [c for c in self.staged_columns if c != self.key]

    @property
    def tracked(self) -> list[str]:
        return [c for c in self.business_columns if c not in self.untracked]

    @property
    def surrogate_key(self) -> str:
        return f"{self.dimension}_key"

    @property
    def dimension_columns(self) -> list[str]:
        cols = [self.surrogate_key]
        for c in self.staged_columns:
            cols.append(c)
            cols.extend(d for d, after in self.derived if after == c)
        return cols + ["effective_date", "expiry_date", "is_current", "created_at", "updated_at"]


CUSTOMERS = Entity(
    name="customers",
    dimension="customer",
    source_table="customer_feed",
    key="customer_id",
    source_system="CSV",
    raw_schema=_struct(_text(
        "customer_id", "customer_name", "gender", "date_of_birth", "phone", "email", "address",
        "commune", "district", "province", "country", "postal_code", "customer_type",
        "registration_date", "loyalty_level", "preferred_contact", "is_active",
    )),
    conversions={
        "date_of_birth": parse_date_text,
        "registration_date": parse_date_text,
        "is_active": parse_bool_text,
    },
    email_rule=True,
    phone_rule=True,
    untracked=("registration_date",),
    defaults={"is_active": "true"},
    derived=(("age", "date_of_birth"),),
)

DRIVERS = Entity(
    name="drivers",
    dimension="driver",
    source_table="driver_feed",
    key="driver_id",
    source_system="CSV",
    raw_schema=_struct(_text(
        "driver_id", "driver_name", "gender", "date_of_birth", "phone", "license_number",
        "license_type", "license_expiry", "hire_date", "experience_years", "emergency_contact",
        "employment_type", "rating", "status", "base_city",
    )),
    conversions={
        "date_of_birth": parse_date_text,
        "license_expiry": parse_date_text,
        "hire_date": parse_date_text,
        "experience_years": parse_int_text,
        "rating": lambda c: parse_decimal_text(c, 3, 2),
    },
    phone_rule=True,
    untracked=("hire_date",),
    derived=(("age", "date_of_birth"),),
)

VEHICLES = Entity(
    name="vehicles",
    dimension="vehicle",
    source_table="vehicle_api",
    key="vehicle_id",
    source_system="API_JSON",
    raw_schema=_struct(
        _text("vehicle_id", "plate_number", "vehicle_type", "brand", "model")
        + [("manufacture_year", LongType()), ("capacity_kg", DoubleType()),
           ("capacity_volume_m3", DoubleType()), ("fuel_type", StringType()),
           ("fuel_efficiency", DoubleType())]
        + _text("last_service_date", "next_service_date", "insurance_expiry")
        + [("gps_installed", BooleanType()), ("status", StringType()),
           ("purchase_date", StringType())]
    ),
    nested="data",
    drop=("purchase_date",),
    conversions={
        "manufacture_year": lambda c: c.try_cast("int"),
        "capacity_kg": lambda c: to_decimal(c, 10),
        "capacity_volume_m3": lambda c: to_decimal(c, 10),
        "fuel_efficiency": lambda c: to_decimal(c, 10),
        "last_service_date": parse_date_text,
        "next_service_date": parse_date_text,
        "insurance_expiry": parse_date_text,
    },
    derived=(("vehicle_age", "manufacture_year"),),
    defaults={"gps_installed": False},
)

PACKAGES = Entity(
    name="packages",
    dimension="package",
    source_table="package_docs",
    key="package_id",
    source_system="JSON",
    raw_schema=_struct(
        _text("package_id", "package_type")
        + [(c, DoubleType()) for c in ("weight_kg", "length_cm", "width_cm", "height_cm", "volume_cm3")]
        + [("size_category", StringType())]
        + [(c, BooleanType()) for c in ("fragile", "hazardous", "temperature_control")]
        + [("insurance_value", DoubleType()), ("created_date", StringType())]
    ),
    nested="packages",
    drop=("created_date",),
    conversions={
        **{c: (lambda c: to_decimal(c, 10)) for c in ("weight_kg", "length_cm", "width_cm", "height_cm", "volume_cm3")},
        "insurance_value": lambda c: to_decimal(c, 15),
    },
    defaults={"fragile": False, "hazardous": False, "temperature_control": False},
)

ROUTES = Entity(
    name="routes",
    dimension="route",
    source_table="routes",
    key="route_id",
    source_system="SQLITE",
    raw_schema=_struct(
        _text("route_id", "origin_country", "origin_province", "destination_country", "destination_province")
        + [("distance_km", DoubleType()), ("average_time_min", DoubleType())]
        + _text("road_type", "traffic_level")
        + [("toll_required", IntegerType()), ("region", StringType())]
    ),
    conversions={
        "distance_km": lambda c: to_decimal(c, 10),
        "average_time_min": lambda c: to_decimal(c, 10),
        "toll_required": parse_flag,
    },
    defaults={"toll_required": 0},
)

WAREHOUSES = Entity(
    name="warehouses",
    dimension="warehouse",
    source_table="warehouses",
    key="warehouse_id",
    source_system="SQLITE",
    raw_schema=_struct(
        _text("warehouse_id", "warehouse_name", "province", "country")
        + [("capacity_packages", IntegerType())]
        + _text("manager_name", "contact_number", "operational_status")
    ),
)

_MONEY = ("base_cost", "fuel_cost", "toll_cost", "insurance_cost", "total_delivery_cost")
_TIMES = ("pickup_time", "departure_time", "arrival_time", "delivery_time")
_FLAGS = ("on_time_flag", "damaged_flag", "returned_flag")

DELIVERIES = Entity(
    name="deliveries",
    dimension="delivery",
    source_table="deliveries",
    key="delivery_id",
    source_system="SQLITE",
    raw_schema=_struct(
        _text("delivery_id", "customer_id", "driver_id", "vehicle_id", "route_id", "package_id", "warehouse_id")
        + _text(*_TIMES)
        + [("distance_km", DoubleType()), ("fuel_used_liters", DoubleType())]
        + [(c, DoubleType()) for c in _MONEY]
        + _text("payment_method", "payment_status", "delivery_status")
        + [(c, IntegerType()) for c in _FLAGS]
        + [("delivery_date", StringType())]
    ),
    drop=("delivery_date",),
    conversions={
        **{c: parse_timestamp_text for c in _TIMES},
        "distance_km": lambda c: to_decimal(c, 10),
        "fuel_used_liters": lambda c: to_decimal(c, 10),
        **{c: (lambda c: to_decimal(c, 15)) for c in _MONEY},
        **{c: parse_flag for c in _FLAGS},
    },
    defaults={c: 0 for c in _FLAGS},
)

DIMENSION_ENTITIES = (CUSTOMERS, DRIVERS, VEHICLES, ROUTES, PACKAGES, WAREHOUSES)
ALL_ENTITIES = DIMENSION_ENTITIES + (DELIVERIES,)
BY_NAME = {e.name: e for e in ALL_ENTITIES}
BY_DIMENSION = {e.dimension: e for e in DIMENSION_ENTITIES}

# Business key of each dimension as it appears on a delivery row, in the
# order rejects list missing keys.
FACT_REFERENCES = (
    ("customer", "customer_id"),
    ("driver", "driver_id"),
    ("vehicle", "vehicle_id"),
    ("route", "route_id"),
    ("package", "package_id"),
    ("warehouse", "warehouse_id"),
)


def derived_value(entity: Entity, column: str, as_of: Column) -> Column:
    """Value of a column computed when a version opens on ``as_of``."""
    if column == "age":
        return F.floor(F.datediff(as_of, F.col("date_of_birth")) / 365).cast("int")
    if column == "vehicle_age":
        return (F.year(as_of) - F.col("manufacture_year")).cast("int")
    raise KeyError(column)
