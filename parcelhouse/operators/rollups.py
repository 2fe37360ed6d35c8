"""Sums behind the marts that can be merged, so that a day adds only itself.

A rollup groups facts by some keys.  Its measures can be aggregated again:
counts and sums add up, extremes stay extremes, and sets of drivers and
vehicles are bitmaps, whose union gives exact distinct counts.  A stored
rollup merged with that of new facts equals the rollup of all facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators import marts


@dataclass(frozen=True)
class Rollup:
    """``measures`` holds for each column its aggregate over facts and the
    function that aggregates it again."""
    keys: tuple[str, ...]
    measures: dict[str, tuple[Column, str]]

    def of(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*self.keys).agg(*[first.alias(name) for name, (first, _) in self.measures.items()])

    def merge(self, *parts: DataFrame) -> DataFrame:
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        again = [F.call_function(function, F.col(name)).cast(every.schema[name].dataType).alias(name)
                 for name, (_, function) in self.measures.items()]
        return every.groupBy(*self.keys).agg(*again)


def _count(condition: Column) -> tuple[Column, str]:
    return F.count_if(condition), "sum"


def _sum(column: str, digits: int = 18) -> tuple[Column, str]:
    return F.sum(column).cast(f"decimal({digits},2)"), "sum"


def rollups() -> dict[str, Rollup]:
    """The rollups from which all four marts can be finished."""
    every, day = (F.count(F.lit(1)), "sum"), F.to_date("delivery_time")
    status = {name: _count(F.col("delivery_status") == value) for name, value in (
        ("completed_deliveries", marts.COMPLETED), ("failed_deliveries", marts.FAILED),
        ("pending_deliveries", marts.PENDING), ("in_transit_deliveries", marts.IN_TRANSIT))}
    flags = {"on_time_deliveries": _count(F.col("on_time_flag")), "damaged_deliveries": _count(F.col("damaged_flag"))}
    outcome = {k: status[k] for k in ("completed_deliveries", "failed_deliveries")}
    resource = {"total_deliveries": every, **outcome, **flags, "total_distance_km": _sum("distance_km"), "total_fuel_used_liters": _sum("fuel_used_liters"),
                "total_revenue": _sum("total_delivery_cost"),
                "total_cost": (F.sum(F.col("fuel_cost") + F.col("toll_cost") + F.col("insurance_cost")).cast("decimal(18,2)"), "sum")}
    bits = lambda key: {"bits": (F.bitmap_construct_agg(F.bitmap_bit_position(key)), "bitmap_or_agg")}
    return {
        "customers": Rollup(("customer_key",), {
            "total_deliveries": every, **outcome, "returned_deliveries": _count(F.col("returned_flag")), **flags,
            "_spent": _sum("total_delivery_cost", 25), "_priced": (F.count("total_delivery_cost"), "sum"),
            "max_order_value": (F.max("total_delivery_cost"), "max"), "min_order_value": (F.min("total_delivery_cost"), "min"),
            "first_order_date": (F.min(day), "min"), "last_order_date": (F.max(day), "max")}),
        "payments": Rollup(("customer_key", "payment_method"), {"_n": every}),
        "days": Rollup(("date_key",), {
            "total_deliveries": every, **status, "returned_deliveries": _count(F.col("returned_flag")), **flags,
            "late_deliveries": _count(~F.col("on_time_flag")), "total_distance_km": _sum("distance_km"),
            "total_fuel_used_liters": _sum("fuel_used_liters"), "_dur_sum": (F.sum("delivery_duration_min"), "sum"),
            "_dur_n": (F.count("delivery_duration_min"), "sum"), "total_revenue": _sum("total_delivery_cost"),
            "total_fuel_cost": _sum("fuel_cost"), "total_toll_cost": _sum("toll_cost"), "total_insurance_cost": _sum("insurance_cost")}),
        "day_drivers": Rollup(("date_key", "driver_bucket"), bits("driver_key")),
        "day_vehicles": Rollup(("date_key", "vehicle_bucket"), bits("vehicle_key")),
        "drivers": Rollup(("driver_key",), resource),
        "vehicles": Rollup(("vehicle_key",), resource),
        "accounts": Rollup(("customer_key", "route_key", "year", "month"), {
            "n": every, "completed": status["completed_deliveries"],
            **{c: _sum(c, 25) for c in marts.MONEY}}),
    }


def keyed_facts(fact: DataFrame) -> DataFrame:
    """Facts with the buckets under which rollups keep sets of keys."""
    return fact.withColumns({"driver_bucket": F.bitmap_bucket_number("driver_key"), "vehicle_bucket": F.bitmap_bucket_number("vehicle_key")})


def daily_sums(days: DataFrame, drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per delivery date with exact counts of active drivers and vehicles."""
    size = lambda sets, name: sets.groupBy("date_key").agg(F.sum(F.bitmap_count("bits")).alias(name))
    return days.join(size(drivers, "active_drivers"), "date_key").join(size(vehicles, "active_vehicles"), "date_key")
