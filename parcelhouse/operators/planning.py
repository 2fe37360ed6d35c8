"""Reports that plan the fleet: vehicles on the road at once, and the
deliveries each warehouse should expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fleet_peak_demand(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Vehicles used, and used at once, per vehicle type and date.

    A delivery occupies its vehicle from departure until just before
    delivery.  Trips are cut at midnight, so a running count never spans more
    than the trips of one type and date, and stretches in which the same
    vehicle has several deliveries are counted once.
    """
    versions = dim_vehicle.select("vehicle_key", "vehicle_id", "vehicle_type")
    trips = fact.where(F.col("departure_time") < F.col("delivery_time")).select(
        "vehicle_key", "departure_time", "delivery_time"
    ).join(versions, "vehicle_key")
    dates = F.sequence(F.to_date("departure_time"), F.to_date("delivery_time"))
    midnight = F.col("usage_date").cast("timestamp_ntz")
    next_midnight = F.date_add("usage_date", 1).cast("timestamp_ntz")
    stretches = (
        trips.select("*", F.explode(dates).alias("usage_date"))
        .select("vehicle_type", "vehicle_id", "usage_date", F.greatest("departure_time", midnight).alias("start"),
                F.least("delivery_time", next_midnight).alias("end"))
        .where(F.col("start") < F.col("end"))
        .groupBy("vehicle_type", "vehicle_id", "usage_date", "start").agg(F.max("end").alias("end"))
    )

    # Each stretch keeps what earlier ones of the same vehicle leave uncovered.
    earlier = Window.partitionBy("vehicle_type", "vehicle_id", "usage_date").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = stretches.select("*", F.max("end").over(earlier).alias("covered_until"))
    apart = covered.where(F.col("covered_until").isNull() | (F.col("end") > F.col("covered_until"))).select(
        "vehicle_type", "usage_date", F.greatest("start", "covered_until").alias("start"), "end",
        F.col("covered_until").isNull().cast("long").alias("first"),
    )
    moments = apart.select("vehicle_type", "usage_date", F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change"), F.col("first").alias("vehicles")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("vehicles")),
    ))).groupBy("vehicle_type", "usage_date", "moment").agg(F.sum("change").alias("change"), F.sum("vehicles").alias("vehicles"))
    so_far = Window.partitionBy("vehicle_type", "usage_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    usage = (
        moments.select("*", F.sum("change").over(so_far).alias("occupied"))
        .groupBy("vehicle_type", "usage_date")
        .agg(F.sum("vehicles").alias("vehicles_used"), F.min(F.struct((-F.col("occupied")).alias("fewest"), "moment")).alias("peak"))
        .select("vehicle_type", "usage_date", "vehicles_used", (-F.col("peak.fewest")).alias("peak_vehicles"),
                F.col("peak.moment").alias("peak_start"))
    )
    return _with_fleet_size(usage, dim_vehicle)


def _with_fleet_size(usage: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Add the number of vehicles that have the type on the date: a running
    sum of versions that open and close, one row per type and date."""
    changes = dim_vehicle.select("vehicle_type", F.inline(F.array(
        F.struct(F.col("effective_date").alias("usage_date"), F.lit(1).alias("change")),
        F.struct(F.col("expiry_date").alias("usage_date"), F.lit(-1).alias("change")),
    ))).groupBy("vehicle_type", "usage_date").agg(F.sum("change").alias("change"))
    until = Window.partitionBy("vehicle_type").orderBy("usage_date").rangeBetween(Window.unboundedPreceding, 0)
    return (
        usage.unionByName(changes, allowMissingColumns=True)
        .withColumn("fleet_size", F.coalesce(F.sum("change").over(until), F.lit(0)))
        .where(F.col("vehicles_used").isNotNull())
        .select("vehicle_type", "usage_date", "vehicles_used", "peak_vehicles", "peak_start", "fleet_size")
    )


def daily_volumes(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Deliveries per warehouse and pickup date (``warehouse_id, day, n``)."""
    per_version = fact.where(F.col("pickup_time").isNotNull()).groupBy(
        "warehouse_key", F.to_date("pickup_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.join(dim_warehouse.select("warehouse_key", "warehouse_id"), "warehouse_key")
        .groupBy("warehouse_id", "day").agg(F.sum("n").alias("n"))
    )


def forecast_volumes(volumes: DataFrame, as_of: dt.date, horizon: int = 28) -> DataFrame:
    """Expected deliveries per warehouse for the ``horizon`` days after ``as_of``.

    The level is the mean of the last four weeks of all warehouses, moved on
    by half of its growth over the four weeks before.  Weekdays take their
    share of the last eight weeks, warehouses their share of the whole
    history.  ``baseline`` is the warehouse's mean per day of history.
    """
    known = volumes.where(F.col("day") <= F.lit(as_of))
    age = F.datediff(F.lit(as_of), F.col("day"))
    overall = known.agg(
        F.sum("n").alias("total"),
        (F.max(age) + 1).alias("days"),
        F.coalesce(F.sum(F.when(age < 28, F.col("n"))), F.lit(0)).alias("recent"),
        F.coalesce(F.sum(F.when(age.between(28, 55), F.col("n"))), F.lit(0)).alias("before"),
        *[F.coalesce(F.sum(F.when((age < 56) & (F.dayofweek("day") == d), F.col("n"))), F.lit(0)).alias(f"weekday_{d}")
          for d in range(1, 8)],
    )
    growth = F.when((F.col("before") > 0) & (F.col("days") >= 56), F.col("recent") / F.col("before")).otherwise(1.0)
    weekdays = F.array(*[F.col(f"weekday_{d}") for d in range(1, 8)])
    eight_weeks = sum((F.col(f"weekday_{d}") for d in range(2, 8)), F.col("weekday_1"))
    ahead = F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), horizon))
    days = overall.select(
        "total", "days", F.explode(ahead).alias("forecast_date"),
        (F.col("recent") / F.least(F.col("days"), F.lit(28)) * (1 + (F.least(growth, F.lit(2.0)) - 1) / 2)).alias("level"),
        weekdays.alias("weekdays"), eight_weeks.alias("eight_weeks"),
    ).select(
        "total", "days", "forecast_date", "level",
        F.when((F.col("eight_weeks") > 0) & (F.col("days") >= 56),
               7 * F.element_at("weekdays", F.dayofweek("forecast_date")) / F.col("eight_weeks")).otherwise(1.0).alias("weekday"),
    )
    shares = known.groupBy("warehouse_id").agg(F.sum("n").alias("n"))
    return shares.crossJoin(F.broadcast(days)).select(  # one row per day ahead
        "warehouse_id", "forecast_date",
        (F.col("level") * F.col("weekday") * F.col("n") / F.col("total")).alias("expected_deliveries"),
        (F.col("n") / F.col("days")).alias("baseline"),
    )


def forecast_error(volumes: DataFrame, as_of: dt.date, horizon: int = 28) -> DataFrame:
    """Mean absolute error of the daily totals, and of the warehouses' totals,
    for a forecast made ``horizon`` days before ``as_of``, beside the
    baseline's errors."""
    cut = as_of - dt.timedelta(days=horizon)
    expected = forecast_volumes(volumes, cut, horizon)
    actual = volumes.select("warehouse_id", F.col("day").alias("forecast_date"), "n")
    both = expected.join(actual, ["warehouse_id", "forecast_date"], "left").fillna(0, ["n"])

    def error(key: str) -> DataFrame:
        sums = both.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("expected_deliveries", "baseline", "n")])
        return sums.agg(
            F.avg(F.abs(F.col("expected_deliveries") - F.col("n"))).alias("forecast_mae"),
            F.avg(F.abs(F.col("baseline") - F.col("n"))).alias("baseline_mae"),
        ).select(F.lit(cut).alias("forecast_from"), F.lit(key).alias("totals_by"), "forecast_mae", "baseline_mae")

    return error("forecast_date").unionByName(error("warehouse_id"))
