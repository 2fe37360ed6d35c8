"""The delivery fact.

Each staged delivery of extract date ``d`` takes, for each of the six
dimensions, the surrogate key of the version current once ``d``'s dimension
run is done, i.e. the version with ``effective_date <= d < expiry_date``,
and ``date_key`` from its delivery time.  Rows missing any key are
rejected; the fact is insert-only, so a ``delivery_id`` already stored is
skipped.

The version lookup is an equi-join on the business ID: a dimension comes as
one row per ID with its versions in a list, which is searched in place.  An
ID with many deliveries (one account may own a third of them) is split into
parts of bounded size, and its list is repeated for each part.  Dimensions
much smaller than the deliveries are broadcast, and IDs are packed while rows
are shuffled.  When a whole history is looked up, only IDs travel from one
large dimension to the next; wide rows are shuffled once, to meet their keys.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions import day_ts, pack_id, unpack_id
from parcelhouse.operators.keys import number_rows
from parcelhouse.schemas import DELIVERIES, FACT_REFERENCES

FACT_COLUMNS = [
    "fact_delivery_id", "delivery_id", "date_key", "customer_key", "driver_key", "vehicle_key",
    "route_key", "package_key", "warehouse_key", "pickup_time", "departure_time", "arrival_time",
    "delivery_time", "distance_km", "fuel_used_liters", "base_cost", "fuel_cost", "toll_cost",
    "insurance_cost", "total_delivery_cost", "payment_method", "payment_status", "delivery_status",
    "on_time_flag", "damaged_flag", "returned_flag", "delivery_duration_min", "year", "month",
    "created_at",
]

_MEASURES = [
    "pickup_time", "departure_time", "arrival_time", "delivery_time", "distance_km",
    "fuel_used_liters", "base_cost", "fuel_cost", "toll_cost", "insurance_cost",
    "total_delivery_cost", "payment_method", "payment_status", "delivery_status",
    "on_time_flag", "damaged_flag", "returned_flag",
]

#: Business IDs with more rows than this are split, into at most so many parts.
PART_ROWS = 100_000
MAX_PARTS = 1000
ID_BUCKETS = 1 << 16

#: Dimensions with at most so many versions, and five deliveries for each, are
#: sent to every task: less travels than if the deliveries were shuffled.
FEW_VERSIONS = 1_000_000
ROWS_PER_VERSION = 5

#: So few rows are sent to the stored tables that they are compared with.
FEW_ROWS = 100_000

#: Dimensions from small to large: the IDs of the small ones are looked up by
#: broadcast and need not travel when rows are shuffled for the large ones.
LOOKUP_ORDER = ("warehouse", "route", "driver", "vehicle", "customer", "package")

KEY_COLUMNS = [f"{dim}_key" for dim, _ in FACT_REFERENCES] + ["date_key"]


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` of a timestamp's date as an int."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def busy_ids(staged: DataFrame, part_rows: int = PART_ROWS, rows: int | None = None) -> dict[str, DataFrame]:
    """For each dimension with such IDs, the business IDs (null included) that
    have more rows than one part may hold, and their number of parts.  ``rows``
    is the number of all rows, if it is known.

    A part holds ``part_rows`` rows or a thousandth of all, whichever is more,
    so a dimension has under a thousand busy IDs and two thousand parts.
    IDs are first counted by hash bucket: only those in a bucket with that many
    rows can be busy, so the others are never shuffled.
    """
    share = max((staged.count() if rows is None else rows) / MAX_PARTS, part_rows)
    ids = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(key).alias("id")) for dim, key in FACT_REFERENCES])
    listed = staged.select(F.inline(ids)).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)))
    full = listed.groupBy("dimension", "bucket").count().where(F.col("count") > F.lit(share)).drop("count")
    counts = listed.join(F.broadcast(full), ["dimension", "bucket"]).groupBy("dimension", "id").count()
    found = defaultdict(list)
    for row in counts.where(F.col("count") > F.lit(share)).collect():
        found[row["dimension"]].append((row["id"], math.ceil(row["count"] / share)))
    return {dim: staged.sparkSession.createDataFrame(rows, "id string, _ph_parts int") for dim, rows in found.items()}


def version_lists(dim: DataFrame, dimension: str, business_key: str) -> DataFrame:
    """One row per business ID (packed) with all its versions."""
    version = F.struct("effective_date", "expiry_date", F.col(f"{dimension}_key").alias("key"))
    return dim.groupBy(pack_id(F.col(business_key)).alias(business_key)).agg(F.collect_list(version).alias("_ph_versions"))


def small_dimensions(dims: dict[str, DataFrame], deliveries: int) -> set[str]:
    """The dimensions to broadcast when so many deliveries are looked up."""
    names = reduce(DataFrame.union, [dims[dim].select(F.lit(dim).alias("dimension")) for dim, _ in FACT_REFERENCES])
    most = min(FEW_VERSIONS, deliveries / ROWS_PER_VERSION)
    return {r["dimension"] for r in names.groupBy("dimension").count().collect() if r["count"] <= most}


def resolve_keys(staged: DataFrame, dims: dict[str, DataFrame], at: Column | None = None,
                 part_rows: int = PART_ROWS, accepted_ids: bool = True) -> DataFrame:
    """Attach the six surrogate keys valid at ``at`` (default: each row's
    ``extract_date``) and ``date_key``; unresolved keys are null.  IDs with
    more than ``part_rows`` rows are split as in :func:`busy_ids`.

    Without ``accepted_ids`` only rows that miss a key keep their business IDs.
    An ID found in a small dimension then need not travel: its key stands for it."""
    ids = ["delivery_id", *[key for _, key in FACT_REFERENCES]]
    out = staged.withColumns({c: pack_id(F.col(c)) for c in ids}).withColumns({
        "_ph_at": F.col("extract_date") if at is None else at, "date_key": date_key(F.col("delivery_time"))})
    deliveries = staged.count()
    busy, small = busy_ids(staged, part_rows, deliveries), small_dimensions(dims, deliveries)
    if deliveries <= FEW_ROWS:  # only their own IDs are of interest, whatever the size of a dimension
        own = {dim: dims[dim].join(F.broadcast(staged.select(key).distinct()), key, "left_semi")
               for dim, key in FACT_REFERENCES if dim not in small}
        dims, small = dims | own, {dim for dim, _ in FACT_REFERENCES}
    hidden = small if not accepted_ids and len(small) < len(FACT_REFERENCES) else set()
    valid = F.filter("_ph_versions", lambda v: (v["effective_date"] <= F.col("_ph_at")) & (F.col("_ph_at") < v["expiry_date"]))
    for dimension in LOOKUP_ORDER:
        business_key = dict(FACT_REFERENCES)[dimension]
        versions, on = version_lists(dims[dimension], dimension, business_key), [business_key]
        if dimension in busy:
            crowded = busy[dimension].select(pack_id(F.col("id")).alias(business_key), "_ph_parts")
            split = F.broadcast(crowded)
            parts, on = F.coalesce("_ph_parts", F.lit(1)), [business_key, "_ph_part"]
            # A literal, not a join, so that Spark still knows how small the dimension is and broadcasts it.
            known = [F.lit(v) for r in crowded.collect() if r[0] is not None for v in r]
            copies = F.coalesce(F.create_map(*known)[F.col(business_key)], F.lit(1)) if known else F.lit(1)
            versions = versions.select(
                business_key, "_ph_versions", F.explode(F.sequence(F.lit(0), copies - 1)).alias("_ph_part"))
            spread = F.when(F.col(business_key).isNull(), MAX_PARTS).otherwise(parts)
            out = out.join(split, business_key, "left").withColumn("_ph_part", F.pmod(F.hash("delivery_id"), spread))
        out = out.join(F.broadcast(versions) if dimension in small else versions, on, "left").withColumn(f"{dimension}_key", F.get(valid, F.lit(0))["key"]).drop(
            "_ph_parts", "_ph_part", "_ph_versions")
        if dimension in hidden:
            out = out.withColumn(business_key, F.when(F.col(f"{dimension}_key").isNull(), F.col(business_key)))
    if not accepted_ids:
        rejected = ~all_resolved(out)
        for dimension, business_key in FACT_REFERENCES:
            known = F.lit(None).cast("binary")
            if dimension in hidden:
                named = dims[dimension].select(F.col(f"{dimension}_key").alias("_ph_key"), pack_id(F.col(business_key)).alias("_ph_id"))
                out, known = out.join(F.broadcast(named), F.when(rejected, F.col(f"{dimension}_key")) == F.col("_ph_key"), "left"), F.col("_ph_id")
            out = out.withColumn(business_key, F.when(rejected, F.coalesce(F.col(business_key), known))).drop("_ph_key", "_ph_id")
    return out.withColumns({c: unpack_id(F.col(c)) for c in ids}).select(*staged.columns, *KEY_COLUMNS)


def resolve_history(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """:func:`resolve_keys` for the deliveries of many dates, which must have one
    row per date and ``delivery_id``.  IDs stay packed (:func:`unpack_history`), and
    only rows that miss a key have business IDs.

    ``first_loaded`` and ``last_loaded`` are the dates on which a delivery was first
    and last accepted, so the fact and the latest states need no grouping.
    """
    ids = [key for _, key in FACT_REFERENCES]
    found = resolve_keys(staged.select("extract_date", "delivery_id", *ids, "delivery_time"), dims, accepted_ids=False)
    # Rows of a delivery meet on its ID alone, which both sides are shuffled by; the date is compared then.
    day = F.coalesce(F.unix_date("extract_date"), F.lit(-(10 ** 7)))
    accepted_on, delivery = F.when(all_resolved(found), F.col("extract_date")), Window.partitionBy("_ph_id")
    found = found.select(pack_id(F.col("delivery_id")).alias("_ph_id"), day.alias("_ph_found_day"), accepted_on.alias("_ph_accepted"),
                         *[pack_id(F.col(c)).alias(c) for c in ids], *KEY_COLUMNS)
    marked = found.withColumns({"first_loaded": F.min("_ph_accepted").over(delivery), "last_loaded": F.max("_ph_accepted").over(delivery)})
    wide = staged.drop(*ids).withColumns({"delivery_id": pack_id(F.col("delivery_id")), "_ph_day": day})
    same = (F.col("delivery_id") == F.col("_ph_id")) & (F.col("_ph_day") - F.col("_ph_found_day") == 0)
    return wide.join(marked, same).select(*staged.columns, *KEY_COLUMNS, "first_loaded", "last_loaded")


def unpack_history(resolved: DataFrame) -> DataFrame:
    """Rows of :func:`resolve_history`, stored or not, with their IDs as text."""
    return resolved.withColumns({c: unpack_id(F.col(c)) for c in ["delivery_id", *[key for _, key in FACT_REFERENCES]]})


def missing_keys(resolved: DataFrame) -> Column:
    """Comma-separated names of unresolved keys, in reference order."""
    parts = [F.when(F.col(f"{dim}_key").isNull(), F.lit(dim)) for dim, _ in FACT_REFERENCES]
    parts.append(F.when(F.col("date_key").isNull(), F.lit("date")))
    return F.concat_ws(",", *parts)


def all_resolved(resolved: DataFrame) -> Column:
    cond = F.lit(True)
    for c in KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def rejects(resolved: DataFrame) -> DataFrame:
    """Staged rows with at least one unresolved key and what was missing."""
    return resolved.where(~all_resolved(resolved)).select("extract_date", "delivery_id", missing_keys(resolved).alias("missing"))


def rejected_rows(resolved: DataFrame) -> DataFrame:
    """The rejected staged rows themselves with what was missing, kept so that
    :func:`recover` can try them again."""
    return resolved.where(~all_resolved(resolved)).select(
        "extract_date", *DELIVERIES.staged_columns, missing_keys(resolved).alias("missing"))


def recover(rejected: DataFrame, dims: dict[str, DataFrame], stored_ids: DataFrame, as_of: dt.date,
            run_ts: dt.datetime | None, max_id: int,
            store: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows) -> DataFrame:
    """Fact rows for rejected deliveries whose dimension rows have come since.

    Each row of ``rejected`` (:func:`rejected_rows`) is matched with the
    versions current on ``as_of``, unless the fact holds its ``delivery_id``.
    Of several rows for a delivery the one of the latest extract date counts;
    ``rejected_on`` is that date.  Numbers continue after ``max_id``.  ``store``
    keeps steps that are read several times under a name and reads them back.
    """
    open_rows = store("waiting", not_stored(rejected.drop("missing"), stored_ids))
    resolved = resolve_keys(open_rows, dims, F.lit(as_of))
    accepted = fact_body(resolved.where(all_resolved(resolved)), run_ts or dt.datetime.combine(as_of, dt.time()))
    columns = [c for c in accepted.columns if c not in ("extract_date", "delivery_id")]
    latest = accepted.groupBy("delivery_id").agg(F.max_by(F.struct("extract_date", *columns), "extract_date").alias("_r"))
    keyed = number_rows(store("found", latest.select("delivery_id", "_r.*")), ["delivery_id"], "fact_delivery_id", start=max_id)
    return keyed.select(*FACT_COLUMNS, F.col("extract_date").alias("rejected_on"))


def fact_body(resolved: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Fact columns (without ``fact_delivery_id``) of resolved rows."""
    return resolved.select("extract_date", "delivery_id", *KEY_COLUMNS, *_MEASURES).withColumns(derived_columns(run_ts))


def derived_columns(run_ts: dt.datetime | None = None) -> dict[str, Column]:
    """Fact columns that follow from the others, so they need not be shuffled."""
    return {
        "delivery_duration_min": F.timestamp_diff("MINUTE", F.col("departure_time"), F.col("delivery_time")).cast("int"),
        "year": F.year("delivery_time"),
        "month": F.month("delivery_time"),
        "created_at": F.lit(run_ts).cast("timestamp") if run_ts is not None else day_ts(F.col("extract_date")),
    }


def first_loads(accepted: DataFrame) -> DataFrame:
    """For each ``delivery_id``, the accepted row of the earliest extract
    date: later accepted rows are the ones an insert-only load skips."""
    cols = [c for c in accepted.columns if c not in ("extract_date", "delivery_id")]
    return (
        accepted.groupBy(pack_id(F.col("delivery_id")).alias("_id"))
        .agg(F.min(F.struct("extract_date", *cols)).alias("_r"))
        .select(unpack_id(F.col("_id")).alias("delivery_id"), "_r.*")
    )


def loaded_body(resolved: DataFrame) -> DataFrame:
    """:func:`loaded_rows` without :func:`derived_columns`."""
    accepted, columns = resolved.where(all_resolved(resolved)), ["delivery_id", "extract_date", *KEY_COLUMNS, *_MEASURES]
    if "first_loaded" in resolved.columns:
        return accepted.where(F.col("extract_date") == F.col("first_loaded")).select(*columns)
    return first_loads(accepted.select(*columns))


def loaded_rows(resolved: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The rows of :func:`build_fact` without their numbers."""
    return loaded_body(resolved).withColumns(derived_columns(run_ts))


def build_fact(staged: DataFrame, dims: dict[str, DataFrame], run_ts: dt.datetime | None = None,
               resolved: DataFrame | None = None) -> DataFrame:
    """The insert-only fact after loading every staged day in order: each
    delivery's accepted row of its earliest extract date."""
    loaded = loaded_rows(resolved if resolved is not None else resolve_keys(staged, dims), run_ts)
    keyed = number_rows(loaded, ["extract_date", "delivery_id"], "fact_delivery_id")
    return keyed.select(*FACT_COLUMNS, F.col("extract_date").alias("load_date"))


def not_stored(rows: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The rows whose ``delivery_id`` is not among the stored ones."""
    known, keyed = stored_ids.select(pack_id(F.col("delivery_id")).alias("_id")), rows.withColumn("_id", pack_id(F.col("delivery_id")))
    if rows.count() <= FEW_ROWS:
        known = F.broadcast(known.join(F.broadcast(keyed.select("_id")), "_id", "left_semi").distinct())
    return keyed.join(known, "_id", "left_anti").drop("_id")


def increment(resolved: DataFrame, stored_ids: DataFrame | None, run_ts: dt.datetime | None, max_id: int) -> DataFrame:
    """One day's new fact rows against the stored fact."""
    accepted = fact_body(resolved.where(all_resolved(resolved)), run_ts)
    if stored_ids is not None:
        accepted = not_stored(accepted, stored_ids)
    keyed = number_rows(accepted, ["extract_date", "delivery_id"], "fact_delivery_id", start=max_id)
    return keyed.select(*FACT_COLUMNS, F.col("extract_date").alias("load_date"))


LATEST_COLUMNS = [
    "delivery_id", "date_key", "customer_key", "driver_key", "vehicle_key", "route_key",
    "package_key", "warehouse_key", "delivery_time", "total_delivery_cost", "payment_status",
    "delivery_status", "on_time_flag", "delivery_duration_min", "year", "month",
    "first_loaded", "last_updated",
]


def build_latest(resolved: DataFrame) -> DataFrame:
    """Upserted delivery table: each delivery's latest resolvable row, with
    the first and last extract dates that stored it."""
    if "last_loaded" in resolved.columns:
        newest = resolved.where(all_resolved(resolved) & (F.col("extract_date") == F.col("last_loaded")))
        return newest.withColumns(derived_columns(None)).withColumnRenamed("last_loaded", "last_updated").select(*LATEST_COLUMNS)
    accepted = fact_body(resolved.where(all_resolved(resolved)))
    cols = [c for c in LATEST_COLUMNS if c not in ("delivery_id", "first_loaded", "last_updated")]
    return (
        accepted.groupBy(pack_id(F.col("delivery_id")).alias("_id"))
        .agg(
            F.max(F.struct("extract_date", *cols)).alias("_r"),
            F.min("extract_date").alias("first_loaded"),
        )
        .select(unpack_id(F.col("_id")).alias("delivery_id"), *[F.col(f"_r.{c}").alias(c) for c in cols], "first_loaded",
                F.col("_r.extract_date").alias("last_updated"))
    )


def merge_latest(stored: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Upsert one day's resolvable rows (``build_latest`` of that day) into
    the stored latest-state table."""
    if stored is None:
        return day_rows
    kept = stored.join(day_rows.select("delivery_id"), "delivery_id", "left_anti")
    carried = day_rows.alias("n").join(
        stored.select("delivery_id", F.col("first_loaded").alias("_old_first")), "delivery_id", "left"
    )
    updated = carried.withColumn("first_loaded", F.coalesce(F.col("_old_first"), F.col("first_loaded"))).drop("_old_first")
    return kept.unionByName(updated.select(*LATEST_COLUMNS))


def staged_delivery_view(staged: DataFrame) -> DataFrame:
    """Staged deliveries with the columns the fact needs."""
    return staged.select("extract_date", *DELIVERIES.staged_columns)
