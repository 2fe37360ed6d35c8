"""Streaming loads over the raw layer.

Each job reads a landed raw folder (``ingestion_date=<d>`` partitions) as a
file stream and handles every micro-batch in ``foreachBatch``.  The state a
job keeps is a versioned table: batch ``n`` reads complete versions older
than ``n`` and writes version ``n``.  Every merge takes a minimum per key (the
least row of a day, the earliest day of a delivery), which is associative,
commutative and idempotent, so

* a batch replayed after a restart rewrites the same version (exactly once);
* the result does not depend on how files are grouped into batches or on
  the order in which late files arrive.

The delivery jobs store each batch's rows once, in its own version.  Only
deliveries that earlier batches hold too are worked out again.

The streaming checkpoint and the state live below a folder the caller gives
(on a cluster, in the shared checkpoint folder).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.operators import cleaning, facts, scd2
from parcelhouse.schemas import CUSTOMERS, DELIVERIES, FACT_REFERENCES, Entity
from parcelhouse.sources.raw import raw_schema_with_metadata
from parcelhouse.sources.storage import is_complete, list_children


class VersionedTable:
    """A table written once per micro-batch; readers see complete versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and is_complete(self.spark, f"{self.root}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def latest(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return None if not vs else self.read(vs[-1])

    def all(self, before: int | None = None) -> DataFrame | None:
        """The rows of all complete versions, each with its ``version``."""
        parts = [self.read(v).withColumn("version", F.lit(v))
                 for v in self.versions() if before is None or v < before]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")


def _raw_stream(spark: SparkSession, raw_path: str, entity: Entity, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(raw_schema_with_metadata(entity))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(raw_path)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _cleaned(batch: DataFrame, entity: Entity) -> DataFrame:
    """Cleaned batch rows that have a key."""
    rows = batch.select(*entity.raw_columns, F.col("ingestion_date").alias("extract_date"))
    return cleaning.clean_text(rows, entity).where(F.col(entity.key).isNotNull())


def _row_of(entity: Entity) -> Column:
    return F.struct(*[F.col(c) for c in entity.raw_columns])


def _least_per_day(batch: DataFrame, entity: Entity) -> DataFrame:
    """Cleaned batch rows reduced to the least row per (day, key), as a
    ``(extract_date, key, _row)`` frame whose ``_row`` struct merges by min."""
    return _cleaned(batch, entity).groupBy("extract_date", entity.key).agg(F.min(_row_of(entity)).alias("_row"))


def _merge_min(state: DataFrame | None, new: DataFrame, keys: list[str], value: str) -> DataFrame:
    both = new if state is None else state.unionByName(new)
    return both.groupBy(*keys).agg(F.min(value).alias(value))


def _typed(state_rows: DataFrame, entity: Entity, run_ts: dt.datetime | None = None) -> DataFrame:
    flat = state_rows.select("extract_date", *[F.col(f"_row.{c}").alias(c) for c in entity.raw_columns])
    typed = cleaning.apply_rules(flat, entity)
    ts: Column = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.col("extract_date").cast("timestamp")
    return typed.select(
        *entity.staged_columns, ts.alias("load_timestamp"),
        F.concat(F.lit("HDFS-"), F.date_format("extract_date", "yyyy-MM-dd")).alias("source_file"), "extract_date",
    )


# ------------------------------------------------------- daily delivery counts

_ID_HASH = "_ph_id"


def _deliveries_again(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Hashes of the delivery IDs in both tables, as small as they can travel.
    IDs that only share a hash are listed too, which costs a little work."""
    ids = lambda rows: rows.select(F.xxhash64(DELIVERIES.key).alias(_ID_HASH))
    return ids(earlier).join(ids(new), _ID_HASH, "left_semi").distinct()


def _by_id_hash(rows: DataFrame, hashes: DataFrame, few: bool, how: str) -> DataFrame:
    """Rows whose delivery ID is (``left_semi``) or is not (``left_anti``)
    among ``hashes``; if those are few, the rows stay where they are."""
    return rows.withColumn(_ID_HASH, F.xxhash64(DELIVERIES.key)).join(
        F.broadcast(hashes) if few else hashes, _ID_HASH, how).drop(_ID_HASH)


def delivery_daily_counts(spark: SparkSession, raw_path: str, work: str, files_per_batch: int = 8) -> DataFrame:
    """Keep per-pickup-day delivery counts and revenue up to date from the
    raw delivery stream; the first staged row of each delivery counts, and
    rows arriving late update their day however late they are.

    A batch adds its new deliveries to the counts.  For those seen before, it
    takes back what their first row had added and adds what it is now.
    """
    first = VersionedTable(spark, f"{work}/first_rows")
    again = VersionedTable(spark, f"{work}/seen_again")
    counts = VersionedTable(spark, f"{work}/counts")

    def count(first_rows: DataFrame) -> DataFrame:
        rows = first_rows.select(F.col("_first.extract_date").alias("extract_date"), F.col("_first._row").alias("_row"))
        return daily_counts(_typed(rows, DELIVERIES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _cleaned(batch, DELIVERIES).select(
            DELIVERIES.key, F.struct("extract_date", _row_of(DELIVERIES).alias("_row")).alias("_first"))
        first.write(_merge_min(None, rows, [DELIVERIES.key], "_first"), batch_id)
        new, earlier = first.read(batch_id), first.all(before=batch_id)
        if earlier is None:
            counts.write(count(new), batch_id)
            return
        earlier = earlier.drop("version")
        again.write(_deliveries_again(new, earlier), batch_id)
        hashes = again.read(batch_id)
        few = hashes.count() <= cleaning.FEW_KEYS
        before = _by_id_hash(earlier, hashes, few, "left_semi")
        now = _merge_min(before, _by_id_hash(new, hashes, few, "left_semi"), [DELIVERIES.key], "_first")
        added = count(_by_id_hash(new, hashes, few, "left_anti").unionByName(now))
        taken = count(_merge_min(None, before, [DELIVERIES.key], "_first"))
        sums = ("deliveries", "delivered", "revenue")
        changes = added.unionByName(taken.select("pickup_date", *[(-F.col(c)).alias(c) for c in sums]))
        total = counts.latest(before=batch_id).unionByName(changes).groupBy("pickup_date").agg(
            *[F.sum(c).cast(added.schema[c].dataType).alias(c) for c in sums])
        counts.write(total.where("deliveries > 0"), batch_id)

    _run(_raw_stream(spark, raw_path, DELIVERIES, files_per_batch), handle, f"{work}/_checkpoint")
    return counts.latest()


def daily_counts(first_rows: DataFrame) -> DataFrame:
    """Deliveries, delivered deliveries and their revenue per pickup day."""
    delivered = F.col("delivery_status") == "Delivered"
    return first_rows.where(F.col("pickup_time").isNotNull()).groupBy(F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.count_if(delivered).cast("long").alias("delivered"),
        F.coalesce(F.sum(F.when(delivered, F.col("total_delivery_cost"))), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


# ------------------------------------------------------------ fact stream

STREAM_FACT_COLUMNS = [
    "delivery_id", "date_key", "customer_key", "driver_key", "vehicle_key", "route_key", "package_key",
    "warehouse_key", "delivery_time", "total_delivery_cost", "delivery_status", "on_time_flag",
    "delivery_duration_min",
]


def delivery_fact_stream(spark: SparkSession, raw_path: str, dims: dict[str, DataFrame], work: str,
                         files_per_batch: int = 8) -> tuple[DataFrame, DataFrame]:
    """Load the delivery fact from the raw delivery stream.

    Each staged row resolves the keys valid on its extract date; a delivery
    is stored once, with its earliest accepted row; unresolved rows go to a
    rejects side output.  Returns ``(facts, rejects)``.
    """
    days = VersionedTable(spark, f"{work}/staged_days")
    resolved = VersionedTable(spark, f"{work}/resolved")
    loaded = VersionedTable(spark, f"{work}/fact")
    rejected = VersionedTable(spark, f"{work}/rejects")
    again = VersionedTable(spark, f"{work}/seen_again")
    ids = [key for _, key in FACT_REFERENCES]

    def handle(batch: DataFrame, batch_id: int) -> None:
        days.write(_least_per_day(batch, DELIVERIES), batch_id)
        rows, earlier = days.read(batch_id), days.all(before=batch_id)
        seen = _deliveries_again(rows, rows.limit(0) if earlier is None else earlier).localCheckpoint()
        if earlier is not None:
            few = seen.count() <= cleaning.FEW_KEYS
            known = _by_id_hash(earlier.drop("version"), seen, few, "left_semi")
            merged = _merge_min(known, _by_id_hash(rows, seen, few, "left_semi"), ["extract_date", DELIVERIES.key], "_row")
            rows = _by_id_hash(rows, seen, few, "left_anti").unionByName(merged)
        staged = facts.staged_delivery_view(_typed(rows, DELIVERIES))
        resolved.write(facts.resolve_keys(staged, dims).drop(*ids), batch_id)
        keyed = resolved.read(batch_id)
        loaded.write(facts.loaded_rows(keyed).select(*STREAM_FACT_COLUMNS), batch_id)
        rejected.write(facts.rejects(keyed), batch_id)
        again.write(seen, batch_id)  # last: from here on it replaces what earlier batches stored for these deliveries

    def newest(table: VersionedTable) -> DataFrame:
        """Rows of each delivery from the last batch that worked it out."""
        replaced = again.all().groupBy(_ID_HASH).agg(F.max("version").alias("_ph_by"))
        few = replaced.count() <= cleaning.FEW_KEYS
        rows = table.all().withColumn(_ID_HASH, F.xxhash64(DELIVERIES.key))
        kept = rows.join(F.broadcast(replaced) if few else replaced, _ID_HASH, "left").where(
            F.col("_ph_by").isNull() | (F.col("version") >= F.col("_ph_by")))
        return kept.drop(_ID_HASH, "_ph_by", "version")

    _run(_raw_stream(spark, raw_path, DELIVERIES, files_per_batch), handle, f"{work}/_checkpoint")
    return newest(loaded), newest(rejected)


# ---------------------------------------------------- customer dimension

def customer_dimension_stream(spark: SparkSession, raw_path: str, work: str, files_per_batch: int = 8) -> DataFrame:
    """Apply the raw customer stream to the Type 2 customer dimension.

    The state is the least staged row per customer and day; after each
    batch the dimension is rebuilt from it, which equals applying the days
    one by one in date order whatever order the files arrived in.
    """
    days = VersionedTable(spark, f"{work}/staged_days")
    dims = VersionedTable(spark, f"{work}/dim_customer")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_day = _least_per_day(batch, CUSTOMERS)
        state = _merge_min(days.latest(before=batch_id), per_day, ["extract_date", CUSTOMERS.key], "_row")
        days.write(state, batch_id)
        dims.write(scd2.build_history(_typed(days.latest(), CUSTOMERS), CUSTOMERS), batch_id)

    _run(_raw_stream(spark, raw_path, CUSTOMERS, files_per_batch), handle, f"{work}/_checkpoint")
    return dims.latest()
