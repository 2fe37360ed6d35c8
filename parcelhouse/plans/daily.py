"""The daily load: one extract date from the sources to the marts.

Storage below ``root`` (any Hadoop-compatible path):

* ``raw/<entity>/ingestion_date=<d>``: landed extracts, one partition per day;
* ``staging/<entity>/extract_date=<d>``: staged rows of each day;
* ``dim/<dimension>``: a snapshot per date in shared parts
  (:mod:`parcelhouse.sources.parted`): current versions in hash buckets, and the
  versions that each date closed, stored once.  A date writes only the buckets
  of keys that changed;
* ``dim_date/load_date=<d>`` and ``fact_delivery/load_date=<d>/year=/month=``:
  insert-only increments, written with dynamic partition overwrite;
* ``fact_rejects/load_date=<d>``;
* ``fact_delivery_latest``: a snapshot per date in parts by the month in which a
  delivery was first loaded; a date writes only the months it has news of;
* ``merged/<table>/upto=<d>``: increments of many dates in few files, written
  by :meth:`DailyLoad.merge_increments` and :meth:`DailyLoad.bootstrap`; readers
  then skip the dates' folders;
* ``fact_reloads/as_of=<d>/part=<n>``: facts recovered from earlier rejects;
* ``retries/as_of=<d>/part=<n>``: what a reload tried again, and what it found;
* ``rollups/<name>/upto=<d>/reloads=<n>``: the sums behind the marts over all
  facts up to that date and that many reloads; a run adds only what is new;
* ``quarantine/<entity>/extract_date=<d>``: what staging removed, and why;
* ``marts/<mart>/as_of=<d>/version=<n>``: marts finished each run; readers
  take the newest complete version, and no run touches an earlier one;
* ``_commits/<table>/as_of=<d>``: written after a table's write for ``d``
  succeeded.  Readers see committed dates only.  A rerun or a restart skips
  tables already committed for the date, so reruns add nothing and a stopped
  run resumes without duplicates;
* ``_commits/load/as_of=<d>``: the whole date is done; ``_commits/bulk``: all
  dates up to this one came from :meth:`DailyLoad.bootstrap`.

Time comes from ``as_of`` and ``run_ts``, never from the clock.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelhouse.operators import calendar, cleaning, facts, marts, rollups, scd2
from parcelhouse.plans.warehouse import Warehouse, warehouse
from parcelhouse.schemas import ALL_ENTITIES, BY_DIMENSION, DELIVERIES, Entity
from parcelhouse.session import apply_recommended_conf, scratch_path
from parcelhouse.sources.extracts import extract_rows, read_extract_table, read_source_files
from parcelhouse.sources.layouts import read_conformed_day
from parcelhouse.sources.parted import PART, PartedTable
from parcelhouse.sources.raw import land_raw, read_raw, stamp_ingest
from parcelhouse.sources.storage import is_complete, list_children, path_exists, write_table

INGEST_JOBS = {
    "customers": "ingest_customers_csv", "drivers": "ingest_drivers_csv", "vehicles": "ingest_vehicles_api",
    "packages": "ingest_packages_json", "routes": "ingest_routes_db", "warehouses": "ingest_warehouses_db",
    "deliveries": "ingest_deliveries_db",
}
#: Tables written together share the commit of the last one written.
COMMITTED_WITH = {"fact_rejects": "fact_delivery"}
#: Tables stored by load date, and how their merged rows are partitioned.
INCREMENT_TABLES = {"fact_delivery": ("year", "month"), "fact_rejects": (), "dim_date": ()}
MART_NAMES = ("mart_customer_analytics", "mart_delivery_performance", "mart_resource_performance", "mart_financial_analytics")

#: Parts of a dimension with the versions that a date closed start with this.
CLOSED = "closed-"

RELOAD_COLUMNS = [
    "fact_delivery_id", "delivery_id", "rejected_on", "date_key", "customer_key", "driver_key", "vehicle_key", "route_key",
    "package_key", "warehouse_key", "pickup_time", "departure_time", "delivery_time", "total_delivery_cost", "payment_status",
    "delivery_status", "on_time_flag", "delivery_duration_min", "year", "month",
]


def _day(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


class DailyLoad:
    """Daily loads into the warehouse stored under ``root``.

    Extracts are tables in ``source_dir``.  Entities that have a folder in
    ``files_dir`` are read from its CSV or JSON files instead.  Those that have
    one in ``received_dir`` are read as ``layouts.store_as_received`` stored
    them, each date in its own layout, and conformed to the declared columns.
    New dimensions keep their current versions in ``buckets`` parts; larger
    ones need more, so that a few changes rewrite little.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str, files_dir: str | None = None,
                 received_dir: str | None = None, buckets: int = 16):
        self.spark = apply_recommended_conf(spark)
        self.source_dir = source_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.files_dir = files_dir
        self.received_dir = received_dir
        self.buckets = buckets

    # ------------------------------------------------------------ storage

    def _committed(self, table: str, day: dt.date) -> bool:
        return is_complete(self.spark, f"{self.root}/_commits/{table}/as_of={day}")

    def _bulk_date(self) -> dt.date | None:
        """The date up to which a bootstrap stored everything."""
        dates = self._snapshot_dates(f"{self.root}/_commits/bulk")
        return dates[-1] if dates else None

    def is_loaded(self, day: dt.date) -> bool:
        """Whether every table of this extract date is stored."""
        bulk = self._bulk_date()
        return (bulk is not None and day <= bulk) or self._committed("load", day)

    def _commit(self, table: str, day: dt.date, rows: int) -> None:
        self.spark.createDataFrame([(table, day, rows)], "table_name string, as_of date, rows_written long").write.mode(
            "overwrite"
        ).parquet(f"{self.root}/_commits/{table}/as_of={day}")

    def _snapshot_dates(self, folder: str) -> list[dt.date]:
        out = []
        for name in list_children(self.spark, folder):
            if name.startswith("as_of=") and is_complete(self.spark, f"{folder}/{name}"):
                out.append(_day(name.split("=", 1)[1]))
        return sorted(out)

    def _dimension_table(self, dimension: str) -> PartedTable:
        return PartedTable(self.spark, f"{self.root}/dim/{dimension}")

    def _latest_table(self) -> PartedTable:
        return PartedTable(self.spark, f"{self.root}/fact_delivery_latest")

    def dimension(self, dimension: str, upto: dt.date) -> DataFrame | None:
        """All versions as they stood on a date, or None before the first load."""
        table = self._dimension_table(dimension)
        parts = table.parts(upto)
        if parts is None:
            return None
        return table.read(parts) if parts else _empty_dimension(self.spark, BY_DIMENSION[dimension])

    def latest_deliveries(self, upto: dt.date | None = None) -> DataFrame | None:
        """Each delivery's latest state, or None if none is stored."""
        table = self._latest_table()
        return table.read(table.parts(upto) or {})

    def increments(self, table: str, before: dt.date | None = None) -> DataFrame | None:
        """The committed rows of a table stored by ``load_date``, or None.

        A date whose write was stopped stays invisible until a rerun has
        finished it.
        """
        merged = self._merged(table)
        parts = [self.spark.read.parquet(path) for _, path in merged]
        recent = self._recent_increments(table, merged[-1][0] if merged else None)
        if recent is not None:
            parts.append(recent)
        if not parts:
            return None
        rows = reduce(DataFrame.unionByName, parts)
        return rows if before is None else rows.where(F.col("load_date") < F.lit(before))

    def _recent_increments(self, table: str, after: dt.date | None, upto: dt.date | None = None) -> DataFrame | None:
        """Committed rows from the folders of the dates in ``(after, upto]``."""
        path = f"{self.root}/{table}"
        committed = set(self._snapshot_dates(f"{self.root}/_commits/{COMMITTED_WITH.get(table, table)}"))
        stored = [_day(n.split("=", 1)[1]) for n in list_children(self.spark, path) if n.startswith("load_date=")]
        days = [d for d in stored if d in committed
                and (after is None or d > after) and (upto is None or d <= upto)]
        if not days:
            return None
        return self.spark.read.parquet(path).where(F.col("load_date").isin(days))

    def _merged(self, table: str) -> list[tuple[dt.date, str]]:
        """Complete merges, oldest first, each with the last date it holds."""
        root = f"{self.root}/merged/{table}"
        found = [(_day(n.split("=", 1)[1]), f"{root}/{n}") for n in list_children(self.spark, root)]
        return sorted((day, path) for day, path in found if self.is_loaded(day) and is_complete(self.spark, path))

    def merge_increments(self, upto: dt.date | str) -> None:
        """Bring the increments of all dates up to ``upto``, a loaded date, from
        a folder per date into few files: facts by year and month.

        A row is merged once, not again by later merges.  Readers see the same
        rows before, during and after a merge, and a stopped one can be
        repeated.  The dates' own folders stay until their owner removes them.
        """
        day = _day(upto)
        if not self.is_loaded(day):
            raise ValueError(f"{day} is not loaded")
        for table, partition_by in INCREMENT_TABLES.items():
            merged = self._merged(table)
            rows = self._recent_increments(table, merged[-1][0] if merged else None, day)
            if rows is not None:
                write_table(rows, f"{self.root}/merged/{table}/upto={day}", partition_by)

    def mart(self, name: str, upto: dt.date | None = None) -> DataFrame | None:
        """The newest complete version of a mart, for ``upto`` or earlier."""
        folder = f"{self.root}/marts/{name}"
        days = [_day(n.split("=", 1)[1]) for n in list_children(self.spark, folder) if n.startswith("as_of=")]
        for day in sorted((d for d in days if upto is None or d <= upto), reverse=True):
            for version in reversed(range(len(self._mart_versions(name, day)))):
                path = f"{folder}/as_of={day}/version={version}"
                if is_complete(self.spark, path):
                    return self.spark.read.parquet(path)
        return None

    def _mart_versions(self, name: str, day: dt.date) -> list[str]:
        return [n for n in list_children(self.spark, f"{self.root}/marts/{name}/as_of={day}") if n.startswith("version=")]

    def latest_dimension_date(self) -> dt.date | None:
        days = [d for dim in BY_DIMENSION for d in self._dimension_table(dim).dates()]
        return max(days) if days else None

    # ---------------------------------------------------------------- run

    def run(self, as_of: dt.date | str, run_ts: dt.datetime | None = None) -> DataFrame:
        """Load one extract date; returns rows written per table."""
        day = _day(as_of)
        latest = self.latest_dimension_date()
        if latest is not None and day < latest:
            raise ValueError(f"as_of {day} is earlier than the latest dimension version {latest}")
        run_ts = run_ts or dt.datetime.combine(day, dt.time())
        written: list[tuple[str, int]] = []
        staged: dict[str, DataFrame] = {}

        for entity in ALL_ENTITIES:
            rows = self._ingest(entity, day, run_ts)
            if rows is None:
                continue
            written.append((INGEST_JOBS[entity.name], rows))
            staged[entity.name], n = self._stage(entity, day, run_ts)
            written.append((f"stage_{entity.name}", n))

        for dimension, entity in BY_DIMENSION.items():
            if entity.name in staged:
                written.append((f"dim_{dimension}", self._dimension(dimension, entity, staged[entity.name], day, run_ts)))

        if DELIVERIES.name in staged:
            written.append(("dim_date", self._dim_date(staged[DELIVERIES.name], day)))
            written.append(("fact_delivery", self._fact(staged[DELIVERIES.name], day, run_ts)))

        for name, n in self._marts(day, run_ts).items():
            written.append((name, n))
        self._commit("load", day, sum(n for _, n in written))
        return self.spark.createDataFrame(
            [(day, t, int(n)) for t, n in written], "as_of date, table_name string, rows_written long"
        )

    # -------------------------------------------------------------- steps

    def _extract(self, entity: Entity, day: dt.date) -> DataFrame | None:
        """The rows that the entity's source delivered for ``day``."""
        if self.received_dir and path_exists(self.spark, f"{self.received_dir}/{entity.source_table}"):
            return read_conformed_day(self.spark, f"{self.received_dir}/{entity.source_table}", entity, day)
        if self.files_dir and path_exists(self.spark, f"{self.files_dir}/{entity.source_table}"):
            extract = read_source_files(self.spark, self.files_dir, entity)
        else:
            extract = read_extract_table(self.spark, self.source_dir, entity.source_table)
        return extract_rows(extract.where(F.col("extract_date") == F.lit(day)), entity)

    def _ingest(self, entity: Entity, day: dt.date, run_ts: dt.datetime) -> int | None:
        path = f"{self.root}/raw/{entity.name}"
        table = f"raw_{entity.name}"
        if self._committed(table, day):
            return 0
        rows = self._extract(entity, day)
        if rows is None or rows.isEmpty():
            return None
        land_raw(stamp_ingest(rows, entity, run_ts), path)
        n = read_raw(self.spark, path, entity, day).count()
        self._commit(table, day, n)
        return n

    def _stage(self, entity: Entity, day: dt.date, run_ts: dt.datetime) -> tuple[DataFrame, int]:
        path = f"{self.root}/staging/{entity.name}"
        table = f"stage_{entity.name}"
        if not self._committed(table, day):
            raw = read_raw(self.spark, f"{self.root}/raw/{entity.name}", entity, day)
            rows = raw.select(*entity.raw_columns, F.col("ingestion_date").alias("extract_date"))
            cleaning.quarantine(rows, entity).write.mode("overwrite").parquet(f"{self.root}/quarantine/{entity.name}/extract_date={day}")
            staged = cleaning.stage(rows, entity, run_ts)
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(path)
        out = self.spark.read.parquet(path).where(F.col("extract_date") == F.lit(day))
        n = out.count()
        if not self._committed(table, day):
            self._commit(table, day, n)
        return out, n

    def _dimension(self, dimension: str, entity: Entity, staged: DataFrame, day: dt.date, run_ts: dt.datetime) -> int:
        table = self._dimension_table(dimension)
        if day in table.dates():
            return 0
        parts = table.parts(before=day)
        buckets = {name: written for name, written in (parts or {}).items() if not name.startswith(CLOSED)}
        current, max_key, bucket = table.read(buckets), 0, _bucket(entity, self._bucket_count(buckets))
        if current is not None:
            changed = scd2.changed_rows(current, staged.select(*entity.staged_columns), entity)
            touched = [r[0] for r in changed.select(bucket).distinct().collect()]
            if not touched:
                table.write(day, None, parts)
                return 0
            # The largest key is always that of a current version.
            max_key = int(current.agg(F.max(entity.surrogate_key)).first()[0])
            current = table.read({name: written for name, written in buckets.items() if name in touched})
            staged = staged.where(bucket.isin(touched))
        versions = scd2.merge_day(current, staged, entity, day, run_ts, max_key)[0]
        written = table.read(table.write(day, _in_parts(versions, bucket, day), parts))
        return 0 if written is None else written.where(F.col("effective_date") == F.lit(day)).count()

    def _bucket_count(self, buckets: dict[str, dt.date]) -> int:
        """The number of buckets a dimension was stored in, or the one for new ones."""
        return int(next(iter(buckets)).split("of")[1]) if buckets else self.buckets

    def _dim_date(self, staged: DataFrame, day: dt.date) -> int:
        if self._committed("dim_date", day):
            return 0
        existing = self.increments("dim_date", before=day)
        inc = calendar.dim_date_increment(staged, existing).withColumn("load_date", F.lit(day))
        inc.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(f"{self.root}/dim_date")
        n = self._day_rows("dim_date", day)
        self._commit("dim_date", day, n)
        return n

    def current_dims(self, day: dt.date) -> dict[str, DataFrame]:
        dims = {}
        for dimension, entity in BY_DIMENSION.items():
            d = self.dimension(dimension, day)
            if d is None:
                d = _empty_dimension(self.spark, entity)
            dims[dimension] = d
        return dims

    def _fact(self, staged: DataFrame, day: dt.date, run_ts: dt.datetime) -> int:
        if self._committed("fact_delivery", day):
            return 0
        stored = self.fact(before=day)
        max_id = 0 if stored is None else int(stored.agg(F.max("fact_delivery_id")).first()[0] or 0)
        path = f"{self.root}/resolved_deliveries/extract_date={day}"
        facts.resolve_keys(facts.staged_delivery_view(staged), self.current_dims(day)).write.mode("overwrite").parquet(path)
        resolved = self.spark.read.parquet(path)
        facts.increment(resolved, stored, run_ts, max_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load_date", "year", "month"
        ).parquet(f"{self.root}/fact_delivery")
        facts.rejected_rows(resolved).withColumn("load_date", F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load_date"
        ).parquet(f"{self.root}/fact_rejects")
        self._latest(facts.build_latest(resolved), day)
        n = self._day_rows("fact_delivery", day)
        self._commit("fact_delivery", day, n)
        return n

    def _latest(self, news: DataFrame, day: dt.date) -> None:
        """Upsert one date's deliveries into the months that hold them."""
        table = self._latest_table()
        parts = table.parts(before=day)
        stored = table.read(parts or {})
        if stored is not None:
            known = stored.join(news.select("delivery_id"), "delivery_id", "left_semi")
            touched = {r[0] for r in known.select(_first_month()).distinct().collect()} | {f"{day:%Y-%m}"}
            stored = table.read({name: written for name, written in parts.items() if name in touched})
        table.write(day, facts.merge_latest(stored, news).withColumn(PART, _first_month()), parts)

    def _day_rows(self, table: str, day: dt.date) -> int:
        """Rows a day's increment stored (an empty increment writes no folder)."""
        if not path_exists(self.spark, f"{self.root}/{table}/load_date={day}"):
            return 0
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("load_date") == F.lit(day)).count()

    def fact(self, before: dt.date | None = None) -> DataFrame | None:
        """All stored facts, recovered ones included, or None."""
        return self._facts([], before)

    def _facts(self, reloads_without: list[str], before: dt.date | None = None, after: dt.date | None = None) -> DataFrame | None:
        """Facts loaded between two dates and all reloads but the given ones."""
        loaded = self.increments("fact_delivery", before)
        if loaded is not None and after is not None:
            loaded = loaded.where(F.col("load_date") > F.lit(after))
        for path in self.reloads(before):
            if path not in reloads_without:
                part = self.spark.read.parquet(path).drop("rejected_on")
                loaded = part if loaded is None else loaded.unionByName(part)
        return loaded

    def reloads(self, before: dt.date | None = None) -> list[str]:
        """Folders of complete reloads, oldest first."""
        root, out = f"{self.root}/fact_reloads", []
        for name in list_children(self.spark, root):
            if before is None or _day(name.split("=", 1)[1]) < before:
                parts = sorted(list_children(self.spark, f"{root}/{name}"), key=lambda n: int(n.split("=", 1)[1]))
                out += [f"{root}/{name}/{p}" for p in parts if is_complete(self.spark, f"{root}/{name}/{p}")]
        return out

    def reload_rejected(self, as_of: dt.date | str, run_ts: dt.datetime | None = None) -> DataFrame:
        """Load deliveries that were rejected because a dimension row came
        late, and finish the marts with them; returns the appended facts.

        ``as_of`` is the last loaded date.  Stored facts never change, and a
        second call finds nothing left to append.  After a stop it appends
        what is missing, and the marts follow.
        """
        day = _day(as_of)
        latest = self.latest_dimension_date()
        if not self.is_loaded(day) or (latest is not None and latest > day):
            raise ValueError(f"{day} is not the last loaded date")
        rejected, stored = self.increments("fact_rejects"), self.fact()
        part = len(list_children(self.spark, f"{self.root}/fact_reloads/as_of={day}"))
        path = f"{self.root}/fact_reloads/as_of={day}/part={part}"
        if stored is None:
            stored = self.spark.createDataFrame([], "delivery_id string, fact_delivery_id long")
        if rejected is None:
            rejected = facts.rejected_rows(facts.resolve_keys(_no_deliveries(self.spark), self.current_dims(day)))
        max_id = int(stored.agg(F.max("fact_delivery_id")).first()[0] or 0)

        def store(name: str, rows: DataFrame) -> DataFrame:
            kept = f"{self.root}/retries/as_of={day}/part={part}/{name}"
            write_table(rows, kept)
            return self.spark.read.schema(rows.schema).parquet(kept)

        found = facts.recover(rejected, self.current_dims(day), stored, day, run_ts, max_id, store)
        if not found.isEmpty():
            found.withColumn("load_date", F.lit(day)).write.parquet(path)
            found = self.spark.read.parquet(path).drop("load_date")
        done = f"reload_{len(self.reloads())}"
        if self.reloads() and not self._committed(done, day):
            self._marts(day, run_ts or dt.datetime.combine(day, dt.time()))
            self._commit(done, day, 0)
        return found

    def _rollup(self, name: str, day: dt.date) -> DataFrame:
        """Sums over all facts up to ``day``: the newest stored ones, merged
        with those of facts that came since."""
        rollup, root, reloads = rollups.rollups()[name], f"{self.root}/rollups/{name}", self.reloads()
        path = f"{root}/upto={day}/reloads={len(reloads)}"
        if not is_complete(self.spark, path):
            stored = [(_day(d.split("=", 1)[1]), int(n.split("=", 1)[1]), f"{root}/{d}/{n}")
                      for d in list_children(self.spark, root) for n in list_children(self.spark, f"{root}/{d}")]
            upto, had, last = max((s for s in stored if s[0] <= day and is_complete(self.spark, s[2])), default=(None, 0, None))
            new = self._facts(reloads[:had], after=upto)
            parts = [] if new is None else [rollup.of(rollups.keyed_facts(new))]
            if last is not None:
                parts.append(self.spark.read.parquet(last))
            rollup.merge(*parts).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _marts(self, day: dt.date, run_ts: dt.datetime) -> dict[str, int]:
        dim_date = self.increments("dim_date")
        if self.fact() is None or dim_date is None:
            return {}
        dims = self.current_dims(day)
        sums = {name: self._rollup(name, day) for name in rollups.rollups()}
        finance = marts.account_rollups(sums["accounts"], dims["customer"], dims["route"])
        built = {
            "mart_customer_analytics": marts.finish_customers(
                sums["customers"], marts.most_frequent_payment(sums["payments"]), dims["customer"], day, run_ts),
            "mart_delivery_performance": marts.finish_delivery(
                rollups.daily_sums(sums["days"], sums["day_drivers"], sums["day_vehicles"]), dim_date, day, run_ts),
            "mart_resource_performance": marts.finish_resources(
                sums["drivers"].withColumnRenamed("driver_key", "resource_key"),
                sums["vehicles"].withColumnRenamed("vehicle_key", "resource_key"), dims["driver"], dims["vehicle"], day, run_ts),
            "mart_financial_analytics": marts.finish_finance(finance, day, run_ts),
        }
        out = {}
        for name, df in built.items():
            path = f"{self.root}/marts/{name}/as_of={day}/version={len(self._mart_versions(name, day))}"
            df.write.parquet(path)
            out[name] = self.spark.read.parquet(path).count()
        return out

    # ------------------------------------------------------------ bootstrap

    def bootstrap(self, until: dt.date, built: Warehouse | None = None) -> None:
        """Store the warehouse as of ``until`` in this layout from one bulk
        pass over every extract date up to it (the history equals a
        day-by-day replay), so daily loads continue from there.  ``built`` is
        a warehouse over the same dates, if there is one.  A stopped bootstrap
        is repeated: its tables count once ``_commits/bulk`` exists."""
        wh = built or Warehouse(self.spark, self.source_dir, root=f"{self.root}/_bulk", until=until)
        resolved = wh.resolved()
        for dimension in BY_DIMENSION:
            bucket = _bucket(BY_DIMENSION[dimension], self.buckets)
            self._dimension_table(dimension).write(until, _in_parts(wh.dimension(dimension), bucket, until), None, clustered=True)
        increments = {
            "dim_date": wh.dim_date().withColumn("load_date", F.col("effective_date")),
            "fact_delivery": wh.fact(),
            "fact_rejects": wh.rejected_rows().withColumn("load_date", F.col("extract_date")),
        }
        for table, rows in increments.items():  # few files, as merge_increments leaves them
            if not rows.isEmpty():
                # The warehouse has its facts by month already.
                write_table(rows, f"{self.root}/merged/{table}/upto={until}", INCREMENT_TABLES[table], clustered=True)
        self._latest_table().write(until, facts.build_latest(resolved).withColumn(PART, _first_month()), None, clustered=True)
        self._commit("bulk", until, 0)

    def is_fresh(self) -> bool:
        """Whether no date has been loaded yet, neither in bulk nor by itself.
        What a stopped bootstrap left behind does not count."""
        return self._bulk_date() is None and not list_children(self.spark, f"{self.root}/_commits")

    def replay(self, dates: list[dt.date], run_ts: dt.datetime | None = None) -> None:
        """Apply ``dates`` in ascending order.  Dates already loaded are
        skipped, so a stopped replay continues where it ended."""
        for day in sorted(set(_day(d) for d in dates)):
            if not self.is_loaded(day):
                self.run(day, run_ts)

    def table_counts(self, day: dt.date) -> DataFrame:
        """Final row count and current rows of every stored table."""
        rows = []
        for dimension in BY_DIMENSION:
            d = self.dimension(dimension, day)
            if d is not None:
                rows.append((f"dim_{dimension}", d.count(), d.where("is_current").count()))
        dates = self.increments("dim_date")
        rows.append(("dim_date", *((0, 0) if dates is None else (dates.count(), dates.where("is_current").count()))))
        tables = {t: self.increments(t) for t in ("fact_delivery", "fact_rejects")} | {m: self.mart(m, day) for m in MART_NAMES}
        rows += [(name, 0 if table is None else table.count(), None) for name, table in tables.items()]
        return self.spark.createDataFrame(rows, "table_name string, row_count long, current_rows long")


def _first_month() -> Column:
    """The name of the part that holds a delivery's latest state."""
    return F.date_format("first_loaded", "yyyy-MM")


def _bucket(entity: Entity, count: int) -> Column:
    """The name of the part that holds a key's current version."""
    return F.concat(F.pmod(F.xxhash64(entity.key), F.lit(count)).cast("string"), F.lit(f"of{count}"))


def _in_parts(versions: DataFrame, bucket: Column, day: dt.date) -> DataFrame:
    return versions.withColumn(PART, F.when(F.col("is_current"), bucket).otherwise(F.lit(f"{CLOSED}{day}")))


def _empty_dimension(spark: SparkSession, entity: Entity) -> DataFrame:
    """A dimension with no versions, typed like a built one."""
    rows = spark.createDataFrame([], StructType(entity.raw_schema.fields).add("extract_date", "date"))
    return scd2.merge_day(None, cleaning.stage(rows, entity), entity, dt.date(1970, 1, 1))[0]


def _no_deliveries(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame([], StructType(DELIVERIES.raw_schema.fields).add("extract_date", "date"))
    return facts.staged_delivery_view(cleaning.stage(rows, DELIVERIES))


def extract_dates(spark: SparkSession, source_dir: str) -> list[dt.date]:
    """Every extract date of any source, ascending."""
    dates = None
    for e in ALL_ENTITIES:
        d = read_extract_table(spark, source_dir, e.source_table).select("extract_date")
        dates = d if dates is None else dates.union(d)
    return [r[0] for r in dates.distinct().orderBy("extract_date").collect()]


def daily_load(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Load one extract date (the newest, unless ``as_of`` names another) on
    top of the history of every earlier date, in a fresh warehouse folder;
    returns rows written per table."""
    dates = extract_dates(spark, source_dir)
    day = dates[-1] if as_of is None else _day(as_of)
    loader = DailyLoad(spark, source_dir, scratch_path(spark, "daily"))
    earlier = [d for d in dates if d < day]
    if earlier:
        loader.bootstrap(earlier[-1])
    return loader.run(day)


def backfill_daily_loads(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the whole warehouse below ``root`` and return each stored
    table's final size.

    An empty folder gets the history up to the previous extract date in one
    bulk pass; every later date is then loaded in ascending order.  Called
    again with the same ``root``, it continues after the last loaded date.
    """
    dates = extract_dates(spark, source_dir)
    loader = DailyLoad(spark, source_dir, root or scratch_path(spark, "backfill"))
    if len(dates) > 1 and loader.is_fresh():
        loader.bootstrap(dates[-2])
    loader.replay(dates)
    return loader.table_counts(dates[-1])


def reload_rejected_deliveries(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Load every extract date up to ``as_of`` (the last one) into a fresh
    warehouse, then append the deliveries that were rejected only because a
    dimension row came late; returns them."""
    shared = warehouse(spark, source_dir)
    day = shared.as_of if as_of is None else _day(as_of)
    loader = DailyLoad(spark, source_dir, scratch_path(spark, "reload"))
    loader.bootstrap(day, shared if as_of is None else None)
    return loader.reload_rejected(day).select(*RELOAD_COLUMNS)
