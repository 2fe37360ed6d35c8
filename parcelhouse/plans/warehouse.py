"""The warehouse built from a folder of extract tables.

:class:`Warehouse` stages every extract date, builds the Type 2 dimensions,
the calendar, the delivery fact, its rejects, the latest-state table and
the marts, applying all extract dates at once.  The result equals applying
the dates one by one with :mod:`parcelhouse.plans.daily` (the tests check
this), but costs one pass per table instead of one pass per day.

Every built table is written once as Parquet below a run folder and read
back, which cuts lineage and lets later reports scan stored tables.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelhouse.functions import pack_id, unpack_id
from parcelhouse.operators import calendar, cleaning, facts, keys, marts, scd2
from parcelhouse.schemas import ALL_ENTITIES, BY_DIMENSION, BY_NAME, DELIVERIES, Entity
from parcelhouse.session import apply_recommended_conf, scratch_path
from parcelhouse.sources.extracts import extract_rows, read_extract_table
from parcelhouse.sources.storage import folder_state, write_table


class Warehouse:
    """Lazily built, stored warehouse tables for one extract folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 run_ts: dt.datetime | None = None, until: dt.date | None = None):
        self.spark = apply_recommended_conf(spark)
        self.source_dir = source_dir.rstrip("/")
        self.root = root or scratch_path(spark, "warehouse")
        self.run_ts = run_ts
        self.until = until
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._as_of: dt.date | None = None

    # ------------------------------------------------------------ plumbing

    def _numbered(self, name: str, build, order_by: list[str], key: str, columns: list[str],
                  partition_by: tuple[str, ...] = (), derived: dict[str, Column] | None = None) -> DataFrame:
        """Store the rows in ``order_by`` order, with the IDs there packed, and number them in ``key``.
        Rows in date order need no further shuffle to be stored by month.
        ``derived`` columns are added once the rows are in place."""
        with self._lock:
            if name not in self._tables:
                path, table = f"{self.root}/{name}", keys.place_rows(build(), order_by).withColumns(derived or {})
                ids = [c for c in order_by if table.schema[c].dataType == StringType()]
                packed = table.withColumns({c: pack_id(F.col(c)) for c in ids})
                write_table(packed, path, partition_by, clustered=True)
                stored = keys.number_placed(self.spark.read.schema(packed.schema).parquet(path), key)
                self._tables[name] = stored.withColumns({c: unpack_id(F.col(c)) for c in ids}).select(*columns)
            return self._tables[name]

    def _stored(self, name: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                path = f"{self.root}/{name}"
                table = build()
                write_table(table, path, partition_by)
                self._tables[name] = self.spark.read.schema(table.schema).parquet(path)  # an empty table may have no file
            return self._tables[name]

    def extract(self, entity: Entity) -> DataFrame:
        """The entity's extract rows in raw layout plus ``extract_date``."""
        table = read_extract_table(self.spark, self.source_dir, entity.source_table)
        if self.until is not None:
            table = table.where(F.col("extract_date") <= F.lit(self.until))
        return extract_rows(table, entity)

    def source_table(self, table: str) -> DataFrame:
        df = read_extract_table(self.spark, self.source_dir, table)
        if self.until is not None and "extract_date" in df.columns:
            df = df.where(F.col("extract_date") <= F.lit(self.until))
        return df

    @property
    def as_of(self) -> dt.date:
        """The last extract date of any source: the date marts report for."""
        if self._as_of is None:
            if self.until is not None:
                self._as_of = self.until
            else:
                dates = None
                for e in ALL_ENTITIES:
                    d = read_extract_table(self.spark, self.source_dir, e.source_table).select("extract_date")
                    dates = d if dates is None else dates.unionByName(d)
                self._as_of = dates.agg(F.max("extract_date")).first()[0]
        return self._as_of

    # -------------------------------------------------------------- layers

    def staged(self, entity: Entity | str) -> DataFrame:
        entity = BY_NAME[entity] if isinstance(entity, str) else entity
        return self._stored(f"stg_{entity.name}", lambda: self._stage(entity))

    def _few(self, name: str, build) -> DataFrame | None:
        """A stored list of keys, or None if it is too long to be sent to every task."""
        hashes = self._stored(name, build)
        return hashes if hashes.count() <= cleaning.FEW_KEYS else None

    def _stage(self, entity: Entity) -> DataFrame:
        rows = self.extract(entity)
        repeated = self._few(f"repeated_{entity.name}", lambda: cleaning.repeated_keys(rows, entity))
        return cleaning.stage(rows, entity, self.run_ts, repeated)

    def _deliveries(self) -> DataFrame:
        """Staged deliveries, the widest rows by far.  What is built from them is
        stored itself, so they are only read back if a report has stored them."""
        stored = self._tables.get(f"stg_{DELIVERIES.name}")
        return self._stage(DELIVERIES) if stored is None else stored

    def dimension(self, dimension: str) -> DataFrame:
        entity = BY_DIMENSION[dimension]

        def versions() -> DataFrame:
            staged = self.staged(entity)
            returning = self._few(f"returning_{entity.name}", lambda: scd2.returning_keys(staged, entity))
            return scd2.all_versions(staged, entity, self.run_ts, returning)

        return self._numbered(
            f"dim_{dimension}", versions,
            scd2.version_order(entity), entity.surrogate_key, entity.dimension_columns,
        )

    def dims(self) -> dict[str, DataFrame]:
        return {d: self.dimension(d) for d in BY_DIMENSION}

    def dim_date(self) -> DataFrame:
        return self._stored("dim_date", lambda: calendar.build_dim_date(self._deliveries()))

    def resolved(self) -> DataFrame:
        """Staged deliveries with the keys valid on their extract date.  Only
        rows that miss a key still have their business IDs."""
        return facts.unpack_history(self._stored("resolved_deliveries", self._resolve_history))

    def _resolve_history(self) -> DataFrame:
        return facts.resolve_history(facts.staged_delivery_view(self._deliveries()), self.dims())

    def _resolve(self) -> DataFrame:
        """The rows of :meth:`resolved`, read back if they are stored.  The fact
        alone does not need them stored; rejects and latest states do."""
        stored = self._tables.get("resolved_deliveries")
        return facts.unpack_history(self._resolve_history() if stored is None else stored)

    def fact(self) -> DataFrame:
        return self._numbered(
            "fact_delivery", lambda: facts.loaded_body(self._resolve()), ["extract_date", "delivery_id"],
            "fact_delivery_id", [*facts.FACT_COLUMNS, F.col("extract_date").alias("load_date")],
            partition_by=("year", "month"), derived=facts.derived_columns(self.run_ts),
        )

    def rejects(self) -> DataFrame:
        return self._stored("fact_rejects", lambda: facts.rejects(self.resolved()))

    def rejected_rows(self) -> DataFrame:
        """The staged rows of :meth:`rejects`, to be tried again later."""
        return facts.rejected_rows(self.resolved())

    def latest(self) -> DataFrame:
        return self._stored("fact_delivery_latest", lambda: facts.build_latest(self.resolved()))

    def mart_customer(self) -> DataFrame:
        return self._stored(
            "mart_customer_analytics",
            lambda: marts.mart_customer_analytics(self.fact(), self.dimension("customer"), self.as_of, self.run_ts),
        )

    def mart_delivery(self) -> DataFrame:
        return self._stored(
            "mart_delivery_performance",
            lambda: marts.mart_delivery_performance(self.fact(), self.dim_date(), self.as_of, self.run_ts),
        )

    def mart_resource(self) -> DataFrame:
        return self._stored(
            "mart_resource_performance",
            lambda: marts.mart_resource_performance(
                self.fact(), self.dimension("driver"), self.dimension("vehicle"), self.as_of, self.run_ts
            ),
        )

    def mart_financial(self) -> DataFrame:
        return self._stored(
            "mart_financial_analytics",
            lambda: marts.mart_financial_analytics(
                self.fact(), self.dimension("customer"), self.dimension("route"), self.as_of, self.run_ts
            ),
        )


_CACHE: dict[tuple[int, str, tuple[int, ...]], Warehouse] = {}
_CACHE_LOCK = threading.Lock()


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored warehouse for ``source_dir`` in this Spark application,
    built on first use and shared by every report that reads it until a
    source file is added or changed."""
    tables = {e.source_table for e in ALL_ENTITIES}
    state = tuple(folder_state(spark, f"{source_dir}/{t}.parquet") for t in sorted(tables))
    key = (id(spark.sparkContext), source_dir.rstrip("/"), state)
    with _CACHE_LOCK:
        wh = _CACHE.get(key)
        if wh is None or wh.spark.sparkContext._jsc is None:
            wh = Warehouse(spark, source_dir)
            _CACHE[key] = wh
        return wh


def reset_cache() -> None:
    """Forget stored warehouses (the files stay until the run folder is
    cleaned by its owner)."""
    with _CACHE_LOCK:
        _CACHE.clear()
