"""Type 2 slowly changing dimensions.

Rules: a key with no current version opens one; a key whose tracked columns
differ null-safely from its current version (null to value is a change,
null to null is not) closes it (``is_current`` false, ``expiry_date`` = the
run date) and opens a version with the staged values; keys absent from a
day and changes to untracked columns change nothing.  Versions cover
half-open intervals ``[effective_date, expiry_date)``; an open version
expires on 9999-12-31.

Two ways to get the same table:

* :func:`build_history` applies every staged day at once.  After a staged
  row is applied, the current version always carries that row's tracked
  values, so "differs from the current version" equals "differs from the
  previous staged row of the key": a ``lag`` over the key's rows ordered by
  date finds every version in one shuffle.
* :func:`merge_day` applies one day to a stored snapshot, for daily loads.

Surrogate keys number versions by ``effective_date`` then business key, so
both paths assign the same keys, and existing keys never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions import OPEN_END, day_ts
from parcelhouse.operators.keys import number_rows
from parcelhouse.schemas import Entity, derived_value

_SIG = "_ph_sig"
_PREV = "_ph_prev"
_NEXT = "_ph_next"
_KEY = "_ph_key"


def _signature(entity: Entity) -> Column:
    return F.struct(*[F.col(c) for c in entity.tracked])


def _run_stamp(run_ts: dt.datetime | None, day: Column) -> Column:
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else day_ts(day)


def _version_columns(entity: Entity, effective: Column, expiry: Column, current: Column,
                     created: Column, updated: Column) -> list[Column]:
    cols: list[Column] = []
    for c in entity.staged_columns:
        cols.append(F.col(c))
        for d, after in entity.derived:
            if after == c:
                cols.append(derived_value(entity, d, effective).alias(d))
    return cols + [
        effective.alias("effective_date"),
        expiry.alias("expiry_date"),
        current.alias("is_current"),
        created.alias("created_at"),
        updated.alias("updated_at"),
    ]


def change_points(staged: DataFrame, entity: Entity) -> DataFrame:
    """Staged rows (one per key and ``extract_date``) that open a version."""
    key = entity.key
    w = Window.partitionBy(key).orderBy("extract_date")
    sig = _signature(entity)
    marked = staged.select("*", F.lag(sig).over(w).alias(_PREV), F.lag("extract_date").over(w).alias("_ph_prev_day"))
    return marked.where(F.col("_ph_prev_day").isNull() | ~sig.eqNullSafe(F.col(_PREV))).drop(_PREV, "_ph_prev_day")


def build_history(staged: DataFrame, entity: Entity, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole dimension from staged rows of every day, in one pass."""
    keyed = number_rows(all_versions(staged, entity, run_ts), version_order(entity), entity.surrogate_key)
    return keyed.select(*entity.dimension_columns)


def version_order(entity: Entity) -> list[str]:
    """The columns that order a dimension's surrogate keys."""
    return ["effective_date", entity.key]


def returning_keys(staged: DataFrame, entity: Entity) -> DataFrame:
    """Hashes of the keys that were staged on more than one day.  Keys that
    only share a hash are listed too, which costs a little work."""
    return staged.groupBy(F.xxhash64(entity.key).alias(_KEY)).count().where("count > 1").select(_KEY)


def all_versions(staged: DataFrame, entity: Entity, run_ts: dt.datetime | None = None,
                 returning: DataFrame | None = None) -> DataFrame:
    """The dimension's versions without surrogate keys.

    With ``returning`` (:func:`returning_keys`) only the rows of those keys are
    shuffled: any other key has a single version, which is still open.

    ``created_at`` is the run time of the day a version opened and
    ``updated_at`` that of the day it closed (or opened, if still open);
    without ``run_ts`` a day's run time is its midnight.
    """
    single = None
    if returning is not None:
        keyed, few = staged.withColumn(_KEY, F.xxhash64(entity.key)), F.broadcast(returning)
        single = keyed.join(few, _KEY, "left_anti").drop(_KEY).withColumn(_NEXT, F.lit(None).cast("date"))
        staged = keyed.join(few, _KEY, "left_semi").drop(_KEY)
    w = Window.partitionBy(entity.key).orderBy("extract_date")
    versions = change_points(staged, entity).select("*", F.lead("extract_date").over(w).alias(_NEXT))
    if single is not None:
        versions = single.unionByName(versions)
    eff = F.col("extract_date")
    cols = _version_columns(
        entity,
        eff,
        F.coalesce(F.col(_NEXT), F.lit(OPEN_END)),
        F.col(_NEXT).isNull(),
        _run_stamp(run_ts, eff),
        _run_stamp(run_ts, F.coalesce(F.col(_NEXT), eff)),
    )
    return versions.select(*cols)


def changed_rows(dim: DataFrame, staged: DataFrame, entity: Entity) -> DataFrame:
    """Staged rows of one day that open a version: those of a new key, and
    those that differ from the key's current version (named in ``_ph_cur_id``)."""
    current = dim.where(F.col("is_current")).select(F.col(entity.key).alias("_ph_cur_id"), _signature(entity).alias(_SIG))
    joined = staged.join(current, staged[entity.key] == current["_ph_cur_id"], "left")
    differs = ~_signature(entity).eqNullSafe(F.col(_SIG))
    return joined.where(F.col("_ph_cur_id").isNull() | differs).select(*entity.staged_columns, "_ph_cur_id")


def merge_day(
    dim: DataFrame | None,
    staged_day: DataFrame,
    entity: Entity,
    as_of: dt.date,
    run_ts: dt.datetime | None = None,
    max_key: int = 0,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one day's staged rows to a dimension snapshot.

    Returns ``(next_snapshot, opened, expired)``.  ``max_key`` is the largest
    surrogate key in ``dim``.  The inputs are never modified: the caller
    writes ``next_snapshot`` to a new location.
    """
    key = entity.key
    day = F.lit(as_of).cast("date")
    stamp = _run_stamp(run_ts, day)
    staged = staged_day.select(*entity.staged_columns)
    if dim is None:
        changed_keys = staged.limit(0).select(key)
        candidates = staged
        untouched = None
    else:
        candidates = changed_rows(dim, staged, entity)
        changed_keys = candidates.where(F.col("_ph_cur_id").isNotNull()).select(F.col(key).alias("_ph_chg"))
        candidates = candidates.drop("_ph_cur_id")
        untouched = dim
    body = candidates.select(
        *_version_columns(entity, day, F.lit(OPEN_END), F.lit(True), stamp, stamp)
    )
    opened = number_rows(body, [key], entity.surrogate_key, start=max_key).select(*entity.dimension_columns)
    if untouched is None:
        return opened, opened, opened.limit(0)
    flagged = untouched.join(
        changed_keys, untouched[key] == changed_keys["_ph_chg"], "left"
    ).withColumn("_ph_hit", F.col("_ph_chg").isNotNull() & F.col("is_current"))
    closed = flagged.select(
        *[
            (
                F.when(F.col("_ph_hit"), day).otherwise(F.col("expiry_date")).alias(c)
                if c == "expiry_date"
                else F.when(F.col("_ph_hit"), F.lit(False)).otherwise(F.col("is_current")).alias(c)
                if c == "is_current"
                else F.when(F.col("_ph_hit"), stamp).otherwise(F.col("updated_at")).alias(c)
                if c == "updated_at"
                else F.col(c)
            )
            for c in entity.dimension_columns
        ],
        F.col("_ph_hit"),
    )
    expired = closed.where(F.col("_ph_hit")).drop("_ph_hit")
    nxt = closed.drop("_ph_hit").unionByName(opened)
    return nxt, opened, expired


def integrity_checks(dim: DataFrame, entity: Entity) -> DataFrame:
    """Violations of the Type 2 invariants, one row per check (0 when clean)."""
    key = entity.key
    sk = entity.surrogate_key
    w = Window.partitionBy(key).orderBy("effective_date", sk)
    ordered = dim.select(
        key, sk, "effective_date", "expiry_date", "is_current",
        F.lag("expiry_date").over(w).alias("_prev_exp"),
        F.row_number().over(w).alias("_pos"),
    )
    per_version = ordered.agg(
        F.count_if((F.col("_pos") > 1) & ~F.col("effective_date").eqNullSafe(F.col("_prev_exp"))).alias("interval_gap"),
        F.count_if(F.col("expiry_date") < F.col("effective_date")).alias("interval_order"),
        F.count_if(
            ((F.col("expiry_date") == F.lit(OPEN_END)) & ~F.coalesce(F.col("is_current"), F.lit(False)))
            | (F.coalesce(F.col("is_current"), F.lit(False)) & ~F.col("expiry_date").eqNullSafe(F.lit(OPEN_END)))
        ).alias("open_not_current"),
    )
    per_key = (
        dim.groupBy(key)
        .agg(F.count_if(F.col("is_current")).alias("_cur"))
        .agg(F.count_if(F.col("_cur") != 1).alias("current_not_one"))
    )
    per_sk = dim.groupBy(sk).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_surrogate"))
    wide = per_key.crossJoin(per_version).crossJoin(per_sk)
    checks = ["current_not_one", "interval_gap", "interval_order", "open_not_current", "duplicate_surrogate"]
    stacked = F.expr(
        "stack({n}, {pairs}) as (check_name, violations)".format(
            n=len(checks), pairs=", ".join(f"'{c}', cast({c} as bigint)" for c in checks)
        )
    )
    return wide.select(F.lit(entity.dimension).alias("dimension"), stacked)


def _as_text(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def change_log(dim: DataFrame, entity: Entity) -> DataFrame:
    """One row per tracked column that changed between consecutive versions
    of a business key, with old and new values as text."""
    key = entity.key
    w = Window.partitionBy(key).orderBy("effective_date", entity.surrogate_key)
    types = dict(dim.dtypes)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(F.lag(c).over(w), types[c]).alias("old_value"),
                _as_text(F.col(c), types[c]).alias("new_value"),
                (~F.col(c).eqNullSafe(F.lag(c).over(w))).alias("changed"),
            )
            for c in entity.tracked
        ]
    )
    versions = dim.select(
        key,
        F.col("effective_date").alias("changed_on"),
        F.lag("effective_date").over(w).alias("_prev_eff"),
        pairs.alias("_pairs"),
    ).where(F.col("_prev_eff").isNotNull())
    exploded = versions.select(key, "changed_on", F.inline("_pairs")).where(F.col("changed"))
    return exploded.select(
        F.lit(entity.dimension).alias("dimension"),
        F.col(key).alias("business_id"),
        "changed_on",
        "column_name",
        "old_value",
        "new_value",
    )
