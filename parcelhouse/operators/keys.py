"""Dense, ordered surrogate keys without a single-task window.

A global ``row_number()`` runs in one task.  Instead the rows are range
partitioned on the ordering columns and sorted inside each partition; the
position inside a partition comes from ``monotonically_increasing_id`` (its
low 33 bits count records in the partition) and each partition's offset is
the number of rows in earlier partitions.  The partitioned rows are
checkpointed first, so the counting pass and the numbering pass see the
same partition boundaries even if an executor is lost in between.  Only the
per-partition counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelhouse.functions import pack_id, unpack_id

_PID = "_ph_pid"
_MID = "_ph_mid"
_OFF = "_ph_off"


def assign_keys(
    df: DataFrame,
    order_by: list[str | Column],
    key: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = ``start`` + 1, 2, ... in ``order_by`` order.

    The ordering must be total (unique) for the numbering to be
    deterministic.  ``start`` is the largest key already used.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (
        ordered.join(F.broadcast(offsets), _PID)
        .withColumn(key, (base.cast("long") + F.col(_OFF) + local + F.lit(1)).cast("long"))
        .drop(_PID, _MID, _OFF)
    )


def place_rows(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Rows in ``order_by`` order over all partitions, each with its partition
    and its place there.  Once they are stored, :func:`number_placed` numbers
    them: wide rows are shuffled once and stored once.  IDs are packed on the way."""
    ids = [c for c in order_by if df.schema[c].dataType == StringType()]
    packed = df.withColumns({c: pack_id(F.col(c)) for c in ids})
    dealt = packed.repartitionByRange(*[unpack_id(F.col(c)) if c in ids else F.col(c) for c in order_by])
    ordered = dealt.withColumns({c: unpack_id(F.col(c)) for c in ids}).sortWithinPartitions(*order_by)
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, place)


def number_placed(stored: DataFrame, key: str) -> DataFrame:
    """Add ``key`` = 1, 2, ... to stored rows of :func:`place_rows`."""
    sizes = {r[_PID]: r["count"] for r in stored.groupBy(_PID).count().collect()}
    before = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0))
    number = F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col(_PID)) + F.col(_MID) + 1
    return stored.withColumn(key, number).drop(_PID, _MID)


def number_rows(
    rows: DataFrame, identity: list[str], key: str, start: int = 0, chosen: DataFrame | None = None
) -> DataFrame:
    """Add ``key`` like :func:`assign_keys`, sorting and storing only the
    ``identity`` columns, however wide the rows are.

    ``identity`` names non-null columns that identify a row and order the
    numbers.  ``chosen`` holds the identities to keep (all of them by default).
    """
    numbered = assign_keys((rows if chosen is None else chosen).select(*identity), identity, key, start)
    return rows.join(numbered, identity)
