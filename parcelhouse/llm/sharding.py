"""Sharding by a consistent-hash ring with bounded loads.

Each shard owns many places (virtual nodes) on a ring of ``CELLS`` cells.  A
document hashes to a cell and belongs to the next place clockwise; when
that shard is full, it continues clockwise to the next shard with room.
Capacities add up to the number of documents, so the shards' row counts
differ by at most one.

Who overflows is settled on counts: one row per place on the ring, however
many documents there are.  Documents then find their shard by their number
among those of the same place.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.common import store, text_or_empty

CELLS = 1 << 16


def ring(spark: SparkSession, shards: int, places: int = 64) -> DataFrame:
    """``place, cell, shard``: the places in clockwise order from 0.  Where
    two fall on one cell, the smaller shard number keeps it."""
    cell = F.pmod(F.xxhash64(F.lit("place"), "shard", "copy"), F.lit(CELLS))
    owned = (
        spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(places))).alias("copy"))
        .groupBy(cell.cast("int").alias("cell")).agg(F.min("shard").alias("shard"))
    )
    return owned.select((F.row_number().over(Window.orderBy("cell")) - 1).alias("place"), "cell", "shard")


def settle(counts: DataFrame, places: DataFrame, shards: int) -> DataFrame:
    """Fill the ring with bounded loads.

    ``counts`` has ``place, n``.  Returns ``place, from_no, to_no, shard,
    first_slot``: which documents of a place (by number) go to which shard.
    Every pass lets waiting groups knock at the next shard clockwise that
    still has room; a pass leaves someone waiting only where a shard became
    full, so there are at most as many passes as shards.
    """
    spark = counts.sparkSession
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    room = spark.range(shards).select(
        F.col("id").cast("int").alias("shard"),
        (F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("room"), F.lit(0).cast("long").alias("used"))
    waiting = counts.select("place", F.lit(0).cast("long").alias("from_no"), F.col("n").cast("long").alias("n"))
    settled, n_places = None, places.count()
    for _ in range(shards + 1):
        # The nearest open shard clockwise of each place: look along the ring twice.
        opened = places.join(room.where("room > used").select("shard", F.lit(True).alias("open")), "shard", "left")
        twice = opened.select("place", "shard", "open", F.explode(F.array(F.lit(0), F.lit(n_places))).alias("lap"))
        ahead = Window.orderBy(F.col("place") + F.col("lap")).rowsBetween(0, Window.unboundedFollowing)
        found = F.first(F.when(F.col("open"), F.struct((F.col("place") + F.col("lap")).alias("at"), "shard")), ignorenulls=True).over(ahead)
        nearest = twice.withColumn("found", found).where("lap = 0").select(
            "place", F.col("found.shard").alias("shard"), (F.col("found.at") - F.col("place")).alias("steps"))
        target = waiting.join(nearest, "place")
        before = Window.partitionBy("shard").orderBy("steps", "place", "from_no").rowsBetween(Window.unboundedPreceding, -1)
        knock = (
            target.join(room, "shard")
            .withColumn("ahead", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .withColumn("taken", F.greatest(F.lit(0).cast("long"), F.least("n", F.col("room") - F.col("used") - F.col("ahead"))))
        )
        knock = store(knock, "ring-pass")
        taken = knock.where("taken > 0").select(
            "place", "from_no", (F.col("from_no") + F.col("taken")).alias("to_no"), "shard", (F.col("used") + F.col("ahead")).alias("first_slot"))
        settled = taken if settled is None else settled.unionByName(taken)
        waiting = knock.where("taken < n").select("place", (F.col("from_no") + F.col("taken")).alias("from_no"), (F.col("n") - F.col("taken")).alias("n"))
        if waiting.isEmpty():
            break
        got = knock.groupBy("shard").agg(F.sum("taken").alias("got"))
        room = store(room.join(got, "shard", "left").select("shard", "room", (F.col("used") + F.coalesce("got", F.lit(0))).alias("used")), "ring-room")
    return settled


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 0 bytes), ``slot``
    the place in the shard, gapless from 0.  Null and repeated ids are
    documents like any other.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    rows = store(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"), F.monotonically_increasing_id().alias("row"),
    ), "shard-rows")
    places = store(ring(spark, shards), "ring")
    # Every cell belongs to the next place clockwise; after the last, to the first.
    arcs = places.withColumn("after", F.lag("cell", 1, -1).over(Window.orderBy("cell")))
    last = places.agg(F.max("cell")).first()[0]
    cells = arcs.select("place", F.explode(F.sequence(F.col("after") + 1, F.col("cell"))).alias("cell"))
    if last < CELLS - 1:
        cells = cells.unionByName(spark.range(last + 1, CELLS).select(F.lit(0).alias("place"), F.col("id").cast("int").alias("cell")))
    homed = rows.join(F.broadcast(cells), "cell").withColumn("part", F.shiftright("row", 33))

    parts = store(homed.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n")), "ring-counts")
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("place", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    moves = settle(parts.groupBy("place").agg(F.sum("n").alias("n")), places, shards)
    if moves is None:
        moves = spark.range(0).selectExpr("0 place", "id from_no", "id to_no", "0 shard", "id first_slot")

    within = Window.partitionBy("place", "part").orderBy("row")
    numbered = (
        homed.withColumn("no", F.row_number().over(within) - 1).join(starts, ["place", "part"])
        .withColumn("no", F.col("no") + F.col("start"))
    )
    return (
        numbered.join(F.broadcast(moves.withColumnRenamed("place", "of")), (F.col("of") == F.col("place")) & (F.col("no") >= F.col("from_no")) & (F.col("no") < F.col("to_no")))
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                (F.col("first_slot") + F.col("no") - F.col("from_no")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )
