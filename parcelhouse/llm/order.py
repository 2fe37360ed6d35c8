"""Neighbours in a total order, without moving the table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_count(df: DataFrame) -> int:
    """As many ranges as the session gives a shuffle; asked for by number, so
    that they are not merged for the few bytes of their keys."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_guests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Range-partition ``docs`` by ``key`` descending (nulls last) so that
    every row finds its follower in its own partition.

    Adds ``tie`` (a hash of the text that orders equal keys), ``range_no``
    and ``guest``: the first row of each range appears a second time at the
    end of the range before it, and the very first row at the end of the
    last range.  Only the first row of each range is collected.
    """
    keyed = docs.select(key, text, F.xxhash64(text).alias("tie"))
    order = [F.col(key).desc_nulls_last(), F.col("tie")]
    place = F.struct(F.col(key).isNull().alias("none"), (-F.col(key)).alias("down"), F.col("tie").alias("tie"))
    ranges = (
        keyed.select(key, "tie").repartitionByRange(range_count(docs), *order)
        .groupBy(F.spark_partition_id().alias("no")).agg(F.min(place).alias("first"))
    )
    firsts = sorted((r["first"] for r in ranges.collect()), key=lambda f: (f["none"], f["down"] or 0, f["tie"]))
    if not firsts:
        return keyed.withColumns({"range_no": F.lit(0), "guest": F.lit(False)})
    kind = keyed.select(place.alias("p")).schema["p"].dataType
    literal = lambda f: F.struct(F.lit(f["none"]), F.lit(f["down"]).cast(kind["down"].dataType), F.lit(f["tie"])).cast(kind)
    bounds: Column = F.array(*[literal(f) for f in firsts])
    no = F.size(F.filter(bounds, lambda b: b <= place)) - 1
    # The first row of a range: repeated rows may share it, one guest is enough.
    heads = F.array_contains(bounds, place)
    marked = keyed.withColumn("range_no", no).withColumn("head", heads)
    guests = (
        marked.where("head").groupBy("range_no").agg(F.first(F.struct(key, text, "tie")).alias("row"))
        .select("row.*", F.pmod(F.col("range_no") - 1, F.lit(len(firsts))).alias("range_no"), F.lit(True).alias("guest"))
    )
    return marked.drop("head").withColumn("guest", F.lit(False)).unionByName(guests)
