"""Mixing sources to target weights by temperature.

A source with share p of all tokens gets the weight p^a, normalised.  The
exponent a (1: as it is, 0: all alike) is found by bisection: the smallest
that keeps every source within a repetition limit, or the largest that
reaches a target entropy.  The budget lets the least repeated source run
through exactly once, so no document is lost.

The mix is a sequence of blocks of equal token budget.  Every pass over a
source is a new permutation of its documents, and each block takes from
every source what its weight asks for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.common import own_name, store, with_places
from parcelhouse.llm.tokens import token_count

ROWS_PER_BUCKET = 5_000


def weights(tokens: dict, exponent: float) -> dict:
    """Normalised weights of sources with ``tokens`` each."""
    total = sum(tokens.values())
    raw = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: w / sum(raw.values()) for s, w in raw.items()}


def passes(tokens: dict, exponent: float) -> dict:
    """How often each source is read when the least repeated is read once."""
    per_token = {s: w / tokens[s] for s, w in weights(tokens, exponent).items()}
    least = min(per_token.values())
    return {s: r / least for s, r in per_token.items()}


def entropy(shares: dict) -> float:
    return -sum(w * math.log(w) for w in shares.values() if w)


def find_exponent(tokens: dict, most_passes: float | None = None, target_entropy: float | None = None) -> float:
    """Bisect the exponent for whichever target is given.

    With both, the repetition limit wins where they disagree.  A target
    beyond reach gives the nearest end, 0 or 1.
    """
    def bisect(fits) -> float:
        if fits(0.0):
            return 0.0
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        return high

    bounds = [0.0]
    if most_passes is not None:
        bounds.append(bisect(lambda a: max(passes(tokens, a).values()) <= most_passes))
    if target_entropy is not None:
        bounds.append(bisect(lambda a: entropy(weights(tokens, a)) <= target_entropy))
    return max(bounds) if len(bounds) > 1 else 1.0


def mix(docs: DataFrame, size: Column, source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` in the mix, with ``epoch``, ``block`` and
    ``position`` (:func:`order_of_mix`); earlier columns of these names are
    replaced.  ``size`` gives a row's tokens."""
    places = ("epoch", "block", "position")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in places]
    return _in_mix(docs, size, source, None, **options).select(*kept, *places)


def _in_mix(docs: DataFrame, size: Column, source: str, place: Column | None, **options) -> DataFrame:
    sized = docs.withColumns({own_name(docs, "_size"): size}) if place is None else docs
    rows = with_places(sized, place, "mix-input")
    if place is None:
        narrow = rows.select("place", F.col(f"doc.`{source}`").alias("source"), F.col(f"doc.`{sized.columns[-1]}`").alias("size"))
    else:
        narrow = docs.select(place.alias("place"), F.col(source).alias("source"), size.alias("size"))
    return rows.join(order_of_mix(narrow, **options), "place")


def order_of_mix(rows: DataFrame, most_passes: float = 2.0, target_entropy: float | None = None, blocks: int = 64, seed: int = 3) -> DataFrame:
    """``place, epoch, block, position`` for each time that a row is read.

    ``rows`` has ``place`` (different in every row), ``source`` and ``size``
    in tokens, taken as at least 1.  ``position`` orders the rows of a block.
    Each row occurs once per full pass over its source, and a last part-pass
    takes the first rows of its permutation.  Rows of a null source are a
    source of their own.
    """
    kept = store(rows.select("place", F.greatest(F.col("size").cast("long"), F.lit(1)).alias("tokens"), F.xxhash64("source").alias("source")), "mix-sizes")
    per_source = kept.groupBy("source").agg(F.sum("tokens").alias("n"), F.count(F.lit(1)).alias("rows")).collect()  # one row per source
    if not per_source:
        return kept.select("place", F.lit(0).alias("epoch"), F.lit(0).alias("block"), F.lit(0).cast("long").alias("position"))
    totals = {r["source"]: r["n"] for r in per_source}
    times = passes(totals, find_exponent(totals, most_passes, target_entropy))
    plan = kept.sparkSession.createDataFrame(
        [(r["source"], int(r["n"]), float(times[r["source"]]), int(r["rows"] // ROWS_PER_BUCKET + 1)) for r in per_source],
        "source long, total long, passes double, buckets long")

    # A pass is a permutation by hash.  Running totals go bucket by bucket, so
    # a large source is summed in many tasks.
    order = F.pmod(F.xxhash64(F.lit(seed), "epoch", "place"), F.lit(1 << 62))
    dealt = (
        kept.join(F.broadcast(plan), "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("order", order).withColumn("bucket", F.floor(F.col("order") / F.lit(float(1 << 62)) * F.col("buckets")))
    )
    sums = dealt.groupBy("source", "epoch", "bucket").agg(F.sum("tokens").alias("sum"))
    before = Window.partitionBy("source", "epoch").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "epoch", "bucket", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "epoch", "bucket").orderBy("order", "place").rowsBetween(Window.unboundedPreceding, -1)
    read = F.col("epoch") * F.col("total") + F.col("start") + F.col("within")
    return (
        dealt.withColumn("within", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(starts, ["source", "epoch", "bucket"])
        .withColumn("done", read / (F.col("total") * F.col("passes")))  # how far the source has got, 0 to 1
        .where("done < 1")
        .select("place", "epoch", F.least(F.floor(F.col("done") * blocks), F.lit(blocks - 1)).cast("int").alias("block"),
                F.xxhash64(F.lit(seed + 1), "epoch", "place").alias("position"))
    )


def mixing_plan(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Where each document comes in the mix: ``doc_id, source, size, epoch,
    block, position``, one row for each time that it is read.  ``size`` is its
    number of tokens, the end id included."""
    return mix(docs.select("doc_id", "source", token_count(tokenizer).alias("size")), F.col("size"), **options)


def mixed_documents(docs: DataFrame, tokenizer: str, place: Column | None = None, **options) -> DataFrame:
    """The documents of the mix, repeated as often as they are read; readers
    that need its order take it from :func:`mixing_plan`.  With a ``place``
    (:func:`common.with_places`) no copy of the texts is stored."""
    return _in_mix(docs, token_count(tokenizer), "source", place, **options).select(*[F.col(f"doc.`{c}`") for c in docs.columns])
