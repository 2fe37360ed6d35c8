"""Packing documents into fixed-length training sequences.

Only the lengths of pieces matter to a packing, so the search works on the
histogram of lengths: at most ``capacity`` counts, however many documents
there are.  A bin (sequence) is a pattern of lengths with the number of
times it is used.  A grouping genetic algorithm looks for few, full bins:

* crossover injects whole well-filled bins of one parent into the other,
  drops the receiver's bins that would use a piece twice, and best-fits the
  displaced pieces;
* islands (one Spark group each) evolve their own population and pass
  their best packing to the next island between epochs.

Spark then places every piece by its number within its length, so neither
the driver nor a single task sees the documents.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.common import store
from parcelhouse.llm.tokens import text_encoder

CAPACITY = 1024
END_ID = 2

Packing = list[tuple[dict[int, int], int]]  # (copies by length, times used)


# ---------------------------------------------------------------- pieces

def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut where longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned
    32-bit).  Every document ends with ``end_id``; null text counts as
    empty, so it is the end id alone.  Of a long document the first piece
    takes the remainder and all others are full.
    """
    def cut(batches):
        encoder, end = text_encoder(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                n, at, piece = len(ids) // 4, 0, 0
                while at < n:
                    size = (n - at - 1) % capacity + 1 if at == 0 else capacity
                    rows.append((doc_id, piece, at, size, ids[4 * at:4 * (at + size)]))
                    at, piece = at + size, piece + 1
            columns = list(zip(*rows, strict=True)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


# ---------------------------------------------------------------- search

def best_fit(counts: np.ndarray, capacity: int, rng: np.random.Generator | None = None) -> Packing:
    """Pack a histogram of lengths: open a bin with the longest piece left,
    close its gap with one piece or a pair that fits exactly, else with the
    longest that fits, and use the pattern while its pieces last."""
    left, out = counts.copy(), []
    while True:
        there = np.flatnonzero(left)
        if not len(there):
            return out
        longest = int(there[-1])
        pattern, gap = {longest: 1}, capacity - longest
        left[longest] -= 1
        while gap:
            if left[gap]:
                chosen = [gap]
            else:
                short = np.arange(1, (gap + 1) // 2)
                pairs = short[(left[short] > 0) & (left[gap - short] > 0)]
                if len(pairs):
                    a = int(pairs[-1] if rng is None else pairs[rng.integers(len(pairs))])
                    chosen = [a, gap - a]
                else:
                    fitting = np.flatnonzero(left[:gap])
                    if not len(fitting):
                        break
                    chosen = [int(fitting[-1] if rng is None else fitting[-1 - rng.integers(min(3, len(fitting)))])]
            for length in chosen:
                left[length] -= 1
                pattern[length] = pattern.get(length, 0) + 1
                gap -= length
        more = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * more
        out.append((pattern, more + 1))


def bins_used(packing: Packing) -> int:
    return sum(times for _, times in packing)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones (mean squared fill)."""
    squares = sum(times * (sum(k * n for k, n in p.items()) / capacity) ** 2 for p, times in packing)
    return -bins_used(packing), squares / max(1, bins_used(packing))


def crossover(giver: Packing, taker: Packing, counts: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """Inject a random half of the giver's fullest bins, keep what the rest
    of the taker's bins still find pieces for, and best-fit what is left."""
    fill = lambda p: sum(k * n for k, n in p.items())
    full = sorted(giver, key=lambda b: -fill(b[0]))[: max(1, len(giver) * 3 // 4)]
    injected = [b for b in full if rng.random() < 0.5]
    left, child = counts.copy(), []
    for pattern, times in injected + sorted(taker, key=lambda b: -fill(b[0])):
        if len(child) >= len(injected) and fill(pattern) < capacity:
            break  # bins that are not full are packed anew
        fits = min(times, *(int(left[length]) // n for length, n in pattern.items()))
        if fits:
            for length, n in pattern.items():
                left[length] -= n * fits
            child.append((pattern, fits))
    return child + best_fit(left, capacity, rng)


def search(df: DataFrame, lengths: dict[int, int], capacity: int, islands: int = 6, epochs: int = 3, population: int = 4, children: int = 2, seed: int = 7) -> Packing:
    """The best packing of a histogram that the islands find.

    Each epoch is one grouped job over the islands; the packings it hands
    on are a few patterns per length, whatever the number of documents.
    """
    if not lengths:
        return []
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    least = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
    dump = lambda p: json.dumps([[list(b.items()), times] for b, times in p])
    load = lambda s: [(dict(map(tuple, b)), times) for b, times in json.loads(s)]

    def evolve(epoch: int):
        def step(group: pd.DataFrame) -> pd.DataFrame:
            island = int(group["island"].iloc[0])
            rng = np.random.default_rng([seed, epoch, island])
            members = [load(p) for p in sorted(group["packing"]) if p]
            while len(members) < population:
                members.append(best_fit(counts, capacity, rng if members or island else None))
            for _ in range(children):
                if min(map(bins_used, members)) == least:
                    break  # no packing has fewer bins
                a, b = rng.permutation(len(members))[:2]
                members.append(crossover(members[a], members[b], counts, capacity, rng))
            members = sorted(members, key=lambda m: fitness(m, capacity), reverse=True)[:population]
            rows = [(island, dump(m), *fitness(m, capacity)) for m in members]
            rows.append(((island + 1) % islands, *rows[0][1:]))  # the elite moves on
            return pd.DataFrame(rows, columns=["island", "packing", "fewest", "fill"])
        return step

    state = df.sparkSession.range(islands).select(F.col("id").alias("island"), F.lit("").alias("packing"))
    for epoch in range(epochs):
        state = state.groupBy("island").applyInPandas(evolve(epoch), "island long, packing string, fewest long, fill double")
    return load(state.orderBy(F.desc("fewest"), F.desc("fill"), "packing").first()["packing"])


# ---------------------------------------------------------------- placing

def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Any other columns pass through, but for earlier ones of these two names;
    pieces with a null or impossible length
    raise an error, and repeated rows are separate pieces.  Offsets are
    gapless from 0 in each sequence.
    """
    stored = store(pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("piece"), F.col(length).cast("long").alias("length"),
        F.monotonically_increasing_id().alias("row")), "pieces")
    lengths = {r[0]: r[1] for r in stored.groupBy("length").count().collect()}  # at most `capacity` rows
    if any(k is None or not 1 <= k <= capacity for k in lengths):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    packing = search(stored, lengths, capacity)

    slots, used, sequence = [], dict.fromkeys(lengths, 0), 0
    for pattern, times in packing:
        at = 0
        for size, copies in sorted(pattern.items(), reverse=True):
            slots.append((size, used[size], used[size] + copies * times, copies, sequence, at))
            used[size] += copies * times
            at += size * copies
        sequence += times
    plan = stored.sparkSession.createDataFrame(slots, "size long, from long, to long, copies long, sequence long, at long")

    # Number the pieces of each length: within a stored partition first, then
    # by the partitions before it, so a frequent length is nobody's single task.
    numbered = stored.withColumn("part", F.shiftright("row", 33))
    within = Window.partitionBy("length", "part").orderBy("row")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        numbered.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    ranked = (
        numbered.withColumn("rank", F.row_number().over(within).cast("long") - 1).join(starts, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("first"))
    )
    nth = F.col("rank") - F.col("from")
    return (
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
        .select(
            *[F.col(f"piece.`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")],
            (F.col("sequence") + F.call_function("div", nth, F.col("copies"))).alias("sequence_id"),
            (F.col("at") + F.col("length") * (nth % F.col("copies"))).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, capacity)
