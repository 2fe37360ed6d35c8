"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints collapse first.  Two different fingerprints within
``radius`` bits agree fully on all but ``radius`` of ``radius + PARTS``
bit fields, so every fingerprint goes to one shard for each choice of
``PARTS`` fields, and close ones meet in some shard.  A shard keeps its
fingerprints in a BK-tree: children are keyed by their integer Hamming
distance to the parent, and a search follows only the edges within the
radius of its own distance.

Shards are routed by a shuffle instead of broadcast, because their number
grows with the corpus.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import store, with_places
from parcelhouse.llm.components import connected_components

BITS = 64
PARTS = 3
SEED = 42
#: Shingles hashed at a time; bounds the working memory of a task.
CHUNK = 1 << 16
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without blanks, with A-Z in lower case; a text with fewer
    words than a shingle is one shingle, a text without words gives 0.  A bit
    is set if it is set in over half of the shingles' XXH64 values.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()  # at the six ASCII blanks
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    shingle = min(shingle, len(words))
    total = np.zeros(BITS, np.int64)
    first, last = starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), CHUNK):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(first[at:at + CHUNK], last[at:at + CHUNK], strict=True)], np.uint64)
        total += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(first)).tobytes(), "big")


class BKTree:
    """Fingerprints by Hamming distance to their parent."""

    def __init__(self, radius: int):
        self.radius, self.root = radius, None

    def add(self, value: int) -> list[int]:
        """Insert ``value``; return the earlier values within the radius."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, waiting, home = [], [self.root], self.root
        while waiting:
            node = waiting.pop()
            distance = (node[0] ^ value).bit_count()
            if distance <= self.radius:
                near.append(node[0])
            children = node[1]
            if len(children) <= 2 * self.radius + 1:
                waiting += [c for d, c in children.items() if -self.radius <= d - distance <= self.radius]
            else:
                waiting += [children[d] for d in range(distance - self.radius, distance + self.radius + 1) if d in children]
        while True:
            distance = (home[0] ^ value).bit_count()
            if distance not in home[1]:
                home[1][distance] = (value, {})
                return near
            home = home[1][distance]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all ``fingerprint`` values (signed 64-bit,
    distinct) within ``radius`` bits.  Inside a shard, values that are already
    connected get no second link, so links never outnumber shard entries."""
    fields = radius + PARTS
    bounds = [BITS * i // fields for i in range(fields + 1)]
    value = F.col("fingerprint")
    masks = [sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in kept) for kept in itertools.combinations(range(fields), PARTS)]
    keys = F.posexplode(F.array(*[value.bitwiseAND(F.lit(_signed(m)).cast("long")) for m in masks]))
    entries = prints.select("fingerprint", keys.alias("choice", "shard"))

    def search(batches):
        shard, values = None, []

        def links():
            if len(values) < 2:
                return
            tree, group = BKTree(radius), {}

            def top(v):
                while group[v] != v:
                    group[v] = group[group[v]]
                    v = group[v]
                return v

            for v in values:
                group[v] = v
                for other in tree.add(v):
                    mine, theirs = top(v), top(other)
                    if mine != theirs:
                        group[mine] = theirs
                        yield _signed(v), _signed(other)

        def whole():
            nonlocal shard, values
            for batch in batches:
                for key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if key[:2] != shard:
                        yield from links()
                        shard, values = key[:2], []
                    values.append(key[2] & (1 << 64) - 1)
            yield from links()

        found = whole()
        while part := list(itertools.islice(found, 100_000)):
            a, b = zip(*part, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (
        entries.repartition("choice", "shard").sortWithinPartitions("choice", "shard", "fingerprint")
        .select("choice", "shard", "fingerprint").mapInArrow(search, "a long, b long")
    )


def fingerprint_texts(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (signed 64-bit) to ``doc_id``; null text: 0."""
    def run(batches):
        for batch in batches:
            prints = [_signed(simhash(t.as_py() or "", shingle)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that can be reached.  Rows with
    a null id take part, but never give a component its id.
    """
    prints = store(fingerprint_texts(docs, shingle), "simhash")
    classes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-classes")
    roots = connected_components(near_links(classes.select("fingerprint"), radius))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = rooted.select("fingerprint", "root").join(smallest, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return prints.join(by_print, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 2, place: Column | None = None) -> DataFrame:
    """The documents without near-duplicates, columns unchanged: of each group
    the row with the smallest id stays, rows without an id last.  Rows that
    share an id go by ``place`` (:func:`common.with_places`)."""
    rows = with_places(docs, place, "dedup-input")
    key = F.struct(F.col("doc.doc_id").isNull().alias("none"), F.col("doc.doc_id").alias("id"), "place")
    found = near_duplicates(rows.select(key.alias("doc_id"), F.col("doc.text").alias("text")), shingle, radius)
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.place")
    return rows.join(first, "place", "left_semi").select("doc.*")
