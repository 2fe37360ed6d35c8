"""Exact k-means over whole-number vectors, with heap-ordered bounds.

Vectors lie in blocks.  In a block every cluster keeps a heap of its members
by gap: how much nearer their centroid is than the next one.  When centroids
move, gaps shrink by no more than the drift, which is added up once per
cluster instead of being taken from every gap.  Only members whose gap is
used up are popped and compared with all centroids again; the others cannot
have changed cluster.  Sums change by the vectors that moved.

Whole numbers keep every sum and distance exact, so results do not depend on
how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import store

BLOCK = 4096
#: Squared distances of vectors within these bounds fit 64 bits.
LARGEST = 1 << 27
_STATE = "ids binary, points binary, gaps binary, rows binary, sizes binary, moved binary"
_NAMES = [field.split()[0] for field in _STATE.split(", ")]


def whole_vector(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors of another
    size, with null or non-finite components, or beyond ``LARGEST``."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False)))
    return F.when((F.size(vector) == size) & fits, scaled)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points from all centroids."""
    if not len(points) or max(np.abs(points).max(), np.abs(centroids).max()) ** 2 * points.shape[1] < 1 << 51:
        points, centroids = points.astype(float), centroids.astype(float)  # whole numbers below 2^53
        cross = points @ centroids.T
        return ((points ** 2).sum(axis=1)[:, None] - 2 * cross + (centroids ** 2).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Some vectors and, for each cluster, the heap of its members' gaps."""

    def __init__(self, row: dict, centroids: np.ndarray):
        k, size = centroids.shape
        self.ids, self.centroids = row["ids"], centroids
        self.points = np.frombuffer(row["points"], "<i4").reshape(-1, size).astype(np.int64)
        gaps, rows = np.frombuffer(row["gaps"], "<f8").tolist(), np.frombuffer(row["rows"], "<i4").tolist()
        ends = np.cumsum(np.frombuffer(row["sizes"], "<i4")).tolist() or [0] * k
        self.heaps = [list(zip(gaps[a:b], rows[a:b], strict=True)) for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def assign(self, drift: np.ndarray) -> np.ndarray:
        """Bring all members to their nearest centroid; ``drift`` is each
        cluster's accumulated drift.  Returns how the number of members
        (first column) and the sums of the clusters change."""
        moved = np.zeros((len(self.heaps), 1 + self.points.shape[1]), np.int64)
        rows, was = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                rows.append(heappop(heap)[1])
                was.append(cluster)
        if not any(self.heaps) and not rows:  # no vector has been assigned yet
            rows = range(len(self.points))
        if len(rows):
            at = np.array(rows)
            distance = squared_distances(self.points[at], self.centroids)
            nearest = distance.argmin(axis=1)  # the first of equals
            best = np.sqrt(distance[np.arange(len(at)), nearest])
            distance[np.arange(len(at)), nearest] = np.iinfo(np.int64).max
            second = np.sqrt(distance.min(axis=1))
            slack = 1e-9 * (1 + best + second)  # more than rounding can add
            for cluster, gap, row in zip(nearest.tolist(), (second - best - slack + drift[nearest]).tolist(), at.tolist(), strict=True):
                if was:
                    heappush(self.heaps[cluster], (gap, row))
                else:
                    self.heaps[cluster].append((gap, row))
            if not was:
                for heap in self.heaps:
                    heapify(heap)
            change = np.column_stack([np.ones(len(at), np.int64), self.points[at]])
            np.add.at(moved, nearest, change)
            if was:
                np.subtract.at(moved, np.array(was), change)
        return moved

    def clusters(self) -> np.ndarray:
        out = np.empty(len(self.points), np.int64)
        for cluster, heap in enumerate(self.heaps):
            out[[row for _, row in heap]] = cluster
        return out

    def row(self, moved: np.ndarray) -> dict:
        return {
            "ids": self.ids, "points": self.points.astype("<i4").tobytes(),
            "gaps": np.array([g for h in self.heaps for g, _ in h], "<f8").tobytes(),
            "rows": np.array([r for h in self.heaps for _, r in h], "<i4").tobytes(),
            "sizes": np.array([len(h) for h in self.heaps], "<i4").tobytes(), "moved": moved.astype("<i8").tobytes(),
        }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, pa.binary()) for name in _NAMES]))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks of ``BLOCK``, none assigned yet."""
    def gather(batches):
        ids, points = [], []
        def block():
            return _batch([{"ids": np.concatenate(ids).tobytes(), "points": np.concatenate(points).astype("<i4").tobytes(),
                            "gaps": b"", "rows": b"", "sizes": b"", "moved": b""}])
        for batch in batches:
            size = len(batch.column(1).flatten()) // max(1, len(batch))
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                ids.append(part.column(0).to_numpy().astype("<i8"))
                points.append(part.column(1).flatten().to_numpy().reshape(-1, size))
                if sum(map(len, ids)) >= BLOCK:
                    yield block()
                    ids, points = [], []
        if ids:
            yield block()

    return vectors.select("vec_id", "point").mapInArrow(gather, _STATE)


def _changes(state: DataFrame, k: int, width: int) -> np.ndarray:
    """What all blocks changed: one row per cluster and column from each task."""
    def add(batches):
        total = np.zeros(k * width, np.int64)
        for batch in batches:
            for moved in batch.column(0):
                total += np.frombuffer(moved.as_buffer(), "<i8")
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    out = np.zeros(k * width, np.int64)
    for r in state.select("moved").mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out.reshape(k, width)


def cluster_vectors(table: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors are taken as whole numbers (:func:`whole_vector`); those that this
    leaves null and rows without an id take no part.  The first centroids are
    the vectors with the smallest SHA-256 of ``seed:vec_id``; with fewer than
    ``k`` vectors there are fewer clusters.  After each of ``rounds``
    assignments centroids move to the floor of their members' mean; one more
    assignment follows.  Ties go to the smaller cluster.  ``distance`` is
    squared, inertias are its sums over the cluster and over all vectors, and
    ``centroid_sha256`` hashes the centroid's components, joined by commas.
    A repeated id stands for as many vectors as it has rows.
    """
    vectors = table.where("vec_id is not null").select("vec_id", whole_vector(F.col("embedding"), size, scale).alias("point")).where("point is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = np.array([r[0] for r in vectors.orderBy(order, "point").limit(k).select("point").collect()], np.int64)
    shape = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return table.sparkSession.createDataFrame([], f"{shape}, cluster_inertia long, inertia long, centroid_sha256 string")

    def assigned(centroids: np.ndarray, drift: np.ndarray):
        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block(row, centroids)
                    moved = block.assign(drift)
                    yield _batch([block.row(moved)])
        return run

    state, drift = store(_blocks(vectors), "vector-blocks"), np.zeros(len(centroids))
    sums = np.zeros((len(centroids), 1 + size), np.int64)
    for _ in range(rounds):
        state = store(state.mapInArrow(assigned(centroids, drift), _STATE), "vector-clusters")
        sums += _changes(state, *sums.shape)
        used = sums[:, 0] > 0
        new = centroids.copy()
        new[used] = sums[used, 1:] // sums[used, :1]
        step = np.sqrt(((new - centroids) ** 2).sum(axis=1)) * (1 + 1e-12)
        # A gap shrinks by the drift of its own centroid and of the fastest other one.
        others = np.array([np.delete(step, i).max(initial=0) for i in range(len(step))])
        centroids, drift = new, drift + step + others

    def last(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, centroids)
                block.assign(drift)
                cluster = block.clusters()
                distance = ((block.points - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(block.ids, "<i8")), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    found = store(state.mapInArrow(last, shape), "vector-distances")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # at most k rows
    about = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, n in inertia.items()]
    clusters = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
