import hashlib
import math

import numpy as np
import pytest

from parcelhouse.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"


def brute_force(rows, k, rounds, size):
    """Lloyd's rounds with every distance computed."""
    kept = [(r[0], [math.floor(256 * x) for x in r[1]]) for r in rows
            if r[0] is not None and r[1] is not None and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    points = np.array([v[1] for v in kept])
    centroids = points[:k].copy()
    distances = lambda: ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for c in set(nearest.tolist()):
            members = points[nearest == c]
            centroids[c] = members.sum(axis=0) // len(members)
    nearest, least = distances().argmin(axis=1), distances().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((v[0], c, d, int(least[nearest == c].sum()), int(least.sum()), digest[c])
                  for v, c, d in zip(kept, nearest.tolist(), least.tolist(), strict=True))


@pytest.mark.parametrize("grid", [True, False])
def test_equals_brute_force(spark, monkeypatch, grid):
    """A coarse grid gives many ties, copies and empty clusters."""
    random = np.random.default_rng(3)
    vectors = random.integers(-2, 3, (700, 4)) / 2 if grid else random.normal(size=(700, 4)) + random.integers(0, 6, (700, 1))
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(700, None, "x", 0), (701, [1.0, None, 0.0, 0.0], "x", 0), (702, [float("nan")] * 4, "x", 0), (703, [float("inf")] * 4, "x", 0),
             (704, [1.0], "x", 0), (705, [], "x", 0), (5, [0.5, 0.5, 0.5, 0.5], "x", 0), (None, [0.0] * 4, "x", 0), rows[9]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = sorted(tuple(r) for r in clustering.cluster_vectors(table, k=30, rounds=6, size=4).collect())
    assert got == brute_force(rows, 30, 6, 4)


def test_only_members_whose_gap_is_used_up_are_compared_again(monkeypatch):
    """Two far groups and a small move: nothing is popped."""
    points = np.array([[0, 0], [2, 0], [1000, 0], [1002, 0]])
    state = {"ids": b"", "points": points.astype("<i4").tobytes(), "gaps": b"", "rows": b"", "sizes": b"", "moved": b""}
    block = clustering.Block(state, points[[0, 2]])
    moved = block.assign(np.zeros(2))
    assert moved.tolist() == [[2, 2, 0], [2, 2002, 0]]
    again = clustering.Block(block.row(moved), np.array([[1, 0], [1001, 0]]))
    monkeypatch.setattr(clustering, "squared_distances", lambda *_: pytest.fail("no distance is needed"))
    assert not again.assign(np.array([2.0, 2.0])).any()
    assert again.clusters().tolist() == [0, 0, 1, 1]


def test_distances_are_exact_for_large_numbers():
    points = np.array([[1 << 26, -(1 << 26)], [3, 4]])
    assert clustering.squared_distances(points, np.array([[0, 0], [1 - (1 << 26), 1]])).tolist() == [
        [1 << 53, (2**27 - 1) ** 2 + (2**26 + 1) ** 2], [25, (2**26 + 2) ** 2 + 9]]


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "x", 0)], SCHEMA)
    assert [tuple(r)[:5] for r in clustering.cluster_vectors(one, size=2).collect()] == [(1, 0, 0, 0, 0)]
    assert clustering.cluster_vectors(one.where("false"), size=2).count() == 0
