"""Nearest vectors by inner product: inverted lists with an adaptive scan.

Equal vectors form one class, so copies are compared once.  Classes are
dealt to lists by k-means on a bounded sample; a query looks at the lists
whose centres suit it best.  The best list is scored in full and gives each
query a product to beat.  In the other lists, vectors are rotated at random
and read in blocks of columns: after each block a hypothesis test on the
partial inner product abandons candidates that will hardly beat it.  What
survives is scored exactly on the original vectors.

How many lists a query looks at is measured: on the sample, the lists must
hold ``RECALL`` of the true neighbours.  Vectors without any clusters need
about 60% of all lists, clustered ones far fewer.

Candidates and queries of a list are split into blocks of bounded size, and
each pair of blocks is searched in its own group of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.common import store

SAMPLE_ROWS = 20_000
LIST_BLOCK = 20_000
QUERY_BLOCK = 20_000
RECALL = 0.96
COLUMNS = 16
#: Pairs compared at a time; bounds the working memory of a task.
PAIRS = 2_000_000


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centres(sample: np.ndarray, lists: int, seed: int = 5, passes: int = 8) -> np.ndarray:
    """Spherical k-means: unit centres of about equal directions."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    found = unit[rng.choice(len(unit), min(lists, len(unit)), replace=False)]
    for _ in range(passes):
        nearest = np.argmax(unit @ found.T, axis=1)
        total = np.zeros_like(found)
        np.add.at(total, nearest, unit)
        norms = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(norms > 0, total / np.where(norms > 0, norms, 1), found)
    return found


def rotation(size: int, seed: int = 5) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, beat: np.ndarray, turn: np.ndarray, sure: float = 3.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs ``(query, row, inner product)`` whose product reaches ``beat``.

    After each block of columns the unseen part of a product is about normal
    with deviation |q||x| / sqrt(columns left); a pair is abandoned when even
    ``sure`` deviations would not lift it to the query's product to beat.
    """
    size = rows.shape[1]
    x, q = rows @ turn, queries @ turn
    cuts = [*range(0, size, COLUMNS), size]
    beat = beat - 1e-9 * np.where(np.isfinite(beat), np.abs(beat), 0)  # ties must survive rounding
    rest = lambda a, c: np.sqrt(np.maximum(0, (a[:, c:] ** 2).sum(axis=1)))
    partial = q[:, :cuts[1]] @ x[:, :cuts[1]].T
    reach = sure / np.sqrt(max(1, size - cuts[1]))
    of, at = np.nonzero(partial + reach * np.outer(rest(q, cuts[1]), rest(x, cuts[1])) >= beat[:, None])
    partial = partial[of, at]
    for start, end in zip(cuts[1:], cuts[2:], strict=False):
        partial = partial + np.einsum("ij,ij->i", q[of, start:end], x[at, start:end])
        if end < size:
            good = partial + sure / np.sqrt(size - end) * rest(q, end)[of] * rest(x, end)[at] >= beat[of]
            of, at, partial = of[good], at[good], partial[good]
    exact = np.einsum("ij,ij->i", queries[of], rows[at])
    good = exact >= beat[of]
    return of[good], at[good], exact[good]


def lists_needed(sample: np.ndarray, middle: np.ndarray, k: int, recall: float = RECALL, queries: int = 500) -> int:
    """How many lists hold the share ``recall`` of true neighbours, as
    measured for the first ``queries`` vectors of the sample against all of it."""
    asks = sample[:queries]
    products = asks @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1, kind="stable")[:, :min(k, len(sample) - 1)]
    if not near.size:
        return len(middle)
    turn = np.argsort(np.argsort(-(asks @ middle.T), axis=1, kind="stable"), axis=1)
    home = np.argmax(sample @ middle.T, axis=1)
    return int(np.quantile(np.take_along_axis(turn, home[near], axis=1), recall, method="higher")) + 1


def best_pairs(of: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` largest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, of))
    starts = np.flatnonzero(np.diff(of[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    return order[place < k]


def nearest_vectors(table: DataFrame, every: int = 20, k: int = 20, share: float | None = None, lists: int | None = None) -> DataFrame:
    """The ``k`` nearest rows of each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller id.
    ``table`` has ``vec_id`` and ``embedding``; unusable vectors, null ids and
    vectors whose length differs from the most frequent one take no part.
    A repeated id is left out of its own result in all its rows.  ``share`` is
    the part of all lists to look at, if it is not to be measured.
    """
    rows = table.where("vec_id is not null").where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    size = rows.agg(F.mode(F.size("embedding"))).first()[0]
    shape = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return table.sparkSession.createDataFrame([], shape)
    rows = rows.where(F.size("embedding") == size)

    # Classes of equal vectors; a result can hold no more than k members of
    # one class beside the query itself.
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.distinct().withColumn("no", F.row_number().over(by_id)).where(F.col("no") <= k + 1)
    classes = store(
        few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
        .orderBy(F.col("members")[0], "embedding")  # of equally near classes, smaller numbers have smaller ids
        .withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    asked = rows.where(F.col("vec_id") % every == 0).select("vec_id", "embedding").distinct()
    asked = store(asked.join(classes.select("class", "embedding"), "embedding").select("vec_id", "class"), "vector-queries")

    n = classes.count()
    sample = np.array([r[0] for r in classes.orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).select("embedding").collect()])
    middle = centres(sample, lists or max(1, min(4096, int(n ** 0.5) // 2)))
    probes = lists_needed(sample, middle, k) if share is None else max(1, math.ceil(share * len(middle)))
    turn = rotation(size)

    def deal(count: int):
        @F.pandas_udf("array<int>")
        def run(vectors: pd.Series) -> pd.Series:
            suits = np.stack(vectors.to_numpy()) @ middle.T
            return pd.Series(list(np.argsort(-suits, axis=1, kind="stable")[:, :count].astype(np.int32)))
        return run

    dealt = store(classes.select("class", "embedding", deal(1)("embedding")[0].alias("list")), "vector-lists")
    blocks = dealt.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / LIST_BLOCK).cast("int").alias("blocks"))  # at most one row per list
    asking = asked.select("class").distinct()
    parts = -(-asking.count() // QUERY_BLOCK)
    candidates = dealt.join(F.broadcast(blocks), "list").select(
        "list", F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part"),
        "class", "embedding", F.lit(None).cast("double").alias("beat"))
    probing = (
        classes.join(asking, "class", "left_semi")
        .select("class", "embedding", F.posexplode(deal(probes)("embedding")).alias("turn", "list"))
        .join(F.broadcast(blocks), "list")
        .select("turn", "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                F.pmod(F.xxhash64("class"), F.lit(max(parts, 1))).cast("int").alias("part"), "class", "embedding")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks, there = group[group["beat"].notna()], group[group["beat"].isna()]
        found = [pd.DataFrame({"class": np.array([], np.int64), "near": np.array([], np.int64), "score": np.array([], float)})]
        if len(there) and len(asks):
            rows, ids = np.stack(there["embedding"].to_numpy()), there["class"].to_numpy()
            for first in range(0, len(asks), step := max(1, PAIRS // len(there))):
                part = asks.iloc[first:first + step]
                of, at, scores = adaptive_scan(np.stack(part["embedding"].to_numpy()), rows, part["beat"].to_numpy(), turn)
                best = best_pairs(of, ids[at], scores, k + 1)
                found.append(pd.DataFrame({"class": part["class"].to_numpy()[of[best]], "near": ids[at[best]], "score": scores[best]}))
        return pd.concat(found)

    def look(asking: DataFrame) -> DataFrame:
        asking = asking.select("list", "block", "part", "class", "embedding", "beat")
        return candidates.unionByName(asking).groupBy("list", "block", "part").applyInPandas(search, "class long, near long, score double")

    home = store(look(probing.where("turn = 0").withColumn("beat", F.lit(float("-inf")))), "vector-home")
    tops = home.withColumn("no", F.row_number().over(Window.partitionBy("class").orderBy(F.desc("score")))).where(F.col("no") == k + 1)
    others = probing.where("turn > 0").join(tops.select("class", F.col("score").alias("beat")), "class", "left").fillna(float("-inf"), "beat")
    near = home.unionByName(look(others))
    members = classes.select(F.col("class").alias("near"), "members")
    order = [F.desc("score"), F.asc("vec_id")]
    ranked = (
        near.withColumn("no", F.row_number().over(Window.partitionBy("class").orderBy(F.desc("score"), "near"))).where(F.col("no") <= k + 1)
        .join(members, "near").select("class", "score", F.explode("members").alias("vec_id"))
        .withColumn("no", F.row_number().over(Window.partitionBy("class").orderBy(*order))).where(F.col("no") <= k + 1)
        .groupBy("class").agg(F.sort_array(F.collect_list(F.struct("no", "vec_id", "score"))).alias("best"))
    )
    result = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.withColumnRenamed("vec_id", "query_id").join(ranked, "class")
        .select("query_id", F.posexplode(result).alias("rank", "near"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), F.col("near.score").alias("score"))
    )
