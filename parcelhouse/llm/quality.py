"""Text quality by a sparse ensemble of rules.

1. Every text gets statistics: shares of capitals, marks, digits, repeated
   words and lines, word lengths and so on.
2. Shallow trees are grown on labelled rows; every path from a root is a
   conjunctive rule over the statistics.
3. A logistic regression with a lasso penalty weighs the rules and drops
   most of them.
4. The rules that stay are compiled into one Spark column expression.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import own_name, store, text_or_empty

STATISTICS = (
    "log_bytes", "upper", "lower", "high", "digit", "blank", "mark", "pipe", "bang", "odd_mark", "comma_stop",
    "word_bytes", "long_words", "distinct_words", "top_word", "same_as_last", "distinct_lines", "line_bytes",
)
SAMPLE_ROWS = 20_000

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, at most?, threshold)


def text_statistics(text: str) -> list[float]:
    """The numbers in ``STATISTICS`` for one whole text; all 0 if it is empty."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(data)
    per = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / n
    marks = per[33:48].sum() + per[58:65].sum() + per[91:97].sum() + per[123:127].sum()
    usual = per[[39, 44, 45, 46]].sum()
    counts = Counter(words)
    lines = data.split(b"\n")
    return [
        float(np.log1p(n)), per[65:91].sum(), per[97:123].sum(), per[128:].sum(), per[48:58].sum(), per[[9, 10, 13, 32]].sum(),
        marks, per[124], per[33], marks - usual, per[[44, 46]].sum(),
        (n - len(words)) / len(words), sum(len(w) > 20 for w in counts) / len(counts), len(counts) / len(words),
        counts.most_common(1)[0][1] / len(words), sum(map(bytes.__eq__, words, words[1:])) / len(words),
        len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
    ]


def statistics_of(text: Column) -> Column:
    """An array of doubles in the order of ``STATISTICS``."""
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return run(text)


# ---------------------------------------------------------------- rules

def tree_rules(root) -> set[Rule]:
    """Every path from the root of a fitted tree, as a conjunction."""
    found, waiting = set(), [(root, ())]
    while waiting:
        node, path = waiting.pop()
        if path:
            tight: dict[tuple[int, bool], float] = {}
            for statistic, at_most, bound in path:
                key = (statistic, at_most)
                tight[key] = bound if key not in tight else (min if at_most else max)(tight[key], bound)
            found.add(tuple(sorted((k, m, round(b, 6)) for (k, m), b in tight.items())))
        if node.subtreeDepth():
            split = node.split()
            for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
                waiting.append((child, (*path, (split.featureIndex(), at_most, split.threshold()))))
    return found


def holds(rule: Rule, statistics: Column) -> Column:
    """A rule as a 0/1 column."""
    condition = F.lit(True)
    for statistic, at_most, bound in rule:
        value = statistics[statistic]
        condition = condition & (value <= bound if at_most else value > bound)
    return condition.cast("double")


class RuleEnsemble:
    """Weighted rules: ``score`` is the chance of label 1."""

    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.lit(weight) * holds(rule, statistics)
        return 1 / (1 + F.exp(-total))

    def __str__(self):
        says = lambda r: " and ".join(f"{STATISTICS[k]} {'<=' if m else '>'} {b:g}" for k, m, b in r)
        return "\n".join(f"{w:+.3f}  {says(r)}" for r, w in sorted(self.weights.items(), key=lambda x: -abs(x[1])))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit rules on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id, label`` (0 or 1); the rows with the smallest
    hashes of their id are the sample.  Null labels and ids are left out.
    Without both labels in the sample every text gets the same score: the
    sample's mean, or 0.5 for an empty one.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    )
    sample = store(
        docs.select("doc_id", "text").join(F.broadcast(store(chosen, "quality-labels")), "doc_id")
        .select("label", statistics_of(text_or_empty()).alias("statistics")), "quality-sample").coalesce(4).cache()
    try:
        n, ones = sample.agg(F.count("label"), F.sum("label")).first()
        if not n or ones in (0, n):
            mean = min(0.999, max(0.001, ones / n)) if n else 0.5
            return RuleEnsemble(float(np.log(mean / (1 - mean))), {})
        vectors = sample.select("label", array_to_vector("statistics").alias("features"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=11, featureSubsetStrategy="onethird").fit(vectors)
        rules = sorted(set().union(*(tree_rules(t._java_obj.rootNode()) for t in forest.trees)))
        marks = sample.select("label", array_to_vector(F.array(*[holds(r, F.col("statistics")) for r in rules])).alias("features"))
        marks = store(marks.select("label", "features"), "quality-rules").coalesce(4).cache()
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(marks)
        marks.unpersist()
        weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if abs(w) > 1e-6}
        return RuleEnsemble(float(lasso.intercept), weights)
    finally:
        sample.unpersist()


def held_out(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """True for the ids kept out of training."""
    return F.coalesce(F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **options) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; the model
    learns only from labelled rows that are not held out."""
    model = fit(docs, labels.where(~held_out()), **options)
    scored = docs.select("doc_id", held_out().alias("held_out"), statistics_of(text_or_empty()).alias("statistics"))
    return scored.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **options) -> DataFrame:
    """The documents whose score reaches ``threshold``, columns unchanged."""
    model, column = fit(docs, labels, **options), own_name(docs, "_statistics")
    return docs.withColumn(column, statistics_of(text_or_empty())).where(model.score(F.col(column)) >= threshold).drop(column)
