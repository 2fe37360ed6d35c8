import re

import numpy as np
import pytest
import xxhash
from odd_texts import prose
from pyspark.sql import functions as F

from parcelhouse.llm import simhash
from parcelhouse.llm.components import connected_components


def slow_simhash(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "\x1ca\x85b c d e É É", prose(3, 500)])
def test_simhash_of_a_text(text):
    assert simhash.simhash(text) == slow_simhash(text)


def groups_of(values, radius):
    group = {v: v for v in values}

    def top(v):
        return v if group[v] == v else top(group[v])

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {v: top(v) for v in values}


def test_components_match_all_pairs(spark, docs):
    rng = np.random.default_rng(4)
    values = [int(v) for v in rng.integers(0, 1 << 63, 40)]
    for v in list(values):
        for _ in range(6):  # chains of small changes
            v ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
            values.append(v)
    values = sorted(set(values))
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    roots = {r["node"] & (1 << 64) - 1: r["root"] for r in connected_components(simhash.near_links(prints, 2)).collect()}
    expected = groups_of(values, 2)
    for a in values:
        for b in values:
            assert (expected[a] == expected[b]) == (roots.get(a, a) == roots.get(b, b))


def test_groups_of_odd_documents(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    texts = [(r["doc_id"], slow_simhash(r["text"] or "")) for r in docs.collect()]
    assert sorted((str(r["doc_id"]), r["fingerprint"]) for r in rows) == sorted((str(i), f"{f:016x}") for i, f in texts)
    groups = groups_of({f for _, f in texts}, 2)
    least = {}
    for i, f in texts:
        if i is not None:
            least[groups[f]] = min(i, least.get(groups[f], i))
    assert all(r["component_id"] == least.get(groups[int(r["fingerprint"], 16)]) for r in rows)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups.values()))
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    assert simhash.keep_first(named).count() == kept.count()
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_first(no_docs).count() == 0
