import re
from collections import Counter, defaultdict

from odd_texts import prose
from pyspark.sql import functions as F

from parcelhouse.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, least, top):
    """The report from plain counters over all documents."""
    documents, occurrences = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        occurrences[lang or "", source or ""].update(terms)
    out = []
    for lang in documents:
        kept = {t for t, n in documents[lang].items() if n >= least}
        count = {s: Counter({t: n for t, n in c.items() if t in kept}) for (at, s), c in occurrences.items() if at == lang}
        whole = sum(count.values(), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 2) // (c.total() + 2 * len(kept))
        apart = lambda a, b, t: (share(a, t) - share(b, t)) ** 2 // (share(a, t) + share(b, t))
        for source, own in count.items():
            pairs = [(sum(apart(own, other, t) for t in kept), s) for s, other in count.items() if s != source]
            terms = [(apart(own, whole, t), t) for t in own if share(own, t) > share(whole, t)]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def check(docs, least, top=10):
    got = sorted(tuple(r) for r in divergence.divergence_report(docs, least, top).collect())
    assert got == brute_force(docs.select("lang", "source", "text").collect(), least, top)
    return got


def test_equals_brute_force(docs):
    assert check(docs, 2)


def test_blocks_and_ties(spark, monkeypatch):
    """Sources that share words in other cases and with marks, over many small blocks."""
    rows = [(f"{prose(i, 40)} The, the-THE (fox) fox. word{i % 7} ÉTÉ\u00a0x\x85y", "en" if i % 3 else None, f"s{i % 5}") for i in range(90)]
    rows += [("only one", "de", "alone"), ("", "xx", "a"), (None, "xx", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(7)
    assert {r[2] for r in check(docs, 10, 3)} == {"pair", "term"}
    assert check(docs, 1000)  # no term is left, yet all sources are compared


def test_each_chunk_is_cut_once_and_joined_back(docs):
    blocks = divergence.count_chunks(docs)
    pairs = {(r["block"], r["code"], bytes(r["term"])) for r in divergence.chunk_terms(blocks).collect()}
    expected = {(r["block"], i, t) for r in blocks.collect() for i, c in enumerate(r["chunks"]) for t in divergence.terms_of(bytes(c))}
    assert pairs == expected


def test_shares_of_huge_counts_are_exact(spark):
    import numpy as np

    counts, total, terms = [0, 5, 10**12, 3 * 10**15], 4 * 10**15, 1000
    expected = [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]
    assert divergence.shares(np.array(counts), np.array(total + 2 * terms)).tolist() == expected
    rows = spark.createDataFrame([(c,) for c in counts], "c long")
    assert [r[0] for r in rows.select(divergence.share(F.col("c"), F.lit(total), F.lit(terms))).collect()] == expected


def test_no_documents(no_docs):
    assert divergence.divergence_report(no_docs).count() == 0
