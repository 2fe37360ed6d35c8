import hashlib
from collections import Counter

import numpy as np
import pytest
from odd_texts import prose

from parcelhouse.llm import repeats


def slow_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(d), int(gone.sum()), len(repeats.runs(gone)[0]), hashlib.sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g)).hexdigest()))
    return out


def passages():
    shared, other = prose(50, 70), prose(51, 45)
    texts = [prose(i, 40) + f" {i} " + (shared if i % 3 else other[:205]) + f" {i * i} " + prose(99 - i, 30) for i in range(40)]
    return [*texts, shared, shared, shared[5:], "x" * 900, "ab" * 150, "é" * 99 + "!", None, "", texts[0], texts[0] + "tail", "x" * 200, "x" * 199]


def test_removal_matches_all_windows(spark):
    texts = passages()
    rows = repeats.removal_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)).collect()
    got = [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert got == slow_removal(texts, repeats.LENGTH)


@pytest.mark.parametrize(("together", "deals"), [(1 << 20, 0), (1 << 17, 2), (100, 1)])
def test_repeats_do_not_depend_on_batches(monkeypatch, together, deals):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    monkeypatch.setattr(repeats, "DEALS", deals)
    strings = sorted({t.encode() for t in passages() if t and len(t) > 50})
    found = repeats.repeated_starts([dict.fromkeys(strings, 1)], 50)
    count = Counter(s[i:i + 50] for s in strings for i in range(len(s) - 49))
    for s in strings:
        assert found[s].tolist() == [count[s[i:i + 50]] > 1 for i in range(len(s) - 49)]


def test_suffix_order():
    texts = [b"banana and banana and", b"", b"ananas", b"nab", b"banana and ananas"]
    order, joined, starts = repeats.suffix_order(texts)
    ends = starts + [len(t) for t in texts]
    tails = [bytes(joined[i:e]) for i in order for s, e in zip(starts, ends, strict=True) if s <= i < e]
    assert len(tails) == sum(map(len, texts)) and tails == sorted(tails)


def test_odd_tables(docs, no_docs):
    assert repeats.removal_report(docs).count() == docs.count()
    assert repeats.removal_report(no_docs).count() == 0
