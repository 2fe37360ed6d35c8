import hashlib
from collections import Counter

import numpy as np
import pytest
from odd_texts import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelhouse.llm import mixing, quality, secrets, vectors

# Credentials made up for the tests.
KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2


def test_rules_learn_a_mark_of_bad_texts(spark, docs, no_docs):
    rows = [(i, prose(i, 40).replace(" ", "!! ") if i % 4 == 0 else prose(i, 40), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, label int")
    got = quality.score_documents(table.drop("label"), table.select("doc_id", "label")).join(table, "doc_id").where("held_out").collect()
    assert got and np.mean([r["predicted"] == r["label"] for r in got]) > 0.95
    nothing = table.select("doc_id", "label").where("false")
    assert {r["score"] for r in quality.score_documents(docs, nothing).collect()} == {0.5}
    assert quality.keep_good(docs, nothing).columns == docs.columns
    assert quality.keep_good(no_docs, nothing).count() == 0


@pytest.mark.parametrize(("text", "expected"), [
    ("", []), ("password: short", []), ("password: token: abcdefghijklmnop", []),
    ("my PassWord = 'abcdefghijkl'", [(3, 27, 0)]), (f"é {KEY}.", [(2, 22, 1)]), (f"x {HEX}g", [(2, 34, 2)]),
    (f"api_key={HEX}", [(0, 40, 0), (8, 40, 2)]), ("AKIASHORT", []),
])
def test_spans_of_a_text(text, expected):
    assert [s[:3] for s in secrets.find_spans(text)] == expected


@pytest.mark.parametrize("text", [
    "https://en.wikipedia.org/wiki/2024_United_States_presidential_election", "Mercedes-Benz-E-Class-W213-2020-AMG",
    "https://shop.example/Some-Product-Name-B08N5WRWNW/with-free-delivery", "getElementsByClassName2AndTagName",
])
def test_addresses_and_names_are_no_tokens(text):
    assert secrets.find_spans(text) == []


@pytest.mark.parametrize(("text", "token"), [  # made up for the test
    ("see qT7xK9mQ2zR7tW5yL1pN8vC4 here", "qT7xK9mQ2zR7tW5yL1pN8vC4"),
    ("ghp_16C7e42F292c6912E7710c838347Ae178B4a", "ghp_16C7e42F292c6912E7710c838347Ae178B4a"),
    ("https://host.example/services/aB3xK9mQ2zR7/tW5yL1pN8vC4/send", "aB3xK9mQ2zR7/tW5yL1pN8vC4"),
])
def test_tokens_that_read_like_chance_are_found(text, token):
    assert [(text[s:e], k) for s, e, k, _ in secrets.find_spans(text)] == [(token, 3)]


def test_owners_tell_examples_from_live_values(spark, docs, no_docs):
    rows = [(i, f"src{i}", f"copied {KEY} here") for i in range(6)] + [(9, "src1", f"token = {HEX} and {HEX}"), (10, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r["doc_id"]: r for r in secrets.secret_report(table).collect()}
    assert [got[i]["n_live"] for i in (0, 9, 10)] == [0, 3, 0]
    assert got[9]["base_sha256"] == hashlib.sha256(b"assign:0:40,hex:8:40,hex:45:77").hexdigest()
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(table).collect()}
    assert masked[9] == "[secret] and [secret]" and masked[0] == rows[0][2] and masked[10] is None
    assert secrets.mask_secrets(docs).count() == secrets.secret_report(docs).count() == docs.count()
    assert secrets.mask_secrets(no_docs).count() == 0


def test_nearest_vectors_are_mostly_exact(spark):
    rng = np.random.default_rng(8)
    table = rng.standard_normal((1500, 24)).astype(np.float32)
    table[700:] = table[700]  # about half of all rows are one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 24), (5060, [None, *[1.0] * 23]), (5080, [float("nan")] * 24), (None, [1.0] * 24), (5100, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in sorted(vectors.nearest_vectors(df).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = table.astype(float), 0
    assert sorted(found) == list(range(0, 1500, 20))
    for q, near in found.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        assert len(near) == 20 and all(abs(s - scores[v]) < 1e-9 for v, s in near)
        hits += len({v for v, _ in near} & set(best.tolist()))
    assert hits / (20 * len(found)) >= 0.9
    assert vectors.nearest_vectors(df.where("false")).count() == 0


@pytest.mark.parametrize("query_block", [3, 20_000])
def test_tied_vectors_come_by_id(spark, monkeypatch, query_block):
    """Vectors of zeros and ones have many equal products and copies; with all
    lists searched the result is exact."""
    monkeypatch.setattr(vectors, "QUERY_BLOCK", query_block)
    table = np.random.default_rng(4).integers(0, 2, (800, 8))
    table[:, 0] = 1
    rows = [(1599 - i, [float(x) for x in v]) for i, v in enumerate(table)] + [(20, [1.0] * 8), (20, [1.0] * 8)]
    found: dict = {}
    for r in vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    every = {i: np.array(v) for i, v in rows}
    assert sorted(found) == sorted(i for i in every if i % 20 == 0)
    for q, near in found.items():
        assert near == sorted(((i, float(v @ every[q])) for i, v in every.items() if i != q), key=lambda n: (-n[1], n[0]))[:20]


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((50, 32)) * 10
    grouped = centres[rng.integers(0, 50, 3000)] + rng.standard_normal((3000, 32))
    middle = vectors.centres(grouped, 30)
    assert vectors.lists_needed(grouped, middle, 20) <= 3
    spread = rng.standard_normal((3000, 32))
    assert vectors.lists_needed(spread, vectors.centres(spread, 30), 20) > 10


def test_ownership_equals_counting(spark):
    rng = np.random.default_rng(9)
    rows = [(int(d), None if o == 3 else f"o{o}", [{"start": 0, "end": 1, "kind": 0, "value": int(v)} for v in vs])
            for d, o, vs in zip(rng.integers(0, 40, 200), rng.integers(0, 6, 200), rng.integers(0, 9, (200, 2)), strict=True)]
    found = spark.createDataFrame(rows, "repository long, owner string, spans array<struct<start:int,end:int,kind:int,value:long>>")
    got = {r["value"]: (r["owners"], r["repositories"]) for r in secrets.ownership(found).collect()}
    pairs = {(s["value"], o, d) for d, o, spans in rows for s in spans}
    assert got == {v: (len({o for w, o, _ in pairs if w == v}), len([1 for w, _, _ in pairs if w == v])) for v in {p[0] for p in pairs}}


def test_many_repositories_make_an_example(spark):
    rows = [(i, "one", f"copied {KEY} here") for i in range(50)] + [(60, "one", f"token = {HEX}")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(table).collect()}
    assert masked[0] == rows[0][2] and masked[60] == "[secret]"


def test_exponent_meets_its_targets():
    tokens = {"a": 900, "b": 90, "c": 10}
    for most in (1.5, 3.0):
        assert max(mixing.passes(tokens, mixing.find_exponent(tokens, most)).values()) == pytest.approx(most)
    goal = 0.8
    assert mixing.entropy(mixing.weights(tokens, mixing.find_exponent(tokens, None, goal))) == pytest.approx(goal)
    assert mixing.find_exponent({"a": 5}, 2.0) == 0


def test_mix_keeps_all_rows_and_weights(spark, docs, no_docs, vocabulary):
    table = spark.range(3000).select("id", F.when(F.col("id") < 2700, "big").otherwise("small").alias("source"), F.lit(7).alias("epochs"))
    rows = mixing.mix(table, F.lit(10), most_passes=2.5, blocks=10).collect()
    times = Counter(r["id"] for r in rows)
    assert len(times) == 3000 and {times[i] for i in range(2700)} == {1}
    assert sum(times[i] for i in range(2700, 3000)) == pytest.approx(750, abs=1)
    small = Counter(r["block"] for r in rows if r["source"] == "small")
    assert all(abs(small[b] - 75) <= 1 for b in range(10))
    mixed = mixing.mixed_documents(docs, vocabulary)
    assert mixed.columns == docs.columns and mixed.count() >= docs.count()
    assert mixing.mixed_documents(no_docs, vocabulary).count() == 0


def test_sources_weigh_what_their_tokens_say(spark, vocabulary):
    spaced, unspaced = "one two three four", "\u6771\u4eac\u90fd\u306e\u5929\u6c17" * 200
    rows = [(i, "spaced", spaced) for i in range(40)] + [(i, "unspaced", unspaced) for i in range(40, 44)] + [(44, "spaced", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mixing_plan(table, vocabulary).collect()
    encoder = Tokenizer.from_file(vocabulary)
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for i, _, t in rows}
    times = Counter(r["doc_id"] for r in got)
    assert {times[i] for i in range(40, 44)} == {1}  # the larger source by far, though it has no blanks
    assert sum(times[i] for i in (*range(40), 44)) > 41
