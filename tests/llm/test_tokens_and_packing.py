import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import packing, token_files
from parcelhouse.llm.tokens import text_encoder


def library_ids(vocabulary, text):
    return text_encoder(vocabulary).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("text", ["", " ", "a b", "a  b", " a", "a ", "a \n b", "x\n\n y", "it's 12ab's", "<|endoftext|> end", "é　d éx", "tab\tand\r\nmore  ",
                                  "a\U00010edab x\U00010eda", "\U0001f642 ok\U0001f642\U0001f642 \ua7ce1"])
def test_word_cache_gives_the_librarys_ids(vocabulary, text):
    got = np.frombuffer(text_encoder(vocabulary).encode(text), "<u4").tolist()
    assert got == library_ids(vocabulary, text)


def test_packing_places_every_piece_once(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, capacity=64).collect()
    expected = Counter()
    for r in docs.select("doc_id", "text").collect():
        ids = [*library_ids(vocabulary, r["text"]), packing.END_ID]
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected[r["doc_id"], piece, a, b - a, crc(ids[a:b])] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    tokens = sum(r["length"] for r in rows)
    assert len(sequences) <= tokens / 64 * 1.03 + 1


def test_packing_without_documents(no_docs, vocabulary):
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_packing_keeps_other_columns(spark):
    pieces = spark.createDataFrame([(5, "a", 1), (5, "a", 1), (3, "b", None), (7, None, 2)], "length long, _row string, _part int")
    rows = packing.pack(pieces, 10).collect()
    assert sorted((r["length"], r["_row"] or "") for r in rows) == [(3, "b"), (5, "a"), (5, "a"), (7, "")]
    assert len({r["sequence_id"] for r in rows}) == 2


def test_packing_with_columns_of_its_own_names(spark, docs):
    pieces = docs.select("*", F.lit(7).alias("at"), F.lit(3).alias("offset"), F.lit(4).alias("from")).withColumn("length", F.lit(5))
    rows = packing.pack(pieces, 10)
    assert rows.columns == [*(c for c in pieces.columns if c != "offset"), "sequence_id", "offset"]
    assert {(r["length"], r["at"], r["block"]) for r in rows.collect()} == {(5, 7, "b")}


def test_search_beats_best_fit(spark):
    """Lengths just above a third and a quarter, which best fit pairs badly."""
    rng = np.random.default_rng(0)
    lengths = dict(Counter(rng.choice([*range(180, 260), *range(330, 420), *range(480, 560)], 400).tolist()))
    counts = np.zeros(1001, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    alone = packing.bins_used(packing.best_fit(counts, 1000))
    found = packing.search(spark.range(1), lengths, 1000, islands=8, epochs=6, population=6, children=12)
    assert packing.bins_used(found) < alone


def test_crossover_keeps_all_pieces():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 101, 5000), minlength=101)
    a, b = packing.best_fit(counts, 100), packing.best_fit(counts, 100, rng)
    child = packing.crossover(a, b, counts, 100, rng)
    used = np.zeros(101, int)
    for pattern, times in child:
        assert sum(k * n for k, n in pattern.items()) <= 100
        for k, n in pattern.items():
            used[k] += n * times
    assert (used == counts).all()


def test_code_lengths_are_optimal_and_limited():
    assert token_files.code_lengths(np.array([0, 5])).tolist() == [0, 1]
    lengths = token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16, 0]))
    assert lengths.tolist() == [5, 5, 4, 3, 2, 1, 0]
    short = token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 3)
    assert short.max() == 3 and sum(0.5 ** short.astype(float)) <= 1


@pytest.mark.parametrize("sizes", [[1], [512, 513], [0, 3, 5000, 1, 0]])
def test_codes_round_trip(sizes):
    rng = np.random.default_rng(2)
    ids = (rng.exponential(300, sum(sizes)).astype(np.int64)) % 50_000
    lengths = token_files.code_lengths(np.bincount(ids, minlength=1 << 16))
    codes, ends = token_files.canonical_codes(lengths), np.cumsum(sizes)
    data, bounds, local = token_files.encode_ids(ids, ends, codes, lengths)
    for end, n, byte in zip(ends, sizes, bounds, strict=False):
        marks = local[end - n:end:token_files.BLOCK]
        counts = np.array([min(token_files.BLOCK, n - i * token_files.BLOCK) for i in range(len(marks))], np.int64)
        if n:
            got = token_files.decode_blocks(data, marks + byte * 8, counts, token_files.decoding_table(lengths))
            assert (got == ids[end - n:end]).all()


def test_token_files_round_trip(spark, docs, vocabulary, tmp_root):
    token_files.write_token_files(docs, vocabulary, f"{tmp_root}/t")
    rows = token_files.document_index(token_files.read_token_files(spark, f"{tmp_root}/t")).orderBy("start").collect()
    expected = Counter((r["doc_id"], crc([*library_ids(vocabulary, r["text"]), 0])) for r in docs.collect())
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in rows) == expected
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids)
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]


def test_token_files_without_documents(spark, no_docs, vocabulary, tmp_root):
    token_files.write_token_files(no_docs, vocabulary, f"{tmp_root}/e")
    assert token_files.document_index(token_files.read_token_files(spark, f"{tmp_root}/e")).count() == 0
