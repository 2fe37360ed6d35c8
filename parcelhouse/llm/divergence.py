"""How far the sources of a language differ in their words.

White-space chunks are counted per document, in blocks of documents; each
chunk that occurs anywhere is cut into terms once, and its terms are joined
back to the blocks that hold it.  A block then counts distinct documents and
occurrences of its terms, so that only sums leave it: no shuffle carries a
row per word, and a frequent term is nobody's single task.

Differences are measured on smoothed shares in whole billionths, in exact
integer arithmetic, as ``(p - q)^2 / (p + q)``.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.common import store, text_or_empty

#: Bytes of text in a block of documents; a longer document has its own.
BLOCK_BYTES = 1 << 24
#: Terms compared at a time between all sources of a language.
TERMS_AT_A_TIME = 4096
WHOLE = 1_000_000_000

# Letters of ASCII and all characters beyond it, as bytes of UTF-8.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


# ---------------------------------------------------------------- chunks

def _pack(numbers: np.ndarray) -> bytes:
    """Steps between 32-bit numbers, byte by byte: all lowest bytes first.
    Chunk numbers ascend within a document, so this compresses well."""
    return np.diff(numbers.astype("<u4"), prepend=np.uint32(0)).view("u1").reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, "u1").reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32).astype(np.int64)


class _Block:
    """Chunk counts of some documents; chunks and groups are numbered."""

    def __init__(self):
        self.chunks, self.groups = (defaultdict(itertools.count().__next__) for _ in range(2))
        self.group_of, self.codes, self.counts, self.bytes = [], [], [], 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        words = text.split()  # at the six ASCII blanks
        codes, counts = np.unique(np.fromiter(map(self.chunks.__getitem__, words), "<u4", len(words)), return_counts=True)
        self.group_of.append(self.groups[lang, source])
        self.codes.append(codes)
        self.counts.append(counts.astype("<u4"))
        self.bytes += len(text)

    def row(self) -> dict:
        return {
            "groups": [{"lang": lang, "source": source} for lang, source in self.groups],
            "chunks": list(self.chunks),
            "group_of": _pack(np.array(self.group_of)), "sizes": _pack(np.array([len(c) for c in self.codes])),
            "codes": _pack(np.concatenate(self.codes)), "counts": _pack(np.concatenate(self.counts)),
        }


_BLOCK = pa.schema([
    ("groups", pa.list_(pa.struct([("lang", pa.string()), ("source", pa.string())]))), ("chunks", pa.list_(pa.binary())),
    ("group_of", pa.binary()), ("sizes", pa.binary()), ("codes", pa.binary()), ("counts", pa.binary()),
])


def count_chunks(docs: DataFrame) -> DataFrame:
    """One row per block of documents, with the chunks that it holds and, for
    each document, its group, its chunks and how often it has them."""
    def run(batches):
        block = _Block()
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                block.add(lang, source, text.as_buffer().to_pybytes())
                if block.bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([block.row()], _BLOCK)
                    block = _Block()
        if block.codes:
            yield pa.RecordBatch.from_pylist([block.row()], _BLOCK)

    return (
        docs.select(*(text_or_empty(c).alias(c) for c in ("lang", "source", "text")))
        .mapInArrow(run, "groups array<struct<lang:string,source:string>>, chunks array<binary>, group_of binary, sizes binary, codes binary, counts binary")
        .withColumn("block", F.monotonically_increasing_id())
    )


def terms_of(chunk: bytes) -> list[bytes]:
    """The terms of a chunk in order, with A-Z in lower case."""
    return _TERM.findall(chunk.translate(_LOWER))


def chunk_terms(blocks: DataFrame) -> DataFrame:
    """``block, code, term``: the terms of every chunk of every block.

    Equal chunks of all blocks follow each other, so each is cut once.  A
    term that a chunk holds twice gives two rows.
    """
    def cut(batches):
        last, terms = None, []
        for batch in batches:
            chunks = batch.column(2).dictionary_encode()
            there = chunks.dictionary.to_pylist()
            found = [terms if chunk == last else terms_of(chunk) for chunk in there]
            if there:
                last, terms = there[-1], found[-1]
            sizes = np.array([len(f) for f in found], np.int64)
            starts = np.cumsum(sizes) - sizes
            of = chunks.indices.to_numpy()
            row = np.repeat(np.arange(len(of)), sizes[of])
            within = np.arange(len(row)) - np.repeat(np.cumsum(sizes[of]) - sizes[of], sizes[of])
            flat = pa.array(list(itertools.chain.from_iterable(found)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), flat.take(pa.array(starts[of[row]] + within))],
                                             names=["block", "code", "term"])

    each = blocks.select("block", F.posexplode("chunks").alias("code", "chunk"))
    return each.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(cut, "block long, code int, term binary")


# ---------------------------------------------------------------- counts

def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each array over them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def _count_block(terms: pa.Table, block: pa.Table) -> pa.Table:
    """Documents and occurrences of each term in a block, by language."""
    read = lambda name: _unpack(block.column(name)[0].as_py())
    groups, group_of, codes, counts = block.column("groups")[0].as_py(), read("group_of"), read("codes"), read("counts")
    document = np.repeat(np.arange(len(group_of)), read("sizes"))
    words = terms.column("term").combine_chunks().dictionary_encode()
    term, code = words.indices.to_numpy().astype(np.int64), terms.column("code").to_numpy()
    n_terms = max(1, len(words.dictionary))

    # Replace each chunk of a document by its terms.
    term = term[np.argsort(code, kind="stable")]
    size = np.bincount(code, minlength=int(codes.max(initial=0)) + 1)
    start = np.cumsum(size) - size
    each = np.repeat(np.arange(len(codes)), size[codes])
    within = np.arange(len(each)) - np.repeat(np.cumsum(size[codes]) - size[codes], size[codes])
    found, n = _sums(document[each] * n_terms + term[start[codes[each]] + within], counts[each])

    # Sources with the same language lie together, so that each list below is a slice.
    langs = sorted({g["lang"] for g in groups})
    order = sorted(range(len(groups)), key=lambda g: groups[g]["lang"])
    place = np.argsort(np.array(order, np.int64))
    lang_of = np.array([langs.index(groups[g]["lang"]) for g in order], np.int64)
    key, documents, n = _sums((found % n_terms) * len(groups) + place[group_of[found // n_terms]], np.ones(len(found), np.int64), n)
    term, group = key // len(groups), key % len(groups)
    both, documents = _sums(term * len(langs) + lang_of[group], documents)
    ends = np.searchsorted(term * len(langs) + lang_of[group], both, side="right")
    sources = pa.array([groups[g]["source"] for g in order], pa.string()).take(pa.array(group))
    bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pa.table({
        "lang": pa.array(langs, pa.string()).take(pa.array(both % len(langs))),
        "term": words.dictionary.take(pa.array(both // len(langs))),
        "documents": documents,
        "sources": pa.ListArray.from_arrays(bounds, sources), "n": pa.ListArray.from_arrays(bounds, pa.array(n)),
    })


def term_counts(docs: DataFrame, least_documents: int = 10) -> tuple[DataFrame, DataFrame]:
    """Every group ``lang, source, n, terms`` and the counts ``lang, source,
    term, n`` of terms that at least ``least_documents`` documents of the
    language have.  ``n`` of a group is its sum over them, ``terms`` their
    number in the language."""
    blocks = store(count_chunks(docs), "chunk-counts")
    parts = blocks.drop("chunks").groupBy("block")
    counted = store(
        chunk_terms(blocks).groupBy("block").cogroup(parts).applyInArrow(
            _count_block, "lang string, term binary, documents long, sources array<string>, n array<long>"), "term-counts")
    # Stored by itself, so that the join knows the size of the list of kept terms.
    kept = store(
        counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents).select("lang", "term"), "kept-terms")
    # Terms travel once with all their sources and are taken apart afterwards.
    counts = store(
        counted.join(kept, ["lang", "term"], "left_semi").repartition("lang", "term")
        .select("lang", F.explode(F.arrays_zip("sources", "n")).alias("count"), "term")
        .groupBy("lang", F.col("count.sources").alias("source"), "term").agg(F.sum("count.n").alias("n")), "source-terms")
    occurring = blocks.select(F.explode("groups").alias("group")).select("group.lang", "group.source").distinct()
    groups = (
        occurring.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
        .fillna(0, ["n", "terms"]))
    return store(groups, "source-groups"), counts


# ---------------------------------------------------------------- differences

def share(count: Column, n: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, at least 1."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide(count + 2) * F.lit(WHOLE).cast("decimal(10,0)"), wide(n + 2 * terms))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """:func:`share` for arrays, three digits at a time to stay within 64 bits."""
    rest, out = counts + 2, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // totals, rest % totals
    return out + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the difference of each source from each
    other one (``item``) of its language, summed over all terms."""
    bins = F.expr(f"terms div {TERMS_AT_A_TIME}") + 1
    binned = counts.join(groups.select("lang", "terms").distinct(), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), bins).cast("int").alias("bin"), "source", "term", "n")
    everyone = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), (bins - 1).cast("int"))).alias("bin"), "source",
        F.lit(None).cast("binary").alias("term"), (F.col("n") + 2 * F.col("terms")).alias("n"))

    def compare(rows: pa.Table) -> pa.Table:
        heads = rows.filter(pa.compute.is_null(rows["term"])).sort_by("source")
        cells = rows.filter(pa.compute.is_valid(rows["term"]))
        names, totals = heads["source"].combine_chunks(), heads["n"].to_numpy()
        terms = cells["term"].combine_chunks().dictionary_encode()
        table = np.zeros((len(names), len(terms.dictionary)), np.int64)
        table[pa.compute.index_in(cells["source"], names).to_numpy(), terms.indices.to_numpy()] = cells["n"].to_numpy()
        p = shares(table, np.maximum(totals, 1)[:, None])
        a, b, value = [], [], []
        for i in range(len(names) - 1):
            apart = p[i + 1:] - p[i]
            value.append((apart * apart // (p[i + 1:] + p[i])).sum(axis=1))
            a.append(np.full(len(names) - 1 - i, i))
            b.append(np.arange(i + 1, len(names)))
        a, b, value = (np.concatenate([np.array([], np.int64), *v]).astype(np.int64) for v in (a, b, value))
        return pa.table({"lang": pa.repeat(rows["lang"][0], 2 * len(a)), "source": names.take(pa.array(np.concatenate([a, b]))),
                         "item": names.take(pa.array(np.concatenate([b, a]))), "value": np.concatenate([value, value])})

    parts = binned.unionByName(everyone).groupBy("lang", "bin").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value``: terms (``item``) that a source has more
    often than its language does, and by how much."""
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    lang = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    p, q = share(F.col("n"), F.col("group_n"), F.col("terms")), share(F.col("all_n"), F.col("lang_n"), F.col("terms"))
    return (
        counts.join(whole, ["lang", "term"]).join(groups.withColumnRenamed("n", "group_n"), ["lang", "source"]).join(lang, "lang")
        .select("lang", "source", F.col("term").cast("string").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
        .select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value")))


def divergence_report(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source.

    Part ``pair`` ranks the other sources of its language by their distance,
    part ``term`` the ``top`` terms that set it apart.  Null text, language
    or source counts as empty, and repeated rows are separate documents.
    Other columns of ``docs`` play no part.
    """
    groups, counts = term_counts(docs, least_documents)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(source_distances(groups, counts), "pair").unionByName(
        ranked(telling_terms(groups, counts), "term").where(F.col("rank") <= top))
