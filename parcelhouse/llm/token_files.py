"""Token files: ids of a corpus in canonical, length-limited Huffman codes.

A file set is a Parquet folder ``ids`` with one row per document in
ascending id order, and a folder ``codes`` with the code length of every id
(codes are canonical, so lengths define them).  The bits of a document are
cut into independent blocks of ``BLOCK`` ids; a checkpoint holds the bit at
which each block starts.  Reading looks up ``LONGEST`` bits at a time in a
table and decodes all blocks of a batch side by side.

Parquet rows carry the bits because Spark's commit protocol then covers
retries, lost executors and any store that Spark can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.common import store
from parcelhouse.llm.tokens import text_encoder

END_ID = 0
BLOCK = 128
LONGEST = 16
#: Ids encoded and decoded at a time; bounds the working memory of a task.
ENCODED = 1 << 17
DECODED = 1 << 20


# ---------------------------------------------------------------- codes

def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code lengths of least total size, none over ``longest`` (package-merge).

    ``counts`` holds the frequency of each id; ids with count 0 get length 0.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    merged, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = np.bincount(lengths[order], minlength=int(lengths.max(initial=0)) + 1)
    at = 0
    for size, n in enumerate(sizes):
        if n:
            code <<= size - last
            codes[order[at:at + n]] = code + np.arange(n, dtype=np.uint64)
            code, last, at = code + int(n), size, at + int(n)
    return codes


def decoding_table(lengths: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """For every ``longest`` bits ahead: the id they start with and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spread = np.left_shift(1, longest - lengths[order].astype(np.int64))
    ids = np.zeros(1 << longest, np.uint32)
    filled = np.repeat(order, spread)
    ids[: len(filled)] = filled
    return ids, lengths[ids].astype(np.int64)


def encode_ids(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of several documents, each starting on a whole byte.

    ``ends`` are the documents' ends within ``ids``.  Returns the bytes, the
    documents' byte bounds (one more than documents) and the start bit of
    each id within its document.
    """
    size = lengths[ids].astype(np.int64)
    after = np.concatenate([[0], np.cumsum(size)])
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.concatenate([[0], np.cumsum((after[ends] - after[starts] + 7) // 8)])
    local = after[:-1] - np.repeat(after[starts], ends - starts)
    bit = local + np.repeat(bounds[:-1] * 8, ends - starts)
    word, shift = bit >> 5, bit & 31
    field = codes[ids] << (64 - shift - size).astype(np.uint64)
    words = np.zeros(int(bounds[-1]) // 4 + 3, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] += np.add.reduceat(field >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(field & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").view(np.uint8), bounds, local


def decode_blocks(data: np.ndarray, start_bits: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray], longest: int = LONGEST) -> np.ndarray:
    """Ids of independent blocks, in order; all blocks advance side by side."""
    ids_of, length_of = table
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    ahead = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    out = np.empty(int(sizes.sum()), "<u4")
    order = np.argsort(-sizes, kind="stable")
    to, at = (np.cumsum(sizes) - sizes)[order], start_bits[order].copy()
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    for step, n in enumerate(active):
        now = at[:n]
        key = (ahead[now >> 3] >> (24 - longest - (now & 7)).astype(np.uint32)) & ((1 << longest) - 1)
        out[to[:n] + step] = ids_of[key]
        at[:n] = now + length_of[key]
    return out


# ---------------------------------------------------------------- files

def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text and ``end_id``, as
    little-endian unsigned 16-bit numbers.  Null text counts as empty.  A
    vocabulary with more than 65,536 ids raises an error."""
    size = text_encoder(tokenizer).tokenizer.get_vocab_size()
    if max(size - 1, end_id) >= 1 << 16:
        raise ValueError(f"{size} ids do not fit 16 bits")

    def encode(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(t.as_py() or ""), "<u4") for t in batch.column(1)]
            small = [np.append(i, np.uint32(end_id)).astype("<u2").tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small, pa.binary())], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def _joined_ids(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All 16-bit ids of a column without nulls, and each row's end in them."""
    wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or column.buffers()[2] is None:
        return np.array([], "<u2"), np.zeros(len(column), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8, count=int(bounds[-1] - bounds[0]), offset=int(bounds[0]))
    return data.view("<u2"), (bounds[1:] - bounds[0]) // 2


def id_counts(tokens: DataFrame, vocabulary: int = 1 << 16) -> np.ndarray:
    """How often each id occurs: one row per id used from each task."""
    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            ids, _ = _joined_ids(batch.column(0))
            for at in range(0, len(ids), ENCODED):
                total += np.bincount(ids[at:at + ENCODED], minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for r in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]  # at most one row per id of the vocabulary
    return counts


def _runs(column, limit: int):
    """Row ranges of a batch whose values hold about ``limit`` ids together."""
    first, held = 0, 0
    for i, size in enumerate(pc.binary_length(column).to_numpy(zero_copy_only=False) // 2):
        if held and held + size > limit:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(column):
        yield first, len(column)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them below ``path`` in ascending doc_id order
    (null ids first; rows that share an id keep the order of the input)."""
    spark = docs.sparkSession
    tokens = store(token_ids(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "token-ids")
    lengths = code_lengths(id_counts(tokens))
    codes = canonical_codes(lengths)
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        for batch in batches:
            for first, last in _runs(batch.column(1), ENCODED):
                part = batch.slice(first, last - first)
                ids, ends = _joined_ids(part.column(1))
                sizes = np.diff(ends, prepend=0)
                data, bounds, local = encode_ids(ids, ends, codes, lengths)
                data = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array(sizes),
                    pa.array([local[e - n:e:BLOCK].astype("<u4").tobytes() if n > BLOCK else b"\0" * 4 for e, n in zip(ends, sizes, strict=True)], pa.binary()),
                    pa.array([data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                ], names=["doc_id", "row", "n_tokens", "checkpoints", "bits"])

    (
        tokens.select("doc_id", "ids", "row")
        .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")  # samples the stored ids
        .mapInArrow(encode, f"doc_id {kind}, row long, n_tokens long, checkpoints binary, bits binary")
        .select("doc_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"),
                "n_tokens", "checkpoints", "bits")
        .write.option("compression", "uncompressed").option("parquet.enable.dictionary", "false").parquet(f"{path}/ids")
    )
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, length int").coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, position, n_tokens, ids``: the documents as written,
    with ids as little-endian unsigned 32-bit numbers."""
    lengths = np.zeros(1 << 16, np.uint8)
    for r in spark.read.parquet(f"{path}/codes").collect():  # at most one row per id of the vocabulary
        lengths[r["id"]] = r["length"]

    def decode(batches):
        table = decoding_table(lengths)
        for batch in batches:
            for first, last in _runs(batch.column(5), DECODED):
                part = batch.slice(first, last - first)
                sizes = np.array(part.column(3).to_pylist(), np.int64)
                bits = [b.as_buffer() for b in part.column(5)]
                base = np.cumsum([0, *map(len, bits)])[:-1] * 8
                marks = [np.frombuffer(b.as_buffer(), "<u4").astype(np.int64) for b in part.column(4)]
                blocks = np.array([len(m) for m in marks])
                counts = np.full(int(blocks.sum()), BLOCK, np.int64)
                counts[np.cumsum(blocks) - 1] = sizes - (blocks - 1) * BLOCK
                ids = decode_blocks(np.frombuffer(b"".join(bits), np.uint8), np.concatenate(marks) + np.repeat(base, blocks), counts, table).tobytes()
                ends = np.cumsum(sizes) * 4
                texts = [ids[e - 4 * n:e] for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(4)), pa.array(texts, pa.binary())],
                                                 names=["doc_id", "part", "position", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/ids")
    kind = stored.schema["doc_id"].dataType.simpleString()
    return stored.select("doc_id", "part", "position", "n_tokens", "checkpoints", "bits").mapInArrow(
        decode, f"doc_id {kind}, part int, position long, n_tokens long, ids binary")


def document_index(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents read from files;
    ``start`` counts the ids of all documents before."""
    narrow = store(tokens.select("doc_id", "part", "position", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-index")
    earlier = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    parts = narrow.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        narrow.withColumn("_within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
        .join(starts, "part")
        .select("doc_id", (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32")
    )
