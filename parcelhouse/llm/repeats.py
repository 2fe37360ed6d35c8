"""Removing passages that occur more than once, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that starts anywhere
else too.  To find such strings in parallel, texts are cut so that equal
ones meet:

1. A window of ``LENGTH`` bytes belongs to the smallest hash of its
   32-byte runs.  Neighbouring windows mostly share it, so a text falls into
   short segments, and equal windows have equal hashes.
2. Hashes that occur once in the corpus are dropped; only segments of the
   others are cut out of the texts and shuffled.
3. Each group of segments gets its suffix order by column-wise construction:
   every round puts one more symbol before each segment's suffixes and
   updates the collection's Burrows-Wheeler transform in sequential passes.
   Neighbours in the final order with a common prefix of ``LENGTH`` are the
   repeated strings.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import text_or_empty

LENGTH = 200
RUN = 32
#: A segment holds the starts of at most this many windows.
STARTS = 256
#: Bytes in a symbol of the suffix order.
SYMBOL = 8
#: How often groups are dealt by another hash before they are ordered.
DEALS = 0
#: Bytes of segments ordered together; much larger groups are dealt on.
TOGETHER = 20_000
#: Bytes of distinct segments that a task holds before it settles them.
HELD = 1 << 24
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def segments(data: bytes, seed: int = 0, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first window, end of windows, again)`` of a text's segments;
    ``again`` marks those whose hash recurs inside them, as windows that are
    repeated within one segment need."""
    windows = len(data) - length + 1
    if windows < 1:
        return np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64), np.array([], bool)
    run = min(RUN, length)
    padded = np.frombuffer(data + b"\0" * 8, np.uint8)
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8")[:, 0]
    n = len(data) - run + 1
    key = np.full(n, np.uint64((seed * 2 + 1) * int(_ODD[3]) & (1 << 64) - 1), np.uint64)
    for i, at in enumerate(range(0, run - 7, 8)):
        key = (key ^ words[at:at + n]) * _ODD[i % 4]
        key ^= key >> np.uint64(31)
    own, span, have = key, length - run + 1, 1
    while have < span:  # minimum over `span` neighbours by doubling
        step = min(have, span - have)
        key = np.minimum(key[:-step], key[step:])
        have += step
    # A window that starts with its smallest run, and a next one that finds it again.
    recurs = np.append((own[:windows - 1] == key[:-1]) & (key[1:] == key[:-1]), False)
    cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
    first, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [windows]])
    pieces = -(-(end - first) // STARTS)
    if pieces.max() > 1:  # long periodic stretches
        no = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(first, pieces) + no * STARTS
        first, end = starts, np.minimum(starts + STARTS, np.repeat(end, pieces))
    return key[first], first, end, np.logical_or.reduceat(recurs, first)


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes of a collection, as places in the joined texts.

    Returns the places, the joined bytes and the texts' starts.  A symbol is
    ``SYMBOL`` bytes, so each text stands for ``SYMBOL`` documents that begin
    one byte apart.  In every round each document grows by one symbol to the
    left: the symbols before the suffixes so far are the collection's
    transform, and dealing it out by symbol, in order, sorts the longer ones.
    """
    pad = b"\0" * SYMBOL
    joined = np.frombuffer(pad.join([*texts, pad]), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + SYMBOL) - sizes - SYMBOL
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(joined, SYMBOL)).view(">u8")[:, 0]
    symbols = np.unique(words, return_inverse=True)[1] + 1
    before = np.concatenate([np.zeros(SYMBOL, np.int64), symbols[:-SYMBOL]])
    before[(starts[:, None] + np.arange(SYMBOL)).ravel()] = 0  # nothing stands before a document
    before = before.astype(np.uint16 if len(before) < 1 << 16 else np.uint32)
    ends = ((starts + sizes)[:, None] + np.arange(SYMBOL)).ravel()
    order = ends
    for _ in range(-(-int(sizes.max(initial=0)) // SYMBOL)):
        transform = before[order]
        dealt = np.argsort(transform, kind="stable")[np.count_nonzero(transform == 0):]
        order = np.concatenate([ends, order[dealt] - SYMBOL])
    return order, joined, starts


def _order_repeats(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Starts of repeated windows by the suffix order of all texts."""
    order, joined, starts = suffix_order(texts)
    sizes = np.array([len(t) for t in texts])
    left = np.repeat(starts + sizes, sizes + SYMBOL) - np.arange(int((sizes + SYMBOL).sum()))  # bytes from a place to its text's end
    long = order[left[order] >= length]
    same = np.ones(max(0, len(long) - 1), bool)
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(joined, 8)).view("<u8")[:, 0]
    for at in [*range(0, length - 7, 8), length - 8]:  # the common prefix of neighbours
        same &= words[long[:-1] + at] == words[long[1:] + at]
    repeated = np.zeros(len(joined), bool)
    repeated[long[:-1][same]] = True
    repeated[long[1:][same]] = True
    return [repeated[at:at + size - length + 1] | (n > 1) for at, size, n in zip(starts, sizes, copies, strict=True)]


def repeated_starts(groups: list[dict[bytes, int]], length: int = LENGTH, deal: int = 1) -> dict[bytes, np.ndarray]:
    """For each string the starts of windows that occur elsewhere.

    A group maps distinct strings to their copies and holds all strings that
    can share a window.  Groups are dealt by further hashes first, which
    drops what nothing else has; the rest is ordered, several groups at once.
    """
    found, open_groups = {}, []
    for group in groups:
        text, copies = next(iter(group.items()))
        if len(group) == 1 and copies > 1:
            found[text] = np.ones(len(text) - length + 1, bool)
        else:
            open_groups.append(group)
    large = [deal <= DEALS or deal <= 8 and sum(map(len, g)) > 8 * TOGETHER for g in open_groups]
    dealt: dict[int, dict[bytes, list]] = {}
    selves: set[int] = set()
    for group in itertools.compress(open_groups, large):
        for text, copies in group.items():
            found[text] = np.zeros(len(text) - length + 1, bool)
            for key, first, end, recurs in zip(*(a.tolist() for a in segments(text, deal, length)), strict=True):
                dealt.setdefault(key, {}).setdefault(text[first:end + length - 1], []).append((text, first, copies))
                if recurs:
                    selves.add(key)
    smaller = [{t: sum(c for _, _, c in p) for t, p in parts.items()} for parts in dealt.values()]
    smaller = [g for key, g in zip(dealt, smaller, strict=True) if len(g) > 1 or key in selves or max(g.values()) > 1]
    if smaller:
        marks = repeated_starts(smaller, length, deal + 1)
        for parts in dealt.values():
            for part, places in parts.items():
                if part in marks:
                    for text, first, _ in places:
                        found[text][first:first + len(marks[part])] |= marks[part]
    waiting: dict[bytes, int] = {}
    size = 0
    for group in [*(g for g, dealt_again in zip(open_groups, large, strict=True) if not dealt_again), None]:
        if waiting and (group is None or size > TOGETHER):
            texts = sorted(waiting, key=len)
            found |= dict(zip(texts, _order_repeats(texts, np.array([waiting[t] for t in texts]), length), strict=True))
            waiting, size = {}, 0
        if group:
            waiting |= group
            size += sum(map(len, group))
    return found


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``marks`` is true."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _shared_hashes(batches):
    """Of rows sorted by hash, those whose hash another row has too."""
    held = None  # the last row, and whether its hash is shared
    for batch in batches:
        anchor = batch.column(0).to_numpy()
        if not len(anchor):
            continue
        same = np.diff(anchor) == 0
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        if held is not None:
            joins = held[0].column(0)[0].as_py() == anchor[0]
            shared[0] |= joins
            if held[1] or joins:
                yield held[0]
        yield batch.slice(0, len(anchor) - 1).filter(pa.array(shared[:-1]))
        held = (batch.slice(len(anchor) - 1), bool(shared[-1]))
    if held is not None and held[1]:
        yield held[0]


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, spans``: byte ranges of windows that start elsewhere too.

    ``texts`` has ``doc_id, key, text``, where ``key`` is equal for equal texts
    only.  Keys without any repeated window are not returned.
    """
    def anchors(batches):
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found, _, _, recurs = segments(text.as_py().encode("utf-8", "replace"), 0, length)
                found = np.concatenate([found, found[recurs]])
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([key] * len(found), pa.binary())], names=["anchor", "key"])

    def cut(batches):
        for batch in batches:
            rows = []
            for key, text, shared in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if not shared.is_valid:
                    continue  # nothing in it occurs twice
                data = text.as_py().encode("utf-8", "replace")
                found, first, end, _ = segments(data, 0, length)
                keep = np.isin(found.view(np.int64), shared.values.to_numpy())
                rows += [(a, key, f, data[f:e + length - 1]) for a, f, e in zip(found.view(np.int64)[keep].tolist(), first[keep].tolist(), end[keep].tolist(), strict=True)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.binary()), strict=True)],
                                             names=["anchor", "key", "first", "segment"])

    def compare(batches):
        groups: list[tuple[int, dict[bytes, list]]] = []
        held = 0

        def settle():
            marks = repeated_starts([{t: len(p) for t, p in g.items()} for _, g in groups], length)
            rows = []
            for _, group in groups:
                for segment, places in group.items():
                    first, last = runs(marks[segment])
                    for key, at in places:
                        rows += [(key, at + a, at + b + length - 1) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], names=["key", "start", "end"])

        for batch in batches:
            for anchor, key, first, segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not groups or groups[-1][0] != anchor:
                    if held > HELD:
                        yield settle()
                        groups, held = [], 0
                    groups.append((anchor, {}))
                places = groups[-1][1].setdefault(segment, [])
                held += 0 if places else len(segment)
                places.append((key, first))
        if groups:
            yield settle()

    shared = (
        texts.select("key", "text").mapInArrow(anchors, "anchor long, key binary")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shared_hashes, "anchor long, key binary")
        .groupBy("key").agg(F.collect_set("anchor").alias("shared"))
    )
    # A left join, as in remove_repeats: both then read one shuffle of the texts.
    return (
        texts.join(shared.withColumnRenamed("key", "of"), F.col("key") == F.col("of"), "left").select("doc_id", "key", "text", "shared")
        .mapInArrow(cut, "anchor long, key binary, first long, segment binary")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "key binary, start long, end long")
        .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``data`` without ``spans``, and how many stretches went."""
    left, at, stretches = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not stretches:
            left.append(data[at:start])
            stretches += 1
        at = max(at, end)
    return b"".join([*left, data[at:]]), stretches


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept``: what is left of every document.

    Null text counts as empty.  ``kept`` holds bytes, since a removed
    stretch may end inside a character.  All copies of a passage go.
    """
    texts = docs.select("doc_id", F.unhex(F.md5(text_or_empty().cast("binary"))).alias("key"), text_or_empty().alias("text"))

    def remove(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data = text.as_py().encode("utf-8", "replace")
                kept, stretches = without_spans(data, [(s["start"], s["end"]) for s in spans or []])
                rows.append((len(data), stretches, kept))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True))],
                                             names=["doc_id", "n_bytes", "n_spans", "kept"])

    spans = repeated_spans(texts, length).withColumnRenamed("key", "of")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, F.col("key") == F.col("of"), "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_spans long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """Sizes and a checksum of what ``remove_repeats`` leaves."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
