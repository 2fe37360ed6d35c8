"""Document fingerprints by homomorphic multiset hashing.

A fingerprint is a sum of wide vectors, one for each paragraph (line) of the
text, so it does not depend on the order of paragraphs, and adding or
removing a paragraph adds or subtracts its vector.  A vector has two parts:

* 8 lanes modulo 2^64 from a cryptographic hash of the paragraph: two texts
  agree there only if they hold the same paragraphs equally often;
* 256 lanes modulo 2^32 in which each run of 16 bytes inside the paragraph
  counts +1 or -1 in one lane: their cosine estimates how much two texts
  share, with a standard error of about 0.06.  A shorter paragraph counts
  once as a whole.  Blank ones do not count, as they would make texts alike
  that share nothing else.  No text is long enough to overflow a lane.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import text_or_empty
from parcelhouse.llm.order import range_count, with_guests

EXACT_LANES = 8
LANES = 256
RUN = 16
#: Bytes hashed at a time; bounds the working memory of a task.
CHUNK = 1 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

Fingerprint = tuple[np.ndarray, np.ndarray]


def _run_lanes(data: bytes) -> np.ndarray:
    """Signed counts of the runs of a text's paragraphs, before the modulus."""
    total = np.zeros(2 * LANES, np.int64)
    for at in range(0, len(data) - RUN + 1, CHUNK):
        part = np.frombuffer(data[at:at + CHUNK + RUN - 1], np.uint8)
        n = len(part) - RUN + 1
        eight = np.lib.stride_tricks.sliding_window_view(part, 8)
        words = np.ascontiguousarray(eight).view("<u8")[:, 0]
        mixed = words[:n] * _ODD[0] + (words[8:8 + n] ^ (words[8:8 + n] >> np.uint64(29))) * _ODD[1]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _ODD[0]
        lane = (mixed >> np.uint64(55)).astype(np.int64)
        breaks = np.flatnonzero(part == 10)
        if len(breaks):  # runs that would cross a paragraph's end
            edge = np.zeros(len(part) + 1, np.int32)
            np.add.at(edge, np.maximum(breaks - RUN + 1, 0), 1)
            np.add.at(edge, breaks + 1, -1)
            lane = lane[np.cumsum(edge)[:n] == 0]
        total += np.bincount(lane, minlength=2 * LANES)
    return total[:LANES] - total[LANES:]


def fingerprint(text: str) -> Fingerprint:
    """Fingerprint of a whole text; the empty text has one empty paragraph."""
    data = text.encode("utf-8", "surrogatepass")
    paragraphs = data.split(b"\n")
    hashes = np.frombuffer(b"".join([hashlib.blake2b(p).digest() for p in paragraphs]), "<u8").reshape(-1, EXACT_LANES)
    short = hashes[[0 < len(p) < RUN for p in paragraphs], 0] >> np.uint64(55)
    whole = np.bincount(short.astype(np.int64), minlength=2 * LANES)
    lanes = _run_lanes(data) + whole[:LANES] - whole[LANES:]
    return hashes.sum(axis=0, dtype=np.uint64), lanes.astype(np.uint32)


def combine(a: Fingerprint, b: Fingerprint, sign: int = 1) -> Fingerprint:
    """Insert (``sign`` 1) or delete (-1) the paragraphs of ``b``."""
    return (a[0] + b[0], a[1] + b[1]) if sign > 0 else (a[0] - b[0], a[1] - b[1])


def to_text(f: Fingerprint) -> str:
    return f[0].astype(">u8").tobytes().hex() + f[1].astype(">u4").tobytes().hex()


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """1 for equal multisets of paragraphs; else the estimated cosine, 0 to 1."""
    if np.array_equal(a[0], b[0]):
        return 1.0
    x, y = (f[1].astype(np.int32).astype(np.float64) for f in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def half_replaced(text: str, follower: str) -> str:
    """``text`` with its last half replaced by as much of the follower's start."""
    half = len(text) // 2
    return text[:len(text) - half] + follower[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each.

    The follower of a document is the next in descending ``doc_id`` (after
    the last: the first); its start replaces the document's last half in the
    edited copy.  Null text counts as empty; rows with equal ids follow each
    other in an arbitrary but fixed order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        held = None  # the last row, which still waits for its follower
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                text = text.as_py()
                own = fingerprint(text)
                if held is not None:
                    before_id, before, before_print = held
                    edited = half_replaced(before, text)
                    edited_print = fingerprint(edited)
                    rows.append((
                        before_id, len(before), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        to_text(before_print), to_text(edited_print), likeness(before_print, edited_print), likeness(before_print, own),
                    ))
                held = None if guest else (doc_id, text, own)
            columns = list(zip(*rows, strict=True)) if rows else [()] * 7
            kinds = (batch.schema.field(0).type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    dealt = with_guests(docs.select("doc_id", text_or_empty().alias("text")), "doc_id", "text")
    return (
        dealt.repartitionByRange(range_count(docs), "range_no")
        .sortWithinPartitions("range_no", "guest", F.col("doc_id").desc_nulls_last(), "tie")
        .select("doc_id", "text", "guest")
        .mapInArrow(run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                         "near_edited double, near_next double")
    )
