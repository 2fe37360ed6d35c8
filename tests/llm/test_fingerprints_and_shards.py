import hashlib
import zlib
from collections import Counter, defaultdict

from odd_texts import prose

from parcelhouse.llm import fingerprints, sharding


def test_fingerprints_ignore_order_and_follow_edits():
    a, b, c = "first paragraph here", "second paragraph, longer", "third one"
    whole = fingerprints.fingerprint("\n".join([a, b, c]))
    assert fingerprints.to_text(whole) == fingerprints.to_text(fingerprints.fingerprint("\n".join([c, a, b])))
    without = fingerprints.combine(whole, fingerprints.fingerprint(b), -1)
    assert fingerprints.to_text(without) == fingerprints.to_text(fingerprints.fingerprint(f"{a}\n{c}"))
    assert fingerprints.to_text(whole) != fingerprints.to_text(fingerprints.fingerprint("\n".join([a, b, b, c])))


def test_short_lines_and_frequent_runs_count_towards_likeness():
    near = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    words = [f"word {i}" for i in range(400)]
    assert 0.35 < near("\n".join(words[:200]), "\n".join(words[100:300])) < 0.65
    assert near("\n".join(words[:200]), "\n".join(words[200:])) < 0.25
    assert near("a" * 40_000, "a" * 20_000) > 0.99
    assert near("\n" * 50 + words[0], "\n" * 50 + words[1]) < 0.01  # blank lines are nothing in common


def test_runs_do_not_depend_on_chunks(monkeypatch):
    text = prose(9, 900)
    whole = fingerprints.to_text(fingerprints.fingerprint(text))
    monkeypatch.setattr(fingerprints, "CHUNK", 100)
    assert fingerprints.to_text(fingerprints.fingerprint(text)) == whole


def test_documents_are_compared_with_their_followers(docs):
    unique = docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(unique).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in unique.collect()}
    ids = sorted(texts, reverse=True)
    assert len(rows) == len(ids)
    for i, doc_id in enumerate(ids):
        text, follower = texts[doc_id], texts[ids[(i + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        r = rows[doc_id]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == fingerprints.to_text(fingerprints.fingerprint(text))
        assert 0 <= r["near_next"] <= 1 and (r["near_edited"] == 1) >= (edited == text)


def test_fingerprints_of_odd_tables(docs, no_docs):
    assert fingerprints.fingerprint_documents(docs).count() == docs.count()
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_shards_are_even_and_gapless(docs, no_docs):
    rows = sharding.shard_documents(docs, 7).collect()
    expected = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_docs).count() == 0


def test_a_hot_key_overflows_clockwise(spark):
    hot = spark.range(300).selectExpr("if(id < 150, 1, id) doc_id", "'same' text")
    sizes = Counter(r["shard"] for r in sharding.shard_documents(hot, 16).collect())
    assert sum(sizes.values()) == 300 and max(sizes.values()) - min(sizes.values()) <= 1


def test_most_keys_stay_with_their_home_shard(spark):
    keys = spark.range(20_000).selectExpr("id doc_id", "'t' text")
    before = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(keys, 8).collect()}
    after = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(keys, 9).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.5 * len(before)
