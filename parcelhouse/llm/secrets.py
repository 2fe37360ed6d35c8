"""Credentials in texts, judged by who else has them.

Patterns find candidates; the corpus says what they are.  A candidate's hash
is counted over distinct repositories and owners: values that many owners
carry are copied examples, values that one or few owners have look live.
Long mixed tokens without any telling context count as credentials only if
they read like chance, not like words and numbers (as web addresses and
hyphenated names do), and a single owner has them.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import store, text_or_empty

KINDS = ("assign", "access", "hex", "token")
BASE = KINDS[:3]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{24,}")

# Words at either end of an address's path, which stay when a token in it goes.
_PATH = re.compile(r"(?:[A-Za-z][a-z]{2,}/)*(.+?)(?:/[A-Za-z][a-z]{2,})*")
#: The commonest pairs of letters in European languages.
_PAIRS = frozenset("""
    th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld
    ur ne ro ll me io li ri ic ns co ec ce om us ee wa ma el ta la ho ut em di ch no so ot sh tr ac rs pe un ul ca lo
    ge ss ad ir ie ol id ai po pr mo ct ke ow il ly ni ts wh am ag im ay fo ev be ab ap av bl op os sc sp su tu ty up
    do ex go vi ck rt rd rn ue ei qu da na mi fi ia nc""".split())

_SPAN = "struct<start:int, end:int, kind:int, value:bigint>"


def reads_like_chance(value: str) -> bool:
    """Whether some 16 characters or more change between cases and digits, or
    pair letters, as words and numbers do not.

    Odd pairs add to a running score and ordinary ones take from it.  Rare
    pairs of small letters count neither way, as some languages are full of
    them, nor do rare pairs that start a word, pairs of digits or pairs with a
    mark.
    """
    score = start = 0
    for at, (a, b) in enumerate(zip(value, value[1:], strict=False)):
        if not (a.isalnum() and b.isalnum()) or a.isdigit() and b.isdigit():
            continue
        if (a + b).lower() in _PAIRS and not (a.islower() and b.isupper()):
            score -= 1
            if score <= 0:
                score = 0
        elif not (b.islower() and (a.islower() or not value[at - 1:at].isalnum())):
            if not score:
                start = at
            score += 1
            if score >= 6 and at + 2 - start >= 16:
                return True
    return False


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, end, kind, hash of the value)`` by start, then kind.

    Matches are the leftmost without overlap for each kind; those whose value
    is too short are dropped afterwards.  Positions count code points.
    """
    found = [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    known = list(found)
    for m in _TOKEN.finditer(text):
        value = m[0]
        if value.lower() != value and value.upper() != value and any(c.isdigit() for c in value):
            if not any(s < m.end() and m.start() < e for s, e, _, _ in known) and reads_like_chance(value):
                start, end = _PATH.fullmatch(value).span(1)
                found.append((m.start() + start, m.start() + end, 3, value[start:end]))
    return [(s, e, k, xxhash.xxh64_intdigest(v) - (1 << 63)) for s, e, k, v in sorted(found)]


def scan(text: Column) -> Column:
    """The candidates in a text; null text has none."""
    @F.udf(f"array<{_SPAN}>", useArrow=True)
    def run(value):
        return find_spans(value)

    return run(text_or_empty(text))


def ownership(found: DataFrame) -> DataFrame:
    """``value, owners, repositories``: how many distinct owners and
    repositories carry each candidate.  Null owners count as one owner."""
    value = found.select(F.explode("spans.value").alias("value"), "repository", "owner")
    by_owner = value.distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def judge(found: DataFrame, example_owners: int = 5, example_repositories: int = 50) -> DataFrame:
    """``row, spans`` of the rows of ``found`` (``row, repository, owner,
    spans``) that have any.

    A span has ``start, end, kind, owners, repositories, live``.  Values that
    many owners or very many repositories carry are copied examples, all
    others are ``live``.  Tokens without context stay only where a single
    owner has them.
    """
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    return (
        found.select("row", F.explode("spans").alias("span")).join(ownership(found), F.col("span.value") == F.col("value"))
        .where(f"span.kind < {len(BASE)} or owners = 1")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("span.start", "span.end", "span.kind", "owners", "repositories", live.alias("live")))).alias("spans"))
    )


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` (columns beside ``text``) with ``spans`` as
    :func:`judge` finds them; an earlier column of that name is replaced."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "spans")])
    found = store(docs.select(
        others.alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
        scan(F.col("text")).alias("spans")), "secret-candidates")
    judged = judge(found.where(F.size("spans") > 0), **limits)
    return found.drop("spans").join(judged, "row", "left").select("doc.*", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts and places of its credentials."""
    found = find_secrets(docs.select("doc_id", "source", "text"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.coalesce(F.array_max("spans.owners"), F.lit(0)).cast("long").alias("most_owners"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", **limits) -> DataFrame:
    """The documents with live-looking credentials replaced by ``mask``.

    Overlapping spans are replaced once; ``n_chars``, where present, follows
    the new text.  Copied examples and all other text stay as they are, null
    text stays null, and each repeated row is a repository of its own.
    Documents without candidates are stored once and never shuffled.
    """
    owner = F.col("source") if "source" in docs.columns else F.lit(None)
    rows = store(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"),
        owner.alias("owner"), scan(F.col("text")).alias("spans")), "secret-input")
    found = F.size("spans") > 0
    live = judge(rows.where(found).select("row", F.col("row").alias("repository"), "owner", "spans"), **limits).select(
        "row", F.filter("spans", lambda s: s["live"]).alias("live"))
    # Walk the spans by start: copy the text before each, then the mask.
    text = F.col("doc.text")
    masked = F.aggregate(
        "live", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(
            F.struct(F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)).alias("done"), s["end"].alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    some = F.size(F.coalesce("live", F.array())) > 0
    doc = F.col("doc").withField("text", masked)
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length(masked).cast(docs.schema["n_chars"].dataType))
    changed = rows.where(found).select("row", "doc").join(live, "row", "left").select(F.when(some, doc).otherwise(F.col("doc")).alias("doc"))
    return rows.where(~found).select("doc.*").union(changed.select("doc.*"))
