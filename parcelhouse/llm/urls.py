"""Allow or block web pages by their address.

Rules decide first: a rule names a host, which covers its subdomains, and the
start of a path; the longest fitting one wins.

Addresses without a rule are judged by their words.  Concatenated names
(``redbicycleshop``) are split by the most likely reading under the words'
frequency on the pages themselves.  Hosts that name what is unwanted
(``UNWANTED``) serve as examples to naive Bayes, which learns what else such
addresses are made of and scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.common import store

#: Words and tokens with a smaller share of all occurrences are not told
#: apart, so either table has at most this many rows.
RAREST = 200_000
SEEN_NAMES = 100_000
#: Tokens that every class is thought to have beforehand, spread like all tokens.
EXPECTED = 100
#: Words by which sites for gambling, drugs, sex, fraud and advertising name themselves.
UNWANTED = tuple("""
    adult ads adserver bet bets betting bingo cam cams casino cialis clickbait crack dating escort escorts gambling
    hentai jackpot keygen loan loans lottery malware nude payday phishing pills poker popunder porn porno replica
    roulette sex sexy slots spam viagra warez xxx""".split())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;"
HOST, PATH = "host:", "path:"
_PART = re.compile(r"[^\W\d_]+|\d+")


class Rule(NamedTuple):
    """``verdict`` for addresses on ``host`` or below whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; empty for null or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _ADDRESS, 1), _UPPER, _LOWER), F.regexp_extract(text, _ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``verdict, rule`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


# ---------------------------------------------------------------- words

def frequent(counts: DataFrame, key: str, n: str) -> dict:
    """Keys that have at least a ``RAREST``-th of all occurrences."""
    total = counts.agg(F.sum(n)).first()[0] or 0
    return {r[0]: r[1] for r in counts.where(F.col(n) * RAREST >= total).select(key, n).collect()}  # at most RAREST rows


def page_words(html: Column) -> Column:
    """The visible words of a page in lower case."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(html, _MARKUP, " ")), F.lit(r"(\p{L}+)"), F.lit(1))


class Segmenter:
    """Splits names into words by the likeliest sequence of single words.

    A string that is no known word has a tenth of the chance of a word seen
    once, and a tenth of that for each further letter.  Of equally likely
    readings the one with the longer last word wins.
    """

    def __init__(self, counts: dict[str, int], common: Sequence[str] = ()):
        """``common`` words count as everyday ones whatever ``counts`` says."""
        total = max(1, sum(counts.values()))
        counts = counts | {w: max(counts.get(w, 0), total // 1000, 1) for w in common}
        self.known = {w: math.log(n / total) for w, n in counts.items()}
        self.unseen, self.longest = -math.log(total), max(map(len, counts), default=1)
        self.seen: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        """The words of ``name``; names that recur are split once."""
        if name not in self.seen:
            if len(self.seen) >= SEEN_NAMES:
                self.seen.clear()
            self.seen[name] = self._split(name)
        return self.seen[name]

    def _split(self, name: str) -> list[str]:
        best, start = [0.0], [0]
        for end in range(1, len(name) + 1):
            score, at = -math.inf, 0
            for begin in range(max(0, end - self.longest), end):
                word = name[begin:end]
                new = best[begin] + self.known.get(word, self.unseen - len(word) * math.log(10))
                if new > score:
                    score, at = new, begin
            best.append(score)
            start.append(at)
        words, end = [], len(name)
        while end:
            words.append(name[start[end]:end])
            end = start[end]
        return words[::-1]


def address_tokens(host: str, path: str, words: Segmenter) -> list[str]:
    """Distinct words of host and path; numbers count by how many digits they
    have.  Repeats are left out, or one endless address would outweigh all."""
    out = []
    for place, text in ((HOST, host), (PATH, path.lower())):
        for part in _PART.findall(text):
            out += [f"{place}{len(part)} digits"] if part.isdigit() else [place + w for w in words.split(part)]
    return list(dict.fromkeys(out))


# ---------------------------------------------------------------- verdicts

class Opinion:
    """Multinomial naive Bayes over tokens of allowed and blocked addresses.

    Each class starts with ``EXPECTED`` tokens spread like all tokens, so a
    token that one address has is no sign of the smaller class.
    """

    def __init__(self, addresses: tuple[int, int], tokens: dict[str, tuple[int, int]], rare: tuple[int, int]):
        # Index 0 counts allowed addresses, 1 blocked ones; rare tokens are taken as one.
        size = [sum(c[i] for c in tokens.values()) + rare[i] for i in (0, 1)]
        def odds(counts):
            expected = EXPECTED * sum(counts) / max(1, sum(size))
            share = [(counts[i] + expected) / (size[i] + EXPECTED) for i in (0, 1)]
            return math.log(share[1] / share[0]) if sum(counts) else 0.0
        self.prior = math.log((addresses[1] + 1) / (addresses[0] + 1))
        self.odds, self.rare = {t: odds(c) for t, c in tokens.items()}, odds(rare)

    def __call__(self, tokens: Iterable[str]) -> float:
        """Log odds that an address with these tokens is to be blocked."""
        return self.prior + math.fsum(self.odds.get(t, self.rare) for t in tokens)


def learn(addresses: DataFrame) -> Opinion:
    """Learn from rows with ``tokens`` and ``unwanted``."""
    both = lambda: (F.count_if(~F.col("unwanted")).alias("allowed"), F.count_if("unwanted").alias("blocked"))
    counts = store(
        addresses.select("unwanted", F.explode("tokens").alias("token")).groupBy("token").agg(*both())
        .withColumn("n", F.col("allowed") + F.col("blocked")).withColumn("key", F.struct("token", "allowed", "blocked")), "address-words")
    kept = {key["token"]: (key["allowed"], key["blocked"]) for key in frequent(counts, "key", "n")}
    whole = counts.agg(F.sum("allowed"), F.sum("blocked")).first()
    rare = tuple((whole[i] or 0) - sum(c[i] for c in kept.values()) for i in (0, 1))
    return Opinion(tuple(addresses.agg(*both()).first()), kept, rare)


def judge_addresses(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_odds`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns play no
    part.  Repeated rows are judged alike, each on its own.  ``block_odds``
    are the log odds by which addresses without a rule are judged; up to 0
    they are allowed.  Null html has no words.
    """
    counts = store(pages.select(F.explode(page_words(F.col("html"))).alias("word")).groupBy("word").count(), "page-words")
    words = Segmenter(frequent(counts, "word", "count"), unwanted)
    host, path = address_parts(F.col("url"))
    tokens = F.udf(lambda host, path: address_tokens(host, path, words), "array<string>", useArrow=True)
    parts = store(
        pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("tokens", tokens("host", "path"))
        .withColumn("unwanted", F.arrays_overlap("tokens", F.array(*[F.lit(HOST + w) for w in unwanted]))), "addresses")
    odds = F.udf(learn(parts), "double", useArrow=True)
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    return parts.withColumn("found", found).withColumn("block_odds", odds("tokens")).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("block_odds") > 0, "block").otherwise("allow")).alias("verdict"), "block_odds")
