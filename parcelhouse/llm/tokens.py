"""Token ids of whole texts, as bytes of little-endian unsigned 32-bit ids.

A byte-level vocabulary splits a text before every single space that
follows a visible character, so the ids of a text are the ids of its
space-led words in order.  Most words of a corpus repeat; each worker keeps
the ids of words it has seen (up to ``CACHED_WORDS``) and asks the tokenizer
only for new ones.  Texts with runs of white space, and vocabularies of
another kind, go to the tokenizer whole.

Letters that a later Unicode version added may be none to the tokenizer yet,
so words with characters younger than Unicode 3.2 are left to it, too.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelhouse.llm.common import text_or_empty

CACHED_WORDS = 700_000

# The pattern by which byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _visible_bytes() -> dict[int, str]:
    """How byte-level vocabularies spell the 256 bytes: printable Latin-1
    characters stand for themselves, the others for U+0100 and up in order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


def _is_young(text: str) -> bool:
    return not text.isascii() and any(unicodedata.ucd_3_2_0.category(c) == "Cn" for c in text)


class _Irregular(Exception):
    """A piece whose ids depend on the white space around it."""


class _Parts(dict):
    """Ids of the parts that merging never crosses, by their text."""

    def __init__(self, model):
        super().__init__()
        self.tokenize, self.spelling = model.tokenize, _visible_bytes()

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            spelled = part.replace(" ", self.spelling[32])
        else:
            spelled = part.encode("utf-8", "replace").decode("latin-1").translate(self.spelling)
        if len(self) >= CACHED_WORDS:
            self.clear()
        out = self[part] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(spelled)])
        return out


class _Words(dict):
    """Ids of words by their text; missing ones are put together from parts."""

    def __init__(self, parts: _Parts, lead: str, whole: Callable[[str], bytes]):
        super().__init__()
        self.parts, self.lead, self.whole = parts, lead, whole

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Irregular
        if _is_young(word):
            out = self.whole(self.lead + word)
        elif word.isalpha():
            out = self.parts[self.lead + word]
        elif word[:-1].isalpha():  # a word and one mark after it
            out = self.parts[self.lead + word[:-1]] + self.parts[word[-1]]
        else:
            out = b"".join([self.parts[p] for p in SPLIT.findall(self.lead + word)])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = out
        return out


class TextEncoder:
    """Encodes texts with one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (
            pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
            and not spec.get("normalizer") and spec["model"].get("type") == "BPE"
            and not spec["model"].get("ignore_merges")
        )
        parts = _Parts(self.tokenizer.model)
        self.first, self.rest = _Words(parts, "", self.whole), _Words(parts, " ", self.whole)

    def whole(self, text: str) -> bytes:
        """Ids of a text as the tokenizer gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.by_word:
            head, *tail = text.split(" ")
            try:
                return self.first[head] + b"".join(map(self.rest.__getitem__, tail))
            except _Irregular:
                pass
        return self.whole(text)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary file."""
    return TextEncoder(path)


def token_count(tokenizer: str, text: str = "text") -> Column:
    """Tokens of a text with its end id; null counts as empty, so it has 1."""
    @F.udf("long", useArrow=True)
    def count(value):
        return len(text_encoder(tokenizer).encode(value)) // 4 + 1

    return count(text_or_empty(text))
