"""Token ids of whole texts from a word-based BPE tokenizer, with frequent words encoded once."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer, pre_tokenizers

REMEMBERED = 120_000
# The tokenizer's own split of lower-cased text, and a faster one for text in common letters.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
COMMON = re.compile(r"[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[!-/:-@\[-`{-~]+")
UNCOMMON = re.compile(r"[^ \t-\r!-~ß-öø-ÿ]")


class Pieces(dict):
    """Little-endian unsigned 32-bit ids by piece of text, made when first asked for.

    Pieces are forgotten once REMEMBERED others have been asked for since.
    """

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None}))
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("I", self.model.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, several times faster."""

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.ids = Pieces(definition).__getitem__

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; none for null."""
        if not text:
            return b""
        if "<|" in text:  # may hold control strings, which the tokenizer looks for first
            return self._in_full(text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # The tokenizer lower-cases letter by letter; Python looks at a capital sigma's neighbours.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        if not UNCOMMON.search(text):
            return b"".join(map(self.ids, COMMON.findall(text)))
        # Whether a character that one Unicode version lacks is a letter depends on the version.
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            return self._in_full(text)
        return b"".join(map(self.ids, SPLIT.findall(text)))

    def _in_full(self, text: str) -> bytes:
        return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process; pieces stay known from task to task."""
    return WordTokenizer(definition)
