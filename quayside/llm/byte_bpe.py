"""Byte-level BPE encoding from a tokenizer file, with a cache of whole words."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

# The split pattern that goes with byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a process keeps, about 50 MB.
CACHED_WORDS = 300_000
_SPACES = re.compile(r"\s | \s")


class Encoder(dict):
    """Ids as little-endian unsigned 32-bit bytes, for words that follow a space."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Printable bytes stand for themselves in the file; the others are numbered from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        code = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(code[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.size = max([*ranks.values(), *self.special.values()]) + 1

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.bpe.encode_ordinary(" " + word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str, special: bool = True) -> bytes:
        """The ids of ``text``; special tokens' strings in it are such tokens if ``special``, else plain text.

        A single space between two other characters always begins a new piece
        of the split pattern, so words can be encoded one by one.
        """
        if special and any(s in text for s in self.special):
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        if _SPACES.search(text):
            return array("I", self.bpe.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        return array("I", self.bpe.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    """One encoder per process and tokenizer."""
    return Encoder(source)
