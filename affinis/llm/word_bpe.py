"""Fast encoding with lower-casing BPE vocabularies that mark word ends.

The ids equal those of the ``tokenizers`` library for the same file.  Words
repeat, so each task keeps the ids of words it has met; new ones are merged by
``tiktoken``, to which the end of a word is one more byte: the space, which no
word holds.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from affinis.llm.chunked_bpe import _byte_of_symbol

#: Word ids that one Python worker remembers.
REMEMBERED = 600_000
_MARKS = ("", ",", ".")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class _Remembered(dict):
    """Ids by text, computed when missing and kept while there is room."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        ids = self.compute(text)
        if len(self) < REMEMBERED and len(text) < 64:
            self[text] = ids
        return ids


class WordEncoder:
    """Encodes texts to arrays of little-endian 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        symbols, end = _byte_of_symbol(), spec["model"]["end_of_word_suffix"]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(end)
                ranks[bytes(symbols[c] for c in word) + b" " * (word != token)] = i
        self.merges = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.known = _Remembered(self._new)
        self.words = _Remembered(lambda word: self._merged([word]))
        self.marks = {m: self._merged([m] if m else []) for m in _MARKS}

    def _merged(self, pieces: list[str]) -> bytes:
        ids = array("I", self.merges.encode_ordinary(" ".join(pieces) + " ")) if pieces else array("I")
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _new(self, chunk: str) -> bytes:
        word, mark = (chunk[:-1], chunk[-1]) if chunk.endswith((",", ".")) else (chunk, "")
        if not (word.isascii() and word.isalpha()):
            # Each character is lower-cased alone, a capital sigma at the end of a word as well.
            plain = unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3").lower()
            return self._merged(_PIECES.findall(plain))
        word = word.lower()
        return self.words[word] + self.marks[mark]

    def _ordinary(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if "<|" not in text:
            return np.frombuffer(self._ordinary(text), "<u4")
        parts = [np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._ordinary(p)
                 for p in self.split_special.split(text)]
        return np.frombuffer(b"".join(parts), "<u4")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)
