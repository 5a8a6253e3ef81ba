"""Byte-pair encoding of many texts, each different word encoded once.

In this vocabulary's split pattern a token never reaches across a space that a visible
character follows, so a text is cut there and each piece's ids are looked up.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import tiktoken

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one control token, in texts as well.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: Different words kept in memory, and the longest of them.
REMEMBERED, LONGEST = 400_000, 40

_WIDE_SPACE = re.compile(r" (?!\S)")
_WORD_SPACE = re.compile(r" (?=\S)")


class WordTokenizer(dict):
    """Token ids of words after a space, as little-endian 16-bit numbers, filled in as words turn up.

    ``folder`` holds ``byte_bpe_50k.tiktoken``, the vocabulary of ``byte_bpe_50k.json`` as
    ranks; by default it is the folder that ``TOKENIZER_DIR`` names. ``END_OF_TEXT`` in a text
    is one token; other control strings are ordinary text.
    """

    def __init__(self, folder: str | None = None):
        super().__init__()
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("H", self._encode(" " + word)).tobytes()
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        end = array("H", [END_OF_TEXT_ID]).tobytes()
        return np.frombuffer(end.join(map(self.encode_ordinary, text.split(END_OF_TEXT))), "<u2")

    def encode_ordinary(self, text: str) -> bytes:
        """The ids as bytes, with ``END_OF_TEXT`` taken as ordinary text: for files in which its id ends a document."""
        words = _WORD_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        first = array("H", self._encode(words[0])).tobytes()
        return first + b"".join(map(self.__getitem__, words[1:]))


_loaded: dict[str | None, WordTokenizer] = {}


def word_tokenizer(folder: str | None = None) -> WordTokenizer:
    """The tokenizer of this process, loaded at its first use."""
    if folder not in _loaded:
        _loaded[folder] = WordTokenizer(folder)
    return _loaded[folder]
