"""Whole texts of an Arrow batch as flat numpy arrays: bytes, words and substring hashes.

The operators that run Python inside Spark tasks work on *chunks*: runs of rows
whose texts add up to a few megabytes, so that memory depends on the chunk size
and the longest single text, not on the rows of a task. Nothing is cut: one very
long text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000

_rng = np.random.Generator(np.random.PCG64(20240501))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z; every other byte stays.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls and doubled when too short."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 65_536)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


@dataclass
class Texts:
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each ascending byte position lies in."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(self)), counts)


def flat_texts(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; null values are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding about ``max_bytes`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(flat_texts(batch.column(column)).sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class SubstringHashes:
    """64-bit hashes of any substring of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=self._sums[1:])
        self._inverse = powers(len(data) + 1, _BASE_INVERSE)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position that has so many after it."""
        n = max(0, len(self._sums) - size)
        return mix64((self._sums[size : size + n] - self._sums[:n]) * self._inverse[:n])


@dataclass
class Words:
    """Every word of some texts in order: its text, byte span and hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def runs(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of marked bytes; a run never crosses texts."""
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = texts.offsets[:-1][texts.sizes > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = texts.offsets[1:][texts.sizes > 0] - 1
    stops[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(texts: Texts) -> Words:
    """Words between spaces and line breaks, hashed with A-Z read as a-z."""
    starts, ends = runs(texts, ~IS_SPACE[texts.data])
    hashes = SubstringHashes(LOWER_ASCII[texts.data]).of(starts, ends)
    return Words(texts.owner(starts), starts, ends, hashes)


@dataclass
class ShingleSets:
    """The distinct shingles of some texts: text i has ``hashes[offsets[i]:offsets[i + 1]]``, sorted."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: Texts, size: int) -> ShingleSets:
    """Sets of ``size`` words in a row; a shorter text has all its words as its one shingle."""
    found = words(texts)
    n = len(found.text)
    counts = np.bincount(found.text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    total = np.zeros(n, dtype=np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    left = (first + counts)[found.text] - np.arange(n)
    for k in range(size):
        total += np.where(left > k, padded[k : k + n], np.uint64(0)) * np.uint64(pow(_BASE, k + 1, 2**64))
    whole = (left >= size) | ((counts[found.text] < size) & (np.arange(n) == first[found.text]))
    hashes, owner = mix64(total[whole]), found.text[whole]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int64)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    kept = np.bincount(owner[new], minlength=len(texts))
    return ShingleSets(hashes[new], np.concatenate([[0], np.cumsum(kept)]).astype(np.int64))
