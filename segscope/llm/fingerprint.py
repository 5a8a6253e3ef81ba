"""Document fingerprints by locally consistent parsing.

A text is parsed into a hierarchy of phrases. On every level, runs of one symbol
become one symbol first. Deterministic coin tossing then labels each symbol by
the lowest bit in which it differs from its left neighbour; three more rounds
shrink the labels to six values, and a phrase begins wherever a label exceeds
both neighbours. Phrases hold 2 to about 10 symbols and each is named by a hash
of its symbols; the names are the next level's symbols.

Where a phrase begins depends only on a few symbols around it, so a passage gets
the same phrase names wherever it stands in a text, except near its two ends. A
fingerprint keeps the smallest hashes among a text's phrase names of the second
level (about ten characters each) and above.

Null and empty texts have the empty fingerprint. Texts of any length are parsed
whole. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from segscope.llm.textarrays import _BASE_INVERSE, _BYTE_CODES, Texts, chunks, flat_texts, mix64, powers

#: Phrase hashes kept for each text; likeness has a standard error of about 1 / (2 * sqrt(KEPT)).
KEPT = 64
#: The lowest level whose phrase names count. Shorter phrases occur in any text of a language.
FIRST_LEVEL = 2


def _toss(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which two unequal symbols differ, plus the right one's bit there."""
    low = left ^ right
    low &= ~low + low.dtype.type(1)
    place = np.bitwise_count(low - low.dtype.type(1))
    return (place << np.uint8(1)) | ((right & low) != 0)


_pairs = np.arange(256, dtype=np.uint8)
_TOSS = _toss(_pairs[:, None], _pairs[None, :]).ravel()


def _toss_bytes(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    pair = symbols.astype(np.uint16)
    left = pair << np.uint16(8)
    pair[1:] |= left[:-1]
    own = symbols[begins].astype(np.uint16)
    pair[begins] = own | ((own ^ np.uint16(1)) << np.uint16(8))
    return _TOSS[pair]


def _labels(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Labels under 6, unequal between neighbours of one text, from symbols that are."""
    if symbols.dtype == np.uint8:
        labels = _toss_bytes(symbols, begins)
    else:
        left = np.empty_like(symbols)
        left[1:] = symbols[:-1]
        left[begins] = ~symbols[begins]
        labels = _toss_bytes(_toss(left, symbols), begins)
    return _toss_bytes(_toss_bytes(labels, begins), begins)


def parse_level(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases of each text, and where each text's names begin.

    Symbols are bytes on the lowest level and 64-bit names above it.
    """
    filled = offsets[:-1][np.diff(offsets) > 0]
    new = np.empty(len(symbols), dtype=bool)
    np.not_equal(symbols[1:], symbols[:-1], out=new[1:])
    new[filled] = True
    at = np.flatnonzero(new)
    symbols = symbols[at]
    names = _BYTE_CODES[symbols] if symbols.dtype == np.uint8 else symbols.copy()
    length = np.diff(at, append=len(new))
    repeated = np.flatnonzero(length > 1)
    names[repeated] = mix64(names[repeated] + length[repeated].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    offsets = np.searchsorted(at, offsets)
    sizes = np.diff(offsets)
    filled = offsets[:-1][sizes > 0]

    labels = _labels(symbols, filled)
    rises = labels[1:] > labels[:-1]
    begins = np.zeros(len(labels), dtype=bool)
    np.greater(rises[:-1], rises[1:], out=begins[1:-1])
    begins[offsets[1:][sizes > 0] - 1] = False
    begins[filled] = True
    at = np.flatnonzero(begins)

    sums = np.zeros(len(names) + 1, dtype=np.uint64)
    names *= powers(len(names))
    np.cumsum(names, out=sums[1:])
    edges = sums[np.append(at, len(names))]
    phrases = mix64(np.diff(edges) * powers(len(names) + 1, _BASE_INVERSE)[at])
    return phrases, np.searchsorted(at, offsets)


def sketches(texts: Texts) -> list[np.ndarray]:
    """For each text, its smallest distinct phrase hashes in ascending order."""
    symbols, offsets = texts.data, texts.offsets
    names: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    level = 0
    active = np.diff(offsets) > 0
    while active.any():
        symbols, offsets = parse_level(symbols, offsets)
        level += 1
        sizes = np.diff(offsets)
        counted = active if level >= FIRST_LEVEL else active & (sizes == 1)
        keep = np.repeat(counted, sizes)
        names.append((mix64(symbols[keep] + np.uint64(level)) >> np.uint64(32)).astype(np.uint32))
        owners.append(np.repeat(np.arange(len(sizes)), sizes)[keep])
        active = sizes > 1
        symbols = symbols[np.repeat(active, sizes)]
        offsets = np.concatenate([[0], np.cumsum(np.where(active, sizes, 0))])
    if not names:
        return [np.zeros(0, np.uint32)] * len(texts)
    both = np.sort((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | np.concatenate(names))
    both = both[np.append(True, both[1:] != both[:-1])]
    cuts = np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    hashes = both.astype(np.uint32)
    return [hashes[a : min(b, a + KEPT)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def likeness_of(a: str, b: str) -> float:
    """The estimated share of phrases that two texts have in common, 0 to 1, from their fingerprints."""
    if a == b:
        return 1.0
    x = {a[i : i + 8] for i in range(0, len(a), 8)}
    y = {b[i : i + 8] for i in range(0, len(b), 8)}
    union, shared = x | y, x & y
    if len(x) >= KEPT or len(y) >= KEPT:
        union = set(sorted(union)[:KEPT])
        shared &= union
    jaccard = len(shared) / len(union)
    return 2 * jaccard / (1 + jaccard)


@F.arrow_udf(StringType())
def _fingerprint(column: pa.Array) -> pa.Array:
    out: list[str] = []
    for part in chunks([pa.record_batch([column], ["text"])]):
        out += [x.astype(">u4").tobytes().hex() for x in sketches(flat_texts(part.column("text")))]
    return pa.array(out, pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.fill_null("").to_pylist(), b.fill_null("").to_pylist())
    return pa.array([likeness_of(x, y) for x, y in pairs], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, in hexadecimal; equal texts have equal ones."""
    return _fingerprint(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are by their fingerprints: the share of phrases in common, 0 to 1."""
    return _likeness(a, b)
