"""Secrets in texts: known credential patterns and stretches of high entropy.

Known patterns are assignments to names such as ``password``, access key ids, and long
hexadecimal strings. Besides these, every string of 20 or more token characters is
scanned with a sliding window of 20 characters. Per character class (hexadecimal, or
digits with lower-case, upper-case or both kinds of letters) the window's Shannon entropy is kept up to date from its character
counts as it moves by one; the strings where it passes the class's limit are reported,
unless an allow-list pattern matches them. Letters of one case alone count as a word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.textarrays import chunks

#: In the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: What a text must contain for any of the patterns above to match; one fast pass over all texts.
ANY_SECRET = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[A-Za-z0-9+/_=-]{20}"""

WINDOW = 20
#: Bits per character that a window must pass. A window of 20 different characters has 4.32; smaller
#: alphabets repeat more. About one in a hundred random strings of 20 characters stays below its limit, of hexadecimal ones three.
ENTROPY_LIMITS = {"hexadecimal": 3.0, "lower": 3.4, "upper": 3.3, "mixed": 3.6}

#: Letters as in ``word``, ``NAME`` or ``joinedWords``; random letters of both cases soon have a small one alone among capitals.
_LETTERS = "[a-z]*([A-Z]+[a-z]{2,}|As|At|By|Id|If|In|Is|It|My|No|Of|On|Or|To|Up)*[A-Z]*"
#: Strings that look random and are no secrets: UUIDs, paths, words and short numbers joined by marks, plain numbers.
ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(f"({_LETTERS}[0-9]{{0,4}}[/_=+-])*{_LETTERS}[0-9]{{0,4}}"),
    re.compile(r"[0-9/_=+-]+"),
]


class Span(NamedTuple):
    """A secret's kind and place in code points; the end is exclusive."""

    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy of any ``window`` characters in a row, in bits per character."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += _TERMS[n - 1] - _TERMS[n]
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def _random_looking(text: str) -> bool:
    if any(rule.fullmatch(text) for rule in ALLOWED):
        return False
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        kind = "hexadecimal"
    else:
        kind = "lower" if text == text.lower() else "upper" if text == text.upper() else "mixed"
    return highest_entropy(text) > ENTROPY_LIMITS[kind]


def known_secrets(text: str) -> list[Span]:
    """Matches of the credential patterns, in order of start and kind."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def secrets(text: str) -> list[Span]:
    """All secrets of a text: known patterns, and other strings of high entropy outside them."""
    found = known_secrets(text)
    starts = [x.start for x in found]
    reach = list(accumulate((x.end for x in found), max))
    added = []
    for m in CANDIDATE.finditer(text):
        before = bisect_right(starts, m.start())
        inside = before and reach[before - 1] >= m.end()
        if not inside and _random_looking(m[0]):
            added.append(Span(m.start(), 3, m.end()))
    return sorted(found + added)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text of ``docs`` (doc_id, text); null texts are empty.

    Returns one row per document: ``doc_id`` and ``secrets``, an array of (kind, start, end)
    in code points, ordered by start and then in the order of ``KINDS``. Spans of different
    kinds may overlap. Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in chunks(batches):
            texts = part.column("text").fill_null("")
            hits = pc.match_substring_regex(texts, ANY_SECRET).to_pylist()
            rows = [[{"kind": x.kind, "start": x.start, "end": x.end} for x in secrets(text.as_py())] if hit else []
                    for text, hit in zip(texts, hits)]
            yield pa.record_batch([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns stay.

    Overlapping secrets become one mark. Texts without secrets, and null texts, are unchanged.
    """
    schema = docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            at = part.schema.get_field_index("text")
            texts = part.column(at)
            hits = pc.match_substring_regex(texts.fill_null(""), ANY_SECRET).to_pylist()
            out = [_redacted(text.as_py(), mark) if hit else text.as_py() for text, hit in zip(texts, hits)]
            yield part.set_column(at, part.schema.field(at), pa.array(out, part.schema.field(at).type))

    return docs.mapInArrow(clean, schema)


def _redacted(text: str, mark: str) -> str:
    out, done = [], 0
    for span in secrets(text):
        if span.start >= done:
            out += [text[done : span.start], mark]
        done = max(done, span.end)
    return "".join([*out, text[done:]])
