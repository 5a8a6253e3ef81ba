"""Spelling variants: words that differ from a more frequent word by one letter.

Words are counted over all texts. For every word that is frequent enough, the spellings one
letter away are generated inside the tasks and looked up in Bloom filters, one for each word
length, that hold the whole vocabulary in a few bytes a word. Only spellings that the filters
know are shuffled, to a join with the vocabulary that removes the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.tables import stored
from segscope.llm.textarrays import LOWER_ASCII, SubstringHashes, Texts, chunks, flat_texts, mix64, powers, runs

#: Code points of words after A-Z became a-z: a to z, and U+00C0 to U+00FF.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])

#: Filters are made, sent to the tasks and probed in passes of at most so many bytes.
FILTER_BYTES = 64_000_000
BITS_PER_WORD = 24
#: Each word sets so many bits of one 64-bit block.
BITS_SET = 4

#: Words whose spellings one task looks up; there are hundreds for each word.
WORDS_PER_TASK = 50_000
#: Letters whose replacements are probed at once.
PROBED_LETTERS = 1_000
_INVERSE = np.uint64(pow(int(powers(2)[1]), -1, 2**64))
_CODES = mix64(np.arange(1, 257, dtype=np.uint64))


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF."""
    data = texts.data
    letter = np.zeros(256, dtype=bool)
    letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3]] = True
    inside = letter[data]
    inside[1:] |= data[:-1] == 0xC3
    return runs(texts, inside)


def count_words(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs: ``word`` and ``n``.

    ``docs`` needs ``text``; null and empty texts have no words. Repeated rows count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = flat_texts(part.column("text"))
            starts, ends = letter_runs(texts)
            leads = np.append(0, np.cumsum(texts.data == 0xC3))
            long = ends - starts - (leads[ends] - leads[starts]) >= min_length
            starts, ends = starts[long], ends[long]
            lower = LOWER_ASCII[texts.data]
            _, first, n = np.unique(SubstringHashes(lower).of(starts, ends), return_index=True, return_counts=True)
            body = lower.tobytes()
            found = [body[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.record_batch([pa.array(found, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Spellings:
    """Words of a batch as code points laid end to end, with a hash that is a sum over letters."""

    codes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Spellings:
        texts = flat_texts(column)
        after_lead = np.append(False, texts.data[:-1] == 0xC3)[: len(texts.data)]
        kept = texts.data != 0xC3
        codes = np.where(after_lead, texts.data + np.uint8(0x40), texts.data)[kept]
        offsets = np.append(0, np.cumsum(kept))[texts.offsets]
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(codes)) - offsets[owner]
        terms = _CODES[codes] * powers(int(sizes.max(initial=0)) + 1)[place]
        sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        return cls(codes, owner, place, sizes, terms, sums[offsets[1:]] - sums[offsets[:-1]])

    def shortened(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters whose removal gives a new spelling, and its hash; of equal neighbours only the first counts."""
        new = np.flatnonzero((self.place == 0) | (self.codes != np.append(0, self.codes[:-1])[: len(self.codes)]))
        sums = np.cumsum(self.terms, dtype=np.uint64)
        before_word = (sums - self.terms)[np.flatnonzero(self.place == 0)] if len(sums) else sums
        starts = np.zeros(len(self.sizes), np.uint64)
        starts[self.sizes > 0] = before_word
        head = (sums - self.terms)[new] - starts[self.owner[new]]
        tail = self.hashes[self.owner[new]] - head - self.terms[new]
        return new, head + tail * _INVERSE

    def replaced(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Runs of letters, and the hashes of the spellings with each letter of the alphabet in their place."""
        scale = powers(int(self.sizes.max(initial=0)) + 1)
        for at in range(0, len(self.codes), PROBED_LETTERS):
            part = slice(at, at + PROBED_LETTERS)
            hashes = np.multiply.outer(scale[self.place[part]], _CODES[ALPHABET])
            hashes += (self.hashes[self.owner[part]] - self.terms[part])[:, None]
            yield part, hashes


@dataclass
class Filters:
    """Blocked Bloom filters for each word length, laid end to end.

    ``starts`` has the first block of each length, and the end. A pass holds the blocks from
    ``first`` on that ``blocks`` has; spellings of other blocks are left to other passes.
    """

    starts: np.ndarray
    first: int = 0
    blocks: np.ndarray | None = None

    def places(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The block of each spelling; ``sizes`` are word lengths that can be broadcast to ``hashes``."""
        sizes = np.minimum(sizes, len(self.starts) - 2)
        place = hashes >> np.uint64(32)
        place *= (self.starts[sizes + 1] - self.starts[sizes]).astype(np.uint64)
        place >>= np.uint64(32)
        place += self.starts[sizes].astype(np.uint64)
        return place.view(np.int64)

    def know(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Positions in flat ``hashes`` of spellings that may be words in this pass: all that are, and a few others."""
        block = self.places(hashes, sizes).ravel()
        hashes = hashes.ravel()
        block -= self.first
        maybe = None
        if self.first or len(self.blocks) < self.starts[-1]:
            maybe = np.flatnonzero((block >= 0) & (block < len(self.blocks)))
            block, hashes = block[maybe], hashes[maybe]
        bits = self.blocks[np.minimum(block, len(self.blocks) - 1)]
        for k in range(BITS_SET):
            hit = np.flatnonzero(bits >> _bit(hashes, k) & np.uint64(1))
            maybe, bits, hashes = hit if maybe is None else maybe[hit], bits[hit], hashes[hit]
        return maybe


def _bit(hashes: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th bit that a spelling sets in its block."""
    return hashes >> np.uint64(6 * k + 2) & np.uint64(63)


def _passes(words: DataFrame, counts: dict[int, int], filter_bytes: int) -> Iterator[Filters]:
    """The filters of all words, in passes of at most ``filter_bytes``; ``counts`` has the words of each length."""
    widths = np.zeros(max(counts, default=0) + 2, dtype=np.int64)
    for size, count in counts.items():
        widths[size] = 1 + count * BITS_PER_WORD // 64
    layout = Filters(np.append(0, np.cumsum(widths)))
    step = max(1, filter_bytes // 8)
    for first in range(0, int(layout.starts[-1]), step):
        last = min(first + step, int(layout.starts[-1]))

        def mark(batches: Iterator[pa.RecordBatch], first: int = first, last: int = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spelt = Spellings.of(batch.column("word"))
                block = layout.places(spelt.hashes, spelt.sizes)
                bits = np.bitwise_or.reduce([np.uint64(1) << _bit(spelt.hashes, k) for k in range(BITS_SET)])
                here = (block >= first) & (block < last)
                yield pa.record_batch([pa.array(block[here] - first), pa.array(bits[here].view(np.int64))], ["block", "bits"])

        found = words.select("word").mapInArrow(mark, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        blocks = np.zeros(last - first, np.uint64)
        blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        yield Filters(layout.starts, first, blocks)


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` and ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``,
    each pair in both directions.
    """

    def guesses(filters) -> DataFrame:
        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = filters.value
            for batch in batches:
                spelt, texts = Spellings.of(batch.column("word")), batch.column("word").to_pylist()
                owners, found = [], []
                letters, hashes = spelt.shortened()
                hits = letters[known.know(hashes, spelt.sizes[spelt.owner[letters]] - 1)]
                for word, at in zip(spelt.owner[hits].tolist(), spelt.place[hits].tolist()):
                    owners.append(word)
                    found.append(texts[word][:at] + texts[word][at + 1 :])
                for part, hashes in spelt.replaced():
                    hits, new = np.divmod(known.know(hashes, spelt.sizes[spelt.owner[part]][:, None]), len(ALPHABET))
                    later = ALPHABET[new] > spelt.codes[part][hits]
                    hits, new = hits[later] + part.start, ALPHABET[new[later]]
                    for word, at, letter in zip(spelt.owner[hits].tolist(), spelt.place[hits].tolist(), new.tolist()):
                        owners.append(word)
                        found.append(texts[word][:at] + chr(letter) + texts[word][at + 1 :])
                rows = batch.select(["word", "n"]).take(pa.array(owners, pa.int64()))
                yield pa.record_batch([*rows.columns, pa.array(found, pa.string())], ["word", "n", "near"])

        return spread.mapInArrow(probe, "word string, n long, near string")

    counts = {row["size"]: row["count"] for row in words.groupBy(F.length("word").alias("size")).count().collect()}
    spread = words.select("word", "n").repartition(1 + sum(counts.values()) // WORDS_PER_TASK)
    context = words.sparkSession.sparkContext
    found = [guesses(context.broadcast(filters)) for filters in _passes(words, counts, filter_bytes)]
    found = reduce(DataFrame.union, found) if found else words.selectExpr("word", "n", "word as near").limit(0)
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's form, the form's form and so on lead to."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The more usual spelling of every word of ``docs``.

    ``docs`` needs ``text``; other columns are ignored, null texts have no words, and repeated
    rows count again. Words are runs of Latin letters with A-Z read as a-z; those with at least
    ``min_length`` letters and ``min_count`` occurrences are returned. A word's ``form`` is the
    most frequent word one letter away (of equals the first in code-point order), if it occurs
    at least ``ratio`` times as often, else null; ``root`` is where forms of forms end.
    ``ratio`` must be above 1, so that they end. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (words one letter away) and ``form_n``.
    """
    words = stored(count_words(docs, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, filter_bytes).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                              F.when(usual, -F.col("best.order")).alias("form_n")), "near-words")
    rows = words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
