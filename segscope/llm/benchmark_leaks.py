"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units are
replaced by typed placeholders, all other words are lower-cased. In a second reading, every
capitalised word is a name unless it is a common function word, so a question reads the same
wherever it stands, and names that open a sentence can differ. Windows of template words
are hashed and joined between documents and benchmark items. Where windows match in one
alignment, the values behind the placeholders are compared: in a re-parameterised question,
each value of the item stands for one value in the document throughout. Windows that are little
more than placeholders carry no question; they match word for word, or not at all if they are short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.tables import stored
from segscope.llm.textarrays import LOWER_ASCII, SubstringHashes, chunks, flat_texts, mix64, powers, runs

#: Words in a window; a shorter item is one window as a whole.
WINDOW = 8
#: An item has leaked if so large a share of its windows matches, or so many of them.
LEAST_SHARE, LEAST_WINDOWS = 0.5, 6
#: The least share of values that must be replaced consistently.
CONSISTENT = 0.75
#: Words besides placeholders that a window needs to match as a template.
LEAST_PLAIN = 3
#: Windows of so many words can match word for word whatever they say; shorter ones need a word
#: that is neither a placeholder nor a function word, and this many words.
ANY_WORDS, TELLING_WORDS = 6, 3
#: Benchmark windows that one pass over the documents looks for; more take more passes.
WINDOWS_PER_PASS = 2_000_000

UNITS = """mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms pound pounds ounce
ounces ton tons ml l liter liters litre litres gallon gallons cup cups s sec second seconds minute minutes hour hours day days week
weeks month months year years dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts""".split()
NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
#: Words that open sentences and are no names.
FUNCTION_WORDS = """a an the this that these those what who whom whose which when where why how if is are was were be been do does did
has have had can could will would shall should may might must i you he she it we they his her its my our your their there here in on at
of to for from by with without about after before during between under over into and or but nor so as than then while because since
until although though not no each every all both some any many much most few more once given suppose let""".split()

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(x) for x in ".!?:\n\""]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0x1111111111111111, 0x2222222222222222, 0x3333333333333333))


def _known(words: list[str]) -> np.ndarray:
    texts = flat_texts(pa.array(words))
    return np.sort(SubstringHashes(texts.data).of(texts.offsets[:-1], texts.offsets[1:]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def template(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template words of some texts in both readings, the plain words behind them, and where each text's words begin.

    Marks between two digits belong to the number. Placeholders have one hash for each type.
    """
    texts = flat_texts(column)
    data = texts.data
    inside = _WORD[data]
    digit = _DIGIT[data]
    if len(data) > 2:
        inside[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    starts, ends = runs(texts, inside)
    # Capitals among the two-byte Latin letters, such as É, have small letters 32 above them.
    lowered = LOWER_ASCII[data]
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lowered[accented] += np.uint8(32)
    plain = SubstringHashes(lowered).of(starts, ends)
    capital = (data[starts] != lowered[starts]) | accented[np.minimum(starts + 1, len(data) - 1)]
    stops = np.append(0, np.cumsum(_STOP[data]))
    before = np.append(0, ends[:-1])[: len(starts)]
    opening = stops[starts] > stops[before]
    offsets = np.searchsorted(starts, texts.offsets)
    opening[offsets[:-1][np.diff(offsets) > 0]] = True
    second = np.minimum(starts + 1, len(data) - 1)
    shouted = (ends - starts > 1) & (data[second] >= ord("A")) & (data[second] <= ord("Z"))
    name = capital & ~shouted
    words = np.where(name & ~opening, _NAME, plain)
    anywhere = np.where(name & ~_among(plain, _known(FUNCTION_WORDS)), _NAME, plain)
    unit, number = _among(plain, _known(UNITS)), digit[starts] | _among(plain, _known(NUMBERS))
    for reading in (words, anywhere):
        reading[unit] = _UNIT
        reading[number] = _NUMBER
    return words, anywhere, plain, offsets


def _windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all windows of ``size`` words that lie in one text, and their hashes."""
    n = max(0, len(words) - size + 1)
    sums = np.append(np.uint64(0), np.cumsum(words * powers(len(words), 0xD6E8FEB86659FD93)))
    inverse = powers(len(words) + 1, pow(0xD6E8FEB86659FD93, -1, 2**64))
    hashes = mix64((sums[size : size + n] - sums[:n]) * inverse[:n] + np.uint64(size))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(owner[:n] == owner[size - 1 : size - 1 + n]) if n else np.zeros(0, int)
    return at, hashes[at]


def _readings(words: np.ndarray, anywhere: np.ndarray, plain: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Template words, places and hashes of the windows in the first reading, then of those that differ in the second."""
    at, exact = _windows(plain, offsets, size)

    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marks))
        return sums[at + size] - sums[at]

    telling = count(~_held(anywhere) & ~_among(plain, _known(FUNCTION_WORDS)))
    before = np.zeros(len(at), np.uint64)
    for reading in (words, anywhere):
        told = count(~_held(reading))
        hashes = np.where((told >= LEAST_PLAIN) & (telling > 0), _windows(reading, offsets, size)[1], ~exact)
        new = (hashes != before) & ((size >= ANY_WORDS) | ((size >= TELLING_WORDS) & (telling > 0)))
        yield reading, at[new], hashes[new]
        before = np.where(new, hashes, before)


def _held(words: np.ndarray) -> np.ndarray:
    """Which template words are placeholders."""
    return (words == _NUMBER) | (words == _NAME) | (words == _UNIT)


def _slots(words: np.ndarray, plain: np.ndarray, at: np.ndarray, size: int) -> pa.Array:
    """For each window, the values behind its placeholders, in order."""
    if not len(at):
        return pa.array([], pa.list_(pa.int64()))
    spread = at[:, None] + np.arange(size)
    held = _held(words[spread])
    ends = np.append(0, np.cumsum(held.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(plain[spread][held].astype(np.int64)))


_SCHEMA = "id long, place long, size int, words int, template long, slots array<long>"


def item_windows(items: DataFrame) -> DataFrame:
    """All windows of benchmark items (item_id, text), with the number of words in the item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            ids = part.column("item_id").to_pylist()
            for k in range(part.num_rows):
                words, anywhere, plain, offsets = template(part.column("text").slice(k, 1))
                size = min(WINDOW, len(words))
                if not size:
                    continue
                for reading, at, hashes in _readings(words, anywhere, plain, offsets, size):
                    n = len(at)
                    yield pa.record_batch(
                        [pa.array([ids[k]] * n, pa.int64()), pa.array(at, pa.int64()), pa.array([size] * n, pa.int32()),
                         pa.array([len(words)] * n, pa.int32()), pa.array(hashes.astype(np.int64)), _slots(reading, plain, at, size)],
                        ["id", "place", "size", "words", "template", "slots"])

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _SCHEMA)


def _matching_windows(docs: DataFrame, wanted: np.ndarray, sizes: list[int]) -> DataFrame:
    """The documents' windows whose template hash is among ``wanted`` (sorted)."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sieve = np.zeros(2**22, dtype=bool)
        sieve[known & np.uint64(2**22 - 1)] = True
        for part in chunks(batches):
            words, anywhere, plain, offsets = template(part.column("text"))
            for reading, at, hashes, size in ((*x, size) for size in sizes for x in _readings(words, anywhere, plain, offsets, size)):
                hit = np.flatnonzero(sieve[hashes & np.uint64(2**22 - 1)])
                hit = hit[_among(hashes[hit], known)]
                at, hashes = at[hit], hashes[hit]
                text = np.searchsorted(offsets, at, side="right") - 1
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(text)), pa.array(at - offsets[text], pa.int64()),
                     pa.array([size] * len(at), pa.int32()), pa.array(np.diff(offsets)[text], pa.int32()),
                     pa.array(hashes.astype(np.int64)), _slots(reading, plain, at, size)],
                    ["id", "place", "size", "words", "template", "slots"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, _SCHEMA)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents (doc_id, text) contain which benchmark items (item_id, text).

    Returns one row per document and leaked item: ``doc_id``, ``item_id``, ``windows`` (how many
    of the item's windows match), ``share`` (of all its windows) and ``verbatim`` (whether one
    place has the whole item with its own values). Null and empty texts match nothing, nor do items
    that are a mere name or number. Other columns are ignored.
    """
    found = stored(item_windows(items), "items")
    sizes = [row[0] for row in found.select("size").distinct().collect()]
    passes = -(-found.count() // WINDOWS_PER_PASS)
    matches = None
    for k in range(max(1, passes)):
        block = found.where(F.pmod("template", F.lit(max(1, passes))) == k).select("template").distinct().toArrow()
        wanted = np.sort(block["template"].to_numpy().astype(np.uint64)) if block.num_rows else np.zeros(1, np.uint64)
        part = _matching_windows(docs, wanted, sizes)
        matches = part if matches is None else matches.union(part)
    items_side = found.select("template", F.col("id").alias("item_id"), F.col("place").alias("item_place"),
                              (F.col("words") - F.col("size") + 1).alias("item_windows"), F.col("slots").alias("item_slots"))
    pairs = matches.join(items_side, "template").select(
        F.col("id").alias("doc_id"), "item_id", "item_place", "item_windows",
        (F.col("place") - F.col("item_place")).alias("shift"), F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")).alias("values"))
    aligned = pairs.groupBy("doc_id", "item_id", "item_windows", "shift").agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_list("values"))).alias("values"))
    aligned = aligned.where(F.size(F.array_distinct("values.a")) >= CONSISTENT * F.size("values")).withColumn(
        "same", (F.size("places") == F.col("item_windows")) & F.forall("values", lambda x: x["a"] == x["b"]))
    leaks = aligned.select("doc_id", "item_id", "item_windows", F.explode("places").alias("place"), "same").groupBy(
        "doc_id", "item_id", "item_windows").agg(
        F.count_distinct("place").alias("windows"), F.some("same").alias("verbatim"))
    return leaks.withColumn("share", F.col("windows") / F.col("item_windows")).where(
        (F.col("share") >= LEAST_SHARE) | (F.col("windows") >= LEAST_WINDOWS)).select(
        "doc_id", "item_id", "windows", "share", "verbatim")
