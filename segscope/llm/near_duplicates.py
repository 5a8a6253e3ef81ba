"""Near duplicates by compressed minimum hashes, confirmed on full shingle sets.

A text is the set of its shingles (some words in a row). Each shingle hash falls
into one of 128 buckets, and a bucket keeps the smallest hash in compressed form:
its count of leading zeros and the ten bits after them. An empty bucket copies the
first filled one in a fixed order of its own, so that registers of short texts agree
as often as their sets do. Texts that share a band of four registers are candidates.

Texts with equal sets form a class first, and only one text of each class goes on.
Within a band no pairs are listed: each member is compared with the band's most
central text. What that leaves in different components is compared further only
where a link is still possible (see ``find_links``), so large families of copies
cost little more than their size.

Null texts and texts without words have an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from segscope.llm.components import components
from segscope.llm.tables import stored
from segscope.llm.textarrays import chunks, flat_texts, mix64, shingle_sets

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: The chance that registers of two different minimum hashes agree, for sets of one size.
COLLISION = 1 / (3 * 2**MANTISSA_BITS)
_EMPTY = np.uint16(0xFFFF)
_ORDER = np.argsort(np.random.Generator(np.random.PCG64(7)).random((REGISTERS, REGISTERS)), axis=1)


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each sorted set ``hashes[offsets[i]:offsets[i + 1]]``."""
    sizes = np.diff(offsets)
    out = np.full((len(sizes), REGISTERS), _EMPTY)
    bucket = (hashes >> np.uint64(57)).astype(np.int64) + np.repeat(np.arange(len(sizes)) * REGISTERS, sizes)
    first = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
    value = (hashes[first] & np.uint64(2**57 - 1)) >> np.uint64(4)
    zeros = 53 - np.frexp(value.astype(np.float64))[1]
    mantissa = (value << (zeros + 1).astype(np.uint64) >> np.uint64(53 - MANTISSA_BITS)) & np.uint64(2**MANTISSA_BITS - 1)
    out.ravel()[bucket[first]] = (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)
    gaps = np.flatnonzero((out == _EMPTY).any(axis=1) & (sizes > 0))
    for part in np.array_split(gaps, len(gaps) // 256 + 1):
        rows = out[part]
        source = _ORDER[np.arange(REGISTERS), (rows != _EMPTY)[:, _ORDER].argmax(axis=2)]
        out[part] = np.where(rows == _EMPTY, np.take_along_axis(rows, source, axis=1), rows)
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per text of (doc_id, text): its number of shingles, a digest of the set, and its registers."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = shingle_sets(flat_texts(part.column("text")), words)
            sums = np.zeros((2, len(sets.hashes) + 1), np.uint64)
            np.cumsum(sets.hashes, out=sums[0, 1:])
            np.cumsum(mix64(sets.hashes ^ np.uint64(0xA5A5A5A5)), out=sums[1, 1:])
            digest = np.diff(sums[:, sets.offsets]).astype(np.int64)
            rows = registers(sets.hashes, sets.offsets)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(sets.sizes), pa.array(digest[0]), pa.array(digest[1]),
                 pa.array([row.tobytes() for row in rows], pa.binary())],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest_1 long, digest_2 long, registers binary")


def full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of the texts whose ``doc_id`` is in ``wanted``, as sorted 64-bit hashes."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = shingle_sets(flat_texts(part.column("text")), words)
            bounds = zip(sets.offsets[:-1].tolist(), sets.offsets[1:].tolist())
            yield pa.record_batch([part.column("doc_id"), pa.array([sets.hashes[a:b].tobytes() for a, b in bounds], pa.binary())],
                                  ["doc_id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.select("doc_id"), "doc_id", "left_semi")
    return chosen.mapInArrow(sets_of, "doc_id long, shingles binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _estimated(percent: int):
    """Whether the corrected estimate leaves a similarity of ``percent`` possible, within five standard errors."""

    @F.arrow_udf(BooleanType())
    def possible(a: pa.Array, b: pa.Array, n: pa.Array) -> pa.Array:
        agreed = (_matrix(a) == _matrix(b)).mean(axis=1)
        jaccard = (agreed - COLLISION) / (1 - COLLISION)
        least = percent / 100
        error = np.sqrt(least * (1 - least) / np.minimum(REGISTERS, np.maximum(1, n.to_numpy(zero_copy_only=False))))
        return pa.array(jaccard >= least - 5 * error)

    return possible


def _confirmed(percent: int):
    """Whether two full sets are similar enough."""

    @F.arrow_udf(BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            both = np.frombuffer(x.as_buffer().to_pybytes() + y.as_buffer().to_pybytes(), np.uint64).copy()
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return similar


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, after a check of sizes and of registers."""
    light = texts.select("doc_id", "n_shingles", "registers")
    sets = texts.select("doc_id", "shingles")
    pairs = pairs.join(light.toDF("a", "n_a", "r_a"), "a").join(light.toDF("b", "n_b", "r_b"), "b")
    pairs = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    pairs = pairs.where(_estimated(percent)("r_a", "r_b", F.least("n_a", "n_b"))).select("a", "b")
    pairs = pairs.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
    return pairs.where(_confirmed(percent)("s_a", "s_b")).select("a", "b")


def _size_class(size: Column) -> Column:
    """Numbers below 64 are classes of their own; larger ones share a class with those up to 1/32 above."""
    shift = F.greatest(F.length(F.bin(size)) - 6, F.lit(0))
    return shift * 32 + F.call_function("shiftright", size, shift)


def _pairs_by_rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts of different components, none of which is missing if it is similar enough.

    With all shingles in one order, the rarest first, two similar texts have one of their first
    few in common: so few that the rest alone is too small an intersection. ``rank`` counts the
    shingles before, which bounds the intersection from a common shingle on, and so the sizes
    that a partner can have. Texts meet by shingle and size: the larger one looks for the sizes
    still possible, so that texts of one template that differ too much never form pairs.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "shingles", 1_000_000):
            sets = part.column("shingles").to_pylist()
            owner = np.repeat(part.column("doc_id").to_numpy(), [len(x) // 8 for x in sets])
            yield pa.record_batch([pa.array(owner), pa.array(np.frombuffer(b"".join(sets), np.int64))], ["doc_id", "shingle"])

    rows = texts.select("doc_id", "shingles").mapInArrow(spread, "doc_id long, shingle long")
    common = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = rows.join(common, "shingle").join(texts.select("doc_id", "component", "n_shingles"), "doc_id")
    alone = F.col("n_shingles") - F.count("*").over(Window.partitionBy("doc_id"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("texts", "shingle")) - 1
    first = shared.withColumn("rank", alone + place).where(F.col("rank") * 100 <= F.col("n_shingles") * (100 - percent))
    n, rank = F.col("n_shingles"), F.col("rank")
    low = F.ceil(n * percent / 100)
    high = F.least(n, F.floor((n - rank) * (100 + percent) / percent) - n)
    larger = first.where(low <= high).withColumn("class", F.explode(F.sequence(_size_class(low), _size_class(high))))
    smaller = first.where(rank * (100 + percent) <= n * (100 - percent)).withColumn("class", _size_class(n))
    names = ["doc_id", "component", "n_shingles", "rank"]
    one, other = (side.select("shingle", "class", *(F.col(c).alias(f"{c}_{x}") for c in names))
                  for side, x in ((larger, "a"), (smaller, "b")))
    most = F.least(F.col("n_shingles_a") - F.col("rank_a"), F.col("n_shingles_b") - F.col("rank_b"))
    pairs = one.join(other, ["shingle", "class"]).where(
        (F.struct("n_shingles_a", "doc_id_a") > F.struct("n_shingles_b", "doc_id_b")) & (F.col("component_a") != F.col("component_b"))
        & (most * 100 >= (F.col("n_shingles_a") + F.col("n_shingles_b") - most) * percent))
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def find_links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between class texts that connect all texts joined by similar pairs.

    First every member of a band is compared with the band's most central text, the
    one that shares bands with most others. Then the texts of bands whose members are
    still in different components are compared across components, where they have rare
    shingles in common (see ``_pairs_by_rare_shingles``).
    """
    band = F.explode(F.expr(f"transform(sequence(0, {REGISTERS // BAND - 1}), k -> "
                            f"xxhash64(k, substring(registers, k * {2 * BAND} + 1, {2 * BAND})))"))
    bands = classes.select("doc_id", band.alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    bands = stored(bands.join(sizes, "band"), "bands")

    crowded = bands.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    texts = stored(classes.select("doc_id", "n_shingles", "registers").join(crowded, "doc_id")
                   .join(full_sets(docs, crowded, words), "doc_id"), "sets")
    centre = bands.join(texts.select("doc_id", "weight"), "doc_id").groupBy("band").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("centre"))
    pairs = bands.join(centre, "band").select(F.col("doc_id").alias("a"), (-F.col("centre.id")).alias("b"))
    links = stored(_similar(pairs.where("a <> b").distinct(), texts, percent), "links")

    found = components(links).select(F.col("node").alias("doc_id"), "component")
    placed = bands.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = placed.join(split.select("band"), "band").select("doc_id", "component").distinct()
    pairs = _pairs_by_rare_shingles(stored(texts.join(unsettled, "doc_id"), "unsettled"), percent)
    return links.union(_similar(pairs, texts, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document.

    ``docs`` needs ``doc_id`` (unique, never null) and ``text``; other columns are
    ignored. Two texts are linked when their sets of ``words``-word shingles have at
    least ``percent`` percent of their union in common. Returns one row per document:
    ``doc_id``, ``n_shingles``, and ``component_id``, the smallest id that links lead
    to, the document's own included. A text without words has no shingles and no links;
    a text with fewer words than a shingle has them all as one shingle.
    """
    signed = stored(signatures(docs, words), "signatures")
    digest = ["n_shingles", "digest_1", "digest_2"]
    classes = signed.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("doc_id"), F.min("registers").alias("registers"))
    classes = stored(classes, "classes")
    groups = components(find_links(docs, classes, words, percent)).select(F.col("node").alias("doc_id"), "component")
    classes = classes.join(groups, "doc_id", "left").select(*digest, F.coalesce("component", "doc_id").alias("component"))
    return signed.select("doc_id", *digest).join(classes, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
