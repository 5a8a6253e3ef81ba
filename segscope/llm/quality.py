"""Text quality from document statistics, by kernel ridge regression at any scale.

Every text becomes a few statistics: its make-up of letters, capitals, marks and spaces, how
words repeat, and the same for its worst part. Random Fourier features turn a Gaussian kernel
over them into a linear model, whose normal equations are sums over documents: each task adds
up its own, and only the sums travel. Isotonic regression makes the ridge scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.tables import stored
from segscope.llm.textarrays import IS_SPACE, Texts, chunks, flat_texts, words

#: Words in a part; each text is also described by the worst of its parts.
PART_WORDS = 32

FEATURES = 256
RIDGE = 1.0
#: Scores are calibrated on labelled documents that the model has not seen, in so many folds.
FOLDS = 5
#: Calibration sees scores in steps of one part in so many.
STEPS = 500


def _members(*ranges: range) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for some in ranges:
        out[some] = True
    return out


_CAPITAL = _members(range(ord("A"), ord("Z") + 1))
_LETTER = _CAPITAL | _members(range(ord("a"), ord("z") + 1), range(0x80, 0x100))
_DIGIT = _members(range(ord("0"), ord("9") + 1))
_SENTENCE = _members(*(range(ord(c), ord(c) + 1) for c in ".,;:?'-\""))
#: Kinds of bytes whose share is a statistic; the last are all other marks.
KINDS = [_LETTER, _CAPITAL, _DIGIT, _SENTENCE, ~(_LETTER | _DIGIT | _SENTENCE | IS_SPACE)]

N_STATISTICS = 2 * (len(KINDS) + 2) + 4


def statistics(texts: Texts) -> np.ndarray:
    """A row of statistics for each text; a text without words has zeros."""
    out = np.zeros((len(texts), N_STATISTICS))
    found = words(texts)
    n = len(found.text)
    if not n:
        return out
    counts = np.bincount(found.text, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    place = np.arange(n) - firsts[found.text]
    sizes = (found.ends - found.starts).astype(np.float64)

    def repeats(back: int) -> np.ndarray:
        same = np.zeros(n)
        same[back:] = (found.hashes[back:] == found.hashes[:-back]) & (place[back:] >= back)
        return same

    again = np.maximum(repeats(1), repeats(2)) if n > 2 else np.zeros(n)
    marks = np.column_stack([np.diff(np.append(0, np.cumsum(kind[texts.data]))[np.stack([found.starts, found.ends])], axis=0)[0]
                             for kind in KINDS] + [sizes * again, sizes * (sizes > 20)])
    parts = np.flatnonzero(place % PART_WORDS == 0)
    part_sums, part_sizes = np.add.reduceat(marks, parts), np.add.reduceat(sizes, parts)
    texts_with = np.flatnonzero(counts)
    cuts = np.searchsorted(found.text[parts], texts_with)
    k = marks.shape[1]
    total = np.add.reduceat(part_sizes, cuts)
    whole = np.add.reduceat(part_sums, cuts) / total[:, None]
    # A short last part says little, so its shares lean towards those of the whole text.
    usual = np.repeat(whole, np.diff(np.append(cuts, len(parts))), axis=0)
    shares = (part_sums + 20 * usual) / (part_sizes + 20)[:, None]
    worst = np.maximum.reduceat(shares, cuts)
    worst[:, 0] = np.minimum.reduceat(shares[:, 0], cuts)
    out[texts_with, : 2 * k] = np.hstack([whole, worst])
    known = np.sort((found.text.astype(np.uint64) << np.uint64(40)) | (found.hashes >> np.uint64(24)))
    known = known[np.append(True, known[1:] != known[:-1])]
    distinct = np.bincount((known >> np.uint64(40)).astype(np.int64), minlength=len(texts))[texts_with]
    amount = counts[texts_with]
    out[texts_with, 2 * k :] = np.column_stack([
        np.log1p(amount), total / amount, np.log(distinct / amount), total / texts.sizes[texts_with]])
    return out


@dataclass
class Model:
    """Standardised statistics to random features, ridge weights and calibrated steps."""

    centre: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        standard = np.clip((rows - self.centre) / self.spread, -6, 6)
        return np.hstack([np.cos(standard @ self.waves + self.shifts), np.ones((len(rows), 1))])

    def chance(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.scores, self.chances)


def isotonic(scores: np.ndarray, n: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising shares of good texts that fit best: mean score and share of each level.

    ``scores`` ascend; each stands for ``n`` texts, ``good`` of them good. Neighbours are pooled
    while a share doesn't rise.
    """
    levels: list[list[float]] = []
    for score, count, hits in zip(scores.tolist(), n.tolist(), good.tolist()):
        levels.append([score * count, count, hits])
        while len(levels) > 1 and levels[-2][2] * levels[-1][1] >= levels[-1][2] * levels[-2][1]:
            last = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], last)]
    total, count, hits = np.array(levels).reshape(-1, 3).T
    return total / count, hits / count


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text, stored for all later steps."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows = statistics(flat_texts(part.column("text")))
            yield pa.record_batch([part.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "statistics"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, "doc_id long, statistics array<double>")
    return stored(rows, "statistics")


def train(described: DataFrame, labels: DataFrame, seed: int = 7) -> Model | None:
    """A model from ``describe``d documents and their labels (``doc_id``, ``quality``: 0 or 1).

    All labelled documents are used; rows with a null or other label are left out. Repeated
    labels count again. Returns None if no document has a label.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)")
    rows = stored(described.join(labels, "doc_id").select(
        "statistics", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")), "labelled")
    one = [F.get("statistics", F.lit(k)) for k in range(N_STATISTICS)]
    moments = np.array(rows.select(*map(F.avg, one), *map(F.stddev_pop, one)).first(), dtype=np.float64)
    if np.isnan(moments).any():
        return None
    rng = np.random.default_rng(seed)
    model = Model(moments[:N_STATISTICS], moments[N_STATISTICS:] + 1e-9, rng.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(2 * N_STATISTICS),
                  rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y, fold = model.features(_matrix(batch.column("statistics"))), batch.column("quality").to_numpy(), batch.column("fold").to_numpy()
            for k in range(FOLDS):
                mine = x[fold == k]
                sums[k] += mine.T @ np.column_stack([mine, y[fold == k]])
        fold, line = np.divmod(np.arange(FOLDS * (FEATURES + 1), dtype=np.int32), np.int32(FEATURES + 1))
        yield pa.record_batch([pa.array(fold), pa.array(line), pa.array(list(sums.reshape(len(fold), -1)))], ["fold", "line", "sums"])

    def total(lines: pa.Table) -> pa.Table:
        return pa.table({"fold": lines["fold"][:1], "line": lines["line"][:1],
                         "sums": pa.array([_matrix(lines["sums"].combine_chunks()).sum(axis=0)])})

    schema = "fold int, line int, sums array<double>"
    lines = rows.mapInArrow(add_up, schema).groupBy("fold", "line").applyInArrow(total, schema).toArrow().sort_by([("fold", "ascending"), ("line", "ascending")])
    sums = _matrix(lines["sums"].combine_chunks()).reshape(FOLDS, FEATURES + 1, FEATURES + 2)

    def solve(some: np.ndarray) -> np.ndarray:
        return np.linalg.solve(some[:, :-1] + RIDGE * np.eye(FEATURES + 1), some[:, -1])

    model.weights = solve(sums.sum(axis=0))
    unseen = np.stack([solve(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = model.features(_matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
            scores = np.clip((x * unseen[fold]).sum(axis=1), -1, 2)
            yield pa.record_batch([pa.array(np.round(scores * STEPS).astype(np.int64)), batch.column("quality")], ["step", "quality"])

    steps = rows.mapInArrow(rate, "step long, quality int").groupBy("step").agg(F.count("*").alias("n"), F.sum("quality").alias("good"))
    steps = steps.orderBy("step").toArrow()
    model.scores, model.chances = isotonic(steps["step"].to_numpy() / STEPS, steps["n"].to_numpy(), steps["good"].to_numpy())
    return model


def score(described: DataFrame, model: Model | None) -> DataFrame:
    """How probably each ``describe``d document is good, 0 to 1: ``doc_id`` and ``score``.

    Null, empty and blank texts all have the same statistics, and so one score. Repeated rows
    are scored each. Without a model every score is 0.5.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.chance(_matrix(batch.column("statistics"))) if model else np.full(batch.num_rows, 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return described.mapInArrow(rate, "doc_id long, score double")
