"""Language identification with a small convolutional network over bytes.

A lower-cased text is cut into windows of a fixed length. Filters of several widths slide
over a window's bytes, each keeps its highest response, and a softmax layer turns these
into a probability for each language. A text's probabilities are the mean over all its
windows, weighted by their letters. As a filter's input is one byte in each place, its
response is a sum of table look-ups, so whole batches run as numpy gathers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.textarrays import chunks, flat_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Training documents of each language at most, and windows of each of them.
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_WINDOWS = 4
UNDETERMINED = "und"

_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]] = 1


@dataclass
class Network:
    """Filter tables (for each width: place, byte, filter), the output layer and its languages."""

    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's highest response in each window, and where it is."""
        highest, places = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :n]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k : k + n]]
            places.append(total.argmax(axis=1))
            highest.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
        return np.hstack(highest), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for a in range(0, len(windows), 64):
            total = np.empty((len(windows[a : a + 64]), 0), np.float32)
            for table in self.tables:
                part = windows[a : a + 64]
                n = part.shape[1] - len(table) + 1
                response = table[0].take(part[:, :n], axis=0)
                for k in range(1, len(table)):
                    response += table[k].take(part[:, k : k + n], axis=0)
                total = np.hstack([total, response.max(axis=1)])
            out[a : a + 64] = _softmax(np.maximum(total, 0) @ self.weights + self.bias)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def windows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, the last of each filled up with zeros, and each window's text."""
    texts = flat_texts(pc.utf8_lower(column.cast(pa.string()).fill_null("")))
    counts = -(-texts.sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    out = np.zeros((len(owner), WINDOW), np.uint8)
    target = np.repeat((np.cumsum(counts) - counts) * WINDOW - texts.offsets[:-1], texts.sizes)
    out.ravel()[target + np.arange(len(texts.data))] = texts.data
    return out, owner


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 1200, batch: int = 64) -> Network:
    """Train by gradient descent with momentum scaling (Adam) on labelled windows."""
    rng = np.random.default_rng(11)
    tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    width = FILTERS * len(WIDTHS)
    net = Network(tables, rng.normal(0, 0.1, (width, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32), languages)
    parameters = [*net.tables, net.weights, net.bias]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    groups = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        wanted = rng.integers(len(languages), size=batch)
        rows = np.array([rng.choice(groups[k]) for k in wanted])
        x = windows[rows]
        high, places = net.responses(x)
        active = np.maximum(high, 0)
        error = _softmax(active @ net.weights + net.bias)
        error[np.arange(batch), wanted] -= 1
        error /= batch
        back = (error @ net.weights.T) * (high > 0)
        slopes = []
        for i, table in enumerate(net.tables):
            slope = np.zeros_like(table)
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(len(table)):
                byte = np.take_along_axis(x, places[i] + k, axis=1)
                np.add.at(slope[k], (byte, np.arange(FILTERS)[None, :]), part)
            slopes.append(slope)
        slopes += [active.T @ error, error.sum(axis=0)]
        for p, slope, m, v in zip(parameters, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network | None:
    """A network fitted on labelled documents (``doc_id``, ``text``, ``lang``).

    About ``per_language`` documents of each language are used, chosen by a hash of their
    id, and of each up to ``SAMPLE_WINDOWS`` windows spread over the whole text. Rows with a
    null text or language are left out; without any others there is no network (None).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found, owner = windows_of(part.column("text"))
            counts = np.bincount(owner, minlength=part.num_rows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            step = place * SAMPLE_WINDOWS // np.maximum(counts[owner], SAMPLE_WINDOWS)
            keep = np.append(True, (step[1:] != step[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
            keep &= _LETTER[found].sum(axis=1) > 20
            yield pa.record_batch([part.column("lang").take(pa.array(owner[keep])),
                                   pa.array([row.tobytes() for row in found[keep]], pa.binary())], ["lang", "bytes"])

    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / F.lit(2.0**53)
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    rows = docs.where(draw < limit[F.col("lang")]).select("text", "lang").mapInArrow(cut, "lang string, bytes binary").toArrow()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return None
    windows = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return fit(windows, np.array([languages.index(x) for x in names]), languages)


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if there is no network.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, max_bytes=1_000_000):
            texts = part.column("text")
            lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            if network is None:
                languages, best, score = [UNDETERMINED], np.zeros(len(texts), int), np.zeros(len(texts))
            else:
                found, owner = windows_of(texts)
                weight = _LETTER[found].sum(axis=1) + 1e-3
                total = np.zeros((len(texts), len(network.languages)))
                np.add.at(total, owner, network.probabilities(found) * weight[:, None])
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
                languages, best, score = network.languages, total.argmax(axis=1), total.max(axis=1)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array([languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]),
                 pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        name, "doc_id long, lang_pred string, score double")
