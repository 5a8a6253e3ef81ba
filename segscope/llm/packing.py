"""Training sequences of a fixed length, packed from documents that are alike.

Documents are tokenized once and dealt into shards by their chief terms, so that documents
about the same things meet wherever they are stored. Each shard has an inverted index over
its token ids with BM25 weights, whose document frequencies come from the whole corpus. A
window starts with a seed document and takes the seed's best-scoring unused neighbours until
it is full. The document that no longer fits is cut: its rest seeds the next window, so only a
shard's last tokens can fall short of a window, and these are cut into powers of two.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.tables import stored
from segscope.llm.textarrays import chunks
from segscope.llm.tokenizer import word_tokenizer

LENGTH = 1024
#: The id after each document.
END = 0
#: Tokens indexed together.
SHARD_TOKENS = 2_000_000
#: Shards that one task fills, one after the other: about 64 MB of ids.
SHARDS_PER_TASK = 16
#: A document's terms that decide its shard, the chief one first: a term with more documents than
#: a shard holds is divided by the next one. They fit into one 64-bit number.
TOPIC_TERMS = 4
#: Documents whose topics are looked up for each task, to say where its share begins.
SAMPLED_TOPICS = 50
#: A seed's terms that are looked up: those with the highest weight.
QUERY_TERMS = 16
K1, B = 1.2, 0.75
_VOCABULARY = 2**16


def tokenize(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The ids of every whole text and ``END`` after them, as 16-bit numbers: ``doc_id``, ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokenizer(folder), np.array([END], "<u2").tobytes()
        for part in chunks(batches):
            ids = [tokens.encode(text or "").tobytes() + end for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def _terms(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's different ids: the document, the id and how often it occurs, ordered by document."""
    sizes = [len(x) for x in documents]
    both = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes) << np.uint32(16) | np.concatenate(documents)
    both.sort()
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    return both[first] >> np.uint32(16), both[first] & np.uint32(0xFFFF), np.diff(first, append=len(both))


def _weights(documents: list[np.ndarray], owner: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray, mean_length: float) -> np.ndarray:
    length = np.array([len(x) for x in documents])[owner] / max(mean_length, 1)
    return idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length))


def topics(documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> np.ndarray:
    """Each document's ``TOPIC_TERMS`` terms of the highest weight as one number, the first in the top bits.

    Terms with an ``idf`` of 0 are left out. Every document needs at least one id.
    """
    owner, term, count = _terms(documents)
    weight = _weights(documents, owner, term, count, idf, mean_length).astype(np.float32)
    ranked = np.where(weight > 0, weight.view(np.uint32).astype(np.uint64) << np.uint64(16) | term, np.uint64(0))
    begin = np.searchsorted(owner, np.arange(len(documents)))
    out = np.zeros(len(documents), np.uint64)
    for _ in range(TOPIC_TERMS):
        best = np.maximum.reduceat(ranked, begin)
        out = out << np.uint64(16) | best & np.uint64(0xFFFF)
        ranked[ranked == best[owner]] = 0
    return out.view(np.int64)


def _shards(batches: Iterator[pa.RecordBatch], shard_tokens: int = SHARD_TOKENS) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Documents in runs of about ``shard_tokens`` ids; the key above has room for 65,536 documents."""
    names, documents, size = [], [], 0
    for part in chunks(batches, "ids"):
        for name, ids in zip(part.column("doc_id").to_pylist(), part.column("ids").to_pylist()):
            names.append(name)
            documents.append(np.frombuffer(ids, "<u2"))
            size += len(documents[-1])
            if size >= shard_tokens or len(names) == 2**16:
                yield names, documents
                names, documents, size = [], [], 0
    if names:
        yield names, documents


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int, float]:
    """In how many documents each id occurs, the number of documents and their mean length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, size = np.zeros(_VOCABULARY, np.int64), 0, 0
        for _, documents in _shards(batches):
            total += np.bincount(_terms(documents)[1], minlength=_VOCABULARY)
            n, size = n + len(documents), size + sum(map(len, documents))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(used, [-1, -2])), pa.array(np.append(total[used], [n, size]))], ["id", "documents"])

    rows = tokens.mapInArrow(count, "id long, documents long").groupBy("id").agg(F.sum("documents").alias("n")).toArrow()
    out = np.zeros(_VOCABULARY + 2, np.int64)
    out[rows["id"].to_numpy()] = rows["n"].to_numpy()
    size, n = out[-2:].tolist()
    return out[:-2], n, size / max(1, n)


class Bm25Index:
    """An inverted index over documents given as arrays of ids."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        owner, term, count = _terms(documents)
        weight = _weights(documents, owner, term, count, idf, mean_length)
        order = np.argsort(term, kind="stable")
        self.documents, self.weights = owner[order].astype(np.int64), weight[order].astype(np.float32)
        self.begin = np.searchsorted(term[order], np.arange(_VOCABULARY + 1))
        shared = np.diff(self.begin)[term] > 1
        rank = np.lexsort((-np.where(shared, weight, 0), owner))
        place = np.arange(len(rank)) - np.searchsorted(owner, np.arange(len(documents)))[owner]
        top = (place < QUERY_TERMS) & shared[rank]
        self.query = term[rank][top]
        self.cuts = np.searchsorted(owner[top], np.arange(len(documents) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """All documents that share one of the seed's chief terms, the best first."""
        terms = self.query[self.cuts[seed] : self.cuts[seed + 1]]
        spans = [slice(self.begin[t], self.begin[t + 1]) for t in terms.tolist()]
        if not spans:
            return np.zeros(0, np.int64)
        found = np.concatenate([self.documents[s] for s in spans])
        score = np.bincount(found, np.concatenate([self.weights[s] for s in spans]))
        some = np.flatnonzero(score)
        return some[np.argsort(-score[some], kind="stable")]


def reading_order(index: Bm25Index, sizes: list[int], length: int) -> list[int]:
    """All documents of a shard in an order in which each window's documents are alike."""
    unused = np.ones(len(sizes), dtype=bool)
    order, filled, following, alone = [], 0, 0, True
    while len(order) < len(sizes):
        if alone or filled == 0:
            while not unused[following]:
                following += 1
            seed = following
            unused[seed] = False
            order.append(seed)
            filled = (filled + sizes[seed]) % length
        else:
            seed = order[-1]
        alone = False
        near = index.neighbours(seed)
        for k in near[unused[near]].tolist():
            unused[k] = False
            order.append(k)
            filled += sizes[k]
            if filled >= length:
                filled %= length
                break
        else:
            alone = True
    return order


def by_topic(tokens: DataFrame, idf: np.ndarray, mean_length: float, parts: int, documents: int) -> DataFrame:
    """``tokens`` in ``parts`` partitions of similar size, sorted by ``topics``; equal topics may spread over several.

    The topics of a sample, about ``SAMPLED_TOPICS`` for each partition, say where to cut.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "ids"):
            found = topics([np.frombuffer(x, "<u2") for x in part.column("ids").to_pylist()], idf, mean_length)
            yield part.append_column("topic", pa.array(found))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in look(batches):
            topic = part.column("topic").to_numpy()
            first, last = np.searchsorted(cuts, topic), np.searchsorted(cuts, topic, side="right")
            spread = np.array([zlib.crc32(x) for x in part.column("ids").to_pylist()])
            yield part.append_column("part", pa.array((first + spread % (last - first + 1)).astype(np.int32)))

    schema = "doc_id long, ids binary, topic long"
    share = min(1.0, SAMPLED_TOPICS * parts / max(1, documents))
    sample = np.sort(tokens.sample(share, seed=1).mapInArrow(look, schema).select("topic").toArrow()["topic"].to_numpy())
    cuts = sample[np.arange(1, parts) * len(sample) // parts] if len(sample) else np.zeros(0, np.int64)
    found = tokens.mapInArrow(place, f"{schema}, part int").repartitionById(parts, "part")
    return found.sortWithinPartitions("topic", "doc_id").select("doc_id", "ids")


def pack(docs: DataFrame, length: int = LENGTH, folder: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Sequences of at most ``length`` ids that hold every id of every document once.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and still has its ``END``.
    Other columns are ignored. Returns one row per piece of a document: ``doc_id``, ``start``
    and ``length`` in the document's ids, ``ids_crc32``, ``doc_tokens``, and its ``sequence_id``
    and ``offset`` there. All sequences are full except a shard's last ones, whose lengths are
    powers of two, so none needs padding.
    """
    tokens = stored(tokenize(docs, folder), "tokens")
    frequency, n, mean_length = document_frequencies(tokens)
    idf = np.log1p((n - frequency + 0.5) / (frequency + 0.5))
    idf[END] = 0
    shards = n * mean_length / shard_tokens
    if shards > 1:
        # Terms of a few documents would scatter a subject over the shards.
        common = np.where(frequency >= n / shards / 4, idf, 0)
        tokens = by_topic(tokens, common, mean_length, math.ceil(shards / SHARDS_PER_TASK), n)
    else:
        tokens = tokens.coalesce(1)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for ids, documents in _shards(batches, shard_tokens):
            sizes = [len(x) for x in documents]
            left, room, offset, rows = sum(sizes), 0, 0, []
            for k in reading_order(Bm25Index(documents, idf, mean_length), sizes, length):
                start = 0
                while start < sizes[k]:
                    if not room:
                        room, offset, sequence = length if left >= length else 1 << left.bit_length() - 1, 0, sequence + 1
                    size = min(room, sizes[k] - start)
                    piece = zlib.crc32(documents[k][start : start + size].astype("<u4").tobytes())
                    rows.append((ids[k], start, size, piece, sizes[k], sequence, offset))
                    start, room, offset, left = start + size, room - size, offset + size, left - size
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    return tokens.mapInArrow(fill, ", ".join(f"{name} long" for name in names))
