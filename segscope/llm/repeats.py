"""Passages that an earlier document has too, found with suffix arrays.

A byte is a repeat if a string of 50 bytes that covers it also starts in a document with
a smaller id. Comparing every suffix of a corpus in one place is impossible, so suffixes are
dealt out by content first: each 50-byte window belongs to the smallest hash among its
20-byte substrings (its *anchor*), which is the same wherever the window occurs. Windows in a
row with one anchor form a stretch. Only stretches whose anchor occurs in several documents
go on, to a bucket that the anchor chooses.

In a bucket, the suffixes of all different stretches are sorted in two stages: only suffixes
smaller than their successors are compared directly, and scans over the buckets of first bytes
put the rest in place. Adjacent suffixes that agree in 50 bytes are one window, which belongs
to the smallest document that has it.

A passage that very many documents share is settled among the documents of a task's chunk
first, so a bucket gets it once from each chunk, not once from each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.textarrays import SubstringHashes, Texts, chunks, flat_texts, mix64

#: Bytes of a repeated string.
LENGTH = 50
#: Bytes of an anchor.
ANCHOR = 20
#: Windows in a stretch at most.
STRETCH = 64
#: Bytes of text for each bucket.
BUCKET_BYTES = 4_000_000


def anchors(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of all windows: the anchor's hash, the first window's place and the number of windows."""
    low = SubstringHashes(texts.data).windows(ANCHOR)
    width, step = length - ANCHOR + 1, 1
    n = len(texts.data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:n], low[width - step : width - step + n])
    inside = np.zeros(n + 1, dtype=np.int8)
    filled = texts.sizes >= length
    inside[texts.offsets[:-1][filled]] += 1
    inside[texts.offsets[1:][filled] - length + 1] -= 1
    inside = np.cumsum(inside[:n], dtype=np.int8).astype(bool)
    first = inside.copy()
    first[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    first[texts.offsets[:-1][filled]] = True
    starts = np.flatnonzero(first)
    last = np.append(starts[1:], n)
    ends = texts.offsets[1:][np.searchsorted(texts.offsets, starts, side="right") - 1] - length + 1
    sizes = np.minimum(last, ends) - starts
    if len(sizes) and sizes.max() > STRETCH:
        pieces = -(-sizes // STRETCH)
        which = np.repeat(np.arange(len(starts)), pieces)
        skipped = (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        sizes = np.minimum(sizes[which] - skipped, STRETCH)
        starts = starts[which] + skipped
    return mix64(low[starts]), starts, sizes


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place, as numbers that compare as the bytes do."""
    view = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    return view[at].view(">u8").ravel().astype(np.uint64)


def _sort_directly(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in order of their first ``length`` bytes."""
    key = _words(text, at)
    order = np.argsort(key)
    at, key = at[order], key[order]
    new = np.append(True, key[1:] != key[:-1])
    for depth in range(8, length, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        some = np.flatnonzero(tied)
        if not len(some):
            break
        key = _words(text, at[some] + depth)
        order = np.lexsort((key, np.cumsum(new)[some]))
        at[some], key = at[some][order], key[order]
        new[some[1:]] |= key[1:] != key[:-1]
    return at


def sort_suffixes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` and the ``sizes - 1`` places after each, in order of their first ``length`` bytes.

    Returns their places in ``data`` and the text that they are places of, which is ``data``
    with an end mark. All ``length`` bytes of every wanted suffix lie in ``data``.
    """
    text = np.concatenate([data, np.zeros(1, np.uint8), np.full(length + 16, 255, np.uint8)])
    steps = np.flatnonzero(text[1:] != text[:-1])
    rising = np.zeros(len(text), dtype=bool)
    rising[: steps[-1] + 1] = np.repeat(text[steps] < text[steps + 1], np.diff(steps, prepend=-1))
    risers = np.flatnonzero(rising)
    # A falling suffix is placed after its successor, so each chain of them needs the riser at its end.
    ends = risers[np.searchsorted(risers, starts + sizes - 1)] + 1
    edges = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    wanted = np.cumsum(edges)[:-1] > 0
    direct = _sort_directly(text, np.flatnonzero(wanted & rising), length)
    cuts = np.searchsorted(text[direct], np.arange(257))
    falling = wanted & ~rising
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        group = waiting[byte]
        front = np.concatenate(group) if group else np.zeros(0, np.int64)
        group = [front]
        while len(front):
            before = front[front > 0] - 1
            front = before[falling[before] & (text[before] == byte)]
            group.append(front)
        group.append(direct[cuts[byte] : cuts[byte + 1]])
        placed = np.concatenate(group)
        if not len(placed):
            continue
        order.append(placed)
        before = placed[placed > 0] - 1
        before = before[falling[before] & (text[before] > byte)]
        firsts = text[before]
        before = before[np.argsort(firsts, kind="stable")]
        counts = np.bincount(firsts, minlength=256)
        at = 0
        for other in np.flatnonzero(counts).tolist():
            waiting[other].append(before[at : at + counts[other]])
            at += counts[other]
    return (np.concatenate(order) if order else np.zeros(0, np.int64)), text


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """How many bytes each suffix has in common with the one before it in ``order``, ``length`` at most."""
    out = np.zeros(len(order), np.int64)
    still = np.arange(1, len(order))
    for depth in range(0, length, 8):
        differ = _words(text, order[still] + depth) ^ _words(text, order[still - 1] + depth)
        split = differ != 0
        out[still[split]] = depth + (differ[split].astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        still = still[~split]
    out[still] = length
    return np.minimum(out, length)


def first_owners(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each window of each stretch in turn, the smallest owner of an equal window."""
    total = int(sizes.sum())
    begins = np.cumsum(sizes) - sizes
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    places = starts[stretch] + np.arange(total) - begins[stretch]
    number = np.full(len(data) + length + 17, -1)
    number[places] = np.arange(total)
    order, text = sort_suffixes(data, starts, sizes, length)
    order = order[number[order] >= 0]
    window = number[order]
    new = common_prefixes(text, order, length) < length
    first = np.minimum.reduceat(owners[stretch[window]], np.flatnonzero(new)) if total else owners[:0]
    out = np.empty(total, owners.dtype)
    out[window] = first[np.cumsum(new) - 1]
    return out


_pack, _unpack = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
_COLUMNS = {"hashes": np.uint32, "docs": np.int64, "starts": np.uint32, "sizes": np.uint8, "data": np.uint8}
_DEALT = "bucket int, " + ", ".join(f"{name} binary" for name in _COLUMNS)


def _row(bucket: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row of numbers for a bucket, compressed, as Spark writes all rows to disk on their way."""
    arrays = [pa.array([_pack.compress(np.asarray(columns[name], kind).tobytes()) if name in columns else None], pa.binary())
              for name, kind in _COLUMNS.items()]
    return pa.record_batch([pa.array([bucket], pa.int32()), *arrays], ["bucket", *_COLUMNS])


def _joined(group: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(b"".join(_unpack.decompress(x) for x in group[name].to_pylist() if x), kind) for name, kind in _COLUMNS.items())


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with its entries."""
    order = np.argsort(buckets, kind="stable")
    found, cuts = np.unique(buckets[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, cuts[1:]))


def _by_doc(docs: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row for each document, with the bytes of its part of each column (all of 32-bit numbers)."""
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    body = np.column_stack([column[order] for column in columns]).astype(np.uint32)
    rows = [body[a:b].tobytes() for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(docs)])]
    return pa.table({"doc_id": pa.array(docs[cuts], pa.int64()), "found": pa.array(rows, pa.binary())})


def _smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry the number of its key, and for each key its smallest document and that entry."""
    order = np.lexsort((docs, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(order)]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    entry = order[new]
    return number, docs[entry], entry


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _shared_anchors(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """Per document, the hashes of its anchors that another document has too.

    A bucket gets each anchor once from every chunk that has it in several documents; those
    documents' own rows go to buckets below zero, which only pass them on.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(chunks(batches)):
            texts = flat_texts(part.column("text"))
            hashes, starts, _ = anchors(texts, length)
            ids = part.column("doc_id").to_numpy()[texts.owner(starts)]
            key, least, entry = _smallest(hashes, ids)
            known = np.zeros(len(entry), dtype=bool)
            known[key[ids > least[key]]] = True
            shared = np.flatnonzero(known[key])
            if len(shared):
                yield _row(-1 - (int(ids[0]) + number) % buckets, hashes=hashes[shared].astype(np.uint32), docs=ids[shared])
            some = np.sort(np.concatenate([np.flatnonzero(~known[key]), entry[known]]))
            for k, at in _by_bucket(_bucket(hashes[some], buckets)):
                yield _row(k, hashes=hashes[some[at]].astype(np.uint32), docs=ids[some[at]])

    def meet(group: pa.Table) -> pa.Table:
        hashes, ids, *_ = _joined(group)
        if group["bucket"][0].as_py() >= 0:
            key, least, entry = _smallest(hashes, ids)
            shared = np.zeros(len(entry), dtype=bool)
            shared[key[ids > least[key]]] = True
            hashes, ids = hashes[shared[key]], ids[shared[key]]
        return _by_doc(ids, hashes)

    return docs.mapInArrow(deal, _DEALT).groupBy("bucket").applyInArrow(meet, "doc_id long, found binary")


def _gathered(found: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    return docs.join(found.groupBy("doc_id").agg(F.collect_list("found").alias("found")), "doc_id", how)


def _unpacked(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of numbers of all documents of a batch, and each row's document in the batch."""
    parts = [b"".join(x) if x else b"" for x in column.to_pylist()]
    rows = np.frombuffer(b"".join(parts), np.uint32).reshape(-1, width).astype(np.int64)
    return rows, np.repeat(np.arange(len(parts)), [len(x) // (4 * width) for x in parts])


def _repeated_windows(docs: DataFrame, shared: DataFrame, buckets: int, length: int) -> DataFrame:
    """Per document, the spans (start, end) of windows that a smaller document has too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(chunks(batches)):
            texts = flat_texts(part.column("text"))
            rows, owner = _unpacked(part.column("found"), 1)
            hashes, places, sizes = anchors(texts, length)
            text = texts.owner(places)
            keep = np.isin(text << 32 | (hashes & np.uint64(2**32 - 1)).astype(np.int64), owner << 32 | rows[:, 0])
            hashes, places, sizes, text = hashes[keep], places[keep], sizes[keep], text[keep]
            starts, ids = places - texts.offsets[text], part.column("doc_id").to_numpy()[text]
            key, least, _ = _smallest(SubstringHashes(texts.data).of(places, places + sizes + length - 1), ids)
            later = ids > least[key]
            settled = np.flatnonzero(later)
            if len(settled):
                yield _row(-1 - (int(ids[0]) + number) % buckets, docs=ids[settled], starts=starts[settled], sizes=sizes[settled])
            some = np.flatnonzero(~later)
            for k, at in _by_bucket(_bucket(hashes[some], buckets)):
                at = some[at]
                yield _row(k, docs=ids[at], starts=starts[at], sizes=sizes[at], data=_slices(texts.data, places[at], sizes[at] + length - 1))

    def meet(group: pa.Table) -> pa.Table:
        _, ids, starts, sizes, data = _joined(group)
        starts, sizes = starts.astype(np.int64), sizes.astype(np.int64)
        if group["bucket"][0].as_py() < 0:
            return _by_doc(ids, starts, starts + sizes + length - 1)
        ends = np.cumsum(sizes + length - 1)
        begins = ends - sizes - length + 1
        key, least, entry = _smallest(SubstringHashes(data).of(begins, ends), ids)
        first = first_owners(data, begins[entry], sizes[entry], least, length)
        at = (np.cumsum(sizes[entry]) - sizes[entry])[key]
        stretch = np.repeat(np.arange(len(ids)), sizes)
        step = np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        late = np.append(first[at[stretch] + step] < ids[stretch], False)
        opens = late[:-1] & ((step == 0) | ~np.append(False, late[:-2])[: len(stretch)])
        closes = late[:-1] & (np.append(step[1:] == 0, True)[: len(stretch)] | ~late[1:])
        a, b = np.flatnonzero(opens), np.flatnonzero(closes)
        return _by_doc(ids[stretch[a]], starts[stretch[a]] + step[a], starts[stretch[b]] + step[b] + length)

    dealt = _gathered(shared, docs, "inner").mapInArrow(deal, _DEALT)
    return dealt.groupBy("bucket").applyInArrow(meet, "doc_id long, found binary")


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    shift = starts - (np.cumsum(sizes) - sizes)
    return data[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the passages that an earlier one has.

    ``docs`` needs ``doc_id`` (unique where not null) and ``text``; other columns are ignored. A
    byte goes if a string of ``length`` bytes that covers it also starts in a document with a
    smaller ``doc_id``; strings never reach over two documents, and they are judged on the
    input. Returns ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, start and end) and
    ``kept`` (the other bytes; a cut may fall inside a character). Null texts are empty. Rows
    with a null ``doc_id`` have no place in the order: they are returned with nothing removed,
    and no other document loses a passage to them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    unnamed = docs.where("doc_id is null").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("removed"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept"))
    docs = docs.where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    found = _repeated_windows(docs, _shared_anchors(docs, buckets, length), buckets, length)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = flat_texts(part.column("text"))
            rows, owner = _unpacked(part.column("found"), 2)
            at = texts.offsets[owner]
            n = len(texts.data) + 1
            gone = np.cumsum(np.bincount(at + rows[:, 0], minlength=n) - np.bincount(at + rows[:, 1], minlength=n))[:-1] > 0
            removed, kept = [], []
            for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                removed.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                kept.append(texts.data[a:b][~own].tobytes())
            yield pa.record_batch([part.column("doc_id"), pa.array(texts.sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])

    return _gathered(found, docs, "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary").union(unnamed)
