"""Token counts of documents in flat token files that have no index.

A file is one long run of 16-bit token ids in which each document ends with a separator id.
Files are read in blocks of a fixed size, cut anywhere, and each block's separators are found
in one vectorised search. A prefix scan over the blocks then tells each block how many
documents ended before it and where the last of them did, which joins documents that reach
over block edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.llm.tables import stored

BLOCK_TOKENS = 1_000_000
#: Blocks scanned together; their totals are scanned in a second step, so one huge file is no single task.
GROUP = 1024


def separators(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The separators of each block of ``files`` (path, tokens), as positions in the file."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    size = min(block_tokens, tokens - block * block_tokens)
                    ids = np.frombuffer(file.read_at(2 * size, 2 * block * block_tokens), "<u2")
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                yield pa.record_batch([pa.array([path]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))],
                                      ["path", "block", "ends"])

    blocks = files.where("tokens > 0").select("path", F.explode(F.expr(
        f"sequence(0L, (tokens - 1) div {block_tokens})")).alias("block"), "tokens")
    spread = blocks.repartition(F.col("path"), F.col("block"))
    return spread.mapInArrow(search, "path string, block long, ends array<long>")


def count_tokens(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The size of every document in flat token files.

    ``files`` has one row per file: its ``path`` (a URI that every executor can open) and its
    number of ``tokens``. Returns ``path``, ``ordinal`` (from 0, in the file's order), ``start``,
    ``n_tokens`` (without the separator) and ``ended``. Tokens after a file's last separator
    are one more document with ``ended`` false. Empty files have no documents.
    """
    files = files.select("path", F.col("tokens").cast("long").alias("tokens"))
    found = stored(separators(files, separator, block_tokens), "separators").withColumn("part", F.expr(f"block div {GROUP}"))
    totals = found.select("path", "part", "block", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))

    def before(*keys: str, order: str) -> tuple:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0)), F.coalesce(F.max("last").over(window), F.lit(-1))

    count, last = before("path", "part", order="block")
    blocks = totals.select("path", "part", "block", count.alias("count_near"), last.alias("last_near"))
    parts = totals.groupBy("path", "part").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    count, last = before("path", order="part")
    parts = parts.select("path", "part", count.alias("count_far"), last.alias("last_far"))
    scanned = found.join(blocks, ["path", "part", "block"]).join(parts, ["path", "part"])
    previous = F.greatest("last_near", "last_far")
    ended = scanned.select(
        "path", (F.col("count_near") + F.col("count_far")).alias("base"), previous.alias("previous"), "ends",
        F.posexplode("ends").alias("k", "end"))
    ended = ended.withColumn("start", F.when(F.col("k") == 0, F.col("previous")).otherwise(F.expr("get(ends, k - 1)")) + 1)
    ended = ended.select("path", (F.col("base") + F.col("k")).alias("ordinal"), "start",
                         (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended"))
    whole = totals.groupBy("path").agg(F.sum("n").alias("ordinal"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"))
    tails = whole.join(files, "path").where("start < tokens").select(
        "path", "ordinal", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.union(tails)
