"""Records of large CSV files whose quoted texts may hold line breaks, read by many tasks.

A line break ends a record only outside quotes, which a task that starts in the middle of a file
cannot see.  So the quotes of every block are counted first: their running count tells whether a
block begins inside a quoted text.  Then all blocks are cut into records at once, and the few
records that lie across blocks are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segscope.sources.store import cut_lineage

WHOLE, REST, BEGINNING = 0, 1, 2


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines (``file``, ``block``, ``inside``, ``line``) to records within each block.

    ``kind`` is ``REST`` for a block's first lines if they go on a record of the block before, and
    ``BEGINNING`` for a last record that goes on in the next one.
    """
    place, is_open, kind, header = None, False, WHOLE, False
    lines: list[str] = []
    found: list[tuple] = []

    def end(kind: int) -> bool:
        if not header and lines not in ([""], ["\r"]):
            found.append((*place, kind, "\n".join(lines)))
        lines.clear()
        return False

    def batch_of(columns: list) -> pa.RecordBatch:
        return pa.record_batch(columns, ["file", "block", "kind", "record"])

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found)) if found else [()] * 4
        found.clear()
        return batch_of([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.string()))])

    for batch in batches:
        odd = pc.bit_wise_and(pc.count_substring(batch["line"], '"'), 1)
        ends = [(batch["file"][k].as_py(), batch["block"][k].as_py()) for k in (0, -1)] if batch.num_rows else []
        if ends == [place] * 2 and not is_open and not header and not pc.any(pc.equal(odd, 1)).as_py():
            full = batch.filter(pc.greater(pc.binary_length(batch["line"]), 1))
            yield batch_of([full["file"], full["block"], pa.array([WHOLE] * full.num_rows, pa.int32()), full["line"]])
            continue
        for file, block, inside, line, turns in zip(*(batch[c].to_pylist() for c in ("file", "block", "inside", "line")), odd.to_pylist()):
            if (file, block) != place:
                if lines:
                    end(REST if kind == REST else BEGINNING)
                if inside is None:
                    raise RuntimeError(f"{file} was divided into other blocks than when its quotes were counted; read it again")
                place, is_open, kind, header = (file, block), inside, REST if inside else WHOLE, block == 0
            lines.append(line)
            is_open ^= bool(turns)
            if not is_open:
                header, kind = end(kind), WHOLE
        yield flush()
    if lines:
        end(REST if kind == REST else BEGINNING)
    yield flush()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but each file's first, the header: one column, ``record``.

    Quotes inside a quoted text must be doubled.  Blank lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("quotes").over(earlier), F.lit(0))
    blocks = blocks.select("file", "block", (before % 2 == 1).alias("inside"), ((before + F.col("quotes")) % 2 == 1).alias("goes_on"))
    blocks = cut_lineage(blocks)
    lines = lines.join(F.broadcast(blocks), ["file", "block"], "left")
    schema = "file string, block long, kind int, record string"

    def records(some: DataFrame) -> DataFrame:
        return some.select("file", "block", "inside", "line").mapInArrow(_records, schema)

    whole = records(lines).where(F.col("kind") == WHOLE)
    if not blocks.where("goes_on").isEmpty():
        pieces = records(lines.where("inside or goes_on")).where(F.col("kind") != WHOLE)
        number = F.sum((F.col("kind") == BEGINNING).cast("int")).over(Window.partitionBy("file").orderBy("block", "kind"))
        joined = pieces.withColumn("number", number).where("number > 0").groupBy("file", "number").agg(
            F.min("block").alias("block"), F.sort_array(F.collect_list(F.struct("block", "kind", "record"))).alias("pieces"))
        whole = whole.unionByName(joined.select("file", "block", F.lit(WHOLE).alias("kind"), F.array_join("pieces.record", "\n").alias("record")))
    return whole.select(F.regexp_replace("record", r"\r\z", "").alias("record"))
