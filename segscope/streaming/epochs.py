"""Tables that a stream writes batch by batch, and the query that drives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class EpochTable:
    """A table written one folder per micro-batch epoch, replay-safe.

    ``write`` overwrites the folder of its epoch, so a replayed epoch
    replaces its own earlier partial output instead of adding to it.
    ``read`` returns the rows of all epochs, with their ``epoch``.  Rows can be
    divided further by ``folder``, one of their columns; filters on it and on
    ``epoch`` skip files.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.folder = folder
        self.write(spark.createDataFrame([], schema), -1)  # so that there is a table before any batch

    def write(self, df: DataFrame, epoch: int) -> None:
        rows = df.select(*self.schema.fieldNames())
        writer = rows.hint("rebalance", self.folder).write.partitionBy(self.folder) if self.folder else rows.write
        writer.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")

    def read(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.root).select(*schema.fieldNames())


def run_stream(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    """Start a ``foreachBatch`` query; with ``available_now`` wait until the input is drained."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
