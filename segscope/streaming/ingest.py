"""Streaming ingest: drop repeated deliveries, quarantine unusable rows, publish clean events.

Rows lacking a customer or an interest are quarantined; the rest are clean. Each batch
appends its deliveries. Once the input is drained, the clean and the quarantined events are
written as tables with one row per event: the copy received first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.operators.events import dedupe_events
from segscope.sources.schemas import INTEREST_EVENTS
from segscope.streaming.epochs import EpochTable, run_stream
from segscope.sources import stream_table


def ingest_events(
    spark: SparkSession,
    events_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the ingest from ``events_path`` into ``out_dir``; returns the (clean, quarantine) tables.

    Every run publishes both tables in a new folder under ``out_dir``; earlier ones stay.
    """
    usable = F.col("customer_id").isNotNull() & F.col("interest_id").isNotNull()
    parts = {"clean": usable, "quarantine": ~usable}
    stored = {name: EpochTable(spark, os.path.join(out_dir, "deliveries", name), INTEREST_EVENTS) for name in parts}

    def process(batch: DataFrame, epoch: int) -> None:
        for name, rows in parts.items():
            stored[name].write(dedupe_events(batch.where(rows)), epoch)

    stream = stream_table(spark, events_path, "interest_events", max_files_per_trigger)
    run_stream(stream, process, os.path.join(out_dir, "_checkpoint"))
    published = os.path.join(out_dir, "published", uuid.uuid4().hex)
    for name, table in stored.items():
        dedupe_events(table.read()).write.parquet(os.path.join(published, name))
    clean, quarantine = (spark.read.schema(INTEREST_EVENTS).parquet(os.path.join(published, name)) for name in parts)
    return clean, quarantine


def ingest_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a data directory's event table as a stream; return the clean events."""
    from segscope.plans.jobs import fresh_folder
    from segscope.sources import table_path

    clean, _ = ingest_events(spark, table_path(data_dir, "interest_events"), fresh_folder(spark, "ingest"))
    return clean
