"""Hourly event counts per client and channel from the event stream.

Windows are UTC hours of ``event_ts``.  An event is taken at its first
delivery and counts when that delivery arrives at most one hour after its
window ends.  A window's rows are written once that hour has passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segscope.functions import clean_source, utc_date
from segscope.sources import table_path
from segscope.streaming.periods import Periods, PeriodStream

LATENESS_SECONDS = 3600
WINDOW_SECONDS = 3600

SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def _window_start(ts: Column) -> Column:
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(WINDOW_SECONDS)))


def _close(window_start: Column) -> Column:
    return window_start + F.expr(f"INTERVAL {WINDOW_SECONDS + LATENESS_SECONDS} SECONDS")


def _day_close(day: Column) -> Column:
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86_400 + LATENESS_SECONDS)


def _count(first: DataFrame, tasks: int) -> DataFrame:
    rows = first.select(
        "client_id", clean_source("source").alias("source"), _window_start(F.col("event_ts")).alias("window_start"), "received_ts"
    )
    accepted = rows.where(F.col("received_ts") <= _close(F.col("window_start")))
    counts = accepted.groupBy("client_id", "source", "window_start").agg(F.count(F.lit(1)).alias("events"))
    end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    return counts.withColumn("window_end", end).select(*SCHEMA.fieldNames())


def source_counts(spark: SparkSession, out_dir: str) -> PeriodStream:
    """The hourly counts per client and channel, kept up to date in ``out_dir``."""
    return PeriodStream(spark, out_dir, Periods("window_start", _window_start, _close, utc_date, _day_close, _count), SCHEMA)


def source_counts_stream(
    spark: SparkSession, events_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the files of ``events_path`` that are new to ``out_dir``; return the counts of all windows so far."""
    counts = source_counts(spark, out_dir)
    counts.start(events_path, max_files_per_trigger)
    return counts.read()


def stream_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly channel counts over a data directory's event table."""
    from segscope.plans.jobs import fresh_folder

    return source_counts_stream(spark, table_path(data_dir, "interest_events"), fresh_folder(spark, "source_counts"))
