"""Structured Streaming jobs over the raw event feed.

All three jobs read ``interest_events`` as a file stream with its declared
schema and write through ``foreachBatch`` into epoch-numbered folders
(``<table>/epoch=<n>``).  Spark replays an unfinished epoch with the same
input after a restart; the replay overwrites that epoch's folder, so output
is written exactly once.  Progress lives in the query's checkpoint folder.
"""

from segscope.streaming.ingest import ingest_events, ingest_events_stream
from segscope.streaming.reach import monthly_reach, monthly_reach_stream, stream_monthly_reach
from segscope.streaming.source_counts import source_counts, source_counts_stream, stream_source_counts

__all__ = [
    "ingest_events",
    "ingest_events_stream",
    "monthly_reach",
    "monthly_reach_stream",
    "stream_monthly_reach",
    "source_counts",
    "source_counts_stream",
    "stream_source_counts",
]
