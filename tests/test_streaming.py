"""The streaming jobs give the batch result whatever the micro-batch cuts, and resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq

from segscope.operators.sql import load
from segscope.sources import read_table
from segscope.streaming import ingest_events, monthly_reach, monthly_reach_stream, source_counts, source_counts_stream
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

FOLDER = "sf0.01"


def _split_events(
    target: str, parts: int, first: int | None = None, newest_first: bool = False, folder: str = FOLDER
) -> None:
    """Copy the stored events into ``parts`` files in stored order, oldest file first.

    With ``newest_first`` the stream sees the files in the reverse order, so
    later deliveries of an event reach it before the first one.
    """
    table = pq.read_table(os.path.join(data_dir(folder), "interest_events.parquet"))
    step = -(-table.num_rows // parts)
    base = time.time() - 10 * parts
    for k in range(parts if first is None else first):
        path = os.path.join(target, f"part-{k:04d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        stamp = base + (parts - k if newest_first else k)
        os.utime(path, (stamp, stamp))


def _add_rest(target: str, parts: int, first: int) -> None:
    table = pq.read_table(os.path.join(data_dir(FOLDER), "interest_events.parquet"))
    step = -(-table.num_rows // parts)
    for k in range(first, parts):
        pq.write_table(table.slice(k * step, step), os.path.join(target, f"part-{k:04d}.parquet"))


def test_ingest_over_many_batches_matches_batch(spark):
    src, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="ingest-")
    _split_events(src, 6)
    clean, quarantine = ingest_events(spark, src, out, max_files_per_trigger=1)
    con = duck_for(data_dir(FOLDER))
    assert_same(clean, con, load("ingest_events_stream"))
    quarantined = con.sql(
        "SELECT count(DISTINCT event_id) FROM interest_events WHERE customer_id IS NULL OR interest_id IS NULL"
    ).fetchall()[0][0]
    assert quarantine.count() == quarantined
    assert clean.select("event_id").distinct().count() == clean.count()


def test_ingest_keeps_the_first_delivery_when_files_arrive_out_of_order(spark):
    src, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="ingest-")
    # The odd tables hold redeliveries far apart in the feed, so many span files.
    _split_events(src, 6, newest_first=True, folder="odd")
    clean, quarantine = ingest_events(spark, src, out, max_files_per_trigger=1)
    con = duck_for(data_dir("odd"))
    assert_same(clean, con, load("ingest_events_stream"))
    quarantined = con.sql(
        "SELECT count(DISTINCT event_id) FROM interest_events WHERE customer_id IS NULL OR interest_id IS NULL"
    ).fetchall()[0][0]
    assert quarantine.count() == quarantined


def test_ingest_resumes_after_a_stop(spark):
    src, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="ingest-")
    _split_events(src, 5, first=2)
    ingest_events(spark, src, out, max_files_per_trigger=1)
    _add_rest(src, 5, 2)
    clean, _ = ingest_events(spark, src, out, max_files_per_trigger=1)
    assert_same(clean, duck_for(data_dir(FOLDER)), load("ingest_events_stream"))


def test_monthly_reach_over_many_batches_and_a_restart(spark):
    src, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="reach-")
    _split_events(src, 6, first=3)
    audience = read_table(spark, data_dir(FOLDER), "client_audience")
    monthly_reach_stream(spark, src, audience, out, max_files_per_trigger=1)
    _add_rest(src, 6, 3)
    result = monthly_reach_stream(spark, src, audience, out, max_files_per_trigger=2)
    assert_same(result, duck_for(data_dir(FOLDER)), load("stream_monthly_reach"))


def test_source_counts_over_many_batches(spark):
    src, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="counts-")
    _split_events(src, 4)
    result = source_counts_stream(spark, src, out, max_files_per_trigger=1)
    assert_same(result, duck_for(data_dir(FOLDER)), load("stream_source_counts"))


def test_counts_and_reach_do_not_depend_on_batches_or_file_order(spark):
    audience = read_table(spark, data_dir("odd"), "client_audience")
    con = duck_for(data_dir("odd"))
    for parts, newest_first in ((1, False), (4, False), (6, True)):
        src = tempfile.mkdtemp(prefix="events-")
        _split_events(src, parts, newest_first=newest_first, folder="odd")
        reach = monthly_reach_stream(spark, src, audience, tempfile.mkdtemp(prefix="reach-"), max_files_per_trigger=1)
        assert_same(reach, con, load("stream_monthly_reach"))
        counts = source_counts_stream(spark, src, tempfile.mkdtemp(prefix="counts-"), max_files_per_trigger=1)
        assert_same(counts, con, load("stream_source_counts"))


def _event(event_id: int, when: str, received: str, customer: int = 1) -> tuple:
    at, seen = (dt.datetime.fromisoformat(f"{t}+00:00") for t in (when, received))
    return (event_id, "a", customer, 7, at, seen, "web")


def _feed(spark, folder: str, *rows: tuple) -> None:
    """Add one file with made-up events to a stream's folder."""
    columns = "event_id long, client_id string, customer_id long, interest_id long, event_ts timestamp, received_ts timestamp, source string"
    spark.createDataFrame(list(rows), columns).coalesce(1).write.mode("append").parquet(folder)


def test_months_and_hours_are_written_when_they_close_and_again_for_earlier_copies(spark):
    src = tempfile.mkdtemp(prefix="events-")
    audience = spark.createDataFrame([("a", k, None) for k in range(1, 5)], "client_id string, customer_id long, added_at timestamp")
    reach, hours = monthly_reach(spark, audience, tempfile.mkdtemp()), source_counts(spark, tempfile.mkdtemp())

    def after(*rows: tuple) -> tuple[list, list]:
        _feed(spark, src, *rows)
        for stream in (reach, hours):
            stream.start(src)
        months = [(row["month_year"].month, row["reach"]) for row in reach.final().orderBy("month_year").collect()]
        return months, sorted(row["events"] for row in hours.final().collect())

    assert after(_event(1, "2023-05-10 10:00", "2023-05-10 10:01")) == ([], [])
    assert after(_event(2, "2023-05-10 12:00", "2023-05-10 12:01", 2)) == ([], [1])
    assert after(_event(3, "2023-06-07 12:00", "2023-06-07 12:01")) == ([], [1, 1])
    assert after(_event(4, "2023-06-08 12:00", "2023-06-08 12:01", 2)) == ([(5, 2)], [1, 1, 1])
    # An event of May that was received in time, but in a file that the stream sees late.
    assert after(_event(5, "2023-05-10 10:30", "2023-05-10 10:31", 3)) == ([(5, 3)], [1, 1, 2])
    # An earlier copy without a listed customer takes the place of event 2.
    assert after(_event(2, "2023-05-10 12:00", "2023-05-10 11:59", 99)) == ([(5, 2)], [1, 1, 2])
    assert {(row["month_year"].month, row["reach"]) for row in reach.read().collect()} == {(5, 2), (6, 2)}


def test_a_running_stream_can_be_read_at_any_time(spark):
    src, hours = tempfile.mkdtemp(prefix="events-"), source_counts(spark, tempfile.mkdtemp())
    _feed(spark, src, _event(1, "2023-05-10 10:00", "2023-05-10 10:01"), _event(2, "2023-05-10 15:00", "2023-05-10 15:01"))
    query = hours.start(src, available_now=False)
    try:
        query.processAllAvailable()
        assert hours.final().count() == 1 and hours.read().count() == 2
    finally:
        query.stop()
