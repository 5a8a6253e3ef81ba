"""Counts per period of event time that become final, from a stream of deliveries.

A period, such as an hour or a month, *closes* some time after it ends, by the clock of the
stream: the latest ``received_ts`` seen so far.  Each batch appends its deliveries and then
writes the rows of every period that has just closed.  If files reach the stream out of order
and bring a delivery from before the close, the period is written again, and the
later write counts.  So every period is written as soon as it is final, and the table as a
whole does not depend on batches, restarts or the order of files.

A batch reads the stored deliveries of the periods it writes, and no others.  Copies of an event
must agree in ``event_ts``, so that they fall into the same period.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from segscope.operators.events import dedupe_events
from segscope.operators.tasks import tasks_for
from segscope.sources import stream_table
from segscope.sources.schemas import INTEREST_EVENTS
from segscope.streaming.epochs import EpochTable, run_stream


@dataclass(frozen=True)
class Periods:
    """How events fall into periods, and what is counted in each.

    ``name`` is the result column that holds a period's start.  ``start`` gives it from
    ``event_ts``, and ``close`` the instant up to which deliveries count.  Deliveries are stored
    in one folder per date that ``folder`` gives; ``folder_close`` is when its last period closes.
    ``count`` makes result rows from the first deliveries of some periods' events, given how many
    tasks these take.
    """

    name: str
    start: Callable[[Column], Column]
    close: Callable[[Column], Column]
    folder: Callable[[Column], Column]
    folder_close: Callable[[Column], Column]
    count: Callable[[DataFrame, int], DataFrame]


class PeriodStream:
    """A stream's deliveries and the periods written from them, all under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, periods: Periods, schema: T.StructType):
        self.spark, self.out_dir, self.periods = spark, out_dir, periods
        place = [T.StructField("folder", T.DateType()), T.StructField("period", schema[periods.name].dataType)]

        def table(name: str, fields: list[T.StructField], folder: str | None = None) -> EpochTable:
            return EpochTable(spark, os.path.join(out_dir, name), T.StructType(fields), folder)

        self.deliveries = table("deliveries", [*INTEREST_EVENTS.fields, *place], "folder")
        self.clock = table("clock", [INTEREST_EVENTS["received_ts"]])
        self.closings = table("closings", place)
        self.written = table("final", schema.fields)

    def start(self, events_path: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Process the files under ``events_path``, and with ``available_now=False`` those to come.

        Without it the returned query keeps running; ``final`` and ``read`` can be asked at any time.
        """
        stream = stream_table(self.spark, events_path, "interest_events", max_files_per_trigger)
        return run_stream(stream, self._process, os.path.join(self.out_dir, "_checkpoint"), available_now)

    def _process(self, batch: DataFrame, epoch: int) -> None:
        p, period, received = self.periods, F.col("period"), F.col("received_ts")
        placed = dedupe_events(batch, tasks=tasks_for(batch)).withColumns({"folder": p.folder(F.col("event_ts")), "period": p.start(F.col("event_ts"))})
        self.deliveries.write(placed, epoch)
        stored = self.deliveries.read().where(F.col("epoch") <= epoch)
        new = F.col("epoch") == epoch
        before = self.clock.read().where(F.col("epoch") < epoch).agg(F.max(received).alias("received_ts"))
        times = before.union(stored.where(new).agg(F.max(received)))
        self.clock.write(times.agg(F.max(received).alias("received_ts")), epoch)
        earlier = F.max(F.when(~new, received))
        before, now = self.clock.read().where(F.col("epoch") <= epoch).agg(earlier, F.max(received)).first()

        def open_at(close: Column, time) -> Column:
            return F.lit(True) if time is None else close > F.lit(time)

        changed = new & (received <= p.close(period))
        due = stored.where(open_at(p.folder_close(F.col("folder")), before) | new)
        due = due.where(~open_at(p.close(period), now) & (open_at(p.close(period), before) | changed))
        self.closings.write(due.select("folder", "period").distinct(), epoch)
        due = self.closings.read().where(new).select("folder", "period")
        if not due.isEmpty():
            rows = stored.join(F.broadcast(due), ["folder", "period"], "left_semi")
            self.written.write(self._count(rows), epoch)

    def _count(self, deliveries: DataFrame) -> DataFrame:
        tasks = tasks_for(deliveries)
        return self.periods.count(dedupe_events(deliveries, tasks=tasks), tasks)

    def final(self) -> DataFrame:
        """The rows of all closed periods, as last written."""
        latest = self.closings.read().groupBy(F.col("period").alias(self.periods.name)).agg(F.max("epoch").alias("epoch"))
        return self.written.read().join(latest, [self.periods.name, "epoch"], "left_semi").select(*self.written.schema.fieldNames())

    def read(self) -> DataFrame:
        """The rows of all closed periods and, as they stand, of those still open."""
        now = self.clock.read().agg(F.max("received_ts")).first()[0]
        rows = self.deliveries.read()
        if now is not None:
            rows = rows.where((self.periods.folder_close(F.col("folder")) > F.lit(now)) & (self.periods.close(F.col("period")) > F.lit(now)))
        return self.final().unionByName(self._count(rows))
