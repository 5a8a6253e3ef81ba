"""Restatements applied in monthly batches that rewrite only the months they change.

The fact and the monthly reports on it are kept by month.  A batch writes the months that it
changes to folders of its own, and last of all its ``changes``: one row for each of these
months.  That table commits the batch and says where a month's latest rows are, so nothing
is overwritten and months without changes stay where they are.

A batch's folders are named by a digest of its revisions and of all before it.  A rerun
therefore skips what was applied, a stopped run goes on where it stopped, and a revision
that arrives late for an earlier batch makes that batch and those after it apply anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions import utc_month, utc_month_end
from segscope.operators import index
from segscope.operators.revisions import changed_keys, merge_metric_revisions
from segscope.plans import inputs
from segscope.plans.jobs import fresh_folder
from segscope.sources import ReportStore, fingerprint, row_digest

REPORTS = {
    "top_per_period": index.top_per_period,
    "top_average": lambda fact, interest_map: index.top_average(fact),
    "period_leaders": index.period_leaders,
}
CHANGES = "batch_month date, month_year date, changed_keys long, rows_before long, rows_after long"


class RestatedMonths:
    """The fact and its monthly reports after some batches, each month in the folder of its last change."""

    def __init__(self, spark: SparkSession, root: str, dated: DataFrame, interest_map: DataFrame):
        self.spark, self.root, self.interest_map = spark, root, interest_map
        self.schemas = {"fact": dated.schema} | {name: build(dated, interest_map).schema for name, build in REPORTS.items()}
        self.digest = fingerprint(dated, interest_map)
        self.first = ReportStore(spark, root, self.digest)
        self._write(self.first, dated)
        months = self._stored(self.first, "fact").select("month_year").distinct().collect()
        self.places = {row["month_year"]: self.first for row in months}
        self.changes: list[DataFrame] = []

    def _stored(self, store: ReportStore, name: str) -> DataFrame:
        return store.read(name, self.schemas[name]).select(*self.schemas[name].names)

    def _write(self, store: ReportStore, fact: DataFrame) -> None:
        """Write months of the fact, then the reports on them, unless an earlier run did."""
        if not store.is_complete("fact"):
            store.write("fact", fact, partition_by=["month_year"])
        for name, build in REPORTS.items():
            if not store.is_complete(name):
                store.write(name, build(self._stored(store, "fact"), self.interest_map), partition_by=["month_year"])

    def read(self, name: str = "fact", months: list[dt.date] | None = None) -> DataFrame:
        """The fact or a report as of the last batch: all months, or some."""
        kept: dict[ReportStore, list[dt.date]] = {self.first: []}
        for month, store in self.places.items():
            if months is None or month in months:
                kept.setdefault(store, []).append(month)
        return reduce(DataFrame.unionByName, [
            self._stored(store, name).where(F.col("month_year").isin(some)) for store, some in kept.items()])

    def apply(self, batch_month: dt.date, batch: DataFrame, digest: str) -> None:
        """Apply a batch of revisions, all of them later than those of earlier batches."""
        self.digest = hashlib.sha256(f"{self.digest} {batch_month} {digest}".encode()).hexdigest()[:16]
        store = ReportStore(self.spark, self.root, self.digest)
        if not store.is_complete("changes"):
            self._restate(store, batch_month, batch)
        changes = store.read("changes", CHANGES)
        self.places |= {row["month_year"]: store for row in changes.select("month_year").collect()}
        self.changes.append(changes)

    def _restate(self, store: ReportStore, batch_month: dt.date, batch: DataFrame) -> None:
        revised = [row["month_year"] for row in batch.select("month_year").distinct().collect()]
        before = self.read("fact", revised)
        keys = {row["month_year"]: row["changed_keys"] for row in changed_keys(before, batch).collect()}
        rows = []
        if keys:
            some = F.col("month_year").isin(list(keys))
            self._write(store, merge_metric_revisions(before.where(some), batch.where(some)))
            old, new = (dict(fact.groupBy("month_year").count().collect()) for fact in (before.where(some), self._stored(store, "fact")))
            rows = [(batch_month, month, n, old.get(month, 0), new.get(month, 0)) for month, n in keys.items()]
        store.write("changes", self.spark.createDataFrame(rows, CHANGES).coalesce(1))


def restate(spark: SparkSession, root: str, dated: DataFrame, interest_map: DataFrame, revisions: DataFrame) -> RestatedMonths:
    """Apply ``revisions`` to ``dated`` in one batch for each UTC month of ``revised_at``, keeping all under ``root``."""
    restated = RestatedMonths(spark, root, dated, interest_map)
    batches = revisions.groupBy(utc_month("revised_at").alias("month")).agg(
        F.count("*").alias("rows"), F.sum(row_digest(revisions)).alias("digest"))
    for month, rows, digest in sorted(batches.collect()):
        start, end = (utc_month_end(F.add_months(F.lit(month), k)) for k in (-1, 0))
        batch = revisions.where((F.col("revised_at") >= start) & (F.col("revised_at") < end))
        restated.apply(month, batch, f"{rows} {digest}")
    return restated


def apply_restatement_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all restatements month by month; return what each batch changed in which month."""
    restated = restate(spark, out_dir or fresh_folder(spark, "restatements"), inputs.dated(spark, data_dir),
                       inputs.interest_map(spark, data_dir), inputs.revisions(spark, data_dir))
    return reduce(DataFrame.unionByName, restated.changes, spark.createDataFrame([], CHANGES))
