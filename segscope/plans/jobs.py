"""Batch jobs that write reports: cleansing, the four stages and the full run.

Each job writes into a ``ReportStore`` folder.  A report is complete once
Spark has committed it (``_SUCCESS``); a rerun over the same input rows into
the same folder keeps complete reports and writes the rest, so a job stopped
at any point finishes on the next run.  Changed inputs get new reports.

Later stages read the cleansed fact back from its written table, which cuts
the lineage of every report to one scan of that table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segscope.operators import cleansing, coverage, dimension, engagement, events, index, periods, quality, revisions, segments
from segscope.sources import ReportStore, fingerprint, read_csv_table, read_table, table_path, work_root
from segscope.sources.schemas import CLEAN_METRICS, FACT_COLUMNS

CLEAN = "cleanse_interest_metrics"
BACKUP = "backup"

# Every report a full run writes, in the order the stages produce them.
ALL_REPORTS = [
    BACKUP,
    CLEAN,
    "data_quality_report",
    "coverage_distribution",
    "retained_per_period",
    "keep_established",
    "coverage_report_job",
    "top_bottom_peaks",
    "best_average_rank",
    "most_volatile",
    "volatile_extremes",
    "audience_profile",
    "top_per_period",
    "most_frequent_in_top",
    "top_average",
    "leader_trend",
]


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's shared work root."""
    return os.path.join(work_root(spark), "segscope", job, uuid.uuid4().hex)


def report_store(spark: SparkSession, job: str, out_dir: str | None, *inputs: DataFrame) -> ReportStore:
    """Where a job over ``inputs`` writes: a new folder, or ``out_dir`` with what it has for the same rows."""
    return ReportStore(spark, out_dir, fingerprint(*inputs)) if out_dir else ReportStore(spark, fresh_folder(spark, job))


def read_clean(store: ReportStore) -> DataFrame:
    """The latest merged fact, or the cleansed fact before any merge, in the delivered column order."""
    version = _latest_version(store, "merged")
    return store.read(f"merged/v={version}").select(*FACT_COLUMNS) if version else _read_cleansed(store)


def _read_cleansed(store: ReportStore) -> DataFrame:
    return store.read(CLEAN, CLEAN_METRICS).select(*FACT_COLUMNS)


def cleanse(store: ReportStore, raw: DataFrame) -> DataFrame:
    """Rebuild months, back up every row, record the undated profile, write the dated rows.

    The backup is written before anything is removed; the cleansed table is
    then derived from the backup (not from the raw input) and partitioned by
    month so that month filters prune files.
    """
    store.ensure(BACKUP, lambda: cleansing.rebuild_period(raw))
    store.ensure("period_counts", lambda: cleansing.period_counts(raw))
    store.ensure("null_profile", lambda: cleansing.null_profile(raw))
    if not store.is_complete(CLEAN):
        store.write(CLEAN, cleansing.drop_undated(store.read(BACKUP)), partition_by=["month_year"])
    return read_clean(store)


def data_quality_report(store: ReportStore, raw: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Write the eight stage-one checks as a table and return it."""
    return store.ensure("data_quality_report", lambda: quality.data_quality_checks(raw, interest_map))


def coverage_report(store: ReportStore, dated: DataFrame) -> DataFrame:
    """Write the histogram, the retained counts and the established fact; return the per-client summary."""
    store.ensure("coverage_distribution", lambda: coverage.coverage_distribution(dated))
    store.ensure("retained_per_period", lambda: coverage.retained_per_period(dated))
    store.ensure("keep_established", lambda: coverage.keep_established(dated))
    return store.ensure("coverage_report_job", lambda: coverage.coverage_summary(dated))


def segment_report(store: ReportStore, dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Write peak extremes, best mean ranks and volatility reports; return the audience profile.

    All four read the stored rows of established interests.
    """
    rows = store.ensure("keep_established", lambda: coverage.keep_established(dated))
    peaks = store.ensure(
        "top_bottom_peaks", lambda: segments.top_bottom_peaks(segments.peak_rows(rows, interest_map, None))
    )
    best = store.ensure("best_average_rank", lambda: segments.best_average_rank(rows, interest_map, min_periods=None))
    store.ensure("most_volatile", lambda: segments.most_volatile(rows, interest_map, min_periods=None))
    store.ensure("volatile_extremes", lambda: segments.volatile_extremes(rows, interest_map, min_periods=None))
    return store.ensure("audience_profile", lambda: segments.audience_profile(peaks, best))


def index_report(store: ReportStore, dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Write monthly top-10 ratios, their most frequent interests and means; return the leader trend."""
    top = store.ensure("top_per_period", lambda: index.top_per_period(dated, interest_map))
    store.ensure("most_frequent_in_top", lambda: index.most_frequent_in_top(top))
    store.ensure("top_average", lambda: index.top_average(dated))
    return store.ensure("leader_trend", lambda: index.leader_trend(index.period_leaders(dated, interest_map)))


def run_stages(store: ReportStore, raw: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Cleanse first, then every stage; return (report, rows) for each written report."""
    dated = cleanse(store, raw)
    data_quality_report(store, raw, interest_map)
    coverage_report(store, dated)
    segment_report(store, dated, interest_map)
    index_report(store, dated, interest_map)
    counts = [
        store.read(name, CLEAN_METRICS if name == CLEAN else None).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        for name in ALL_REPORTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _stage_inputs(spark: SparkSession, data_dir: str, job: str):
    store = ReportStore(spark, fresh_folder(spark, job))
    raw = read_table(spark, data_dir, "interest_metrics")
    imap = read_table(spark, data_dir, "interest_map")
    return store, raw, imap


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the month-rebuilt raw rows to a new folder and return the copy read back.

    The folder is new for every call and written in ``errorifexists`` mode, so
    a backup is never overwritten; it sits under the session's shared work root.
    """
    path = fresh_folder(spark, "snapshot")
    cleansing.rebuild_period(read_table(spark, data_dir, "interest_metrics")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cleanse_interest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleansing job on a data directory; return the written cleansed fact."""
    store, raw, _ = _stage_inputs(spark, data_dir, "cleanse")
    return cleanse(store, raw)


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stage-one validation job; return the written check table."""
    store, raw, imap = _stage_inputs(spark, data_dir, "quality")
    return data_quality_report(store, raw, imap)


def coverage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse, then run the coverage stage; return the per-client coverage summary."""
    store, raw, _ = _stage_inputs(spark, data_dir, "coverage")
    return coverage_report(store, cleanse(store, raw))


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse, then run the segment stage; return the audience profile."""
    store, raw, imap = _stage_inputs(spark, data_dir, "segments")
    return segment_report(store, cleanse(store, raw), imap)


def index_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse, then run the index stage; return the leader trend."""
    store, raw, imap = _stage_inputs(spark, data_dir, "index")
    return index_report(store, cleanse(store, raw), imap)


def run_all_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage into ``out_dir`` (a new folder when omitted); rerunning over the same rows resumes."""
    raw = read_table(spark, data_dir, "interest_metrics")
    imap = read_table(spark, data_dir, "interest_map")
    return run_stages(report_store(spark, "all_stages", out_dir, raw, imap), raw, imap)


def build_metrics_from_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive the monthly measure table from events and lists; write it partitioned by month."""
    ev = read_table(spark, data_dir, "interest_events")
    aud = read_table(spark, data_dir, "client_audience")
    store = report_store(spark, "metrics_from_events", out_dir, ev, aud)
    store.ensure("interest_metrics", lambda: events.build_metrics(ev, aud), partition_by=["month_year"])
    return store.read("interest_metrics", CLEAN_METRICS).select(*FACT_COLUMNS)


def import_database_export(spark: SparkSession, export_dir: str, null_mark: str = "NULL") -> str:
    """Load the CSV files of a database export into a new data directory and return its path.

    ``export_dir`` holds ``interest_metrics`` and ``interest_map``, each a CSV file or a folder
    of them.  All analyses of these two tables run on the returned directory.
    """
    data_dir = fresh_folder(spark, "import")
    for name in ("interest_metrics", "interest_map"):
        loaded = read_csv_table(spark, os.path.join(export_dir, name), name, null_mark)
        loaded.write.parquet(table_path(data_dir, name))
    return data_dir


def reach_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write who touched what in each month; return the exact reach of months, quarters, years and the whole span."""
    ev, aud = (read_table(spark, data_dir, name) for name in ("interest_events", "client_audience"))
    store = report_store(spark, "reach_by_period", out_dir, ev, aud)
    schema = StructType([ev.schema["client_id"], ev.schema["interest_id"], ev.schema["customer_id"], CLEAN_METRICS["month_year"]])
    if not store.is_complete("monthly_touches"):
        store.write("monthly_touches", events.listed_touches(ev, aud), partition_by=["month_year"])
    return periods.reach_by_period(store.read("monthly_touches", schema), events.list_sizes(aud))


def campaign_audience_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each client's target lists: listed customers who touched an interest worth showing."""
    raw, imap = (read_table(spark, data_dir, name) for name in ("interest_metrics", "interest_map"))
    ev, aud = (read_table(spark, data_dir, name) for name in ("interest_events", "client_audience"))
    dated = cleansing.dated_rows(raw)
    profile = segments.audience_profile(
        segments.top_bottom_peaks(segments.peak_rows(dated, imap)), segments.best_average_rank(dated, imap))
    store = report_store(spark, "campaign_audience", out_dir, raw, imap, ev, aud)
    return store.ensure("campaign_audience", lambda: engagement.campaign_audience(profile, ev, aud))


def merge_revisions(store: ReportStore, base: DataFrame, new_revisions: DataFrame) -> DataFrame:
    """Apply restatements to a cleansed fact kept in ``store``; return the merged fact.

    The store holds numbered versions of the merged fact and of the revisions
    applied so far.  A run adds the revisions not applied yet and rebuilds
    the merged fact from ``base`` and *all* applied revisions, so batches
    may arrive in any order, and a rerun with nothing new changes nothing.
    Other rows in ``base`` than at the last merge are merged anew.
    Revisions are stored before they are merged: after a stop in between, the
    next run merges them together with its own.
    """
    version = _latest_version(store, "applied_revisions")
    applied = store.read(f"applied_revisions/v={version}") if version else None
    fresh = new_revisions if applied is None else new_revisions.join(
        applied.select("revision_id"), "revision_id", "left_anti"
    )
    rows = fingerprint(base)
    done = version and store.is_complete(f"merged/v={version}") and store.read(f"merged_from/v={version}").first()[0] == rows
    if done and fresh.isEmpty():
        return store.read(f"merged/v={version}").select(*FACT_COLUMNS)
    nxt = version + 1
    everything = fresh if applied is None else applied.unionByName(fresh)
    store.write(f"applied_revisions/v={nxt}", everything.dropDuplicates(["revision_id"]))
    store.write(f"merged_from/v={nxt}", store.spark.range(1).select(F.lit(rows).alias("rows")))
    merged = store.ensure(
        f"merged/v={nxt}",
        lambda: revisions.merge_metric_revisions(base, store.read(f"applied_revisions/v={nxt}")),
    )
    return merged.select(*FACT_COLUMNS)


def _latest_version(store: ReportStore, name: str) -> int:
    """The highest complete version; a stopped merge leaves a gap of one in ``merged``."""
    v = 0
    while store.is_complete(f"{name}/v={v + 1}") or store.is_complete(f"{name}/v={v + 2}"):
        v += 1
    return v


def merge_metric_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse the measures, then merge all restatements into the cleansed fact."""
    raw = read_table(spark, data_dir, "interest_metrics")
    out_dir = out_dir or fresh_folder(spark, "revisions")
    delivered = report_store(spark, "revisions", out_dir, raw)
    cleanse(delivered, raw)
    return merge_revisions(ReportStore(spark, out_dir), _read_cleansed(delivered), read_table(spark, data_dir, "metric_revisions"))


def merge_interest_versions(store: ReportStore, updates: DataFrame) -> DataFrame:
    """Upsert map versions into the dimension table kept in ``store``; return the current table.

    Versions are numbered folders; each run writes the next one from the
    previous table and the updates, so a stopped run leaves the last complete
    version in place.
    """
    v = 0
    while store.is_complete(f"interest_map/v={v + 1}"):
        v += 1
    current = store.read(f"interest_map/v={v}") if v else store.spark.createDataFrame([], updates.schema)
    return store.ensure(f"interest_map/v={v + 1}", lambda: dimension.merge_versions(current, updates))


def interest_map_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stored map's versions into a dimension table; return one current row per id."""
    store = ReportStore(spark, out_dir or fresh_folder(spark, "dimension"))
    return merge_interest_versions(store, read_table(spark, data_dir, "interest_map"))
