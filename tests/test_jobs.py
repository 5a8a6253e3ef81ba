"""Writing jobs: a stopped run resumes to the same reports; merges obey their laws."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from segscope.operators import cleansing, revisions, segments
from segscope.plans import jobs
from segscope.sources import ReportStore, read_csv_table, read_table, write_csv_table
from tests.conftest import data_dir


def _counts(df):
    return sorted((r["report"], r["rows"]) for r in df.collect())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_run_all_stages_resumes_after_a_stop(spark):
    folder = data_dir("sf0.001")
    clean_run = _counts(jobs.run_all_stages(spark, folder, tempfile.mkdtemp(prefix="stages-")))
    assert len(clean_run) == 16

    out = tempfile.mkdtemp(prefix="stages-")
    raw = read_table(spark, folder, "interest_metrics")
    store = jobs.report_store(spark, "stages", out, raw, read_table(spark, folder, "interest_map"))
    dated = jobs.cleanse(store, raw)
    jobs.coverage_report(store, dated)
    # A report whose write stopped half-way: files but no commit marker.
    os.makedirs(store.path("top_per_period"))
    with open(os.path.join(store.path("top_per_period"), "part-00000.parquet"), "w") as f:
        f.write("partial")
    assert not store.is_complete("top_per_period")

    resumed = _counts(jobs.run_all_stages(spark, folder, out))
    assert resumed == clean_run
    again = _counts(jobs.run_all_stages(spark, folder, out))
    assert again == clean_run
    assert len([x for x in os.listdir(store.path("backup")) if not x.startswith(".")]) == 1

    other = dict(_counts(jobs.run_all_stages(spark, data_dir("odd"), out)))
    assert other["backup"] == read_table(spark, data_dir("odd"), "interest_metrics").count() != dict(clean_run)["backup"]


def test_report_rows_match_their_analyses(spark):
    folder = data_dir("sf0.001")
    counts = dict(_counts(jobs.run_all_stages(spark, folder)))
    raw = read_table(spark, folder, "interest_metrics")
    assert counts["backup"] == raw.count()
    assert counts["cleanse_interest_metrics"] == cleansing.dated_rows(raw).count()


def test_segment_reports_read_the_stored_established_rows(spark):
    folder = data_dir("sf0.001")
    raw, names = (read_table(spark, folder, x) for x in ("interest_metrics", "interest_map"))
    store = jobs.report_store(spark, "segments", tempfile.mkdtemp(prefix="stages-"), raw, names)
    dated = jobs.cleanse(store, raw)
    jobs.segment_report(store, dated, names)
    assert _rows(store.read("top_bottom_peaks")) == _rows(segments.top_bottom_peaks(segments.peak_rows(dated, names)))
    assert _rows(store.read("most_volatile")) == _rows(segments.most_volatile(dated, names))
    assert _rows(store.read("volatile_extremes")) == _rows(segments.volatile_extremes(dated, names))
    best = [{(r["client_id"], r["interest_id"]) for r in x.collect()} for x in (store.read("best_average_rank"), segments.best_average_rank(dated, names))]
    assert best[0] == best[1]


def test_revisions_merge_in_batches_and_again(spark):
    folder = data_dir("odd")
    base = cleansing.dated_rows(read_table(spark, folder, "interest_metrics"))
    revs = read_table(spark, folder, "metric_revisions")
    at_once = _rows(revisions.merge_metric_revisions(base, revs))

    store = ReportStore(spark, tempfile.mkdtemp(prefix="revisions-"))
    cut = revs.agg(F.expr("percentile_approx(unix_seconds(revised_at), 0.5)")).first()[0]
    later = revs.where(F.unix_seconds("revised_at") > cut)
    earlier = revs.where(F.unix_seconds("revised_at") <= cut)
    jobs.merge_revisions(store, base, later)
    batched = _rows(jobs.merge_revisions(store, base, earlier))
    assert batched == at_once
    assert _rows(jobs.merge_revisions(store, base, revs)) == at_once


def test_revisions_are_merged_anew_into_a_changed_fact(spark):
    folder = data_dir("odd")
    base = cleansing.dated_rows(read_table(spark, folder, "interest_metrics"))
    revs = read_table(spark, folder, "metric_revisions")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="revisions-"))
    jobs.merge_revisions(store, base, revs)
    fewer = base.where("month_year < '2024-01-01'")
    assert _rows(jobs.merge_revisions(store, fewer, revs)) == _rows(revisions.merge_metric_revisions(fewer, revs))


def test_interest_map_upsert_is_idempotent(spark):
    folder = data_dir("odd")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="dimension-"))
    m = read_table(spark, folder, "interest_map")
    first = _rows(jobs.merge_interest_versions(store, m))
    assert _rows(jobs.merge_interest_versions(store, m)) == first
    assert len(first) == m.select("id").distinct().count()


def test_csv_round_trip(spark):
    folder = data_dir("odd")
    for name in ("interest_map", "interest_metrics", "metric_revisions"):
        df = read_table(spark, folder, name)
        path = os.path.join(tempfile.mkdtemp(prefix="csv-"), name)
        write_csv_table(df, path)
        assert _rows(read_csv_table(spark, path, name)) == _rows(df)


def test_revisions_stored_before_a_stop_are_merged_by_the_next_run(spark):
    folder = data_dir("odd")
    base = cleansing.dated_rows(read_table(spark, folder, "interest_metrics"))
    revs = read_table(spark, folder, "metric_revisions")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="revisions-"))
    early = revs.where("revision_id % 2 = 0")
    store.write("applied_revisions/v=1", early.dropDuplicates(["revision_id"]))
    jobs.merge_revisions(store, base, revs.where("revision_id % 2 = 1"))
    assert _rows(jobs.read_clean(store)) == _rows(revisions.merge_metric_revisions(base, revs))


def test_stages_run_on_a_table_without_dated_rows(spark):
    raw = read_table(spark, data_dir("sf0.001"), "interest_metrics").where("month is null")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="stages-"))
    counts = dict(_counts(jobs.run_stages(store, raw, read_table(spark, data_dir("sf0.001"), "interest_map"))))
    assert len(counts) == 16 and counts["cleanse_interest_metrics"] == 0


def test_csv_export_that_spells_null_in_capitals(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export.csv")
    rows = read_table(spark, data_dir("sf0.001"), "interest_metrics").limit(3)
    with open(path, "w") as f:
        f.write(",".join(rows.columns) + "\n" + ",".join(["NULL"] * len(rows.columns)) + "\n")
    assert [tuple(r) for r in read_csv_table(spark, path, "interest_metrics", null_mark="NULL").collect()] == [(None,) * len(rows.columns)]


def test_database_export_is_imported_whole(spark):
    folder, export = data_dir("odd"), tempfile.mkdtemp(prefix="export-")
    # Made-up names with every character that CSV treats specially.
    names = ['a,"b"', "back\\slash\\", "two\nlines", "  padded ", "", "\u00e9t\u00e9", None]
    imap = read_table(spark, folder, "interest_map").limit(0).union(spark.createDataFrame(
        [(k, name, name, None, None) for k, name in enumerate(names)], read_table(spark, folder, "interest_map").schema))
    raw = read_table(spark, folder, "interest_metrics")
    write_csv_table(imap, f"{export}/interest_map", "NULL")
    write_csv_table(raw, f"{export}/interest_metrics", "NULL")
    loaded = jobs.import_database_export(spark, export)
    assert _rows(read_table(spark, loaded, "interest_map")) == _rows(imap)
    assert _rows(read_table(spark, loaded, "interest_metrics")) == _rows(
        raw.withColumn("month_year", F.expr("nullif(month_year, 'NULL')")))


def test_one_large_csv_file_is_read_by_many_tasks(spark):
    rng = random.Random(1)
    texts = ["", "plain", "two\nlines", 'say ""hi""', "a,b", " padded ", "\r\n\n", "NULL", "long " * 300 + "\n" * 40]
    rows = [(k, rng.choice(texts), rng.choice(texts)) for k in range(600)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "interest_map")
    with open(path, "w", newline="") as f:
        f.write("id,interest_name,interest_summary,created_at,last_modified\n")
        for k, name, summary in rows:
            # Made-up rows: texts without special characters are quoted only now and then, also empty ones.
            cells = [x if x in ("", "plain", "NULL", " padded ") and rng.random() < 0.5 else f'"{x}"' for x in (name, summary)]
            f.write(f"{k},{cells[0]},{cells[1]},2023-01-02 03:04:05.1234560,NULL\n" + "\n" * (k % 50 == 0))
    expected = [(k, *(None if x == "NULL" else x.replace('""', '"') for x in texts)) for k, *texts in rows]
    sizes = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for size in ("134217728", "3000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            loaded = read_csv_table(spark, path, "interest_map", "NULL")
            assert (loaded.rdd.getNumPartitions() > 50) == (size == "3000")
            found = loaded.orderBy("id").collect()
            assert [tuple(row[:3]) for row in found] == expected
            assert {(str(row["created_at"]), row["last_modified"]) for row in found} == {("2023-01-02 03:04:05.123456", None)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", sizes[0])
        spark.conf.set("spark.sql.files.openCostInBytes", sizes[1])


def test_empty_values_of_an_export(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export.csv")
    with open(path, "w", newline="") as f:
        f.write('client_id,month,year,month_year,interest_id,composition,index_value,ranking,percentile_ranking\r\n')
        f.write('c1,1,2023,,5,1.5,,2,3\r\nc2,"NULL",2023,"",5,1e-3,NULL,2,\r\n')
    found = [tuple(row) for row in read_csv_table(spark, path, "interest_metrics", "NULL").orderBy("client_id").collect()]
    assert found == [("c1", 1, 2023, "", 5, 1.5, None, 2, 3.0), ("c2", None, 2023, "", 5, 0.001, None, 2, None)]
