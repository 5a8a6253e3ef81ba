"""Restatement batches, erasure, reach plans and journeys: their laws, and brute force where no SQL states them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segscope.functions import utc_month
from segscope.operators import events, index, revisions
from segscope.plans import customers, inputs, restatements
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(row) for row in df.collect())


def _files(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatement_batches(spark, folder):
    folder, out = data_dir(folder), tempfile.mkdtemp(prefix="restatements-")
    dated, imap, revs = (read(spark, folder) for read in (inputs.dated, inputs.interest_map, inputs.revisions))
    found = _rows(restatements.apply_restatement_batches(spark, folder, out))

    expected, before = Counter(), list(_rows(dated).elements())
    for month in sorted(row[0] for row in revs.select(utc_month("revised_at")).distinct().collect()):
        after = list(_rows(revisions.merge_metric_revisions(dated, revs.where(utc_month("revised_at") <= F.lit(month)))).elements())
        old, new = Counter(before), Counter(after)
        keys = {(row[0], row[3], row[4]) for row in (old - new) + (new - old)}
        sizes = [Counter(row[3] for row in rows) for rows in (before, after)]
        for changed, n in Counter(key[1] for key in keys).items():
            expected[month, changed, n, sizes[0][changed], sizes[1][changed]] += 1
        before = after
    assert found == expected and found

    files = _files(out)
    restated = restatements.restate(spark, out, dated, imap, revs)
    assert _rows(restatements.apply_restatement_batches(spark, folder, out)) == found and _files(out) == files
    fact = revisions.merge_metric_revisions(dated, revs)
    assert _rows(restated.read()) == _rows(fact)
    assert _rows(restated.read("top_per_period")) == _rows(index.top_per_period(fact, imap))
    assert _rows(restated.read("top_average")) == _rows(index.top_average(fact))
    assert _rows(restated.read("period_leaders")) == _rows(index.period_leaders(fact, imap))


def test_later_revisions_leave_applied_batches_and_unchanged_months_alone(spark):
    folder, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="restatements-")
    dated, imap, revs = (read(spark, folder) for read in (inputs.dated, inputs.interest_map, inputs.revisions))
    last = revs.agg(F.max(utc_month("revised_at"))).first()[0]
    restatements.restate(spark, out, dated, imap, revs.where(utc_month("revised_at") < F.lit(last)))
    files = {path: os.stat(path).st_mtime_ns for path in _files(out)}
    restated = restatements.restate(spark, out, dated, imap, revs)
    assert files == {path: os.stat(path).st_mtime_ns for path in files}
    added = {part.split("=")[1] for path in _files(out) - set(files) for part in path.split(os.sep) if part.startswith("month_year=")}
    changed = {str(row["month_year"]) for row in restated.changes[-1].collect()}
    assert added == changed
    assert _rows(restated.read()) == _rows(revisions.merge_metric_revisions(dated, revs))


def test_erasing_again_erases_nothing(spark):
    folder, out = data_dir("odd"), tempfile.mkdtemp(prefix="erased-")
    first = customers.erase_customers(spark, folder, out).collect()
    assert sum(row["erased_rows"] for row in first) > 0
    for row in first:
        held = spark.read.parquet(f"{folder}/{row['table_name']}.parquet").where(F.col("client_id") == row["client_id"]).count()
        assert row["erased_rows"] + row["remaining_rows"] == held
    assert sum(row["erased_rows"] for row in customers.erase_customers(spark, out).collect()) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_plan_matches_a_greedy_search(spark, folder):
    folder = data_dir(folder)
    ev, aud = inputs.events(spark, folder), inputs.audience(spark, folder)
    audiences, lists = defaultdict(lambda: defaultdict(set)), dict(events.list_sizes(aud).collect())
    for row in events.listed_touches(ev, aud).collect():
        audiences[row["client_id"]][row["interest_id"]].add(row["customer_id"])
    expected = []
    for client, sets in audiences.items():
        reached = set()
        for step in range(1, 11):
            best = min(sets, key=lambda k: (-len(sets[k] - reached), k))
            added = len(sets[best] - reached)
            if not added:
                break
            reached |= sets[best]
            expected.append((client, step, best, len(sets[best]), added, len(reached), 100.0 * len(reached) / lists[client]))
    assert sorted(map(tuple, customers.campaign_reach_plan(spark, folder).collect())) == sorted(expected)
