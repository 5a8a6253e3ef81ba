"""Physical plans: cuts before shuffles, no Python evaluation, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from segscope.plans import cleansing, coverage, events, index, segments, trends
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


CUT_BEFORE_SHUFFLE = {
    "top_per_period": index.top_per_period,
    "top_average": index.top_average,
    "period_leaders": index.period_leaders,
    "peak_rows": segments.peak_rows,
    "top_bottom_peaks": segments.top_bottom_peaks,
    "best_average_rank": segments.best_average_rank,
    "most_volatile": segments.most_volatile,
    "volatile_extremes": segments.volatile_extremes,
    "rank_movers": trends.rank_movers,
}


@pytest.mark.parametrize("name", sorted(CUT_BEFORE_SHUFFLE))
def test_rank_cut_runs_before_the_shuffle(spark, name):
    plan = plan_of(CUT_BEFORE_SHUFFLE[name](spark, data_dir("sf0.01")))
    lines = plan.split("\n\n")[0].splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    assert limits, f"no group limit in {name}"
    # Reading the tree top-down, a partial limit sits below the exchange that feeds the final limit.
    partial = [i for i in limits if "Exchange" in "".join(lines[max(0, i - 3):i])]
    assert partial, f"no group limit below an exchange in {name}"


ALL = {
    "period_counts": cleansing.period_counts,
    "data_quality": cleansing.data_quality_checks,
    "coverage_distribution": coverage.coverage_distribution,
    "audience_profile": segments.audience_profile,
    "leader_trend": index.leader_trend,
    "derive_rankings": index.derive_rankings,
    "derive_composition": events.derive_composition,
    "audience_overlap": events.audience_overlap,
    "approx_monthly_reach": events.approx_monthly_reach,
    "client_scorecard": trends.client_scorecard,
}


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_python_evaluation(spark, name):
    plan = plan_of(ALL[name](spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(index.top_per_period(spark, data_dir("sf0.01")))
    scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "interest_metrics" in b]
    assert scans
    metrics_scan = scans[0]
    assert "IsNotNull(index_value)" in metrics_scan
    schema = re.search(r"ReadSchema: struct<(.*)>", metrics_scan).group(1)
    assert "ranking" not in schema and "month_year" not in schema


def test_point_filter_reaches_both_scans(spark):
    plan = plan_of(cleansing.enrich_with_map(spark, data_dir("sf0.01"), interest_id=1041))
    assert plan.count("EqualTo(interest_id,1041)") + plan.count("EqualTo(id,1041)") == 2


def test_name_lookup_reads_only_needed_map_columns(spark):
    plan = plan_of(index.period_leaders(spark, data_dir("sf0.01")))
    map_scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "interest_map" in b]
    assert map_scans and all("interest_summary" not in s for s in map_scans)
