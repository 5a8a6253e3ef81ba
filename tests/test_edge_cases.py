"""Hand-worked cases for ties, nulls, gaps, rounding and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from segscope.operators import cleansing, coverage, dimension, index, quality, rankings, segments
from tests import builders as B

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_null_period_profile(spark):
    raw = B.metrics(
        spark,
        [
            ("c", None, None, 1, 1.0, 1.0, 1, 1.0),
            ("c", 3, 2023, None, 1.0, 1.0, 1, 1.0),
            ("c", 3, 2023, 2, 1.0, 1.0, 1, 1.0),
            ("c", 4, 2023, 2, 1.0, 1.0, 1, 1.0),
        ],
    )
    assert rows(cleansing.null_profile(raw)) == [("c", 25.0, 1)]
    assert cleansing.dated_rows(raw).count() == 3
    assert rows(cleansing.null_budget(raw, 10), "can_drop") == [(False,)]
    counts = cleansing.period_counts(raw).collect()
    assert counts[0]["month_year"] is None and counts[0]["no_of_records"] == 1


def test_month_and_year_rebuild_ignores_text(spark):
    raw = spark.createDataFrame(
        [("c", 12, 2023, "2024-01", 1, 1.0, 1.0, 1, 1.0), ("c", 13, 2023, "2023-13", 1, 1.0, 1.0, 1, 1.0)],
        "client_id string, month int, year int, month_year string, interest_id bigint, composition double, "
        "index_value double, ranking int, percentile_ranking double",
    )
    out = cleansing.rebuild_period(raw).select("month_year").collect()
    assert [r[0] for r in out] == [D(2023, 12, 1), None]


def test_orphans(spark):
    fact = B.dated(spark, [("c", 3, 2023, i, 1.0, 1.0, 1, 1.0) for i in (1, 2, 2, 9, None)])
    m = B.imap(spark, [(i, "x") for i in (1, 2, 3, 4)])
    assert rows(quality.orphan_counts(fact, m)) == [(1, 2)]
    ids = rows(quality.orphan_interest_ids(fact, m))
    assert ids == [(3, "map_only", 0, 0), (4, "map_only", 0, 0), (9, "fact_only", 1, 1)]


def test_duplicate_map_key(spark):
    m = B.imap(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "n")])
    assert rows(dimension.key_uniqueness(m)) == [(3, 2)]
    fact = B.dated(spark, [("c", 3, 2023, 1, 1.0, 1.0, 1, 1.0)])
    assert quality.enrich_with_map(fact, m).count() == 2
    assert quality.enrich_with_map(fact, m, interest_id=2).count() == 0


def test_current_map_prefers_latest_and_treats_null_as_oldest(spark):
    t = dt.datetime
    m = B.imap(
        spark,
        [
            (1, "old", t(2020, 1, 1), t(2020, 1, 1)),
            (1, "new", t(2020, 1, 1), t(2021, 1, 1)),
            (2, "set", t(2020, 1, 1), t(2020, 5, 1)),
            (2, "unset", t(2020, 1, 1), None),
        ],
    )
    assert rows(dimension.current_map(m), "id", "interest_name") == [(1, "new"), (2, "set")]
    conflicts = rows(dimension.map_version_conflicts(m), "id", "rows", "versions", "names")
    assert conflicts == [(1, 2, 2, 2), (2, 2, 2, 2)]


def test_merging_map_versions_in_batches_matches_all_at_once(spark):
    t = dt.datetime
    a = B.imap(spark, [(1, "v1", t(2020, 1, 1), t(2020, 1, 1)), (2, "w1", t(2020, 1, 1), None)])
    b = B.imap(spark, [(1, "v2", t(2020, 1, 1), t(2022, 1, 1)), (2, "w2", t(2020, 1, 1), t(2020, 2, 1))])
    once = rows(dimension.current_map(a.unionByName(b)))
    step = dimension.merge_versions(dimension.merge_versions(b, a), a)
    assert rows(step) == once


def test_creation_time(spark):
    t = dt.datetime
    fact = B.dated(spark, [("c", 3, 2019, i, 1.0, 1.0, 1, 1.0) for i in (1, 2, 3, 4)])
    m = B.imap(
        spark,
        [
            (1, "a", t(2019, 3, 1), t(2019, 3, 1)),
            (2, "b", t(2019, 3, 15), t(2019, 3, 15)),
            (3, "c", t(2019, 4, 2), t(2019, 4, 2)),
        ],
    )
    assert rows(quality.rows_before_creation(fact, m)) == [("c", 2)]
    assert rows(quality.rows_before_creation_month(fact, m)) == [("c", 1)]


def test_coverage_boundary(spark):
    six_months = B.month_rows("c", 1, [1.0] * 6)
    five_months = B.month_rows("c", 2, [1.0] * 5) + B.month_rows("c", 2, [1.0])
    fact = B.dated(spark, six_months + five_months)
    kept = coverage.keep_established(fact, 6)
    assert rows(kept.select("interest_id").distinct()) == [(1,)]
    assert rows(coverage.removal_impact(fact, 6)) == [("c", 6, 50.0)]
    dist = rows(coverage.coverage_distribution(fact))
    assert dist == [("c", 5, 1, 2, 100.0), ("c", 6, 1, 1, 50.0)]
    assert rows(coverage.coverage_threshold(fact, 90)) == [("c", 5, 100.0)]


def test_interest_gaps_and_new_lost(spark):
    fact = B.dated(spark, B.month_rows("c", 1, [1.0, None, None, 1.0]) + B.month_rows("c", 2, [None, 1.0]))
    gaps = rows(coverage.interest_month_gaps(fact), "interest_id", "months_present", "missing_months")
    assert gaps == [(1, 2, 2), (2, 1, 0)]
    nl = rows(coverage.new_and_lost_interests(fact))
    assert nl == [
        ("c", D(2023, 3, 1), 1, 1, 0),
        ("c", D(2023, 4, 1), 1, 1, 1),
        ("c", D(2023, 6, 1), 1, 0, 1),
    ]


def test_ties_at_the_cut(spark):
    data = []
    for iid, mean in [(1, 1), (2, 2), (3, 2), (4, 3)]:
        data += B.month_rows("c", iid, [mean], field="ranking")
    fact = B.dated(spark, data)
    m = B.imap(spark, [(i, f"i{i}") for i in (1, 2, 3, 4)])
    for n in (2, 3):
        assert segments.best_average_rank(fact, m, n=n, min_periods=1).count() == 3


def test_dense_top_n_and_top_average(spark):
    data = [("c", 3, 2023, i, v, 1.0, 1, 1.0) for i, v in [(1, 9.0), (2, 9.0), (3, 8.0), (4, 7.0)]]
    fact = B.dated(spark, data)
    m = B.imap(spark, [(i, f"i{i}") for i in (1, 2, 3, 4)])
    top = rows(index.top_per_period(fact, m, n=2), "interest_id", "rnk")
    assert top == [(1, 1), (2, 1), (3, 2)]
    assert rows(index.top_average(fact, n=2), "monthly_top_10_avg_composition") == [(8.67,)]


def test_tied_peak(spark):
    fact = B.dated(spark, B.month_rows("c", 1, [5.0, 5.0, 3.0]))
    m = B.imap(spark, [(1, "a")])
    assert segments.peak_rows(fact, m, min_periods=1).count() == 2


def test_top_and_bottom_overlap(spark):
    data = []
    for iid, peak in [(1, 1.0), (2, 2.0), (3, 3.0)]:
        data += B.month_rows("c", iid, [peak])
    fact = B.dated(spark, data)
    m = B.imap(spark, [(i, f"i{i}") for i in (1, 2, 3)])
    peaks = segments.peak_rows(fact, m, min_periods=1)
    tb = rows(segments.top_bottom_peaks(peaks, n=2), "interest_id", "category")
    assert tb == [(1, "Bottom"), (2, "Bottom"), (3, "Top")]


def test_rounded_cut_separates_volatility_reports(spark):
    data = B.month_rows("c", 1, [0.0, 10.004, 20.008], field="percentile")
    data += B.month_rows("c", 2, [0.0, 10.001, 20.002], field="percentile")
    fact = B.dated(spark, data)
    m = B.imap(spark, [(1, "a"), (2, "b")])
    assert rows(segments.most_volatile(fact, m, n=1, min_periods=1), "interest_id") == [(1,), (2,)]
    assert rows(segments.volatile_extremes(fact, m, n=1, min_periods=1), "interest_id") == [(1,)]


def test_tied_extremes_take_earliest_month(spark):
    fact = B.dated(spark, B.month_rows("c", 1, [10.0, 90.0, 10.0, 90.0], start=(2024, 1), field="percentile"))
    m = B.imap(spark, [(1, "a")])
    out = segments.volatile_extremes(fact, m, n=1, min_periods=1).collect()[0]
    assert out["min_percentile_rank_month"] == D(2024, 1, 1)
    assert out["max_percentile_rank_month"] == D(2024, 2, 1)


def test_single_observation_has_no_deviation(spark):
    fact = B.dated(spark, B.month_rows("c", 1, [10.0], field="percentile"))
    m = B.imap(spark, [(1, "a")])
    assert segments.most_volatile(fact, m, n=5, min_periods=1).count() == 0


def test_half_way_ratio_rounds_up(spark):
    fact = B.dated(spark, [("c", 3, 2023, 1, 1.02, 0.80, 1, 1.0)])
    m = B.imap(spark, [(1, "a")])
    assert rows(index.top_per_period(fact, m), "avg_composition") == [(1.28,)]


def test_zero_and_null_index_are_skipped(spark):
    fact = B.dated(spark, [("c", 3, 2023, 1, 5.0, 0.0, 1, 1.0), ("c", 3, 2023, 2, 5.0, None, 1, 1.0)])
    m = B.imap(spark, [(1, "a"), (2, "b")])
    assert index.top_per_period(fact, m).count() == 0
    assert index.period_leaders(fact, m).count() == 0
    ratios = rows(index.with_avg_composition(fact), "avg_composition")
    assert ratios == [(None,), (None,)]


def test_unmapped_leader(spark):
    fact = B.dated(spark, [("c", 3, 2023, 1, 9.0, 1.0, 1, 1.0), ("c", 3, 2023, 2, 8.0, 1.0, 1, 1.0)])
    m = B.imap(spark, [(2, "b")])
    assert rows(index.top_per_period(fact, m), "interest_id", "rnk") == [(2, 2)]
    assert rows(index.top_average(fact), "monthly_top_10_avg_composition") == [(8.5,)]
    assert rows(index.period_leaders(fact, m), "interest_id", "avg_composition") == [(2, 8.0)]


def _leaders(spark, points):
    data = [("c", m, y, i, v, 1.0, 1, 1.0) for (y, m, i, v) in points]
    fact = B.dated(spark, data)
    ids = sorted({p[2] for p in points})
    return index.period_leaders(fact, B.imap(spark, [(i, "a" if i == 1 else f"i{i}") for i in ids]))


def test_tied_leaders_shrink_the_window(spark):
    leaders = _leaders(spark, [(2024, 1, 1, 6.0), (2024, 2, 2, 9.0), (2024, 2, 3, 9.0), (2024, 3, 1, 3.0)])
    trend = index.leader_trend(leaders, start=None, end=None).orderBy("month_year", "interest_id")
    assert [r[0] for r in trend.select("rolling_three_month_max_avg").collect()] == [6.0, 7.5, 8.0, 7.0]


def test_missing_month_stretches_the_window(spark):
    leaders = _leaders(spark, [(2024, 1, 1, 6.0), (2024, 2, 2, 9.0), (2024, 5, 3, 3.0)])
    may = index.leader_trend(leaders, start=None, end=None).where(F.col("month_year") == D(2024, 5, 1)).collect()[0]
    assert may["rolling_three_month_max_avg"] == 6.0
    assert may["one_month_ago"] == "i2: 9"


def test_labels_print_plain_numbers(spark):
    leaders = _leaders(spark, [(2024, 1, 1, 8.0), (2024, 2, 1, 8.2), (2024, 3, 1, 1.0)])
    trend = index.leader_trend(leaders, start=None, end=None).orderBy("month_year")
    assert [r[0] for r in trend.select("one_month_ago").collect()] == [": ", "a: 8", "a: 8.2"]
    assert [r[0] for r in trend.select("two_month_ago").collect()] == [": ", ": ", "a: 8"]


def test_trend_range_applies_after_the_window(spark):
    leaders = _leaders(spark, [(2023, 4, 1, 6.0), (2023, 5, 1, 9.0)])
    out = index.leader_trend(leaders).collect()
    assert len(out) == 1 and out[0]["rolling_three_month_max_avg"] == 7.5 and out[0]["one_month_ago"] == "a: 6"


def test_leader_streaks_and_decline(spark):
    leaders = _leaders(
        spark, [(2024, 1, 1, 9.0), (2024, 2, 1, 6.0), (2024, 3, 2, 8.0), (2024, 4, 1, 3.0)]
    )
    streaks = rows(index.leader_streaks(leaders), "interest_id", "first_month", "months")
    assert streaks == [(1, D(2024, 1, 1), 2), (1, D(2024, 4, 1), 1), (2, D(2024, 3, 1), 1)]
    decline = index.decline_profile(leaders).collect()[0]
    assert decline["peak_month"] == D(2024, 1, 1) and decline["trough_month"] == D(2024, 4, 1)
    assert decline["peak_before_trough"] is True
    assert decline["fall_percent"] == 66.67


def test_recomputed_rankings(spark):
    data = [("c", 3, 2023, i, 1.0, v, 9, 0.0) for i, v in [(1, 3.0), (2, 2.0), (3, 2.0), (4, 1.0), (5, None)]]
    fact = B.dated(spark, data)
    got = rows(rankings.derive_rankings(fact), "interest_id", "ranking", "percentile_ranking")
    assert got == [(1, 1, 75.0), (2, 2, 50.0), (3, 2, 50.0), (4, 4, 0.0), (5, None, None)]
    check = rankings.ranking_consistency_check(fact).collect()[0]
    assert (check["rows"], check["mismatched_ranking"], check["mismatched_percentile"]) == (5, 5, 4)


def test_percentile_rounds_half_up_exactly(spark):
    data = [("c", 3, 2023, i, 1.0, float(200 - i), 1, 0.0) for i in range(200)]
    out = rankings.derive_rankings(B.dated(spark, data)).where(F.col("interest_id") == 1).collect()[0]
    assert out["percentile_ranking"] == 99.0
    data = [("c", 3, 2023, i, 1.0, float(8 - i), 1, 0.0) for i in range(8)]
    out = rankings.derive_rankings(B.dated(spark, data)).where(F.col("interest_id") == 0).collect()[0]
    assert out["percentile_ranking"] == 87.5


def test_empty_fact(spark):
    raw = B.metrics(spark, [])
    assert cleansing.null_profile(raw).count() == 0
    checks = dict(quality.data_quality_checks(raw, B.imap(spark, [])).collect())
    assert checks["undated_percent"] is None and checks["undated_rows"] == 0.0
    assert coverage.removal_impact(cleansing.dated_rows(raw)).count() == 0


def test_lifecycle_stages(spark):
    from segscope.operators import trends

    data = B.month_rows("c", 1, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    data += B.month_rows("c", 2, [6.0, 5.0, 4.0, 3.0, 2.0, 1.0])
    data += B.month_rows("c", 3, [2.0, 2.0, 2.0, 2.0, 2.0, 2.0])
    data += B.month_rows("c", 4, [2.0, 2.0, 2.0, None, None, None])
    data += B.month_rows("c", 5, [None, None, None, None, 2.0, 2.0])
    out = dict(rows(trends.interest_lifecycle_stage(B.dated(spark, data)), "interest_id", "stage"))
    assert out == {1: "growing", 2: "fading", 3: "stable", 4: "lapsed", 5: "new"}


def test_composition_anomaly_flags_the_spike(spark):
    from segscope.operators import trends

    values = [2.0, 2.1, 1.9, 2.0, 2.05, 1.95, 2.0, 9.0, 2.0, 2.1, 1.9, 2.0, 2.05, 1.95]
    flagged = rows(trends.composition_anomalies(B.dated(spark, B.month_rows("c", 1, values)), z=3.0),
                   "month_year")
    assert flagged == [(D(2023, 10, 1),)]
