"""Approximate and learned analyses, checked against brute force and held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from segscope.operators import approx, events, models, trends
from segscope.plans import inputs
from tests import builders as B
from tests.conftest import data_dir


def test_approx_reach_within_five_percent(spark):
    folder = data_dir("odd")
    ev, aud = inputs.events(spark, folder), inputs.audience(spark, folder)
    exact = events.derive_composition(ev, aud)
    est = approx.approx_monthly_reach(ev, aud)
    keys = ["client_id", "interest_id", "month_year"]
    joined = exact.join(est, keys, "full")
    assert joined.where(F.col("reach").isNull() | F.col("estimated_reach").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("estimated_reach") / F.col("reach") - 1))).first()[0]
    assert worst <= 0.05


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    dated = inputs.dated(spark, folder)
    q = approx.approx_composition_quantiles(dated).toPandas()
    values = dated.where(F.col("composition").isNotNull()).select("client_id", "month_year", "composition").toPandas()
    groups = {k: np.sort(g["composition"].to_numpy()) for k, g in values.groupby(["client_id", "month_year"])}
    for row in q.itertuples():
        v = groups[(row.client_id, row.month_year)]
        assert row.n == len(v)
        for qq, est in ((0.5, row.p50), (0.9, row.p90)):
            at_most = np.sum(v <= est)
            below = np.sum(v < est)
            assert at_most >= (qq - 0.01) * len(v) and below <= (qq + 0.01) * len(v)


def test_top_interests_by_events_meet_the_share_rule(spark):
    folder = data_dir("odd")
    ev = inputs.events(spark, folder)
    got = approx.approx_top_interests_by_events(ev).toPandas()
    counted = events.counted_events(ev).select("client_id", "interest_id").toPandas()
    share = counted.value_counts().rename("n").reset_index()
    share["exact"] = 100 * share["n"] / share.groupby("client_id")["n"].transform("sum")
    merged = share.merge(got, on=["client_id", "interest_id"], how="left")
    assert merged[merged.exact >= 1.0].est_share.notna().all()
    assert merged[merged.exact < 0.9].est_share.isna().all()
    hit = merged.dropna(subset=["est_share"])
    assert (hit.est_share - hit.exact).abs().max() <= 0.1


def test_trend_slope_and_forecast_match_least_squares(spark):
    dated = inputs.dated(spark, data_dir("sf0.01"))
    keys = trends.composition_keys(dated).toPandas()
    fc = trends.composition_forecast(dated).toPandas().set_index(["client_id", "interest_id"])
    slope = trends.composition_trend_slope(dated).toPandas().set_index(["client_id", "interest_id"])
    assert len(fc) == len(slope) > 0
    for (client, iid), row in fc.head(40).iterrows():
        pts = keys[(keys.client_id == client) & (keys.interest_id == iid)]
        t = np.array([(d.year - 2023) * 12 + d.month - 3 for d in pts.month_year], dtype=float)
        y = pts.composition.to_numpy()
        if len(t) >= 2:
            b, a = np.polyfit(t, y, 1)
            assert np.isclose(slope.loc[(client, iid), "slope"], b)
            following = (row.forecast_month.year - 2023) * 12 + row.forecast_month.month - 3
            assert np.isclose(row.forecast_composition, max(0.0, 0.25 * (a + b * following) + 0.75 * row.last_composition))
    latest = dated.groupBy("client_id").agg(F.add_months(F.max("month_year"), 1).alias("m")).toPandas()
    assert dict(zip(latest.client_id, latest.m)).items() >= dict(zip(fc.index.get_level_values(0), fc.forecast_month)).items()


def test_forecast_beats_the_last_value_on_a_held_out_month(spark):
    dated = inputs.dated(spark, data_dir("sf0.1"))
    latest = dated.groupBy("client_id").agg(F.max("month_year").alias("latest"))
    earlier = dated.join(latest, "client_id").where("month_year < latest").drop("latest")
    actual = trends.composition_keys(dated).withColumnRenamed("month_year", "forecast_month")
    both = trends.composition_forecast(earlier).join(actual, ["client_id", "interest_id", "forecast_month"])
    error, plain = both.agg(*(F.avg(F.abs(F.col(c) - F.col("composition"))) for c in ("forecast_composition", "last_composition"))).first()
    assert error < plain


def test_dropout_model_beats_chance_and_present_now_on_held_out_month(spark):
    # The smaller tables have 50 absences in that month, too few to tell the two apart.
    auc, present_now = models.dropout_holdout_auc(inputs.dated(spark, data_dir("sf0.1")))
    assert auc > 0.6 and auc > present_now


def test_a_row_without_measures_counts_as_present(spark):
    data = B.month_rows("c", 1, [1.0] * 7) + [("c", 10, 2023, 1, None, None, None, None)] + B.month_rows("c", 2, [1.0] * 8)
    panel = models.presence_panel(B.dated(spark, data), min_periods=6).where(F.col("interest_id") == 1)
    assert [r["present"] for r in panel.collect()] == [1.0] * 8


def test_an_error_in_the_latest_month_is_found_after_six_months(spark):
    data = B.month_rows("c", 1, [2.0, 2.1, 1.9, 2.0, 2.2, 2.0, 500.0]) + B.month_rows("c", 2, [2.0, 2.1, 1.9, 2.0, 2.2, 2.0, 2.1])
    found = trends.composition_anomalies(B.dated(spark, data)).collect()
    assert [(r["interest_id"], r["composition"]) for r in found] == [(1, 500.0)]


def test_anomalies_match_fits_without_the_judged_month(spark):
    dated = inputs.dated(spark, data_dir("sf0.01"))
    every = trends.composition_anomalies(dated, z=-1.0).toPandas()
    keys = trends.composition_keys(dated).toPandas()
    keys["t"] = [(d.year - 2023) * 12 + d.month for d in keys.month_year]
    groups = dict(list(keys.groupby(["client_id", "interest_id"])))
    for row in every.head(200).itertuples():
        pts = groups[(row.client_id, row.interest_id)]
        rest = pts[pts.month_year != row.month_year]
        line = np.polyfit(rest.t, rest.composition, 1)
        assert np.isclose(row.expected, np.polyval(line, (row.month_year.year - 2023) * 12 + row.month_year.month), atol=1e-6)


def test_dropout_panel_labels_next_client_month(spark):
    data = B.month_rows("c", 1, [1.0] * 6 + [None, 1.0]) + B.month_rows("c", 2, [1.0] * 8)
    panel = models.presence_panel(B.dated(spark, data), min_periods=6).where(F.col("interest_id") == 1)
    labels = [r["label"] for r in panel.orderBy("month_year").collect()]
    assert labels == [1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, None]


def _panel_by_hand(dated: pd.DataFrame, min_periods: int) -> pd.DataFrame:
    """The presence panel rebuilt with plain loops over one pandas frame."""
    rows = []
    for client, frame in dated.groupby("client_id"):
        months = sorted(frame["month_year"].unique())
        following = dict(zip(months, months[1:] + [None]))
        named = frame[frame["interest_id"].notna()]
        for iid, cells in named.groupby("interest_id"):
            present_months = sorted(cells["month_year"].unique())
            if len(present_months) < min_periods:
                continue
            comp = cells.groupby("month_year")["composition"].max()
            pct = cells.groupby("month_year")["percentile_ranking"].max()
            grid = [m for m in months if m >= present_months[0]]
            flags, seen, comps = [], None, []
            for i, m in enumerate(grid):
                c, p = comp.get(m), pct.get(m)
                c = None if c is None or pd.isna(c) else float(c)
                p = None if p is None or pd.isna(p) else float(p)
                present = 1.0 if m in present_months else 0.0
                flags.append(present)
                if present:
                    seen = m
                if c is not None:
                    comps.append(c)
                nxt = following[m]
                if nxt is None:
                    label = None
                else:
                    label = 1.0 if nxt in present_months else 0.0
                gap = 0.0 if seen is None else float((m.year - seen.year) * 12 + m.month - seen.month)
                rows.append({
                    "client_id": client, "interest_id": int(iid), "month_year": m,
                    "present": present, "recent_presence": sum(flags[-3:]) / len(flags[-3:]),
                    "months_so_far": sum(flags), "gap": gap,
                    "composition_now": c if c is not None else 0.0,
                    "percentile_now": p if p is not None else 0.0,
                    "mean_composition": sum(comps) / len(comps) if comps else 0.0,
                    "label": label,
                })
    return pd.DataFrame(rows)


def test_dropout_panel_matches_brute_force_on_odd_rows(spark):
    dated = inputs.dated(spark, data_dir("odd"))
    got = models.presence_panel(dated, min_periods=6).drop("next_month").toPandas()
    want = _panel_by_hand(dated.toPandas(), 6)
    keys = ["client_id", "interest_id", "month_year"]
    assert len(got) == len(want) > 0
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert list(got[keys].itertuples(index=False)) == list(want[keys].itertuples(index=False))
    for col in models.DROPOUT_FEATURES:
        np.testing.assert_allclose(got[col].astype(float), want[col].astype(float), rtol=1e-9, err_msg=col)
    assert got["label"].isna().tolist() == want["label"].isna().tolist()
    np.testing.assert_allclose(got["label"].dropna().astype(float), want["label"].dropna().astype(float))


def test_profile_clusters_separate_rising_from_falling(spark):
    rows = []
    for iid in (1, 2, 3):
        for c in ("a", "b"):
            rows += B.month_rows(c, iid, [1.0 + k for k in range(8)])
    for iid in (4, 5, 6):
        for c in ("a", "b"):
            rows += B.month_rows(c, iid, [8.0 - k for k in range(8)])
    out = models.interest_profile_clusters(B.dated(spark, rows), k=2).toPandas().set_index("interest_id")
    assert out.loc[1, "cluster"] == out.loc[2, "cluster"] == out.loc[3, "cluster"]
    assert out.loc[4, "cluster"] == out.loc[5, "cluster"] == out.loc[6, "cluster"]
    assert out.loc[1, "cluster"] != out.loc[4, "cluster"]
    assert isinstance(out, pd.DataFrame)
