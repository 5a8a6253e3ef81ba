"""Large tables are grouped in more tasks, with the same results."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest

from segscope.operators import audit, engagement, events, memberships, periods, tasks
from segscope.sources.schemas import CLIENT_AUDIENCE, FORMER_AUDIENCE, INTEREST_EVENTS
from segscope.streaming import reach
from tests.test_plans import plan_of


def past_list_composition(ev, aud):
    members = memberships.memberships(aud, ev.sparkSession.createDataFrame([], FORMER_AUDIENCE))
    return memberships.past_list_composition(ev, members, memberships.monthly_list_sizes(members))


def reach_by_period(ev, aud):
    return periods.reach_by_period(events.listed_touches(ev, aud), events.list_sizes(aud, tasks.tasks_for(ev, aud)))


def stream_monthly_reach(ev, aud):
    return reach.monthly_reach(ev.sparkSession, aud, tempfile.mkdtemp())._count(ev)


def reconcile_measures_with_events(ev, aud):
    derived = events.derive_composition(ev, aud)
    return audit.reconciliation(audit.compare_compositions(derived, derived, tasks=tasks.tasks_for(ev, aud)))


ANALYSES = {
    "engagement_decline_drivers": engagement.engagement_decline_drivers,
    "derive_composition": events.derive_composition,
    "build_metrics_from_events": events.build_metrics,
    "monthly_audience_overlap": events.monthly_audience_overlap,
    "audience_overlap": events.audience_overlap,
    "stream_monthly_reach": stream_monthly_reach,
    "customer_retention_cohorts": engagement.customer_retention_cohorts,
    "past_list_composition": past_list_composition,
    "reach_by_period": reach_by_period,
    "monthly_active_customers": events.monthly_active_customers,
    "reconcile_measures_with_events": reconcile_measures_with_events,
}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up events over a year and the lists of three clients."""
    start = dt.datetime(2023, 3, 2)
    times = [start + dt.timedelta(days=k * 1.5) for k in range(240)]
    made = [(k, f"c{k % 3}", k % 5, k % 7, time, time, "web") for k, time in enumerate(times)]
    lists = [(f"c{k % 3}", k // 3, start) for k in range(120)]
    return spark.createDataFrame(made, INTEREST_EVENTS), spark.createDataFrame(lists, CLIENT_AUDIENCE)


def rows(df) -> list[str]:
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_more_rows_take_more_tasks(spark, tables, monkeypatch, name):
    usual = rows(ANALYSES[name](*tables))
    assert usual
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    found = ANALYSES[name](*tables)
    dealt = re.findall(r"hashpartitioning\(([^()]*), (\d+)\)", plan_of(found))
    large = [int(n) for keys, n in dealt if re.search("(event|customer|interest)_id#", keys)]
    assert large and min(large) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows(found) == usual
