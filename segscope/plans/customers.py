"""Jobs and analyses about customers: past lists, erasure, journeys, reach plans and the audit of measures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.operators import audit, events, journeys, memberships
from segscope.operators.tasks import tasks_for
from segscope.plans import inputs
from segscope.plans.jobs import fresh_folder, report_store
from segscope.sources import read_table, table_path

# The time of a row that an erasure request is compared with, and whether an equal time is covered.
ERASED_TABLES = {"interest_events": ("event_ts", False), "client_audience": ("added_at", False), "former_audience": ("removed_at", True)}


def interest_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.interest_journeys(inputs.events(spark, data_dir))


def campaign_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.campaign_reach_plan(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def past_list_composition(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every client's list size at each month's end; return the composition on past and present lists."""
    ev, aud, former = (read(spark, data_dir) for read in (inputs.events, inputs.audience, inputs.former_audience))
    store = report_store(spark, "past_lists", out_dir, ev, aud, former)
    members = store.ensure("memberships", lambda: memberships.memberships(aud, former))
    sizes = store.ensure("list_sizes", lambda: memberships.monthly_list_sizes(members))
    return memberships.past_list_composition(ev, members, sizes)


def reconcile_measures_with_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare delivered compositions with the events; write every difference and return counts per client and month.

    The report ``differences`` holds the keys that are unconfirmed or on one side only.
    """
    raw, ev, aud = (read(spark, data_dir) for read in (inputs.metrics, inputs.events, inputs.audience))
    store = report_store(spark, "reconciliation", out_dir, raw, ev, aud)
    compared = store.ensure("compared", lambda: audit.compare_compositions(
        inputs.dated(spark, data_dir), events.derive_composition(ev, aud), tasks=tasks_for(raw, ev, aud)))
    store.ensure("differences", lambda: compared.where("not confirmed").drop("confirmed"))
    return audit.reconciliation(compared)


def erase_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables that name customers without what erasure requests cover; return what was removed.

    ``out_dir`` must not hold these tables yet; it becomes a data directory.  Each request
    covers one client's rows about one customer up to the time of the request.  The result has a row
    for each client with a request and each table; it names no customers.
    """
    out_dir = out_dir or fresh_folder(spark, "erasure")
    requests = memberships.erasure_requests(inputs.former_audience(spark, data_dir))
    clients = requests.select("client_id").distinct()
    counts = []
    for name, (time, equal) in ERASED_TABLES.items():
        covered = F.col(time) <= F.col("erase_until") if equal else F.col(time) < F.col("erase_until")
        marked = memberships.mark_erased(read_table(spark, data_dir, name), requests, covered)
        marked.where("not erased").drop("erased").write.parquet(table_path(out_dir, name))
        per_customer = marked.where("erased").groupBy("client_id", "customer_id").agg(F.count("*").alias("rows"))
        erased = per_customer.groupBy("client_id").agg(F.count("*").alias("erased_customers"), F.sum("rows").alias("erased_rows"))
        left = read_table(spark, out_dir, name).groupBy("client_id").agg(F.count("*").alias("remaining_rows"))
        counts.append(clients.join(erased, "client_id", "left").join(left, "client_id", "left").select(
            "client_id", F.lit(name).alias("table_name"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("erased_customers", "erased_rows", "remaining_rows")]))
    return reduce(DataFrame.unionByName, counts)
