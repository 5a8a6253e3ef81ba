"""What listed customers do over time: target lists, retention, falling engagement, late corrections.

All start from counted events of customers on a client's own list (see
``segscope.operators.events``) and group by customer first, so a client holding a large
share of the events spreads over its customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions import utc_month_end
from segscope.operators.events import LAST_DAY, counted_events, customer_lists, list_sizes, listed_touches
from segscope.operators.tasks import tasks_for, together


def campaign_audience(profile: DataFrame, events: DataFrame, audience: DataFrame) -> DataFrame:
    """The listed customers who touched an interest that ``profile`` advises to show.

    One row per client, interest and customer, with the number of the customer's events
    of that interest for that client and the latest of them.
    """
    shown = profile.where("advice = 'show'").select("client_id", "interest_id", "interest_name").distinct()
    touched = counted_events(events).groupBy("client_id", "customer_id", "interest_id").agg(
        F.count("*").alias("events"), F.max("event_ts").alias("last_event_ts"))
    listed = touched.join(customer_lists(audience), ["client_id", "customer_id"], "left_semi")
    return listed.join(shown, ["client_id", "interest_id"]).select(
        "client_id", "interest_id", "customer_id", "interest_name", "events", "last_event_ts")


def customer_retention_cohorts(events: DataFrame, audience: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """Of the customers first active in one month, how many are active in each month up to ``last_day``.

    Months in which nobody of a cohort is active are included.
    """
    active = listed_touches(events, audience).select("client_id", "customer_id", "month_year").distinct()
    first = F.min("month_year").over(Window.partitionBy("client_id", "customer_id"))
    counts = active.withColumn("cohort_month", first).groupBy("client_id", "cohort_month", "month_year").agg(
        F.count("*").alias("active_customers"))
    # Everyone in a cohort is active in its first month, so that count is the cohort's size.
    months = F.expr(f"explode(sequence(cohort_month, date '{last_day}', interval 1 month))")
    grid = counts.where(F.col("month_year") == F.col("cohort_month")).select(
        "client_id", "cohort_month", months.alias("month_year"), F.col("active_customers").alias("cohort_size"))
    still = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(counts, ["client_id", "cohort_month", "month_year"], "left").select(
        "client_id", "cohort_month", "month_year", "cohort_size", still.alias("active_customers"),
        (still * 100.0 / F.col("cohort_size")).alias("retained_percent"))


def engagement_decline_drivers(events: DataFrame, audience: DataFrame) -> DataFrame:
    """Each client's busiest month against its latest: fewer customers, or fewer interests for each.

    A month's touches are its distinct pairs of customer and interest. The two ratios
    multiply to the ratio of touches. ``declined_interests`` counts the busiest month's
    interests that have fewer customers in the latest month.
    """
    tasks = tasks_for(events, audience)
    touches = listed_touches(events, audience, tasks)
    months = touches.groupBy("client_id", "month_year", "customer_id").agg(F.count("*").alias("n")).groupBy(
        "client_id", "month_year").agg(F.sum("n").alias("touches"), F.count("*").alias("customers"))
    earliest = (-F.unix_date("month_year")).alias("earliest")
    ends = months.groupBy("client_id").agg(
        F.max(F.struct("touches", earliest, "month_year", "customers")).alias("peak"),
        F.max(F.struct("month_year", "touches", "customers")).alias("latest"))

    interests = together(touches, tasks, "client_id", "interest_id").groupBy("client_id", "interest_id", "month_year").agg(
        F.count("*").alias("customers"))
    then = F.when(F.col("month_year") == F.col("peak.month_year"), F.col("customers"))
    now = F.when(F.col("month_year") == F.col("latest.month_year"), F.col("customers"))
    changes = interests.join(ends, "client_id").groupBy("client_id", "interest_id").agg(
        F.max(then).alias("then"), F.coalesce(F.max(now), F.lit(0)).alias("now"))
    changes = changes.where("then is not null").groupBy("client_id").agg(
        F.count("*").alias("peak_interests"), F.count_if(F.col("now") < F.col("then")).alias("declined_interests"))

    breadth = (F.col("latest.touches") / F.col("latest.customers")) / (F.col("peak.touches") / F.col("peak.customers"))
    return ends.join(changes, "client_id").select(
        "client_id",
        F.col("peak.month_year").alias("peak_month"),
        F.col("latest.month_year").alias("latest_month"),
        F.col("peak.touches").alias("peak_touches"),
        F.col("latest.touches").alias("latest_touches"),
        F.col("peak.customers").alias("peak_customers"),
        F.col("latest.customers").alias("latest_customers"),
        (F.col("latest.customers") / F.col("peak.customers")).alias("customers_ratio"),
        breadth.alias("breadth_ratio"),
        "peak_interests",
        "declined_interests",
    )


def late_event_restatements(events: DataFrame, audience: DataFrame, allowance_days: int = 7) -> DataFrame:
    """The published reaches that events received after their month was closed would change.

    A month closes ``allowance_days`` after it ends. A late event of a customer who was
    already counted in time changes nothing.
    """
    close = utc_month_end("month_year") + F.expr(f"INTERVAL {allowance_days} DAYS")
    in_time = F.coalesce(F.col("received_ts") <= close, F.lit(False))
    touched = counted_events(events).groupBy("client_id", "customer_id", "interest_id", "month_year").agg(
        F.max(in_time).alias("in_time"))
    reach = touched.join(customer_lists(audience), ["client_id", "customer_id"], "left_semi").groupBy(
        "client_id", "interest_id", "month_year").agg(
        F.count_if("in_time").alias("closed_reach"), F.count("*").alias("full_reach"))
    return reach.where("full_reach > closed_reach").join(list_sizes(audience), "client_id").select(
        "client_id", "interest_id", "month_year", "closed_reach", "full_reach",
        (F.col("closed_reach") * 100.0 / F.col("list_size")).alias("closed_composition"),
        (F.col("full_reach") * 100.0 / F.col("list_size")).alias("full_composition"))
