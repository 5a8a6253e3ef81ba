"""How customers move between interests, and which interests together reach most of a list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions import utc_date
from segscope.functions.columns import MICROS_PER_DAY
from segscope.operators.events import counted_events, list_sizes, listed_touches
from segscope.sources.store import cut_lineage


def interest_moves(events: DataFrame) -> DataFrame:
    """Every move of a customer from one interest to another in its next event at the same client.

    Events are ordered by ``event_ts``, ties by ``event_id``.  They are sorted day by day,
    and each day's first event follows the last one of the customer's previous active day, so
    a customer with very many events is spread over its days.
    """
    customer = ["client_id", "customer_id"]
    event = F.struct("event_ts", "event_id", "interest_id")
    rows = counted_events(events).select(*customer, utc_date("event_ts").alias("day"), event.alias("event"))
    within = rows.select(*customer, "event", F.lag("event").over(Window.partitionBy(*customer, "day").orderBy("event")).alias("before"))
    days = rows.groupBy(*customer, "day").agg(F.min("event").alias("event"), F.max("event").alias("last"))
    across = days.select(*customer, "event", F.lag("last").over(Window.partitionBy(*customer).orderBy("day")).alias("before"))
    return within.unionByName(across).where("before.interest_id <> event.interest_id").select(
        *customer,
        F.col("before.interest_id").alias("from_interest"),
        F.col("event.interest_id").alias("to_interest"),
        (F.unix_micros("event.event_ts") - F.unix_micros("before.event_ts")).alias("micros"),
    )


def interest_journeys(events: DataFrame) -> DataFrame:
    """Per client and pair of interests: moves, customers who made them, their share and the mean time between.

    The share is of all the client's moves away from ``from_interest``.
    """
    pair = ["client_id", "from_interest", "to_interest"]
    per_customer = interest_moves(events).groupBy(*pair, "customer_id").agg(F.count("*").alias("moves"), F.sum("micros").alias("micros"))
    pairs = per_customer.groupBy(*pair).agg(
        F.sum("moves").alias("moves"), F.count("*").alias("customers"), F.sum(F.col("micros").cast("double")).alias("micros"))
    away = F.sum("moves").over(Window.partitionBy("client_id", "from_interest"))
    return pairs.select(
        *pair, "moves", "customers",
        (F.col("moves") * 100.0 / away).alias("share_percent"),
        (F.col("micros") / F.col("moves") / MICROS_PER_DAY).alias("mean_days"))


def campaign_reach_plan(events: DataFrame, audience: DataFrame, n: int = 10) -> DataFrame:
    """Per client, up to ``n`` interests, each adding the most listed customers whom the earlier ones don't reach.

    Ties go to the smaller ``interest_id``; a plan ends early when no interest adds anyone.
    Customers with the same interests are counted together once, and every step reads
    only those counts, without the sets that earlier picks reach.
    """
    touched = listed_touches(events, audience).groupBy("client_id", "customer_id").agg(
        F.array_sort(F.collect_set("interest_id")).alias("interests"))
    sets = cut_lineage(touched.groupBy("client_id", "interests").agg(F.count("*").alias("customers")))

    def audiences(rows: DataFrame) -> DataFrame:
        return rows.select("client_id", "customers", F.explode("interests").alias("interest_id")).groupBy(
            "client_id", "interest_id").agg(F.sum("customers").alias("added"))

    picks: list[DataFrame] = []
    left = sets
    for step in range(1, n + 1):
        best = F.max_by(F.struct("interest_id", "added"), F.struct("added", -F.col("interest_id"))).alias("best")
        pick = cut_lineage(audiences(left).groupBy("client_id").agg(best).select("client_id", F.lit(step).alias("step"), "best.*"))
        picks.append(pick)
        if pick.isEmpty():
            break
        chosen = reduce(DataFrame.unionByName, picks).groupBy("client_id").agg(F.collect_list("interest_id").alias("chosen"))
        left = sets.join(chosen, "client_id").where(~F.arrays_overlap("interests", "chosen"))
    reached = F.sum("added").over(Window.partitionBy("client_id").orderBy("step"))
    plan = reduce(DataFrame.unionByName, picks).withColumn("reached", reached)
    whole = audiences(sets).withColumnRenamed("added", "audience")
    return plan.join(whole, ["client_id", "interest_id"]).join(list_sizes(audience), "client_id").select(
        "client_id", "step", "interest_id", "audience", "added", "reached",
        (F.col("reached") * 100.0 / F.col("list_size")).alias("reached_percent"))
