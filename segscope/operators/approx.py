"""Cheap approximate measures for quick checks at any scale.

Sketches are merged map-side, so the shuffle carries one sketch per group
and task instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.operators.events import counted_events, customer_lists, list_sizes

# log2 of the HLL sketch's register count: 2^14 registers give a relative
# standard error of about 0.8%, so a 5% error is six standard errors away.
# Small reaches stay in the sketch's exact list mode, which keeps the
# per-group state small when most groups reach few customers.
REACH_LG_K = 14

# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def approx_monthly_reach(events: DataFrame, audience: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Per client, interest and month, an approximate count of listed customers reached.

    The row set is exact (a semi-join against the list); only the distinct
    count is sketched.
    """
    touches = counted_events(events).select("client_id", "customer_id", "interest_id", "month_year")
    listed = touches.join(customer_lists(audience), ["client_id", "customer_id"], "left_semi")
    est = listed.groupBy("client_id", "interest_id", "month_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("estimated_reach")
    )
    return est.join(list_sizes(audience), "client_id").select(
        "client_id",
        "interest_id",
        "month_year",
        "estimated_reach",
        "list_size",
        (F.col("estimated_reach") * 100.0 / F.col("list_size")).alias("estimated_composition"),
    )


def approx_composition_quantiles(dated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per client and month, approximate median and 90th percentile of composition."""
    rows = dated.where(F.col("composition").isNotNull())
    q = rows.groupBy("client_id", "month_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("composition", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("client_id", "month_year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_interests_by_events(events: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Per client, interests drawing at least ``min_share`` percent of its counted events.

    Events are de-duplicated once and counted per (client, interest) with a
    map-side-combined aggregate, which is as cheap as a sketch would be here;
    the share therefore carries no estimation error and the inclusion rule
    is met exactly.
    """
    ev = counted_events(events)
    per_interest = ev.groupBy("client_id", "interest_id").agg(F.count(F.lit(1)).alias("_e"))
    total = F.sum("_e").over(Window.partitionBy("client_id"))
    shares = per_interest.withColumn("est_share", F.col("_e") * 100.0 / total)
    return shares.where(F.col("est_share") >= min_share).select("client_id", "interest_id", "est_share")
