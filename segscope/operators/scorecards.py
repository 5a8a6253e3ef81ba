"""One-row-per-client and one-row-per-interest summaries across all stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions import half_away_round, month_start, ratio
from segscope.operators.coverage import MIN_PERIODS, interest_months
from segscope.operators.dimension import interest_names
from segscope.operators.index import period_leaders, top_average


def client_scorecard(metrics: DataFrame, dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Per client: rows, undated share, interests, established ones, months, leaders, latest top-10 level."""
    undated = month_start("month", "year").isNull()
    base = metrics.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(undated, 1)).alias("_undated"),
    )
    months = dated.groupBy("client_id").agg(
        F.count_distinct("interest_id").alias("_interests"),
        F.count_distinct("month_year").alias("_months"),
        F.max("month_year").alias("latest_month"),
    )
    est = (
        interest_months(dated)
        .groupBy("client_id")
        .agg(F.count(F.when(F.col("total_months") >= MIN_PERIODS, 1)).alias("_established"))
    )
    leaders = period_leaders(dated, interest_map).groupBy("client_id").agg(
        F.count_distinct("interest_id").alias("_leaders")
    )
    top = top_average(dated).select(
        "client_id", F.col("month_year").alias("latest_month"), "monthly_top_10_avg_composition"
    )
    out = (
        base.join(months, "client_id", "left")
        .join(est, "client_id", "left")
        .join(leaders, "client_id", "left")
        .join(top, ["client_id", "latest_month"], "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "client_id",
        "rows",
        half_away_round(ratio(F.col("_undated") * 100.0, "rows")).alias("undated_percent"),
        F.coalesce("_interests", zero).alias("interests"),
        F.coalesce("_established", zero).alias("established"),
        F.coalesce("_months", zero).alias("months"),
        F.coalesce("_leaders", zero).alias("distinct_leaders"),
        "latest_month",
        F.col("monthly_top_10_avg_composition").alias("latest_top_10_avg"),
    )


def interest_scorecard(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Per interest across clients: clients, established clients, rows, composition level, months led."""
    per_interest = interest_months(dated).groupBy("interest_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("total_months") >= MIN_PERIODS, 1)).alias("established_clients"),
    )
    measures = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("interest_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("composition").alias("mean_composition"),
            F.max("composition").alias("max_composition"),
        )
    )
    led = period_leaders(dated, interest_map).groupBy("interest_id").agg(F.count(F.lit(1)).alias("_led"))
    out = (
        per_interest.join(measures, "interest_id")
        .join(interest_names(interest_map), "interest_id", "left")
        .join(led, "interest_id", "left")
    )
    return out.select(
        "interest_id",
        "interest_name",
        "clients",
        "established_clients",
        "rows",
        "mean_composition",
        "max_composition",
        F.coalesce("_led", F.lit(0)).cast("long").alias("leader_months"),
    )

