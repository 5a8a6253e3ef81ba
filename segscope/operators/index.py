"""Stage four: the all-client average composition implied by each row, and its leaders.

A row's *ratio* ``composition / index_value`` recovers the all-client average
composition that its index was measured against.  It is null when either
value is null or the index is 0, so no step here can fail on a zero divisor.
Ranks always use the unrounded ratio; only displayed values are rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions import half_away_round, month_index, plain_number, ratio
from segscope.operators.dimension import interest_names
from segscope.operators.ranking import top_distinct, top_with_ties

TOP_N = 10


def with_avg_composition(dated: DataFrame) -> DataFrame:
    """Every dated row plus ``avg_composition``, the unrounded ratio."""
    return dated.withColumn("avg_composition", ratio("composition", "index_value"))


def _ranked_top(dated: DataFrame, n: int) -> DataFrame:
    rows = with_avg_composition(dated).where(F.col("avg_composition").isNotNull())
    return top_distinct(rows, ["client_id", "month_year"], F.desc("avg_composition"), n, name="rnk")


def top_per_period(dated: DataFrame, interest_map: DataFrame, n: int = TOP_N) -> DataFrame:
    """Named rows holding each client-month's n highest distinct ratios, with their dense rank.

    Unmapped and null-id rows take a rank and then vanish without refilling.
    """
    top = _ranked_top(dated, n)
    return top.join(interest_names(interest_map), "interest_id").select(
        "client_id",
        "month_year",
        "interest_id",
        "interest_name",
        half_away_round("avg_composition").alias("avg_composition"),
        "rnk",
    )


def top_list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Interests that enter, leave or move in the monthly top lists (rows of ``top_per_period``).

    An interest's rank is its smallest in that list; one with equal ranks has no row.
    """
    key = ["client_id", "month_year", "interest_id"]
    none = F.lit(None).cast("int")
    both = before.select(*key, "interest_name", F.col("rnk").alias("rank_before"), none.alias("rank_after")).unionByName(
        after.select(*key, "interest_name", none.alias("rank_before"), F.col("rnk").alias("rank_after")))
    ranks = both.groupBy(*key).agg(
        F.max("interest_name").alias("interest_name"), F.min("rank_before").alias("rank_before"), F.min("rank_after").alias("rank_after"))
    change = F.when(F.col("rank_before").isNull(), "entered").when(F.col("rank_after").isNull(), "left").otherwise("moved")
    return ranks.where(~F.col("rank_before").eqNullSafe(F.col("rank_after"))).withColumn("change", change)


def most_frequent_in_top(top_rows: DataFrame, k: int = 1) -> DataFrame:
    """Interests appearing most often in a client's monthly top lists, with ties."""
    freq = top_rows.groupBy("client_id", "interest_id", "interest_name").agg(F.count(F.lit(1)).alias("frequency"))
    return top_with_ties(freq, ["client_id"], F.desc("frequency"), k).select(
        "client_id", "interest_id", "interest_name", "frequency"
    )


def top_average(dated: DataFrame, n: int = TOP_N) -> DataFrame:
    """Mean unrounded ratio of each client-month's top-n distinct ratio rows, rounded once."""
    return (
        _ranked_top(dated, n)
        .groupBy("client_id", "month_year")
        .agg(half_away_round(F.avg("avg_composition")).alias("monthly_top_10_avg_composition"))
    )


def period_leaders(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Per client and month, the mapped interests at the highest ratio; ties kept, copies once."""
    names = interest_names(interest_map)
    rows = with_avg_composition(dated.join(names.select("interest_id"), "interest_id", "left_semi"))
    rows = rows.where(F.col("avg_composition").isNotNull())
    leaders = top_with_ties(rows, ["client_id", "month_year"], F.desc("avg_composition"), 1)
    leaders = leaders.select("client_id", "month_year", "interest_id", "avg_composition").distinct()
    return leaders.join(names, "interest_id").select(
        "client_id", "month_year", "interest_id", "interest_name", "avg_composition"
    )


def leader_trend(
    leaders: DataFrame,
    window: int = 3,
    start: str | None = "2023-05-01",
    end: str | None = "2024-04-01",
) -> DataFrame:
    """The leader series with a rolling mean over ``window`` rows and the leaders one and two rows back.

    Rows are ordered per client by (month, interest).  The window counts rows,
    not months: a missing month stretches it and a tied leader shrinks it.
    The date range applies last, so earlier rows still feed the window and
    the labels.  The window holds about one row per month per client.
    """
    order = Window.partitionBy("client_id").orderBy("month_year", "interest_id")
    shown = half_away_round("avg_composition")
    label = F.concat_ws("", F.coalesce(F.col("interest_name"), F.lit("")), F.lit(": "), plain_number(shown))
    out = leaders.select(
        "client_id",
        "month_year",
        "interest_id",
        "interest_name",
        shown.alias("max_avg_composition"),
        half_away_round(F.avg("avg_composition").over(order.rowsBetween(-(window - 1), 0))).alias(
            "rolling_three_month_max_avg"
        ),
        F.coalesce(F.lag(label, 1).over(order), F.lit(": ")).alias("one_month_ago"),
        F.coalesce(F.lag(label, 2).over(order), F.lit(": ")).alias("two_month_ago"),
    )
    if start is not None:
        out = out.where(F.col("month_year") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("month_year") <= F.lit(end).cast("date"))
    return out


def leader_streaks(leaders: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months in which the same interest leads.

    Months minus their position in the interest's leading months is constant
    along a run, which groups the run without a sequential scan.
    """
    keys = leaders.select("client_id", "interest_id", "interest_name", "month_year").distinct()
    pos = F.row_number().over(Window.partitionBy("client_id", "interest_id").orderBy("month_year"))
    runs = keys.withColumn("_run", month_index("month_year") - pos)
    return runs.groupBy("client_id", "interest_id", "interest_name", "_run").agg(
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
    ).drop("_run")


def decline_profile(leaders: DataFrame) -> DataFrame:
    """Peak, trough and latest leader ratio per client, and the fall from peak to latest."""
    series = leaders.select("client_id", "month_year", "avg_composition").distinct()
    v, m = F.col("avg_composition"), F.col("month_year")
    prof = series.groupBy("client_id").agg(
        F.max(v).alias("peak_value"),
        F.min_by(m, F.struct(-v, m)).alias("peak_month"),
        F.min(v).alias("trough_value"),
        F.min_by(m, F.struct(v, m)).alias("trough_month"),
        F.max_by(v, m).alias("latest_value"),
        F.max(m).alias("latest_month"),
    )
    fall = ratio((F.col("peak_value") - F.col("latest_value")) * 100.0, "peak_value")
    return prof.select(
        "client_id",
        "peak_value",
        "peak_month",
        "trough_value",
        "trough_month",
        "latest_value",
        "latest_month",
        (F.col("peak_month") < F.col("trough_month")).alias("peak_before_trough"),
        half_away_round(fall).alias("fall_percent"),
    )


def average_composition_agreement(dated: DataFrame) -> DataFrame:
    """Per interest and month, how far clients' implied all-client averages disagree."""
    rows = with_avg_composition(dated).where(
        F.col("interest_id").isNotNull() & F.col("avg_composition").isNotNull()
    )
    agg = rows.groupBy("interest_id", "month_year").agg(
        F.count_distinct("client_id").alias("clients"),
        F.min("avg_composition").alias("min_ratio"),
        F.max("avg_composition").alias("max_ratio"),
    )
    spread = ratio((F.col("max_ratio") - F.col("min_ratio")) * 100.0, "min_ratio")
    return agg.withColumn("spread_percent", spread)
