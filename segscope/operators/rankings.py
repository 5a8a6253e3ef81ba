"""Recompute delivered rankings and percentiles from index values.

Within a client and month, a row's ranking is 1 + the number of rows with a
strictly larger ``index_value``, and its percentile is
``100 x (N - ranking) / N`` for the month's N ranked rows.

Every row needs its rank, so no group limit applies.  Instead of sorting all
rows of a (client, month), rows are first counted per distinct index value
(a map-side-combined aggregate), the running count runs over that much
smaller table, and the ranks are joined back on the value.  A hot client's
month therefore never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.operators.quality import FACT_COLUMNS


def exact_percentile(n_ranked, rank) -> F.Column:
    """100 x (N - rank) / N rounded to 2 places, halves up, in integer arithmetic."""
    num = (n_ranked - rank).cast("long") * F.lit(20000) + n_ranked
    return F.floor(num / (n_ranked * 2)).cast("double") / F.lit(100.0)


def value_ranks(dated: DataFrame) -> DataFrame:
    """(client_id, month_year, index_value, new_ranking, n_ranked) per distinct index value."""
    counts = (
        dated.where(F.col("index_value").isNotNull())
        .groupBy("client_id", "month_year", "index_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    part = Window.partitionBy("client_id", "month_year")
    above = part.orderBy(F.desc("index_value")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "client_id",
        "month_year",
        "index_value",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("new_ranking"),
        F.sum("_n").over(part).alias("n_ranked"),
    )


def with_recomputed_rankings(dated: DataFrame) -> DataFrame:
    """Dated rows with ``new_ranking`` and ``new_percentile`` beside the delivered values."""
    ranks = value_ranks(dated)
    joined = dated.join(ranks, ["client_id", "month_year", "index_value"], "left")
    return joined.withColumn("new_percentile", exact_percentile(F.col("n_ranked"), F.col("new_ranking")))


def derive_rankings(dated: DataFrame) -> DataFrame:
    """Each dated row with ranking and percentile recomputed; null index gives null for both."""
    out = with_recomputed_rankings(dated)
    cols = [
        F.col("new_ranking").alias("ranking")
        if c == "ranking"
        else F.col("new_percentile").alias("percentile_ranking")
        if c == "percentile_ranking"
        else F.col(c)
        for c in FACT_COLUMNS
    ]
    return out.select(*cols)


def ranking_consistency_check(dated: DataFrame) -> DataFrame:
    """Per client and month, delivered rankings and percentiles that disagree with recomputed ones."""
    out = with_recomputed_rankings(dated)
    rank_off = ~F.col("ranking").eqNullSafe(F.col("new_ranking"))
    pct, new = F.col("percentile_ranking"), F.col("new_percentile")
    pct_off = (pct.isNull() != new.isNull()) | (F.abs(pct - new) > 0.005)
    return out.groupBy("client_id", "month_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(rank_off, 1)).alias("mismatched_ranking"),
        F.count(F.when(F.coalesce(pct_off, F.lit(False)), 1)).alias("mismatched_percentile"),
    )
