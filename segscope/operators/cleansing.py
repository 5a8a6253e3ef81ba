"""Stage one: rebuild each row's month, profile undated rows, drop them.

The delivered ``month_year`` text is untrustworthy (mixed layouts, blanks,
the literal ``NULL``), so the period of a row is rebuilt from its integer
``month`` and ``year`` only.  A row is *dated* when ``month`` is 1-12 and
``year`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions import half_away_round, month_start, ratio


def rebuild_period(metrics: DataFrame) -> DataFrame:
    """Replace ``month_year`` with the first day of (year, month); null when undated."""
    return metrics.withColumn("month_year", month_start("month", "year"))


def drop_undated(metrics: DataFrame) -> DataFrame:
    """Remove rows whose rebuilt month is null, whatever their interest id."""
    return metrics.where(F.col("month_year").isNotNull())


def dated_rows(metrics: DataFrame) -> DataFrame:
    """The cleansed fact: raw rows with a rebuilt month, undated ones removed."""
    return drop_undated(rebuild_period(metrics))


def period_counts(metrics: DataFrame) -> DataFrame:
    """Rows per client and rebuilt month, undated rows as one null-month group.

    Sorted by client, then month with the undated group first.
    """
    return (
        rebuild_period(metrics)
        .groupBy("client_id", "month_year")
        .agg(F.count(F.lit(1)).alias("no_of_records"))
        .orderBy(F.asc("client_id"), F.asc_nulls_first("month_year"))
    )


def _undated_counts(metrics: DataFrame) -> DataFrame:
    undated = month_start("month", "year").isNull()
    return metrics.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(undated, 1).otherwise(0)).cast("long").alias("null_count"),
    )


def null_profile(metrics: DataFrame) -> DataFrame:
    """Per client, the number and rounded percent of rows whose month cannot be rebuilt."""
    return _undated_counts(metrics).select(
        "client_id",
        half_away_round(ratio(F.col("null_count") * 100.0, "rows")).alias("null_percentage"),
        "null_count",
    )


def null_budget(metrics: DataFrame, max_pct: float = 10.0) -> DataFrame:
    """``null_profile`` plus ``can_drop``: the unrounded undated share is below ``max_pct``."""
    return _undated_counts(metrics).select(
        "client_id",
        half_away_round(ratio(F.col("null_count") * 100.0, "rows")).alias("null_percentage"),
        "null_count",
        (F.col("null_count") * 100.0 < F.col("rows") * F.lit(float(max_pct))).alias("can_drop"),
    )
