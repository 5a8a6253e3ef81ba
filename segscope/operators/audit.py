"""Delivered measures checked against the raw events behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.operators.tasks import together

KEY = ["client_id", "interest_id", "month_year"]

#: Delivered compositions have two places, so they may differ this much from exact ones.
TOLERANCE = 0.01


def compare_compositions(dated: DataFrame, derived: DataFrame, tolerance: float = TOLERANCE, tasks: int = 1) -> DataFrame:
    """Both compositions of every (client, interest, month) that either side knows, their gap and ``confirmed``.

    A delivered key takes the largest composition of its rows.  The sides are stacked and
    grouped in ``tasks`` tasks rather than joined, which takes one shuffle.  ``gap`` is in
    percentage points, null for a key on one side only, which is never confirmed.
    """
    missing = F.lit(None).cast("double")
    sides = dated.where("interest_id is not null and composition is not null").select(
        *KEY, F.col("composition").alias("delivered"), missing.alias("recomputed")
    ).unionByName(derived.select(*KEY, missing.alias("delivered"), F.col("composition").alias("recomputed")))
    both = together(sides, tasks, *KEY).groupBy(*KEY).agg(F.max("delivered").alias("delivered"), F.max("recomputed").alias("recomputed"))
    gap = F.round(F.abs(F.col("delivered") - F.col("recomputed")), 9)
    return both.withColumn("gap", gap).withColumn("confirmed", F.coalesce(F.col("gap") <= tolerance, F.lit(False)))


def reconciliation(compared: DataFrame) -> DataFrame:
    """Per client and month, the compositions on each side, on both, and confirmed, with the largest gap."""
    return compared.groupBy("client_id", "month_year").agg(
        F.count("delivered").alias("delivered"),
        F.count("recomputed").alias("recomputed"),
        F.count("gap").alias("in_both"),
        F.count_if("confirmed").alias("confirmed"),
        F.max("gap").alias("largest_gap"))
