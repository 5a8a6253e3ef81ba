"""Stage two: how consistently each interest appears, and the coverage cut.

Per client, an interest's *months* are the distinct ``month_year`` of its
dated rows with that non-null ``interest_id``.  Every count here is exact:
the results feed equality tests, so no approximate distinct is used.  The
per-(client, interest) aggregates shuffle on both keys, which spreads a large
client over its interests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions import half_away_round, month_index, ratio
from segscope.operators.dimension import interest_names
from segscope.operators.roles import INTERESTS, Roles

MIN_PERIODS = 6


def interest_months(dated: DataFrame, roles: Roles = INTERESTS) -> DataFrame:
    """(client_id, interest_id, total_months, rows) for every non-null interest id."""
    return (
        dated.where(F.col(roles.interest).isNotNull())
        .groupBy(*roles.series)
        .agg(
            F.count_distinct(roles.month).alias("total_months"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def established_keys(dated: DataFrame, min_periods: int = MIN_PERIODS, roles: Roles = INTERESTS) -> DataFrame:
    """(client_id, interest_id) of interests present in at least ``min_periods`` months."""
    return interest_months(dated, roles).where(F.col("total_months") >= min_periods).select(*roles.series)


def keep_established(dated: DataFrame, min_periods: int | None = MIN_PERIODS, roles: Roles = INTERESTS) -> DataFrame:
    """Dated rows of established interests, unchanged; null-id rows are dropped.

    With ``min_periods`` of None, ``dated`` holds only such rows already and is returned as it is.
    """
    if min_periods is None:
        return dated
    kept = dated.join(established_keys(dated, min_periods, roles), roles.series, "left_semi")
    return kept.select(*dated.columns)


def client_months(dated: DataFrame) -> DataFrame:
    """(client_id, client_months): distinct observed months of each client's dated rows."""
    return dated.groupBy("client_id").agg(F.count_distinct("month_year").alias("client_months"))


def always_present(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Named interests present in every month their client has data for."""
    full = interest_months(dated).join(client_months(dated), "client_id")
    full = full.where(F.col("total_months") == F.col("client_months"))
    return full.join(interest_names(interest_map), "interest_id").select(
        "client_id", "interest_id", "interest_name", "total_months"
    )


def _histogram(dated: DataFrame) -> DataFrame:
    hist = interest_months(dated).groupBy("client_id", "total_months").agg(F.count(F.lit(1)).alias("total_ids"))
    down = Window.partitionBy("client_id").orderBy(F.desc("total_months")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hist.withColumn("cumulative_sum", F.sum("total_ids").over(down)).withColumn(
        "interests", F.sum("total_ids").over(Window.partitionBy("client_id"))
    )


def coverage_distribution(dated: DataFrame) -> DataFrame:
    """Histogram of interests by months present, accumulated from the longest coverage down.

    ``cumulative_perc`` is a share of interests, not of rows.  The windows run
    over at most one row per distinct month count per client.
    """
    return _histogram(dated).select(
        "client_id",
        "total_months",
        "total_ids",
        F.col("cumulative_sum").cast("long").alias("cumulative_sum"),
        half_away_round(ratio(F.col("cumulative_sum") * 100.0, "interests")).alias("cumulative_perc"),
    )


def coverage_threshold(dated: DataFrame, pct: float = 90.0) -> DataFrame:
    """The largest month count whose unrounded cumulative share of interests reaches ``pct``."""
    hist = _histogram(dated).where(F.col("cumulative_sum") * 100.0 >= F.col("interests") * F.lit(float(pct)))
    best = hist.groupBy("client_id").agg(
        F.max(F.struct("total_months", "cumulative_sum", "interests")).alias("b")
    )
    return best.select(
        "client_id",
        F.col("b.total_months").cast("int").alias("coverage_threshold"),
        half_away_round(ratio(F.col("b.cumulative_sum") * 100.0, "b.interests")).alias("cumulative_perc"),
    )


def _rows_by_interest(dated: DataFrame) -> DataFrame:
    # Null ids form their own group so that the client totals include them.
    return dated.groupBy("client_id", "interest_id").agg(
        F.count_distinct("month_year").alias("total_months"),
        F.count(F.lit(1)).alias("rows"),
    )


def removal_impact(dated: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Rows of interests below the cut, and their share of each client's dated rows."""
    short = F.col("interest_id").isNotNull() & (F.col("total_months") < min_periods)
    per_client = _rows_by_interest(dated).groupBy("client_id").agg(
        F.sum(F.when(short, F.col("rows")).otherwise(0)).cast("long").alias("records_to_remove"),
        F.sum("rows").alias("all_rows"),
    )
    return per_client.select(
        "client_id",
        "records_to_remove",
        half_away_round(ratio(F.col("records_to_remove") * 100.0, "all_rows")).alias("percent_records_to_remove"),
    )


def retained_per_period(dated: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Distinct established interests per client and month, in month order."""
    return (
        keep_established(dated, min_periods)
        .groupBy("client_id", "month_year")
        .agg(F.count_distinct("interest_id").alias("unique_ids"))
        .orderBy("client_id", "month_year")
    )


def coverage_status(dated: DataFrame, interest_map: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Each named interest of a client with its month count, marked kept or removed."""
    return (
        interest_months(dated)
        .join(interest_names(interest_map), "interest_id")
        .select(
            "client_id",
            "interest_id",
            "interest_name",
            "total_months",
            F.when(F.col("total_months") >= min_periods, "kept").otherwise("removed").alias("status"),
        )
    )


def coverage_summary(dated: DataFrame, min_periods: int = MIN_PERIODS, pct: float = 90.0) -> DataFrame:
    """One row per client: threshold, interests, interests kept and the removal impact."""
    per_interest = _rows_by_interest(dated)
    real = F.col("interest_id").isNotNull()
    counts = per_interest.groupBy("client_id").agg(
        F.count(F.when(real, 1)).alias("interests"),
        F.count(F.when(real & (F.col("total_months") >= min_periods), 1)).alias("interests_kept"),
        F.sum(F.when(real & (F.col("total_months") < min_periods), F.col("rows")).otherwise(0))
        .cast("long")
        .alias("records_to_remove"),
        F.sum("rows").alias("all_rows"),
    )
    threshold = coverage_threshold(dated, pct).select("client_id", "coverage_threshold")
    return counts.join(threshold, "client_id", "left").select(
        "client_id",
        "coverage_threshold",
        "interests",
        "interests_kept",
        "records_to_remove",
        half_away_round(ratio(F.col("records_to_remove") * 100.0, "all_rows")).alias("percent_records_to_remove"),
    )


def interest_month_gaps(dated: DataFrame) -> DataFrame:
    """First and last month of each interest and the calendar months missing between them."""
    spans = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("client_id", "interest_id")
        .agg(
            F.min("month_year").alias("first_month"),
            F.max("month_year").alias("last_month"),
            F.count_distinct("month_year").alias("months_present"),
        )
    )
    spanned = month_index("last_month") - month_index("first_month") + 1
    return spans.withColumn("missing_months", (spanned - F.col("months_present")).cast("long"))


def new_and_lost_interests(dated: DataFrame) -> DataFrame:
    """Per client and month: interests present, first seen and last seen there."""
    spans = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("client_id", "interest_id")
        .agg(F.min("month_year").alias("first"), F.max("month_year").alias("last"))
    )
    firsts = spans.groupBy("client_id", F.col("first").alias("month_year")).agg(
        F.count(F.lit(1)).alias("first_seen")
    )
    lasts = spans.groupBy("client_id", F.col("last").alias("month_year")).agg(F.count(F.lit(1)).alias("last_seen"))
    present = dated.groupBy("client_id", "month_year").agg(F.count_distinct("interest_id").alias("interests"))
    out = present.join(firsts, ["client_id", "month_year"], "left").join(lasts, ["client_id", "month_year"], "left")
    return out.select(
        "client_id",
        "month_year",
        "interests",
        F.coalesce("first_seen", F.lit(0)).cast("long").alias("first_seen"),
        F.coalesce("last_seen", F.lit(0)).cast("long").alias("last_seen"),
    )
