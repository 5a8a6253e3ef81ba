"""Stage three: peaks, best mean ranks and volatility of established interests.

An interest is *established* for a client when its id has dated rows in at
least ``min_periods`` distinct months, and *mapped* when the id is in the
interest map.  Names come from each id's current map row.

Where several analyses run on one table, its established rows can be stored once and
given to each with ``min_periods`` of None, so that none counts months again.

Every analysis takes the ``roles`` of its tables' columns, so it also runs on
other tables than the interest measures; results keep the tables' own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions import half_away_round
from segscope.operators.coverage import MIN_PERIODS, keep_established
from segscope.operators.dimension import interest_names
from segscope.operators.ranking import top_distinct, top_with_ties
from segscope.operators.roles import INTERESTS, Roles


def established_mapped(
    dated: DataFrame, interest_map: DataFrame, min_periods: int | None = MIN_PERIODS, roles: Roles = INTERESTS
) -> DataFrame:
    """Dated rows of established interests that the map knows."""
    names = interest_names(interest_map, roles).select(roles.interest)
    return keep_established(dated, min_periods, roles).join(names, roles.interest, "left_semi")


def peak_rows(
    dated: DataFrame, interest_map: DataFrame, min_periods: int | None = MIN_PERIODS, roles: Roles = INTERESTS
) -> DataFrame:
    """Each established mapped interest's months of highest composition, ties all kept."""
    rows = established_mapped(dated, interest_map, min_periods, roles).where(F.col(roles.value).isNotNull())
    peaks = top_with_ties(rows, roles.series, F.desc(roles.value), 1)
    peaks = peaks.select(*roles.series, roles.month, roles.value).distinct()
    return peaks.join(interest_names(interest_map, roles), roles.interest).select(
        *roles.series, roles.name, roles.month, roles.value
    )


def top_bottom_peaks(peaks: DataFrame, n: int = 10, roles: Roles = INTERESTS) -> DataFrame:
    """Peak rows holding a client's n lowest (Bottom) or n highest (Top) distinct peak values.

    A row in both sets is Bottom.  The two cuts are separate branches so each
    keeps its pre-shuffle limit.
    """
    key = [*roles.series, roles.month]
    bottom = top_distinct(peaks, [roles.client], F.asc(roles.value), n).drop("_rank")
    top = top_distinct(peaks, [roles.client], F.desc(roles.value), n).drop("_rank")
    top = top.join(bottom.select(*key), key, "left_anti")
    cols = [roles.client, "category", roles.interest, roles.name, roles.month, roles.value]
    return (
        bottom.withColumn("category", F.lit("Bottom"))
        .select(*cols)
        .unionByName(top.withColumn("category", F.lit("Top")).select(*cols))
        .distinct()
    )


def best_average_rank(
    dated: DataFrame, interest_map: DataFrame, n: int = 5, min_periods: int | None = MIN_PERIODS, roles: Roles = INTERESTS
) -> DataFrame:
    """Established mapped interests with the n lowest mean rankings, plus ties.

    Means are compared after rounding to 9 places, so summation order cannot
    split a true tie; the output mean is unrounded.
    """
    means = (
        established_mapped(dated, interest_map, min_periods, roles)
        .groupBy(*roles.series)
        .agg(F.avg(roles.ranking).alias("avg_ranking"))
        .where(F.col("avg_ranking").isNotNull())
    )
    best = top_with_ties(means, [roles.client], F.asc(F.round("avg_ranking", 9)), n)
    return best.join(interest_names(interest_map, roles), roles.interest).select(*roles.series, roles.name, "avg_ranking")


def most_volatile(
    dated: DataFrame, interest_map: DataFrame, n: int = 5, min_periods: int | None = MIN_PERIODS, roles: Roles = INTERESTS
) -> DataFrame:
    """Established mapped interests whose percentile varies most, cut on the rounded deviation."""
    devs = (
        established_mapped(dated, interest_map, min_periods, roles)
        .groupBy(*roles.series)
        .agg(half_away_round(F.stddev_samp(roles.percentile)).alias("standard_dev"))
        .where(F.col("standard_dev").isNotNull())
    )
    top = top_with_ties(devs, [roles.client], F.desc("standard_dev"), n)
    return top.join(interest_names(interest_map, roles), roles.interest).select(*roles.series, roles.name, "standard_dev")


def volatile_extremes(
    dated: DataFrame, interest_map: DataFrame, n: int = 5, min_periods: int | None = MIN_PERIODS, roles: Roles = INTERESTS
) -> DataFrame:
    """Lowest and highest percentile, with their earliest months, of the most volatile interests.

    The cut runs on the unrounded deviation over all established interests,
    mapped or not; unmapped survivors are then dropped without refilling.  The
    extremes come from the same aggregation as the deviation, so the fact is
    not joined again after the cut.
    """
    pr, m = F.col(roles.percentile), F.col(roles.month)
    stats = (
        keep_established(dated, min_periods, roles)
        .groupBy(*roles.series)
        .agg(
            F.stddev_samp(pr).alias("dev"),
            F.min(pr).alias("min_percentile_rank"),
            F.max(pr).alias("max_percentile_rank"),
            F.min_by(m, F.when(pr.isNotNull(), F.struct(pr, m))).alias("min_percentile_rank_month"),
            F.min_by(m, F.when(pr.isNotNull(), F.struct(-pr, m))).alias("max_percentile_rank_month"),
        )
        .where(F.col("dev").isNotNull())
    )
    top = top_with_ties(stats, [roles.client], F.desc(F.round("dev", 9)), n)
    return top.join(interest_names(interest_map, roles), roles.interest).select(
        *roles.series,
        roles.name,
        "min_percentile_rank",
        "max_percentile_rank",
        "min_percentile_rank_month",
        "max_percentile_rank_month",
    )


def audience_profile(top_bottom: DataFrame, best_rank: DataFrame, roles: Roles = INTERESTS) -> DataFrame:
    """Interests to show (top peaks, best mean ranks) and to avoid (bottom peaks), per client."""
    cols = [roles.client, "advice", "reason", roles.interest, roles.name]
    peaks = top_bottom.select(
        roles.client,
        F.when(F.col("category") == "Top", "show").otherwise("avoid").alias("advice"),
        F.when(F.col("category") == "Top", "top_peak").otherwise("bottom_peak").alias("reason"),
        roles.interest,
        roles.name,
    )
    ranks = best_rank.select(
        roles.client,
        F.lit("show").alias("advice"),
        F.lit("best_average_rank").alias("reason"),
        roles.interest,
        roles.name,
    )
    return peaks.select(*cols).unionByName(ranks.select(*cols)).distinct()
