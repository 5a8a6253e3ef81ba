"""Month-over-month movement, rank climbers, linear trends and a composition forecast.

Each (client, interest, month) key takes one value: the largest non-null
composition, or the smallest non-null ranking, of its dated rows.  Windows
partition by (client, interest), so a large client spreads over its
interests and each window holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions import month_index, ratio
from segscope.operators.coverage import MIN_PERIODS, established_keys
from segscope.operators.ranking import top_with_ties

# Month 0 of the trend axis: the first analysed month.
TREND_ORIGIN = "2023-03-01"


def composition_keys(dated: DataFrame) -> DataFrame:
    """(client_id, interest_id, month_year, composition) with the key's largest non-null value."""
    return (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("client_id", "interest_id", "month_year")
        .agg(F.max("composition").alias("composition"))
        .where(F.col("composition").isNotNull())
    )


def composition_month_over_month(dated: DataFrame) -> DataFrame:
    """Each key against the interest's previous month with a value: change and percent change."""
    keys = composition_keys(dated)
    w = Window.partitionBy("client_id", "interest_id").orderBy("month_year")
    prev_m = F.lag("month_year").over(w)
    prev_c = F.lag("composition").over(w)
    out = keys.select("client_id", "interest_id", "month_year", "composition", prev_m.alias("prev_month"),
                      prev_c.alias("prev_composition"))
    change = F.col("composition") - F.col("prev_composition")
    return out.withColumn("change", change).withColumn("pct_change", ratio(change * 100.0, "prev_composition"))


def rank_movers(dated: DataFrame, n: int = 10) -> DataFrame:
    """Per client and month, the interests that climbed most since their previous month present."""
    keys = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("client_id", "interest_id", "month_year")
        .agg(F.min("ranking").alias("ranking"))
        .where(F.col("ranking").isNotNull())
    )
    w = Window.partitionBy("client_id", "interest_id").orderBy("month_year")
    moved = keys.withColumn("prev_ranking", F.lag("ranking").over(w)).where(F.col("prev_ranking").isNotNull())
    moved = moved.withColumn("improvement", (F.col("prev_ranking") - F.col("ranking")).cast("int"))
    top = top_with_ties(moved, ["client_id", "month_year"], F.desc("improvement"), n)
    return top.select("client_id", "month_year", "interest_id", "ranking", "prev_ranking", "improvement")


def _trend_points(dated: DataFrame, min_periods: int) -> DataFrame:
    keys = composition_keys(dated).join(established_keys(dated, min_periods), ["client_id", "interest_id"],
                                        "left_semi")
    t = (month_index("month_year") - month_index(F.lit(TREND_ORIGIN).cast("date"))).cast("double")
    return keys.withColumn("t", t)


def composition_trend_slope(dated: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Least-squares slope of each established interest's monthly composition, per month.

    An interest without any composition has ``n_points`` 0 and null measures.
    """
    pts = established_keys(dated, min_periods).select("client_id", "interest_id").join(
        _trend_points(dated, min_periods), ["client_id", "interest_id"], "left")
    agg = pts.groupBy("client_id", "interest_id").agg(
        F.count("composition").alias("n_points"),
        F.avg("composition").alias("mean_composition"),
        F.covar_pop("t", "composition").alias("_cov"),
        F.var_pop("t").alias("_var"),
    )
    slope = F.when(F.col("n_points") >= 2, ratio("_cov", "_var"))
    return agg.select("client_id", "interest_id", "n_points", "mean_composition", slope.alias("slope"))


def composition_forecast(dated: DataFrame, min_periods: int = MIN_PERIODS, fade_ratio: float = 0.8,
                         trend_weight: float = 0.25) -> DataFrame:
    """Next month's composition per client and established interest, from its last value and its trend.

    The forecast moves from the last value towards the least-squares line of the
    interest's monthly values, one month after the client's latest month, by
    ``trend_weight``; it is at least 0.  With a single point it is that point.  ``fading`` flags forecasts below
    ``fade_ratio`` times the last observed value.
    """
    pts = _trend_points(dated, min_periods)
    agg = pts.groupBy("client_id", "interest_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("month_year").alias("last_month"),
        F.max_by("composition", "t").alias("last_composition"),
        F.regr_slope("composition", "t").alias("slope"),
        F.regr_intercept("composition", "t").alias("_b"),
    )
    latest = dated.groupBy("client_id").agg(F.max("month_year").alias("latest"))
    agg = agg.join(latest, "client_id").withColumn("forecast_month", F.add_months("latest", 1))
    line = F.col("_b") + F.col("slope") * (month_index("forecast_month") - month_index(F.lit(TREND_ORIGIN).cast("date")))
    forecast = F.greatest(F.lit(0.0), F.coalesce(
        line * trend_weight + F.col("last_composition") * (1 - trend_weight), F.col("last_composition")))
    return agg.select(
        "client_id",
        "interest_id",
        "n_points",
        "last_month",
        "last_composition",
        "forecast_month",
        forecast.alias("forecast_composition"),
        "slope",
        (forecast < F.col("last_composition") * F.lit(fade_ratio)).alias("fading"),
    )


def interest_lifecycle_stage(
    dated: DataFrame,
    recent_months: int = 3,
    lapse_months: int = 2,
    trend_per_month: float = 0.02,
) -> DataFrame:
    """Where each client's interest stands: new, growing, stable, fading or lapsed.

    Measured against the client's latest month: *lapsed* when the interest has
    been absent for at least ``lapse_months`` calendar months; else *new* when
    it first appeared within the last ``recent_months``; else *growing* or
    *fading* when its least-squares slope, relative to its mean composition,
    exceeds ``trend_per_month`` per month either way; else *stable*.
    """
    keys = composition_keys(dated)
    t = (month_index("month_year") - month_index(F.lit(TREND_ORIGIN).cast("date"))).cast("double")
    per = keys.withColumn("t", t).groupBy("client_id", "interest_id").agg(
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
        F.avg("composition").alias("mean_composition"),
        F.regr_slope("composition", "t").alias("slope"),
    )
    latest = dated.groupBy("client_id").agg(F.max("month_year").alias("_latest"))
    out = per.join(latest, "client_id")
    since_last = month_index("_latest") - month_index("last_month")
    since_first = month_index("_latest") - month_index("first_month")
    rel = ratio("slope", "mean_composition")
    stage = (
        F.when(since_last >= lapse_months, "lapsed")
        .when(since_first < recent_months, "new")
        .when(rel > trend_per_month, "growing")
        .when(rel < -trend_per_month, "fading")
        .otherwise("stable")
    )
    return out.select(
        "client_id",
        "interest_id",
        "first_month",
        "last_month",
        "months_present",
        "mean_composition",
        "slope",
        rel.alias("relative_slope"),
        stage.alias("stage"),
    )


def composition_anomalies(dated: DataFrame, min_points: int = 4, z: float = 3.0, least_spread: float = 0.01) -> DataFrame:
    """Months whose composition departs from the trend of the interest's other months.

    Per client and interest with at least ``min_points`` monthly values, each month is
    judged against the least-squares line and the spread of all months but itself, so an
    error can't hide in its own fit. ``expected`` is that line's value and ``residual`` the
    distance from it. ``z_score`` is the distance in spreads, turned from the t distribution
    of so few points into a normal score: a short history needs a larger departure. Spreads
    count as at least ``least_spread`` of the expected value. Months beyond ``z`` are returned.
    """
    whole = Window.partitionBy("client_id", "interest_id")
    t = (month_index("month_year") - month_index(F.lit(TREND_ORIGIN).cast("date"))).cast("double")
    fitted = composition_keys(dated).withColumn("t", t).select(
        "*",
        F.count(F.lit(1)).over(whole).alias("n"),
        (F.col("t") - F.avg("t").over(whole)).alias("from_mean"),
        (F.var_pop("t").over(whole) * F.count(F.lit(1)).over(whole)).alias("t_squares"),
        (F.col("composition") - F.regr_intercept("composition", "t").over(whole)
         - F.regr_slope("composition", "t").over(whole) * F.col("t")).alias("error"),
    ).where(F.col("n") >= max(min_points, 4))
    # The share of a month in its own fitted value; without it, the error grows by 1 / free.
    free = 1 - 1 / F.col("n") - F.col("from_mean") * F.col("from_mean") / F.col("t_squares")
    judged = fitted.withColumn("free", free).withColumn("residual", F.col("error") / F.col("free")).withColumn(
        "expected", F.col("composition") - F.col("residual"))
    freedom = F.col("n") - 3
    others = F.sum(F.col("error") * F.col("error")).over(whole) - F.col("error") * F.col("residual")
    spread = F.greatest(F.sqrt(F.greatest(others, F.lit(0.0)) / freedom), F.abs("expected") * least_spread, F.lit(1e-9))
    distance = F.col("residual") * F.sqrt("free") / spread
    normal = F.sqrt(freedom * F.log1p(distance * distance / freedom)) * (8 * freedom + 1) / (8 * freedom + 3)
    return judged.withColumn("z_score", F.signum("residual") * normal).where(F.abs("z_score") > z).select(
        "client_id", "interest_id", "month_year", "composition", "expected", "residual", "z_score"
    )
