"""Stage one validation: orphan keys, the map join, creation-time checks.

All inputs are the *dated* fact (see ``cleansing.dated_rows``) and the raw map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions import half_away_round, month_start, ratio
from segscope.operators.cleansing import dated_rows
from segscope.operators.dimension import current_map, key_uniqueness

FACT_COLUMNS = [
    "client_id",
    "month",
    "year",
    "month_year",
    "interest_id",
    "composition",
    "index_value",
    "ranking",
    "percentile_ranking",
]


def _fact_ids(dated: DataFrame) -> DataFrame:
    return dated.where(F.col("interest_id").isNotNull()).select("interest_id").distinct()


def _map_ids(interest_map: DataFrame) -> DataFrame:
    return interest_map.where(F.col("id").isNotNull()).select(F.col("id").alias("interest_id")).distinct()


def orphan_counts(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """One row: distinct ids only in the dated fact, and distinct ids only in the map.

    Both key sets are de-duplicated before the full outer join, so the join
    moves one row per distinct id.
    """
    fact = _fact_ids(dated).withColumn("in_fact", F.lit(True))
    mapped = _map_ids(interest_map).withColumn("in_map", F.lit(True))
    joined = fact.join(mapped, "interest_id", "full")
    return joined.agg(
        F.count(F.when(F.col("in_map").isNull(), 1)).alias("not_in_interest_map_table"),
        F.count(F.when(F.col("in_fact").isNull(), 1)).alias("not_in_interest_metrics_table"),
    )


def orphan_interest_ids(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Each orphan id with its side and how many clients and dated rows it touches."""
    usage = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("interest_id")
        .agg(F.count_distinct("client_id").alias("clients"), F.count(F.lit(1)).alias("rows"))
    )
    map_ids = _map_ids(interest_map)
    fact_only = usage.join(map_ids, "interest_id", "left_anti").select(
        "interest_id", F.lit("fact_only").alias("side"), "clients", "rows"
    )
    map_only = map_ids.join(usage.select("interest_id"), "interest_id", "left_anti").select(
        "interest_id",
        F.lit("map_only").alias("side"),
        F.lit(0).cast("long").alias("clients"),
        F.lit(0).cast("long").alias("rows"),
    )
    return fact_only.unionByName(map_only)


def enrich_with_map(dated: DataFrame, interest_map: DataFrame, interest_id: int | None = None) -> DataFrame:
    """Attach every map column except ``id`` to the dated fact; unmapped rows vanish.

    The map is joined as stored, so an id held k times yields k rows per fact
    row.  With ``interest_id`` the result is limited to that id, and the
    filter reaches both scans.
    """
    fact = dated
    m = interest_map
    if interest_id is not None:
        fact = fact.where(F.col("interest_id") == F.lit(interest_id))
        m = m.where(F.col("id") == F.lit(interest_id))
    joined = fact.join(m, fact["interest_id"] == m["id"], "inner")
    return joined.select(
        *[fact[c] for c in FACT_COLUMNS],
        m["interest_name"],
        m["interest_summary"],
        m["created_at"],
        m["last_modified"],
    )


def _creation_flags(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    created = current_map(interest_map, ["created_at"]).select(F.col("id").alias("interest_id"), "created_at")
    joined = dated.select("client_id", "month_year", "interest_id").join(created, "interest_id", "left")
    month_ts = F.col("month_year").cast("timestamp_ntz")
    return joined.select(
        "client_id",
        F.coalesce(month_ts < F.col("created_at"), F.lit(False)).alias("before_instant"),
        F.coalesce(F.col("month_year") < F.trunc("created_at", "month"), F.lit(False)).alias("before_month"),
    )


def rows_before_creation(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Per client, dated rows whose month starts before their interest's creation instant."""
    return (
        _creation_flags(dated, interest_map)
        .groupBy("client_id")
        .agg(F.count(F.when(F.col("before_instant"), 1)).alias("true_errors"))
    )


def rows_before_creation_month(dated: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Per client, dated rows whose month is before their interest's creation month."""
    return (
        _creation_flags(dated, interest_map)
        .groupBy("client_id")
        .agg(F.count(F.when(F.col("before_month"), 1)).alias("true_errors"))
    )


def data_quality_checks(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    """All stage-one checks over all clients together, one (check, value) row each.

    ``metrics`` is the raw fact.  Four small aggregations are unioned and
    unpivoted; each reads only the columns it needs.
    """
    undated = month_start("month", "year").isNull()
    fact_stats = (
        metrics.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(undated, 1)).alias("undated"))
        .select(
            F.col("undated").cast("double").alias("a"),
            half_away_round(ratio(F.col("undated") * 100.0, "rows")).alias("b"),
        )
        .select(F.expr("stack(2, 'undated_rows', a, 'undated_percent', b) as (check, value)"))
    )

    dated = dated_rows(metrics)
    orphans = orphan_counts(dated, interest_map).select(
        F.expr(
            "stack(2, 'fact_only_ids', cast(not_in_interest_map_table as double), "
            "'map_only_ids', cast(not_in_interest_metrics_table as double)) as (check, value)"
        )
    )
    keys = key_uniqueness(interest_map).select(
        F.expr(
            "stack(2, 'map_ids', cast(total_ids as double), "
            "'map_distinct_ids', cast(total_distinct_ids as double)) as (check, value)"
        )
    )
    creation = _creation_flags(dated, interest_map).agg(
        F.count(F.when(F.col("before_instant"), 1)).alias("a"),
        F.count(F.when(F.col("before_month"), 1)).alias("b"),
    ).select(
        F.expr(
            "stack(2, 'rows_before_creation', cast(a as double), "
            "'rows_before_creation_month', cast(b as double)) as (check, value)"
        )
    )
    return fact_stats.unionByName(orphans).unionByName(keys).unionByName(creation)
