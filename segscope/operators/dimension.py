"""The interest dimension: its current version per id, and key checks.

The map keeps every version of an interest.  The *current* row of an id is the
one with the latest ``last_modified``, a null ``last_modified`` being older
than any value; rows tying on (id, last_modified) are identical copies, so
the choice is unique.  Picking it is an aggregation with map-side combine,
so it is cheap even when the map is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.operators.roles import INTERESTS, Roles

MAP_COLUMNS = ["id", "interest_name", "interest_summary", "created_at", "last_modified"]


def version_order(modified: str = "last_modified") -> F.Column:
    """Sort key of a map version: null last_modified first, then by time."""
    return F.struct(F.col(modified).isNotNull(), F.col(modified))


def current_map(interest_map: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per non-null id with ``columns`` (default: all) as stored.

    Asking only for the columns a caller needs keeps long summaries out of
    the aggregation buffer.
    """
    payload = F.struct(*[F.col(c) for c in (columns or MAP_COLUMNS[1:])])
    return (
        interest_map.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(payload, version_order()).alias("v"))
        .select("id", "v.*")
    )


def interest_names(interest_map: DataFrame, roles: Roles = INTERESTS) -> DataFrame:
    """(interest_id, interest_name) from each id's current row: the lookup every report joins."""
    rows = interest_map.where(F.col(roles.key).isNotNull())
    if roles.version:
        current = F.max_by(F.struct(roles.name), version_order(roles.version)).alias("v")
        rows = rows.groupBy(roles.key).agg(current).select(roles.key, "v.*")
    return rows.select(F.col(roles.key).alias(roles.interest), roles.name)


def merge_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new map versions into a current dimension table.

    Keeping the latest version per id is associative, commutative and
    idempotent, so batches may be merged in any order, or twice.
    """
    return current_map(current.select(*MAP_COLUMNS).unionByName(updates.select(*MAP_COLUMNS)))


def key_uniqueness(interest_map: DataFrame, key: str = "id") -> DataFrame:
    """Non-null keys against distinct keys; the key holds when they are equal."""
    return interest_map.agg(
        F.count(key).alias("total_ids"),
        F.count_distinct(key).alias("total_distinct_ids"),
    )


def map_version_conflicts(interest_map: DataFrame) -> DataFrame:
    """Ids the map holds more than once, with how their versions differ.

    ``versions`` counts distinct rows, ``names`` distinct stored names (case
    and spaces matter), and the modification range ignores nulls.
    """
    per_row = (
        interest_map.where(F.col("id").isNotNull())
        .groupBy(*MAP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_row.groupBy("id")
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("interest_name").alias("names"),
            F.min("last_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
        )
        .where(F.col("rows") >= 2)
    )
