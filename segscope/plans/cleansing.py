"""Stage one analyses: month rebuild, undated profile, keys and creation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import cleansing, dimension, quality
from segscope.plans import inputs


def rebuild_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw measure row with ``month_year`` rebuilt from its integer parts; undated rows stay, null-dated."""
    return cleansing.rebuild_period(inputs.metrics(spark, data_dir))


def drop_null_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebuilt rows without the undated ones, whatever their interest id (not written anywhere)."""
    return inputs.dated(spark, data_dir)


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per client and rebuilt month, the undated group first."""
    return cleansing.period_counts(inputs.metrics(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, number and percent of rows whose month cannot be rebuilt."""
    return cleansing.null_profile(inputs.metrics(spark, data_dir))


def null_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, whether undated rows are under the 10 percent budget."""
    return cleansing.null_budget(inputs.metrics(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interest ids on one side only, both ways."""
    return quality.orphan_counts(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def orphan_interest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each orphan id with its side and the dated rows it touches."""
    return quality.orphan_interest_ids(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null map ids against distinct map ids."""
    return dimension.key_uniqueness(inputs.interest_map(spark, data_dir))


def enrich_with_map(spark: SparkSession, data_dir: str, interest_id: int | None = None) -> DataFrame:
    """The dated fact with every map column attached, unmapped rows dropped."""
    return quality.enrich_with_map(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir), interest_id)


def rows_before_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, dated rows whose month starts before the interest was created."""
    return quality.rows_before_creation(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def rows_before_creation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, dated rows whose month precedes the interest's creation month."""
    return quality.rows_before_creation_month(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def map_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ids held more than once, with how their versions differ."""
    return dimension.map_version_conflicts(inputs.interest_map(spark, data_dir))


def interest_map_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per interest id."""
    return dimension.current_map(inputs.interest_map(spark, data_dir))


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stage-one checks as (check, value) rows."""
    return quality.data_quality_checks(inputs.metrics(spark, data_dir), inputs.interest_map(spark, data_dir))
