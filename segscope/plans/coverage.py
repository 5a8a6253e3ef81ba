"""Stage two analyses: months present per interest and the coverage cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import coverage
from segscope.plans import inputs


def always_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.always_present(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def coverage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_distribution(inputs.dated(spark, data_dir))


def coverage_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_threshold(inputs.dated(spark, data_dir))


def removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.removal_impact(inputs.dated(spark, data_dir))


def keep_established(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.keep_established(inputs.dated(spark, data_dir))


def retained_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.retained_per_period(inputs.dated(spark, data_dir))


def coverage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_status(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def interest_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.interest_month_gaps(inputs.dated(spark, data_dir))


def new_and_lost_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.new_and_lost_interests(inputs.dated(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_summary(inputs.dated(spark, data_dir))
