"""Stage three analyses: peaks, mean ranks, volatility and the audience profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import index, segments
from segscope.plans import inputs


def peak_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.peak_rows(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def top_bottom_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_bottom_peaks(peak_rows(spark, data_dir))


def best_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.best_average_rank(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def most_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.most_volatile(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def volatile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.volatile_extremes(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.audience_profile(top_bottom_peaks(spark, data_dir), best_average_rank(spark, data_dir))


def decline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    leaders = index.period_leaders(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))
    return index.decline_profile(leaders)
