"""Movement analyses, revisions and scorecards over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import revisions, scorecards, trends
from segscope.plans import inputs


def composition_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.composition_month_over_month(inputs.dated(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rank_movers(inputs.dated(spark, data_dir))


def composition_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.composition_trend_slope(inputs.dated(spark, data_dir))


def composition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.composition_forecast(inputs.dated(spark, data_dir))


def merge_metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.merge_metric_revisions(inputs.dated(spark, data_dir), inputs.revisions(spark, data_dir))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_summary(inputs.dated(spark, data_dir), inputs.revisions(spark, data_dir))


def client_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.client_scorecard(
        inputs.metrics(spark, data_dir), inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir)
    )


def interest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.interest_scorecard(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def interest_lifecycle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.interest_lifecycle_stage(inputs.dated(spark, data_dir))


def composition_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.composition_anomalies(inputs.dated(spark, data_dir))
