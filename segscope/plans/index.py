"""Stage four analyses: implied all-client averages, monthly tops and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import index, rankings
from segscope.operators.revisions import merge_metric_revisions
from segscope.plans import inputs


def with_avg_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.with_avg_composition(inputs.dated(spark, data_dir))


def top_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.top_per_period(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def most_frequent_in_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.most_frequent_in_top(top_per_period(spark, data_dir))


def top_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.top_average(inputs.dated(spark, data_dir))


def period_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.period_leaders(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def leader_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.leader_trend(period_leaders(spark, data_dir))


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.leader_streaks(period_leaders(spark, data_dir))


def average_composition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.average_composition_agreement(inputs.dated(spark, data_dir))


def derive_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.derive_rankings(inputs.dated(spark, data_dir))


def ranking_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.ranking_consistency_check(inputs.dated(spark, data_dir))


def restatement_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all restatements change in the monthly top-ten lists."""
    dated, imap = inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir)
    merged = merge_metric_revisions(dated, inputs.revisions(spark, data_dir))
    return index.top_list_changes(index.top_per_period(dated, imap), index.top_per_period(merged, imap))
