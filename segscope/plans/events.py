"""Analyses of raw events and customer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import approx, engagement, events
from segscope.plans import inputs


def derive_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.derive_composition(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def derive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.derive_index(inputs.dated(spark, data_dir))


def build_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.build_metrics(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.dedupe_events(inputs.events(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_lateness_profile(inputs.events(spark, data_dir))


def unlisted_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.unlisted_customer_events(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def audience_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.audience_list_profile(inputs.audience(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.monthly_active_customers(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.audience_overlap(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def monthly_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.monthly_audience_overlap(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_reach(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def approx_composition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_composition_quantiles(inputs.dated(spark, data_dir))


def approx_top_interests_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_interests_by_events(inputs.events(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.customer_retention_cohorts(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def engagement_decline_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.engagement_decline_drivers(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))


def late_event_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.late_event_restatements(inputs.events(spark, data_dir), inputs.audience(spark, data_dir))
