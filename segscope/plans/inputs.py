"""Readers of the input tables of a data directory, raw and cleansed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators.cleansing import dated_rows
from segscope.sources import read_table


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_metrics")


def dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed fact, derived on read from the raw measures."""
    return dated_rows(metrics(spark, data_dir))


def interest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_map")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_events")


def audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_audience")


def former_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "former_audience")


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_revisions")
