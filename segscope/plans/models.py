"""Learned analyses over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.operators import models
from segscope.plans import inputs


def interest_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each established interest is missing from its client's next month."""
    return models.interest_dropout_model(inputs.dated(spark, data_dir), inputs.interest_map(spark, data_dir))


def interest_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest families from monthly composition shapes."""
    return models.interest_profile_clusters(inputs.dated(spark, data_dir))
