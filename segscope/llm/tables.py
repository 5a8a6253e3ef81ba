"""Input tables and stored intermediate tables of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from segscope.sources.store import work_root
from segscope.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data directory, as it was written."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    For results that several later steps read: they read the stored rows instead
    of repeating the work behind them, and a lost executor costs a re-read.
    """
    spark = df.sparkSession
    path = f"{work_root(spark).rstrip('/')}/segscope-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
