"""Tie-keeping cuts shared by the report operators.

Three rules occur: *top n with ties* keeps rows with fewer than n others
strictly better (``rank() <= n``); *n highest distinct values* keeps rows whose
value is among the n best distinct ones (``dense_rank() <= n``); and *leaders*
keep every row tied at the best value (``rank() <= 1``).  The filter is put
directly on the rank column so that Spark plans a per-task group limit before
the shuffle, and only candidate rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, by: list[str], order: Column, n: int, name: str = "_rank") -> DataFrame:
    """Rows with fewer than ``n`` others in their ``by`` group ordered strictly before them."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)


def top_distinct(df: DataFrame, by: list[str], order: Column, n: int, name: str = "_rank") -> DataFrame:
    """Rows holding one of the ``n`` best distinct values of their ``by`` group."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)
