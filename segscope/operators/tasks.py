"""Groupings whose tasks stay small however large the tables are.

A task that groups or joins rows holds its share of them in memory.  With a fixed number of
tasks that share grows with the tables, so here the number of tasks grows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task should group, on average.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """The tasks that grouping the rows of these tables takes.

    The rows are counted at once, which for stored tables reads no columns.
    """
    return sum(table.count() for table in tables) // ROWS_PER_TASK + 1


def together(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` dealt to ``tasks`` tasks by ``keys``, so that grouping or joining by them adds no shuffle.

    Both sides of a join need the same number of tasks.  Rows that fit one task are left to Spark.
    """
    return rows.repartition(tasks, *keys) if tasks > 1 else rows
