"""Monthly reach per client and interest from the event stream.

A month *closes* seven days after it ends.  An event is taken at its first
delivery; it counts when that delivery has a customer and an interest,
happened inside the analysed months, and was received no later than its
month's close.  A month's rows are written once it has closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segscope.functions import utc_month, utc_month_end
from segscope.operators.events import customer_lists, in_analysed_months, list_sizes
from segscope.operators.tasks import together
from segscope.sources import read_table, table_path
from segscope.streaming.periods import Periods, PeriodStream

ALLOWANCE_DAYS = 7

SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("interest_id", T.LongType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("reach", T.LongType()),
        T.StructField("composition", T.DoubleType()),
    ]
)


def _close(month: Column) -> Column:
    return utc_month_end(month) + F.expr(f"INTERVAL {ALLOWANCE_DAYS} DAYS")


def monthly_reach(spark: SparkSession, audience: DataFrame, out_dir: str) -> PeriodStream:
    """The monthly reach of the customers on the lists in ``audience``, kept up to date in ``out_dir``."""

    def count(first: DataFrame, tasks: int) -> DataFrame:
        counted = in_analysed_months(first).where(F.col("received_ts") <= _close(F.col("month_year")))
        touches = together(counted.select("client_id", "interest_id", "customer_id", "month_year"), tasks, "client_id", "customer_id")
        touches = touches.join(customer_lists(audience, tasks), ["client_id", "customer_id"], "left_semi").distinct()
        reach = together(touches, tasks, "client_id", "interest_id", "month_year").groupBy("client_id", "interest_id", "month_year").agg(F.count(F.lit(1)).alias("reach"))
        composition = F.col("reach") * 100.0 / F.col("list_size")
        return reach.join(list_sizes(audience, tasks), "client_id").withColumn("composition", composition).select(*SCHEMA.fieldNames())

    return PeriodStream(spark, out_dir, Periods("month_year", utc_month, _close, utc_month, _close, count), SCHEMA)


def monthly_reach_stream(
    spark: SparkSession, events_path: str, audience: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the files of ``events_path`` that are new to ``out_dir``; return the reach of all months so far."""
    reach = monthly_reach(spark, audience, out_dir)
    reach.start(events_path, max_files_per_trigger)
    return reach.read()


def stream_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental monthly reach over a data directory's event table."""
    from segscope.plans.jobs import fresh_folder

    audience = read_table(spark, data_dir, "client_audience")
    return monthly_reach_stream(
        spark, table_path(data_dir, "interest_events"), audience, fresh_folder(spark, "monthly_reach")
    )
