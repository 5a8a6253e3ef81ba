"""Customer lists over time: who was on a client's list at each month's end, and erasure requests.

``client_audience`` holds today's members and ``former_audience`` the memberships that
ended.  A customer may have several of either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions import month_index, safe_percent, utc_month_end
from segscope.operators.events import FIRST_DAY, LAST_DAY, counted_events
from segscope.operators.periods import MOST_MONTHS
from segscope.operators.tasks import tasks_for, together


def _months(first_day: str, last_day: str) -> list[dt.date]:
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    if len(numbers) > MOST_MONTHS:
        raise ValueError(f"{first_day} to {last_day} has more than {MOST_MONTHS} months")
    return [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]


def memberships(audience: DataFrame, former: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Per client and customer, the months at whose end the customer was listed, and whether it is listed today.

    ``months`` holds a bit for each month, the first month lowest, so that repeated and
    overlapping memberships merge map-side.
    """
    bits = F.lit(0).cast("long")
    for k, month in enumerate(_months(first_day, last_day)):
        end = utc_month_end(F.lit(month))
        listed = (F.col("added_at") < end) & (F.col("removed_at").isNull() | (F.col("removed_at") >= end))
        bits = bits.bitwiseOR(F.when(listed, F.lit(1 << k)).otherwise(0).cast("long"))
    names = ["client_id", "customer_id", "added_at"]
    now = audience.select(*names, F.lit(None).cast("timestamp").alias("removed_at"), F.lit(True).alias("today"))
    spans = now.unionByName(former.where("removed_at is not null").select(*names, "removed_at", F.lit(False).alias("today")))
    spans = together(spans.where("customer_id is not null"), tasks_for(audience, former), "client_id", "customer_id")
    return spans.groupBy("client_id", "customer_id").agg(
        F.bit_or(bits).alias("months"), F.max("today").alias("today"))


def monthly_list_sizes(members: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Per client and month, the customers listed at the month's end and those listed today."""
    sizes = F.array(*[
        F.struct(F.lit(month).alias("month_year"), F.count_if(F.col("months").bitwiseAND(F.lit(1 << k)) != 0).alias("past_list_size"))
        for k, month in enumerate(_months(first_day, last_day))])
    counts = members.groupBy("client_id").agg(sizes.alias("sizes"), F.count_if("today").alias("today_list_size"))
    return counts.select("client_id", F.inline("sizes"), "today_list_size")


def past_list_composition(
    events: DataFrame, members: DataFrame, sizes: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """Reach and composition per client, interest and month, on the list of that month's end and on today's.

    ``members`` comes from ``memberships`` and ``sizes`` from ``monthly_list_sizes``, both for the same days.
    """
    tasks = tasks_for(events, members)
    touches = counted_events(events, first_day, last_day, tasks).select("client_id", "customer_id", "interest_id", "month_year")
    touches, members = (together(side, tasks, "client_id", "customer_id") for side in (touches, members))
    month = month_index("month_year") - month_index(F.lit(first_day).cast("date"))
    then = F.call_function("shiftright", F.col("months"), month.cast("int")).bitwiseAND(F.lit(1)) == 1
    # The join partitions by (client, customer), so the distinct that follows adds no shuffle.
    listed = touches.join(members, ["client_id", "customer_id"]).distinct().withColumn("then", then).where("then or today")
    reach = together(listed, tasks, "client_id", "interest_id", "month_year").groupBy("client_id", "interest_id", "month_year").agg(
        F.count_if("then").alias("past_reach"), F.count_if("today").alias("today_reach"))
    return reach.join(sizes, ["client_id", "month_year"]).select(
        "client_id", "interest_id", "month_year",
        "past_reach", "past_list_size", safe_percent("past_reach", "past_list_size").alias("past_composition"),
        "today_reach", "today_list_size", safe_percent("today_reach", "today_list_size").alias("today_composition"))


def erasure_requests(former: DataFrame) -> DataFrame:
    """(client_id, customer_id, erase_until): customers who asked a client to erase them, and when they last did."""
    asked = former.where((F.lower(F.trim("reason")) == "erasure") & F.col("customer_id").isNotNull())
    return asked.groupBy("client_id", "customer_id").agg(F.max("removed_at").alias("erase_until"))


def mark_erased(table: DataFrame, requests: DataFrame, covered: Column) -> DataFrame:
    """``table`` with ``erased``: whether a request of that client and customer covers the row.

    ``covered`` compares a time of the row with ``erase_until``.
    """
    marked = table.join(requests, ["client_id", "customer_id"], "left")
    return marked.select(*table.columns, F.coalesce(covered, F.lit(False)).alias("erased"))
