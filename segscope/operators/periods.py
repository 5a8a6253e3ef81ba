"""Exact reach over longer periods from monthly touches.

Distinct customers can't be added up over months, as many come back.  Each customer's months are
therefore kept as the bits of one number, which merge with ``bit_or`` in any order: a customer
was reached in a quarter exactly when one of the quarter's bits is set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions import month_index
from segscope.operators.events import FIRST_DAY, LAST_DAY
from segscope.operators.tasks import tasks_for, together

#: Months that fit into the bits of one number.
MOST_MONTHS = 63


def _periods(first: dt.date, last: dt.date) -> dict[tuple[str, dt.date], int]:
    """(type, first day) of every month, quarter and year, and of the whole span, with its months as bits."""
    found: dict[tuple[str, dt.date], int] = {}
    for k in range((last.year - first.year) * 12 + last.month - first.month + 1):
        year, month = divmod(first.year * 12 + first.month - 1 + k, 12)
        starts = {"month": month, "quarter": month // 3 * 3, "year": 0}
        for key in [(kind, dt.date(year, start + 1, 1)) for kind, start in starts.items()] + [("all", first)]:
            found[key] = found.get(key, 0) | 1 << k
    return found


def reach_by_period(touches: DataFrame, list_sizes: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Distinct customers per client, interest and period, and per client and period (null ``interest_id``).

    ``touches`` holds who touched what in each month (client_id, interest_id, customer_id,
    month_year), ``list_sizes`` the customers on each client's list.  All periods
    come from one aggregate per customer and one count, however many there are.
    """
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    periods = _periods(first, last)
    if max(periods.values()).bit_length() > MOST_MONTHS:
        raise ValueError(f"{first_day} to {last_day} has more than {MOST_MONTHS} months")
    month = month_index("month_year") - month_index(F.lit(first))
    rows = touches.where(F.col("month_year").between(F.lit(first.replace(day=1)), F.lit(last)))
    months = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), month.cast("int"))).alias("months")
    tasks = tasks_for(touches)
    per_interest = together(rows, tasks, "client_id", "customer_id").groupBy("client_id", "interest_id", "customer_id").agg(months)
    overall = per_interest.groupBy("client_id", "customer_id").agg(F.bit_or("months").alias("months"))

    def reached(bits: int) -> Column:
        return F.count(F.when(F.col("months").bitwiseAND(F.lit(bits)) != 0, 1))

    counts = F.array(*[
        F.struct(F.lit(kind).alias("period_type"), F.lit(start).alias("period_start"), reached(bits).alias("reach"))
        for (kind, start), bits in periods.items()])
    found = together(per_interest, tasks, "client_id", "interest_id").groupBy("client_id", "interest_id").agg(counts.alias("periods"))
    found = found.unionByName(
        overall.groupBy("client_id").agg(counts.alias("periods")).withColumn("interest_id", F.lit(None).cast("long")))
    found = found.select("client_id", "interest_id", F.inline("periods")).where("reach > 0")
    return found.join(list_sizes, "client_id").select(
        "client_id", "interest_id", "period_type", "period_start", "reach", (F.col("reach") * 100.0 / F.col("list_size")).alias("composition"))
