"""Raw interaction events and customer lists: clean-up and derived measures.

Copies sharing an ``event_id`` are one event, taken as its first delivery
(earliest ``received_ts``): a later copy may carry different values and must
not count.  Every measure therefore starts from ``dedupe_events``, one
aggregation on ``event_id`` that combines copies map-side.

An event *counts* for a monthly measure when it has a customer and an
interest and happened in the analysed months (by default 2023-03-01 to
2024-04-30, UTC).  A client's *list* is its distinct non-null customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions import half_away_round, ratio, safe_percent, utc_date, utc_month
from segscope.operators.ranking import top_with_ties
from segscope.operators.tasks import tasks_for, together

FIRST_DAY = "2023-03-01"
LAST_DAY = "2024-04-30"

EVENT_COLUMNS = ["event_id", "client_id", "customer_id", "interest_id", "event_ts", "received_ts", "source"]


def counted_events(events: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY, tasks: int = 1) -> DataFrame:
    """First deliveries with a customer and an interest inside the analysed days, plus their UTC ``month_year``."""
    first = dedupe_events(events, ["client_id", "customer_id", "interest_id", "event_ts"], tasks)
    return in_analysed_months(first, first_day, last_day)


def in_analysed_months(first: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Keep de-duplicated events that count for monthly measures and add their UTC ``month_year``."""
    day = utc_date("event_ts")
    kept = first.where(
        F.col("customer_id").isNotNull()
        & F.col("interest_id").isNotNull()
        & day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    return kept.withColumn("month_year", utc_month("event_ts"))


def customer_lists(audience: DataFrame, tasks: int = 1) -> DataFrame:
    """Distinct (client_id, customer_id) pairs of the lists."""
    listed = audience.where(F.col("customer_id").isNotNull()).select("client_id", "customer_id")
    return together(listed, tasks, "client_id", "customer_id").distinct()


def list_sizes(audience: DataFrame, tasks: int = 1) -> DataFrame:
    """(client_id, list_size) for every client with at least one listed customer.

    Pairs are de-duplicated on (client, customer) first, which spreads a
    large client's list over many tasks, and only then counted per client.
    """
    return customer_lists(audience, tasks).groupBy("client_id").agg(F.count(F.lit(1)).alias("list_size"))


def listed_touches(events: DataFrame, audience: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct (client, interest, month, customer) touches by listed customers.

    The list semi-join runs first: it partitions the events by (client,
    customer), and the distinct that follows needs no shuffle of its own
    because that partitioning already groups its keys.  ``tasks`` comes from
    ``tasks_for`` both tables, unless the caller knows it.
    """
    tasks = tasks or tasks_for(events, audience)
    touches = counted_events(events, tasks=tasks).select("client_id", "customer_id", "interest_id", "month_year")
    touches = together(touches, tasks, "client_id", "customer_id")
    return touches.join(customer_lists(audience, tasks), ["client_id", "customer_id"], "left_semi").distinct()


def derive_composition(events: DataFrame, audience: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per client, interest and month: listed customers reached and their percent of the list."""
    tasks = tasks or tasks_for(events, audience)
    touches = together(listed_touches(events, audience, tasks), tasks, "client_id", "interest_id", "month_year")
    reach = touches.groupBy("client_id", "interest_id", "month_year").agg(F.count(F.lit(1)).alias("reach"))
    return reach.join(list_sizes(audience, tasks), "client_id").select(
        "client_id",
        "interest_id",
        "month_year",
        "reach",
        "list_size",
        safe_percent("reach", "list_size").alias("composition"),
    )


def build_metrics(events: DataFrame, audience: DataFrame) -> DataFrame:
    """The monthly measure table derived from events, in the delivered column layout.

    ``index_value`` divides a composition by the interest-month's mean over
    all clients with a non-empty list (clients without a row count as 0);
    ``ranking`` is the rank by index within client and month, and the
    percentile ``100 x (N - rank) / N``.  That client count is one scalar,
    read with a small aggregate before the plan is built.
    """
    tasks = tasks_for(events, audience)
    comp = together(derive_composition(events, audience, tasks), tasks, "interest_id", "month_year")
    listed_clients = list_sizes(audience, tasks).where(F.col("list_size") > 0).count()
    # Sums are joined back rather than taken over a window, which would hold an interest's clients in one task.
    means = comp.groupBy("interest_id", "month_year").agg(
        (F.sum("composition") / F.lit(float(max(listed_clients, 1)))).alias("key_mean")
    )
    with_index = comp.join(means, ["interest_id", "month_year"]).withColumn("index_value", ratio("composition", "key_mean"))
    with_index = together(with_index, tasks, "client_id", "month_year")
    month = Window.partitionBy("client_id", "month_year")
    # Equal indexes can differ in the last bits with summation order, so ties are judged at 9 places.
    by_index = month.orderBy(F.desc(F.round("index_value", 9)))
    ranked = with_index.withColumn("ranking", F.rank().over(by_index)).withColumn(
        "_n", F.count(F.lit(1)).over(month)
    )
    return ranked.select(
        "client_id",
        F.month("month_year").alias("month"),
        F.year("month_year").alias("year"),
        "month_year",
        "interest_id",
        "composition",
        "index_value",
        "ranking",
        (F.lit(100.0) * (F.col("_n") - F.col("ranking")) / F.col("_n")).alias("percentile_ranking"),
    )


def derive_index(dated: DataFrame) -> DataFrame:
    """Each delivered composition as a multiple of its interest-month mean over all active clients.

    A key's value is its largest non-null composition; the mean divides by
    the clients with any dated row in that month, so clients without the
    interest count as 0.
    """
    keys = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("client_id", "interest_id", "month_year")
        .agg(F.max("composition").alias("composition"))
        .where(F.col("composition").isNotNull())
    )
    active = dated.groupBy("month_year").agg(F.count_distinct("client_id").alias("_k"))
    sums = keys.groupBy("interest_id", "month_year").agg(F.sum("composition").alias("_sum"))
    means = sums.join(active, "month_year").select(
        "interest_id", "month_year", (F.col("_sum") / F.col("_k")).alias("all_client_mean")
    )
    return keys.join(means, ["interest_id", "month_year"]).select(
        "client_id",
        "interest_id",
        "month_year",
        "composition",
        "all_client_mean",
        ratio("composition", "all_client_mean").alias("derived_index"),
    )


def dedupe_events(events: DataFrame, columns: list[str] | None = None, tasks: int = 1) -> DataFrame:
    """One row per event id: the copy received first, columns unchanged.

    The earliest copy is picked by a ``min`` over a struct led by
    ``received_ts``, which combines map-side, so copies collapse before the
    shuffle on ``event_id``.  ``columns`` limits the carried columns (and so
    the scan) to what the caller needs; ``event_id`` and ``received_ts`` are
    always kept.  With several ``tasks`` copies collapse after the shuffle
    instead, as most events have one copy and each task then sorts only once.
    """
    keep = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_ts") and (columns is None or c in columns)]
    first = F.min(F.struct("received_ts", *keep))
    out = together(events, tasks, "event_id").groupBy("event_id").agg(first.alias("e"))
    return out.select(*[F.col(c) if c == "event_id" else F.col(f"e.{c}") for c in EVENT_COLUMNS
                        if c in ("event_id", "received_ts") or c in keep])


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Per client and UTC event month: late, after-close, early and redelivered events.

    Each event counts once, at its earliest ``received_ts``.
    """
    per_event = events.groupBy("event_id").agg(
        F.min(F.struct("received_ts", "client_id", "event_ts")).alias("e"),
        F.count(F.lit(1)).alias("copies"),
    )
    ev = per_event.select(
        "e.client_id",
        F.col("e.event_ts").alias("event_ts"),
        F.col("e.received_ts").alias("received_ts"),
        "copies",
    )
    lag_us = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return (
        ev.withColumn("month_year", utc_month("event_ts"))
        .groupBy("client_id", "month_year")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(lag_us > 3_600_000_000, 1)).alias("late_1h"),
            F.count(F.when(lag_us > 86_400_000_000, 1)).alias("late_1d"),
            F.count(F.when(utc_month("received_ts") > F.col("month_year"), 1)).alias("after_close"),
            F.count(F.when(lag_us < 0, 1)).alias("early"),
            F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered"),
        )
    )


def unlisted_customer_events(events: DataFrame, audience: DataFrame) -> DataFrame:
    """Per client, events (each id once) from customers missing from that client's list."""
    ev = dedupe_events(events, ["client_id", "customer_id"]).where(F.col("customer_id").isNotNull())
    listed = customer_lists(audience).withColumn("_listed", F.lit(True))
    flagged = ev.join(listed, ["client_id", "customer_id"], "left")
    unlisted = F.col("_listed").isNull()
    agg = flagged.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(unlisted, 1)).alias("unlisted_events"),
    )
    # Distinct customers are counted after a distinct on (client, customer), not per client directly.
    customers = (
        flagged.where(unlisted)
        .select("client_id", "customer_id")
        .distinct()
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("unlisted_customers"))
    )
    out = agg.join(customers, "client_id", "left").withColumn(
        "unlisted_customers", F.coalesce("unlisted_customers", F.lit(0)).cast("long")
    )
    return out.select(
        "client_id",
        "events",
        "unlisted_events",
        "unlisted_customers",
        half_away_round(ratio(F.col("unlisted_events") * 100.0, "events")).alias("unlisted_percent"),
    )


def audience_list_profile(audience: DataFrame) -> DataFrame:
    """Per client: list rows, null customers, list size, repeated and shared customers."""
    per_customer = (
        audience.where(F.col("customer_id").isNotNull())
        .groupBy("client_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    clients_of = per_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_clients"))
    per_customer = per_customer.join(clients_of, "customer_id")
    lists = per_customer.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("list_size"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_customers"),
        F.count(F.when(F.col("_clients") > 1, 1)).alias("shared_customers"),
    )
    rows = audience.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("null_customers"),
    )
    out = rows.join(lists, "client_id", "left")
    return out.select(
        "client_id",
        "rows",
        "null_customers",
        F.coalesce("list_size", F.lit(0)).cast("long").alias("list_size"),
        F.coalesce("repeated_customers", F.lit(0)).cast("long").alias("repeated_customers"),
        F.coalesce("shared_customers", F.lit(0)).cast("long").alias("shared_customers"),
    )


def monthly_active_customers(events: DataFrame, audience: DataFrame) -> DataFrame:
    """Per client and month: active customers, listed active ones and their share of the list."""
    tasks = tasks_for(events, audience)
    touches = counted_events(events, tasks=tasks).select("client_id", "month_year", "customer_id")
    touches = together(touches, tasks, "client_id", "customer_id")
    listed = customer_lists(audience, tasks).withColumn("_listed", F.lit(True))
    # The list join partitions by (client, customer), so the distinct below adds no shuffle.
    flagged = touches.join(listed, ["client_id", "customer_id"], "left").distinct()
    agg = flagged.groupBy("client_id", "month_year").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("_listed"), 1)).alias("listed_active"),
    )
    out = agg.join(list_sizes(audience, tasks), "client_id", "left").withColumn(
        "list_size", F.coalesce("list_size", F.lit(0)).cast("long")
    )
    return out.select(
        "client_id",
        "month_year",
        "active_customers",
        "listed_active",
        "list_size",
        safe_percent("listed_active", "list_size").alias("active_percent"),
    )


def audience_overlap(events: DataFrame, audience: DataFrame, n: int = 20) -> DataFrame:
    """Pairwise overlap of the audiences of each client's n widest-reaching interests, over all months."""
    tasks = tasks_for(events, audience)
    aud = listed_touches(events, audience, tasks).select("client_id", "interest_id", "customer_id").distinct()
    return _overlap(aud, ["client_id"], n, tasks)


def monthly_audience_overlap(events: DataFrame, audience: DataFrame, n: int = 20) -> DataFrame:
    """The same overlap per client and month: the month's n widest-reaching interests, pair by pair.

    Read side by side, the months show segments converging (shared audiences
    growing) or drifting apart.
    """
    tasks = tasks_for(events, audience)
    aud = listed_touches(events, audience, tasks).select("client_id", "month_year", "interest_id", "customer_id")
    return _overlap(aud, ["client_id", "month_year"], n, tasks)


def _overlap(aud: DataFrame, group: list[str], n: int, tasks: int) -> DataFrame:
    """Pairs of kept interests per ``group`` with their shared customers and Jaccard index.

    ``aud`` holds distinct (group..., interest_id, customer_id) rows.  Customers
    are first reduced to the *set* of kept interests they touched, and
    identical sets are counted together; pairs are then expanded once per
    distinct set, never per customer, and summed.  The fan-out is bounded by
    the kept interests of one group (n plus ties at the cut).
    """
    aud = together(aud, tasks, *group, "interest_id")
    sizes = aud.groupBy(*group, "interest_id").agg(F.count(F.lit(1)).alias("audience"))
    kept = top_with_ties(together(sizes, tasks, *group), group, F.desc("audience"), n).select(*group, "interest_id", "audience")
    kept_keys = together(kept.select(*group, "interest_id"), tasks, *group, "interest_id")
    kept_aud = together(aud.join(kept_keys, [*group, "interest_id"], "left_semi"), tasks, *group, "customer_id")
    sets = kept_aud.groupBy(*group, "customer_id").agg(F.array_sort(F.collect_set("interest_id")).alias("s"))
    set_counts = sets.where(F.size("s") >= 2).groupBy(*group, "s").agg(F.count(F.lit(1)).alias("_w"))
    pairs = set_counts.select(
        *group,
        "_w",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("s") - 2),
                    lambda i: F.transform(
                        F.slice("s", i + 2, F.size("s")),
                        lambda b: F.struct(F.element_at("s", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    shared = pairs.groupBy(*group, F.col("p.a").alias("interest_a"), F.col("p.b").alias("interest_b")).agg(
        F.sum("_w").alias("shared")
    )
    a = kept.select(*group, F.col("interest_id").alias("interest_a"), F.col("audience").alias("_na"))
    b = kept.select(*group, F.col("interest_id").alias("interest_b"), F.col("audience").alias("_nb"))
    out = shared.join(a, [*group, "interest_a"]).join(b, [*group, "interest_b"])
    return out.select(
        *group,
        "interest_a",
        "interest_b",
        F.col("shared").cast("long").alias("shared"),
        (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard"),
    )
