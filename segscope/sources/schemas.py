"""Declared schemas of the input tables.

Every field is nullable: the quality operators exist to find bad rows, so the
reader must not reject them.  Nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

INTEREST_METRICS = T.StructType(
    [
        T.StructField("client_id", _S),
        T.StructField("month", _I),
        T.StructField("year", _I),
        T.StructField("month_year", _S),
        T.StructField("interest_id", _L),
        T.StructField("composition", _D),
        T.StructField("index_value", _D),
        T.StructField("ranking", _I),
        T.StructField("percentile_ranking", _D),
    ]
)

INTEREST_MAP = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("interest_name", _S),
        T.StructField("interest_summary", _S),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

CLIENT_AUDIENCE = T.StructType(
    [
        T.StructField("client_id", _S),
        T.StructField("customer_id", _L),
        T.StructField("added_at", T.TimestampType()),
    ]
)

FORMER_AUDIENCE = T.StructType([*CLIENT_AUDIENCE.fields, T.StructField("removed_at", T.TimestampType()), T.StructField("reason", _S)])

INTEREST_EVENTS = T.StructType(
    [
        T.StructField("event_id", _L),
        T.StructField("client_id", _S),
        T.StructField("customer_id", _L),
        T.StructField("interest_id", _L),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("source", _S),
    ]
)

METRIC_REVISIONS = T.StructType(
    [
        T.StructField("revision_id", _L),
        T.StructField("client_id", _S),
        T.StructField("interest_id", _L),
        T.StructField("month_year", T.DateType()),
        T.StructField("composition", _D),
        T.StructField("index_value", _D),
        T.StructField("ranking", _I),
        T.StructField("percentile_ranking", _D),
        T.StructField("action", _S),
        T.StructField("revised_at", T.TimestampType()),
    ]
)

# Sales tables; only the columns that the analyses read.
LINEITEM = T.StructType([T.StructField("l_orderkey", _L), T.StructField("l_partkey", _L), T.StructField("l_extendedprice", _D)])
ORDERS = T.StructType(
    [T.StructField("o_orderkey", _L), T.StructField("o_custkey", _L), T.StructField("o_orderdate", T.TimestampNTZType())]
)
CUSTOMER = T.StructType([T.StructField("c_custkey", _L), T.StructField("c_mktsegment", _S)])
PART = T.StructType([T.StructField("p_partkey", _L), T.StructField("p_name", _S)])

# The cleansed fact: the raw layout with month_year rebuilt as a DATE.
CLEAN_METRICS = T.StructType(
    [
        f if f.name != "month_year" else T.StructField("month_year", T.DateType())
        for f in INTEREST_METRICS.fields
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "interest_metrics": INTEREST_METRICS,
    "interest_map": INTEREST_MAP,
    "client_audience": CLIENT_AUDIENCE,
    "former_audience": FORMER_AUDIENCE,
    "interest_events": INTEREST_EVENTS,
    "metric_revisions": METRIC_REVISIONS,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "part": PART,
}

# Column order of the cleansed fact, used wherever a step must emit that layout.
FACT_COLUMNS = [f.name for f in INTEREST_METRICS.fields]


def schema_of(name: str) -> T.StructType:
    """The declared schema of a named input table."""
    try:
        return SCHEMAS[name]
    except KeyError as exc:
        raise ValueError(f"no declared schema for table {name!r}") from exc
