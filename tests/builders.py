"""Small hand-built inputs for operator tests."""

from __future__ import annotations

import datetime as dt

from segscope.operators.cleansing import dated_rows
from segscope.sources.schemas import INTEREST_MAP, INTEREST_METRICS


def metrics(spark, rows):
    """Raw measure rows from (client, month, year, interest, composition, index, ranking, percentile)."""
    full = [(c, m, y, None, i, comp, idx, rk, pr) for (c, m, y, i, comp, idx, rk, pr) in rows]
    return spark.createDataFrame(full, INTEREST_METRICS)


def dated(spark, rows):
    return dated_rows(metrics(spark, rows))


def imap(spark, rows):
    """Map rows from (id, name) or (id, name, created_at, last_modified)."""
    full = []
    for r in rows:
        if len(r) == 2:
            full.append((r[0], r[1], None, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1)))
        else:
            full.append((r[0], r[1], None, r[2], r[3]))
    return spark.createDataFrame(full, INTEREST_MAP)


def month_rows(client, interest, values, start=(2023, 3), field="composition"):
    """One row per consecutive month from ``start`` with ``values`` in ``field`` (None skips a month)."""
    out = []
    y, m = start
    for v in values:
        if v is not None:
            comp = v if field == "composition" else 1.0
            idx = 1.0
            rk = v if field == "ranking" else 1
            pr = v if field == "percentile" else 50.0
            out.append((client, m, y, interest, comp, idx, rk, pr))
        m += 1
        if m > 12:
            m, y = 1, y + 1
    return out
