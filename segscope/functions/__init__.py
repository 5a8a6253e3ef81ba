"""Column expressions shared by every operator."""

from segscope.functions.columns import (
    half_away_round,
    month_start,
    month_index,
    plain_number,
    ratio,
    safe_percent,
    utc_date,
    utc_month,
    utc_month_end,
    clean_source,
    DATED_MONTH,
)

__all__ = [
    "half_away_round",
    "month_start",
    "month_index",
    "plain_number",
    "ratio",
    "safe_percent",
    "utc_date",
    "utc_month",
    "utc_month_end",
    "clean_source",
    "DATED_MONTH",
]
