"""Column expressions used across the stages.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(month: str | Column = "month", year: str | Column = "year") -> Column:
    """First day of (year, month) as a DATE; null unless month is 1-12 and year is set.

    The free-text ``month_year`` column that arrives with the raw data is never
    parsed: the period is rebuilt from the integer parts only.
    """
    m, y = _col(month), _col(year)
    valid = m.between(1, 12) & y.isNotNull()
    return F.when(valid, F.make_date(y, m, F.lit(1)))


# The rebuilt month of a raw measure row, under its conventional name.
DATED_MONTH = "month_year"


def month_index(d: str | Column) -> Column:
    """Months since year 0 of a date: consecutive calendar months differ by 1."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def half_away_round(x: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value goes through a DECIMAL(38, 9) first so that a double such as
    3.065 (stored as 3.06499999...) rounds the way its decimal spelling
    reads.  The result is a DOUBLE.
    """
    return F.round(_col(x).cast("decimal(38,9)"), places).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_percent(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as an unrounded double, null when whole is 0 or null."""
    return ratio(_col(part).cast("double") * F.lit(100.0), whole)


def plain_number(x: str | Column) -> Column:
    """A number already rounded to two places, printed without trailing zeros: 8, 8.2, 8.25."""
    text = _col(x).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a TIMESTAMP, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def utc_month_end(month_first_day: str | Column) -> Column:
    """The instant a month ends (midnight UTC on the next month's first day) as a TIMESTAMP."""
    nxt = F.add_months(_col(month_first_day), 1)
    return F.timestamp_seconds(F.unix_date(nxt).cast("long") * F.lit(86_400))


def clean_source(s: str | Column) -> Column:
    """Normalise an event channel: trimmed, lower-cased, 'e-mail' read as 'email', blank as 'unknown'."""
    v = F.lower(F.trim(_col(s)))
    return (
        F.when(v.isNull() | (v == ""), F.lit("unknown"))
        .when(v == "e-mail", F.lit("email"))
        .otherwise(v)
    )
