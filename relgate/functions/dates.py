"""Calendar arithmetic on zone-less timestamps (``timestamp_ntz``).

Everything here is computed on the wall-clock value itself, so the session
time zone never shifts a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of the minute-precision timestamp type the domains declare.
MINUTE_TYPE_FIRST = "1900-01-01 00:00:00"
MINUTE_TYPE_LAST = "2079-06-06 23:59:00"

def ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons stay pushable to Parquet."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def calendar_days(start: Column, end: Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (date of end minus date of start).

    1 March 23:00 to 12 March 01:00 is 11; 1 March 00:00 to 11 March 23:59 is
    10. NULL when either side is NULL; negative when end precedes start.
    """
    return F.datediff(F.to_date(end), F.to_date(start))


def in_year(ts: Column, year: int) -> Column:
    """``ts`` falls in the calendar year: a half-open range the scan can prune on."""
    return (ts >= ntz(f"{year:04d}-01-01 00:00:00")) & (ts < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def _seconds(ts: Column) -> Column:
    """Seconds and microseconds of the minute, exactly."""
    return F.date_part(F.lit("SECOND"), ts)


def round_to_minute(ts: Column) -> Column:
    """Nearest minute, exactly 30 seconds rounding up, as ``timestamp_ntz``."""
    later = ts + F.expr("INTERVAL '30' SECOND")
    zero = F.lit(0)
    return later - F.make_dt_interval(zero, zero, zero, _seconds(later))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock, where every day has 24 hours."""

    def of_day(ts: Column) -> Column:
        return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000 + (_seconds(ts) * 1_000_000).cast("long")

    return calendar_days(start, end).cast("long") * 86_400_000_000 + of_day(end) - of_day(start)


def outside_minute_range(ts: Column) -> Column:
    """True when a minute-rounded value lies outside the declared type's range."""
    return (ts < ntz(MINUTE_TYPE_FIRST)) | (ts > ntz(MINUTE_TYPE_LAST))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts`` as a date."""
    return F.trunc(F.to_date(ts), "month")
