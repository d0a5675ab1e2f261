"""Date expressions. These never read the system clock; callers supply the current date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_start(day: Column | str = "work_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return F.trunc(day, "month").alias("month_start")


def date_parts(day: Column | str = "work_date") -> dict[str, Column]:
    """Return the `year` and `month` columns for an attendance row."""
    return {"year": F.year(day), "month": F.month(day)}


def calendar_context(as_of: Column) -> dict[str, Column]:
    """Return a run's reference dates: `as_of`, the previous day and the previous month's start."""
    return {
        "as_of": as_of,
        "yesterday": F.date_sub(as_of, 1),
        "previous_month": F.add_months(F.trunc(as_of, "month"), -1),
    }


def is_weekend(day: Column | str = "work_date") -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def audit_time(moment: Column) -> Column:
    """Truncate a timestamp to whole seconds to match the file ledger's precision."""
    return F.timestamp_seconds(F.unix_seconds(moment))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def day_bitmask(condition: Column, day: Column | str = "work_date") -> Column:
    """Aggregate the days of one month that match `condition` into a bitmask; bit 0 is the 1st.

    Bitmasks support map-side aggregation and ignore duplicates, so `bit_count` on the result gives
    a distinct date count without an extra shuffle.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    return F.bit_or(F.when(condition, bit).otherwise(0))
