"""Date filters, storage tiers and row count reconciliation for period rollovers.

The three tiers (the open day, the open month and history) are date ranges of one table. Closing a
day or a month changes the range boundaries without moving any rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.errors import RowCountMismatchError
from shiftbook.functions.choices import case_when
from shiftbook.sources.metadata import collect_bounded

TIERS = ("day", "month", "history")


@dataclass(frozen=True)
class OpenPeriod:
    """The open day, and the first day of the month that closed days are being added to."""

    day: date
    month: date

    @classmethod
    def of(cls, days: Collection[date], as_of: date) -> OpenPeriod:
        """Derive the open period from the stored `days`, falling back to `as_of` where needed."""
        return cls(get_open_day(days, as_of), get_open_month(days, as_of))

    def holds(self, tier: str) -> Column:
        """Return a tier's `work_date` range predicate, which allows partition pruning."""
        work_date = F.col("work_date")
        return {
            "day": work_date == self.day,
            "month": (work_date >= self.month) & (work_date < self.day),
            "history": work_date < min(self.month, self.day),
        }[tier]

    def tier(self) -> Column:
        """Return the name of each row's tier."""
        return case_when((self.holds(tier), tier) for tier in TIERS)


def get_open_day(days: Collection[date], as_of: date) -> date:
    """Return the latest stored date, or `as_of` if there is none."""
    return max(days, default=as_of)


def get_open_month(days: Collection[date], as_of: date) -> date:
    """Return the start of the latest closed day's month, which lags the open day by one roster."""
    open_day = get_open_day(days, as_of)
    return max((day for day in days if day < open_day), default=as_of).replace(day=1)


def is_in_dates(days: Iterable[date]) -> Column:
    """Return whether `work_date` is in `days`. Uses SQL text so a long list takes one JVM call."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"work_date IN ({date_literals})") if date_literals else F.lit(False)


def filter_by_dates(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given dates with a predicate that is pushed down to the scan."""
    return df.filter(is_in_dates(days))


def with_adjacent_dates(days: Iterable[date], offset: int) -> set[date]:
    """Return the given dates plus the day after (`offset` +1) or the day before (-1) each."""
    days = set(days)
    boundary = date.max if offset > 0 else date.min
    return days | {day + timedelta(offset) for day in days if day != boundary}


def count_period_rows(
    df: DataFrame, period_column: str = "work_date", name: str = "rows"
) -> DataFrame:
    """Count the rows for each value of a date or month column."""
    return df.groupBy(period_column).agg(F.count("*").alias(name))


def reconcile_counts(
    source: DataFrame, written: DataFrame, period_column: str = "work_date"
) -> DataFrame:
    """Return `source_rows` and `written_rows` counts for each period in either input."""
    combined = source.select(period_column, F.lit(True).alias("is_source")).unionByName(
        written.select(period_column, F.lit(False).alias("is_source"))
    )
    return combined.groupBy(period_column).agg(
        F.count_if("is_source").alias("source_rows"),
        F.count_if(~F.col("is_source")).alias("written_rows"),
    )


def require_equal_counts(source: DataFrame, written: DataFrame, what: str) -> None:
    """Raise `RowCountMismatchError` if `source` and `written` row counts differ for any date."""
    mismatches = collect_bounded(
        reconcile_counts(source, written).filter("source_rows != written_rows")
    )
    if mismatches:
        day, expected, actual = min(mismatches)
        raise RowCountMismatchError(
            f"{what}: {day} has {actual} rows instead of {expected} ({len(mismatches)} dates differ)"
        )
