"""Roster versioning and conversion to attendance rows.

An *issue* is one version of a date's roster, identified by date and `file_seq`. A later issue
replaces all rows for its date. Tables with one row per date or issue are bounded by the calendar,
so they are broadcast and the roster itself is never shuffled by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.codes import NO_ABSENCE
from shiftbook.schemas import ATTENDANCE, EMPLOYEE_DAY_KEY, ROSTER, ROSTER_ISSUES
from shiftbook.settings import DEFAULT_SITE, Site

ISSUE_KEY = ROSTER_ISSUES.names


def get_roster_issues(roster: DataFrame) -> DataFrame:
    """Return one row per roster issue."""
    return roster.select(*ISSUE_KEY).distinct()


def get_first_issues(roster: DataFrame) -> DataFrame:
    """Return the earliest issue for each date."""
    return roster.groupBy("work_date").agg(F.min("file_seq").alias("file_seq"))


def get_latest_issues(roster: DataFrame) -> DataFrame:
    """Return the latest issue for each date."""
    return roster.groupBy("work_date").agg(F.max("file_seq").alias("file_seq"))


def build_roster_calendar(roster: DataFrame) -> DataFrame:
    """Return each rostered date with its `previous_roster` and `next_roster` dates and closing file.

    `closed_by_file_seq` is the first file that issued any later date. The windows have no partition
    key, but hold only one row per date.
    """
    date_window = Window.orderBy("work_date")
    later_dates_window = Window.orderBy(F.desc("work_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return get_first_issues(roster).select(
        "work_date",
        F.lag("work_date").over(date_window).alias("previous_roster"),
        F.lead("work_date").over(date_window).alias("next_roster"),
        F.min("file_seq").over(later_dates_window).alias("closed_by_file_seq"),
    )


def get_current_roster(roster: DataFrame) -> DataFrame:
    """Return the rows of each date's latest issue, without deduplicating them."""
    return roster.join(F.broadcast(get_latest_issues(roster)), ISSUE_KEY, "left_semi")


def get_rostered_days(roster: DataFrame) -> DataFrame:
    """Return the distinct employee and date pairs in the current roster."""
    return get_current_roster(roster).select(*EMPLOYEE_DAY_KEY).distinct()


def init_daily_attendance(roster: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Create an attendance row for each distinct roster row. Only exact duplicates are dropped."""
    return add_attendance_columns(roster.distinct(), site)


def add_attendance_columns(roster: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add the remaining attendance schema columns to the roster as typed nulls.

    Also precompute two flags that several rules use: `union_officer`, and `due_off` for a
    scheduled day off with no absence code.
    """
    missing_fields = [field for field in ATTENDANCE if field.name not in ROSTER.names]
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in missing_fields
    )
    in_union_centre = F.col("cost_centre").startswith(site.union_cost_centre_prefix)
    flags = {
        "union_officer": F.col("plant").isin(list(site.union_plants)) & in_union_centre,
        "due_off": is_scheduled_off(site) & (F.col("absence_code") == NO_ABSENCE),
    }
    return roster.selectExpr("*", *null_exprs).withColumns(flags)


def is_scheduled_off(site: Site) -> Column:
    """Return whether a row's work code indicates a day off."""
    return F.col("work_code").isin(list(site.day_off_work_codes))
