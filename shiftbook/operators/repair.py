"""Corrections to stored attendance that can't be rebuilt because its roster is unavailable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.clocks import format_clock, is_parsable_clock, read_clock
from shiftbook.functions.dates import date_parts
from shiftbook.functions.text import blank_to_null
from shiftbook.operators.areas import assign_area
from shiftbook.operators.clocking import (
    is_missing_clock_out,
    overnight_exit,
    overnight_out_live,
)
from shiftbook.operators.joins import attach_by_day
from shiftbook.operators.layout import DayLayout
from shiftbook.operators.lookups import join_listed
from shiftbook.operators.presence import (
    lookup_absence,
    punch_overrides_absence,
    reset_unexplained,
)
from shiftbook.operators.punches import aggregate_daily_clocks
from shiftbook.operators.rules import Rule, apply_first_match
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.settings import DEFAULT_SITE, Site

CLOCKS = ("clock_in", "clock_out")
LABELS = ("absence_code", "status", "reason", "area", "area_code")

_PRESENT_ASSIGNMENTS = {"absence_code": codes.PRESENT_CODE, "status": codes.PRESENT}


def repair_month(
    attendance: DataFrame,
    live_punches: DataFrame,
    archived_punches: DataFrame,
    site: Site = DEFAULT_SITE,
    layout: DayLayout | None = None,
) -> DataFrame:
    """Backfill closed days from late, archived and overnight punches, preserving reason and shift.

    Entries are resolved before exits, so both punches of a late-arriving pair are applied. Live
    punches take precedence over archived ones, and only they count as proof of presence. Given a
    `layout` of the attendance, the result is already partitioned for writing by date.
    """
    # The archive doesn't record each punch's source file, so treat it all as one file.
    archived_clocks = aggregate_daily_clocks(
        archived_punches.withColumn("file_seq", F.lit(0)), overnight=True
    ).select(
        *EMPLOYEE_DAY_KEY,
        F.col("entry").alias("archived_entry"),
        F.col("next_exit").alias("archived_next_exit"),
    )
    entry_rules = [backfill_in_live(), backfill_in_archive()]
    exit_rules = [
        backfill_out_live(site),
        overnight_out_live(site),
        overnight_out_archive(site),
    ]
    rows = layout.place(attendance) if layout else attendance
    return (
        rows.withColumns(
            {name: blank_to_null(F.col(name)) for name in CLOCKS} | date_parts()
        )
        .transform(
            attach_by_day,
            aggregate_daily_clocks(live_punches, overnight=True),
            archived_clocks,
            layout=layout,
        )
        .transform(apply_first_match, entry_rules)
        .transform(apply_first_match, exit_rules)
        .select(*attendance.columns)
    )


def backfill_in_live() -> Rule:
    entry_time = F.col("entry")
    assignments = {"clock_in": format_clock(entry_time), **_PRESENT_ASSIGNMENTS}
    return Rule("backfill_in_live", entry_time.isNotNull(), assignments)


def backfill_in_archive() -> Rule:
    entry_time = F.col("archived_entry")
    return Rule(
        "backfill_in_archive",
        entry_time.isNotNull(),
        {"clock_in": format_clock(entry_time)},
    )


def backfill_out_live(site: Site) -> Rule:
    exit_time = F.col("exit")
    is_after_entry = exit_time > read_clock(F.col("clock_in"))
    is_valid_exit = (
        is_after_entry if site.require_out_after_in else exit_time.isNotNull()
    )
    assignments = {"clock_out": format_clock(exit_time), **_PRESENT_ASSIGNMENTS}
    return Rule(
        "backfill_out_live", is_missing_clock_out() & is_valid_exit, assignments
    )


def overnight_out_archive(site: Site) -> Rule:
    return overnight_exit("overnight_out_archive", F.col("archived_next_exit"), site)


def refresh_labels(
    attendance: DataFrame,
    areas: DataFrame,
    absence_codes: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Refresh the `LABELS` columns from the current lookups.

    Codes assigned by the attendance rules are never looked up, which keeps the refresh idempotent.
    """
    is_roster_code = ~F.col("absence_code").isin(*codes.ASSIGNED_CODES)
    rules = [
        punch_overrides_absence(),
        reset_unexplained(),
        lookup_absence(is_roster_code),
    ]
    return (
        join_listed(attendance, absence_codes, "absence_code")
        .transform(apply_first_match, rules)
        .transform(
            assign_area, areas, F.col("absence_code") == codes.UNION_DUTY_CODE, site
        )
        .select(*attendance.columns)
    )


def normalize_attendance(attendance: DataFrame) -> DataFrame:
    """Format clock times as HH:MM (null if unparsable), and derive year and month from the date."""
    formatted_clocks = {name: format_clock(read_clock(F.col(name))) for name in CLOCKS}
    return attendance.withColumns(formatted_clocks | date_parts())


def has_malformed_clock() -> Column:
    """Return whether a row has a non-blank, unparsable time that `normalize_attendance` would null."""
    malformed_in, malformed_out = (
        ~is_parsable_clock(blank_to_null(F.col(name))) for name in CLOCKS
    )
    return malformed_in | malformed_out
