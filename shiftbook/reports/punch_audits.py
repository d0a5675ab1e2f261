"""Audits for punches that arrive late, have no roster match or conflict with the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.codes import ABSENT, NO_ABSENCE
from shiftbook.operators.clocking import set_clocks
from shiftbook.operators.editions import (
    OPEN_CUTOFF,
    RosterCalendar,
    edition_days,
    edition_roster,
)
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.lookups import join_listed, read_code_table
from shiftbook.operators.periods import filter_by_dates, with_adjacent_dates
from shiftbook.operators.punches import (
    PUNCH_KEY,
    aggregate_daily_clocks,
    is_entry,
    is_exit,
    is_usable,
    clocks_before_cutoff,
    copy_exits_to_previous_day,
)
from shiftbook.operators.roster import (
    get_current_roster,
    get_latest_issues,
    build_roster_calendar,
    get_rostered_days,
    is_scheduled_off,
)
from shiftbook.operators.rules import filter_after_rules
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input


def corrections_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clock times that arrived after their day was closed and its reports were published.

    A day is closed by the first roster file for any later date. Each row shows the clock times at
    close alongside the current ones.
    """
    roster = read_input(spark, data_dir, "roster")
    cutoff = F.col("closed_by_file_seq")
    # A day with no entry has no clock times, so a late exit alone changes nothing.
    is_late = F.col("entry").isNotNull() & (
        F.greatest("entry_file_seq", "exit_file_seq") >= cutoff
    )
    return (
        aggregate_daily_clocks(read_input(spark, data_dir, "punches"))
        .join(F.broadcast(build_roster_calendar(roster)), "work_date")
        .filter(is_late)
        .join(hint_sort_merge(get_rostered_days(roster)), EMPLOYEE_DAY_KEY)
        .transform(_closed_and_current_clocks, DEFAULT_SITE)
    )


def corrections_to_closed_months(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List clock times that arrived after their month was closed, for payroll adjustment.

    Closed months are immutable, so these corrections never appear in the attendance table.
    """
    roster = read_input(spark, data_dir, "roster")
    closed_editions = [
        edition
        for edition in RosterCalendar.of(roster).standing()
        if edition.cutoff != OPEN_CUTOFF
    ]
    cutoff = F.min("cutoff").alias("closed_by_file_seq")
    rostered_days = (
        edition_roster(roster, closed_editions).groupBy(*EMPLOYEE_DAY_KEY).agg(cutoff)
    )
    punch_dates = with_adjacent_dates(edition_days(closed_editions), +1)
    punches = filter_by_dates(read_input(spark, data_dir, "punches"), punch_dates)
    clocks = rostered_days.join(
        hint_sort_merge(aggregate_daily_clocks(punches, overnight=True)),
        EMPLOYEE_DAY_KEY,
    )
    is_unchanged = F.expr(
        "clock_in <=> closed_clock_in AND clock_out <=> closed_clock_out"
    )
    return filter_after_rules(_closed_and_current_clocks(clocks, site), ~is_unchanged)


def punch_exceptions(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List rostered days with a missing punch, or with an entry during an absence or day off.

    Returns one row per employee-day and `finding`, with the clock time that triggered it. Punches
    from all files are included. An early-morning exit is treated as the end of an overnight shift,
    so it matches the previous day's entry and does not require one on its own date.
    """
    clock = F.col("clock")
    is_next_day = F.col("next_day")
    daily_punches = (
        copy_exits_to_previous_day(
            read_input(spark, data_dir, "punches").filter(is_usable())
        )
        .filter(~is_next_day | (clock < site.overnight_exit_before))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            F.min(F.when(is_entry(), clock)).alias("entry"),
            F.max(F.when(is_exit() & ~is_next_day, clock)).alias("exit"),
            F.bool_or(is_next_day).alias("left_next_morning"),
        )
    )
    is_absent = (F.col("absence_code") != NO_ABSENCE) & (
        F.col("listed_status") == ABSENT
    )
    rostered_days = (
        get_current_roster(read_input(spark, data_dir, "roster"))
        .transform(
            join_listed,
            read_code_table(spark, data_dir, "absence_codes"),
            "absence_code",
        )
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            F.bool_or(is_absent).alias("absent"),
            F.bool_or(is_scheduled_off(site)).alias("off"),
        )
    )
    entry_time = F.col("entry")
    exit_time = F.col("exit")
    has_matching_exit = (exit_time > entry_time).eqNullSafe(True) | F.col(
        "left_next_morning"
    )
    clock_by_finding = {
        "missing_exit": F.when(~has_matching_exit, entry_time),
        "missing_entry": F.when(
            entry_time.isNull() & (exit_time >= site.overnight_exit_before), exit_time
        ),
        "entry_during_absence": F.when(F.col("absent"), entry_time),
        "entry_on_day_off": F.when(F.col("off"), entry_time),
    }
    return (
        rostered_days.join(hint_sort_merge(daily_punches), EMPLOYEE_DAY_KEY)
        .withColumns(clock_by_finding)
        .unpivot(EMPLOYEE_DAY_KEY, list(clock_by_finding), "finding", "clock")
        .filter(clock.isNotNull())
    )


def unrostered_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges used on days they weren't rostered. These punches never appear in attendance.

    Only dates that have a roster are checked. `last_rostered` is null for a badge that was never
    rostered, such as a shared pass.
    """
    roster = read_input(spark, data_dir, "roster")
    punch_rows = (
        read_input(spark, data_dir, "punches")
        .filter(is_usable())
        .join(F.broadcast(get_latest_issues(roster)), "work_date", "left_semi")
        .select(*PUNCH_KEY)
        .distinct()
        .select(*EMPLOYEE_DAY_KEY, F.lit(False).alias("listed"))
    )
    roster_rows = get_current_roster(roster).select(
        *EMPLOYEE_DAY_KEY, F.lit(True).alias("listed")
    )
    unrostered_date = F.when(~F.col("listed"), F.col("work_date"))
    return (
        punch_rows.unionByName(roster_rows)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.bool_or("listed").alias("listed"), F.count("*").alias("rows"))
        .groupBy("employee_id")
        .agg(
            F.sum(F.when(~F.col("listed"), F.col("rows"))).alias("stray_punches"),
            F.count(unrostered_date).alias("stray_days"),
            F.min(unrostered_date).alias("first_day"),
            F.max(unrostered_date).alias("last_day"),
            F.max(F.when(F.col("listed"), F.col("work_date"))).alias("last_rostered"),
        )
        .filter(F.col("stray_days") > 0)
    )


def _closed_and_current_clocks(clocks: DataFrame, site: Site) -> DataFrame:
    current_clocks = set_clocks(clocks, site).withColumn(
        "now", F.struct("clock_in", "clock_out")
    )
    return set_clocks(
        clocks_before_cutoff(current_clocks, F.col("closed_by_file_seq")), site
    ).select(
        *EMPLOYEE_DAY_KEY,
        "closed_by_file_seq",
        F.col("clock_in").alias("closed_clock_in"),
        F.col("clock_out").alias("closed_clock_out"),
        "now.*",
    )
