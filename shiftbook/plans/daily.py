"""The daily attendance build, plus standalone jobs for each of its steps.

Every job takes a directory of input tables and reads only the tables and columns that it needs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.codes import ABSENT, ENTRY, NO_ABSENCE
from shiftbook.functions.choices import case_when
from shiftbook.functions.clocks import MINUTES_PER_DAY, clock_to_minutes, format_clock
from shiftbook.functions.dates import month_start
from shiftbook.operators.areas import assign_area, classify_worker
from shiftbook.operators.attendance import build_daily, join_daily_facts
from shiftbook.operators.clocking import attach_clock_in, set_clocks
from shiftbook.operators.delegations import delegated_employees
from shiftbook.operators.joins import attach_by_day, hint_sort_merge
from shiftbook.operators.lookups import Lookups, join_listed, read_code_table
from shiftbook.operators.presence import (
    decide_presence,
    is_on_union_duty,
    build_presence_rules,
)
from shiftbook.operators.punches import aggregate_daily_clocks, filter_by_direction
from shiftbook.operators.roster import (
    get_current_roster,
    get_rostered_days,
    init_daily_attendance,
)
from shiftbook.operators.rules import filter_after_rules
from shiftbook.operators.shifts import infer_shift, plan_shift
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.metadata import collect_distinct_dates
from shiftbook.sources.store import Store


def build_daily_attendance(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    store: Store | None = None,
) -> DataFrame:
    """Build presence status, absence reason, area and clock times per rostered employee and day.

    Overwrites the rostered date partitions in the attendance table of `store` (a scratch store by
    default) and returns the table. Late-arriving punches are always included.
    """
    store = store or Store.in_scratch(spark)
    roster = read_input(spark, data_dir, "roster")
    punches = read_input(spark, data_dir, "punches")
    store.attendance.replace(
        build_daily(roster, punches, Lookups.read(spark, data_dir), site)
    )
    return store.attendance.read()


def daily_clock_times(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each rostered employee's first accepted entry and last accepted exit per day.

    One row per employee and date. An exit is only reported if there is an entry, but may precede it.
    """
    rostered_days = get_rostered_days(read_input(spark, data_dir, "roster"))
    clocks = aggregate_daily_clocks(read_input(spark, data_dir, "punches"))
    attendance = set_clocks(
        rostered_days.join(hint_sort_merge(clocks), EMPLOYEE_DAY_KEY, "left"), site
    )
    return attendance.select(*EMPLOYEE_DAY_KEY, "clock_in", "clock_out")


def night_aware_clock_times(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return clock times and the duration in minutes, accounting for overnight shifts.

    An exit before the entry belongs to the previous night, so the next morning's exit is used.
    """
    rostered_days = get_rostered_days(read_input(spark, data_dir, "roster"))
    clocks = aggregate_daily_clocks(
        read_input(spark, data_dir, "punches"), overnight=True
    )
    entry_clock = F.col("entry")
    same_day_exit = F.when(F.col("exit") > entry_clock, F.col("exit"))
    next_morning_exit = F.when(
        F.col("next_exit") < site.overnight_exit_before, F.col("next_exit")
    )
    exit_clock = F.coalesce(same_day_exit, next_morning_exit)
    is_overnight = same_day_exit.isNull() & next_morning_exit.isNotNull()
    exit_minute = (
        clock_to_minutes(exit_clock) + is_overnight.cast("int") * MINUTES_PER_DAY
    )
    return rostered_days.join(
        hint_sort_merge(clocks.filter(entry_clock.isNotNull())), EMPLOYEE_DAY_KEY
    ).select(
        *EMPLOYEE_DAY_KEY,
        format_clock(entry_clock).alias("clock_in"),
        format_clock(exit_clock).alias("clock_out"),
        is_overnight.alias("overnight"),
        (exit_minute - clock_to_minutes(entry_clock)).alias("minutes"),
    )


def daily_presence_status(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Classify each roster row as present, absent, off or unexplained, with a reason.

    Returns one row per distinct row of the current roster, with the `absence_code`, `status` and
    `reason` assigned by the rules in `shiftbook.operators.presence`.
    """
    absence_codes = read_code_table(spark, data_dir, "absence_codes")
    attendance = _with_entries(spark, data_dir, site)
    return decide_presence(attendance, absence_codes, site).select(
        *EMPLOYEE_DAY_KEY,
        "cost_centre",
        "work_code",
        "absence_code",
        "status",
        "reason",
    )


def presence_rule_usage(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the rows classified by each presence rule, by month and plant.

    Shows how often presence is only presumed, and how often a rule overrides an absence reported
    in the roster (`overruled`). Rows that match no rule have a null `rule`.
    """
    absence_codes = read_code_table(spark, data_dir, "absence_codes")
    attendance = _with_entries(spark, data_dir, site)
    matched_rule = case_when(
        (rule.when, rule.name) for rule in build_presence_rules(site)
    )
    is_reported_absent = (F.col("absence_code") != NO_ABSENCE) & (
        F.col("listed_status") == ABSENT
    )
    return (
        join_listed(attendance, absence_codes, "absence_code")
        .withColumn("rule", matched_rule)
        .groupBy(month_start(), "plant", "rule")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_reported_absent & (F.col("rule") != "lookup_absence")).alias(
                "overruled"
            ),
        )
    )


def daily_area_and_class(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Assign a reporting area and worker class to each roster row.

    The area is looked up by cost centre, unless the plant has its own area or the employee was on
    union duty that day.
    """
    areas = read_code_table(spark, data_dir, "areas")
    attendance = _with_entries(spark, data_dir, site)
    return classify_worker(
        assign_area(attendance, areas, is_on_union_duty(), site)
    ).select(
        *EMPLOYEE_DAY_KEY, "cost_centre", "plant", "area", "area_code", "worker_class"
    )


def daily_planned_shift(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the planned shift for each roster row, based on a shift swap or the work code.

    A swap takes precedence over the work code and also sets the note and quantity. A null shift
    in the lookup table or the swap stays null.
    """
    planned_shifts = _build_planned_shifts(spark, data_dir, site)
    return planned_shifts.select(
        *EMPLOYEE_DAY_KEY, "work_code", "shift", "shift_note", "swap_quantity"
    )


def delegated_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct production workers delegated to another unit or duty on each day.

    Returns one row per employee and date, even if several delegations match; `unit_count` is the
    number of distinct units in those delegations.
    """
    roster = read_input(spark, data_dir, "roster")
    delegations = read_input(spark, data_dir, "delegations")
    return delegated_employees(
        get_current_roster(roster), delegations, collect_distinct_dates(roster)
    )


def daily_worked_shift(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Infer the worked shift from the clock-in hour and return it with the planned shift.

    Employees who clocked in for a different shift are flagged in `shift_note`.
    """
    planned_shifts = _build_planned_shifts(spark, data_dir, site).withColumn(
        "planned_shift", F.col("shift")
    )
    return infer_shift(planned_shifts, site).select(
        *EMPLOYEE_DAY_KEY,
        "work_code",
        "planned_shift",
        "entry_hour",
        "shift",
        "shift_note",
    )


def corrected_shift_rule_impact(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the rows whose shift or note would change under the corrected shift rules."""
    shift_assignment = F.struct("shift", "shift_note")
    comparison = (
        _build_planned_shifts(spark, data_dir, site)
        .withColumn("planned", shift_assignment)
        .transform(infer_shift, replace(site, corrected_shift_rules=True))
        .withColumn("corrected", shift_assignment)
        .withColumns(
            {"shift": F.col("planned.shift"), "shift_note": F.col("planned.shift_note")}
        )
        .transform(infer_shift, replace(site, corrected_shift_rules=False))
    )
    return filter_after_rules(
        comparison, shift_assignment != F.col("corrected")
    ).select(
        *EMPLOYEE_DAY_KEY,
        "work_code",
        "entry_hour",
        "shift",
        "shift_note",
        F.col("corrected.shift").alias("corrected_shift"),
        F.col("corrected.shift_note").alias("corrected_note"),
    )


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_clocks(
        filter_by_direction(read_input(spark, data_dir, "punches"), ENTRY)
    )


def _with_entries(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    attendance = init_daily_attendance(
        get_current_roster(read_input(spark, data_dir, "roster")), site
    )
    return attach_clock_in(attach_by_day(attendance, _read_entries(spark, data_dir)))


def _build_planned_shifts(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    roster = read_input(spark, data_dir, "roster")
    delegations = read_input(spark, data_dir, "delegations")
    roster_dates = collect_distinct_dates(roster)
    attendance = join_daily_facts(
        get_current_roster(roster),
        _read_entries(spark, data_dir),
        delegations,
        roster_dates,
        site,
    )
    return plan_shift(
        attach_clock_in(attendance), read_code_table(spark, data_dir, "shift_codes")
    )
