"""Staffing reports: daily headcount, peak occupancy, assignment history and headcount movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import ABSENT, DAY_OFF, PRESENT
from shiftbook.functions.clocks import format_minutes
from shiftbook.operators.absences import has_status
from shiftbook.operators.roster import get_current_roster, build_roster_calendar
from shiftbook.operators.stays import compute_occupancy_steps, with_stay
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.sources.inputs import read_input


def daily_area_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees who were rostered, present, absent, on a day off or unexplained.

    Returns one row per date, area, shift and worker class, with nulls forming their own group.
    Duplicate rows count once. `presence_rate` is the fraction present, excluding days off.
    """
    group_keys = ["work_date", "area", "shift", "worker_class"]
    expected_count = F.col("rostered") - F.col("day_off")
    return (
        read_input(spark, data_dir, "stored_attendance")
        .select("employee_id", *group_keys, "status")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("rostered"),
            F.count_if(has_status(PRESENT)).alias("present"),
            F.count_if(has_status(ABSENT)).alias("absent"),
            F.count_if(has_status(DAY_OFF)).alias("day_off"),
        )
        .withColumn("unexplained", expected_count - F.col("present") - F.col("absent"))
        .withColumn("presence_rate", F.try_divide("present", expected_count))
    )


def plant_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak occupancy for each plant and date, and the time it was first reached.

    Stays are half-open intervals, and an overnight stay counts on both dates. Overlapping stays
    for the same employee count once. `person_minutes` sums occupancy over the date.
    """
    occupancy_steps = compute_occupancy_steps(
        with_stay(read_input(spark, data_dir, "stored_attendance")), ["plant"]
    )
    peak_minute = F.max_by("minute", F.struct("people", -F.col("minute")))
    return occupancy_steps.groupBy("plant", "calendar_date").agg(
        F.max("people").alias("peak"),
        format_minutes(peak_minute).alias("peak_clock"),
        F.sum(F.col("people") * F.col("lasts")).alias("person_minutes"),
    )


def employee_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each employee's rostered cost centre, plant and worker type.

    A version is valid until the next one starts; gaps in the employee's roster don't close it.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("work_date")
    full_window = employee_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        get_current_roster(read_input(spark, data_dir, "roster"))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.max(F.struct("cost_centre", "plant", "worker_type")).alias("assignment"))
        .select(
            "*",
            F.lag("assignment").over(employee_window).alias("before"),
            F.row_number().over(employee_window).alias("position"),
            (F.count("*").over(full_window) + 1).alias("past_last"),
        )
        .filter(~F.col("assignment").eqNullSafe(F.col("before")))
    )
    next_position = F.coalesce(F.lead("position").over(employee_window), "past_last")
    return version_starts.select(
        "employee_id",
        F.row_number().over(employee_window).alias("version"),
        "assignment.*",
        F.col("work_date").alias("valid_from"),
        F.date_sub(F.lead("work_date").over(employee_window), 1).alias("valid_to"),
        (next_position - F.col("position")).alias("listed_days"),
    )


def headcount_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each plant's change in headcount between consecutive rosters.

    `joiners` weren't on the previous roster and `leavers` aren't on this one; `moved_in` and
    `moved_out` changed plant. Together they reconcile the previous headcount with the new one.
    """
    roster = read_input(spark, data_dir, "roster")
    employee_window = Window.partitionBy("employee_id").orderBy("work_date")

    def classify_movement(
        offset: int, date_column: str, unrostered_label: str, moved_label: str
    ) -> Column:
        is_rostered = (
            F.lead("work_date", offset)
            .over(employee_window)
            .eqNullSafe(F.col(date_column))
        )
        is_same_plant = (
            F.lead("plant", offset).over(employee_window).eqNullSafe(F.col("plant"))
        )
        return F.when(~is_rostered, unrostered_label).when(~is_same_plant, moved_label)

    def build_event(day: Column, kind: Column, in_headcount: bool) -> Column:
        return F.struct(
            day.alias("work_date"),
            kind.alias("kind"),
            F.lit(in_headcount).alias("counted"),
        )

    # Each employee-day emits up to two events for its plant: a headcount event on this roster date
    # and a departure event on the next.
    arrival = F.col("arrival")
    departure = F.col("departure")
    events = F.array(
        build_event(
            F.when(F.col("previous_roster").isNotNull(), F.col("work_date")),
            arrival,
            True,
        ),
        build_event(
            F.when(departure.isNotNull(), F.col("next_roster")), departure, False
        ),
    )
    movement_kinds = ("joiners", "moved_in", "leavers", "moved_out")
    return (
        get_current_roster(roster)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.max("plant").alias("plant"))
        .join(F.broadcast(build_roster_calendar(roster)), "work_date")
        .withColumn(
            "arrival", classify_movement(-1, "previous_roster", "joiners", "moved_in")
        )
        .withColumn(
            "departure", classify_movement(+1, "next_roster", "leavers", "moved_out")
        )
        .select("plant", F.inline(events))
        .filter(F.col("work_date").isNotNull())
        .groupBy("work_date", "plant")
        .agg(
            F.count_if("counted").alias("headcount"),
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in movement_kinds),
        )
    )
