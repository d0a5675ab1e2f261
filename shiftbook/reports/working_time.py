"""Working-time reports: payroll timesheets, punctuality and statutory limit checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import (
    ABSENT,
    DAY_OFF,
    PRESENT,
    PRODUCTION_WORKERS,
    SHIFT_START_HOUR,
    SHIFTS,
)
from shiftbook.functions.choices import case_when, recode
from shiftbook.functions.clocks import (
    MINUTES_PER_DAY,
    clock_to_minutes,
    epoch_minute,
    epoch_minute_to_timestamp,
    signed_minute_diff,
    read_clock,
)
from shiftbook.functions.dates import day_bitmask, month_start
from shiftbook.operators.absences import calendar_day_window, has_status
from shiftbook.operators.runs import merge_runs
from shiftbook.operators.stays import (
    minutes_within,
    stay_minutes,
    with_arrival,
    with_stay,
)
from shiftbook.operators.swipes import pair_visits, punches_to_swipes
from shiftbook.schemas import DATE, EMPLOYEE_DAY_KEY, LONG, columns
from shiftbook.sources.inputs import read_input
from shiftbook.sources.scratch import new_scratch_path
from shiftbook.sources.tables import PartitionedTable

NIGHT_HOURS = (22, 6)
STANDARD_DAY_MINUTES = 8 * 60
DAILY_REST_MINUTES = 11 * 60
WEEKLY_REST_MINUTES = 35 * 60
WEEKLY_LIMIT_MINUTES = 48 * 60

TIMESHEETS = columns(
    employee_id=LONG,
    month_start=DATE,
    present_days=LONG,
    absent_days=LONG,
    stays=LONG,
    worked_minutes=LONG,
    night_minutes=LONG,
    overtime_minutes=LONG,
    untimed_days=LONG,
)


def build_timesheets(attendance: DataFrame) -> DataFrame:
    """Aggregate days and minutes by employee and month, counting each stay in its start month."""
    daily_stays = (
        attendance.groupBy(
            *EMPLOYEE_DAY_KEY,
            clock_to_minutes(read_clock(F.col("clock_in"))).alias("came"),
            clock_to_minutes(read_clock(F.col("clock_out"))).alias("went"),
        )
        .agg(
            F.bool_or(has_status(PRESENT)).alias("present"),
            F.bool_or(has_status(ABSENT)).alias("absent"),
        )
        .withColumn("minutes", stay_minutes(F.col("came"), F.col("went")))
        .withColumn("went", F.col("came") + F.col("minutes"))
    )
    is_timed = F.col("minutes").isNotNull()
    present_mask = day_bitmask(F.col("present"))
    overtime = F.greatest(F.col("minutes") - STANDARD_DAY_MINUTES, F.lit(0))

    def sum_minutes(minutes: Column) -> Column:
        return F.sum(F.when(is_timed, minutes).otherwise(0))

    def count_days(mask: Column) -> Column:
        return F.bit_count(mask).cast("long")

    return daily_stays.groupBy("employee_id", month_start()).agg(
        count_days(present_mask).alias("present_days"),
        count_days(day_bitmask(F.col("absent"))).alias("absent_days"),
        F.count_if(is_timed).alias("stays"),
        sum_minutes(F.col("minutes")).alias("worked_minutes"),
        sum_minutes(minutes_within(*NIGHT_HOURS)).alias("night_minutes"),
        sum_minutes(overtime).alias("overtime_minutes"),
        count_days(present_mask.bitwiseAND(F.bitwise_not(day_bitmask(is_timed)))).alias(
            "untimed_days"
        ),
    )


def monthly_timesheet(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export each employee's monthly days, minutes, night minutes and overtime for payroll.

    Night hours are 22:00 to 06:00. Overtime is the part of a stay that exceeds eight hours.
    `untimed_days` counts days marked present without a valid clock-in and clock-out pair.

    Overwrites the partitions under `export_dir` for the months in the input, then reads back and
    returns the whole export.
    """
    timesheets = build_timesheets(read_input(spark, data_dir, "stored_attendance"))
    root = export_dir or new_scratch_path(spark, "payroll")
    export_table = PartitionedTable(
        spark, root, "timesheets", TIMESHEETS, ["month_start"]
    )
    export_table.replace(timesheets)
    return export_table.read()


def monthly_attendance_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's monthly attendance card, with one symbol per calendar day.

    A digit is the shift worked, `O` is any other presence, `N` is an absence, `W` is a day off,
    `?` is an unexplained day, and `-` is a day with no attendance record.
    """
    symbols = {
        str(shift): has_status(PRESENT) & (F.col("shift") == shift) for shift in SHIFTS
    }
    symbols |= {status: has_status(status) for status in (PRESENT, ABSENT, DAY_OFF)}
    symbols["?"] = F.lit(True)

    def get_day_symbol(day: Column) -> Column:
        return case_when(
            (F.getbit(f"`{sym}`", day) == 1, sym) for sym in symbols
        ).otherwise("-")

    day_indexes = F.sequence(F.lit(0), F.dayofmonth(F.last_day("month_start")) - 1)
    return (
        read_input(spark, data_dir, "stored_attendance")
        .groupBy("employee_id", month_start())
        .agg(*(day_bitmask(condition).alias(sym) for sym, condition in symbols.items()))
        .select(
            "employee_id",
            "month_start",
            F.array_join(F.transform(day_indexes, get_day_symbol), "").alias("card"),
            F.bit_count("`?`").alias("listed_days"),
        )
    )


def punctuality_by_cost_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much production workers are late for their shift.

    The offset is the number of minutes from shift start to clock-in, negative for early arrivals.

    The exact median uses bounded memory: offsets are whole minutes, so its aggregation state is a
    histogram of at most 1,440 values, regardless of cost centre size.
    """
    shift_attendance = read_input(spark, data_dir, "stored_attendance").filter(
        F.col("worker_type").isin(*PRODUCTION_WORKERS) & F.col("shift").isin(*SHIFTS)
    )
    offset = signed_minute_diff(
        F.col("came"), recode(F.col("shift"), SHIFT_START_HOUR) * 60
    )
    return (
        with_arrival(shift_attendance)
        .select(*EMPLOYEE_DAY_KEY, "cost_centre", "shift", offset.alias("offset"))
        .distinct()
        .groupBy(month_start(), "cost_centre", "shift")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(F.col("offset") > 0).alias("late_arrivals"),
            F.sum(F.greatest("offset", F.lit(0))).alias("late_minutes"),
            F.median("offset").alias("median_offset"),
        )
    )


def pair_entries_with_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each raw entry with the following exit, even across midnight, preserving breaks.

    Returns one row per distinct entry. The outcome is 'paired' if the employee's next swipe is an
    exit within 16 hours, 'entered_again' if it is an entry within 16 hours, and 'open' otherwise.
    """
    visits = pair_visits(
        punches_to_swipes(read_input(spark, data_dir, "punches")).distinct()
    )
    return visits.select(
        "employee_id",
        epoch_minute_to_timestamp(F.col("minute")).alias("entered_at"),
        "outcome",
        epoch_minute_to_timestamp(F.col("exit_minute")).alias("left_at"),
        (F.col("exit_minute") - F.col("minute")).cast("int").alias("minutes"),
    )


def short_rest_periods(
    spark: SparkSession, data_dir: str, min_rest_minutes: int = DAILY_REST_MINUTES
) -> DataFrame:
    """Find duty periods preceded by less than the minimum rest.

    A duty period spans an employee's stays on one work date. The minimum defaults to the 11-hour
    daily rest. `rest_minutes` is negative when duty periods overlap.
    """
    previous_end = F.lag("ended").over(
        Window.partitionBy("employee_id").orderBy("work_date")
    )
    return (
        get_duty_periods(with_stay(read_input(spark, data_dir, "stored_attendance")))
        .select(
            *EMPLOYEE_DAY_KEY,
            epoch_minute_to_timestamp(F.col("started")).alias("started_at"),
            epoch_minute_to_timestamp(previous_end).alias("previous_ended_at"),
            (F.col("started") - previous_end).alias("rest_minutes"),
        )
        .filter(F.col("rest_minutes") < min_rest_minutes)
        .withColumn("rest_minutes", F.col("rest_minutes").cast("int"))
    )


def weekly_hours_breaches(
    spark: SparkSession, data_dir: str, limit_minutes: int = WEEKLY_LIMIT_MINUTES
) -> DataFrame:
    """Find dates on which an employee's rolling seven-calendar-day hours exceed the limit.

    The limit defaults to 48 hours. Only the longest stay per date counts, to avoid double-counting
    a day stored twice with different clock times.
    """
    window_7d = calendar_day_window("employee_id").rangeBetween(-6, 0)
    return (
        with_stay(read_input(spark, data_dir, "stored_attendance"))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.max("minutes").alias("minutes"))
        .select(
            *EMPLOYEE_DAY_KEY,
            F.sum("minutes").over(window_7d).alias("minutes_7d"),
            F.count("*").over(window_7d).alias("days_7d"),
        )
        .filter(F.col("minutes_7d") > limit_minutes)
    )


def weekly_rest_breaches(
    spark: SparkSession, data_dir: str, min_rest_minutes: int = WEEKLY_REST_MINUTES
) -> DataFrame:
    """Find runs of duty periods that span more than a week without an uninterrupted weekly rest.

    Returns one row per run. A gap of at least `min_rest_minutes` (default 35 hours) ends a run. Any
    valid clock-in interrupts a rest; a stay with no clock-out is assumed to last a standard day.
    """
    arrivals = with_arrival(read_input(spark, data_dir, "stored_attendance"))
    duration = stay_minutes(
        F.col("came"), clock_to_minutes(read_clock(F.col("clock_out")))
    )
    default_duration = F.lit(STANDARD_DAY_MINUTES)
    stays = arrivals.withColumn(
        "went", F.col("came") + F.coalesce(duration, default_duration)
    )
    runs = get_duty_periods(stays).selectExpr(
        "employee_id", "started AS first", "ended AS last", "1 AS size"
    )
    return (
        merge_runs(runs, ["employee_id"], longest_gap=min_rest_minutes - 1)
        .filter(F.col("last") - F.col("first") > 7 * MINUTES_PER_DAY)
        .select(
            "employee_id",
            epoch_minute_to_timestamp(F.col("first")).alias("started_at"),
            epoch_minute_to_timestamp(F.col("last")).alias("ended_at"),
            F.col("size").alias("duties"),
        )
    )


def get_duty_periods(stays: DataFrame) -> DataFrame:
    """Return the earliest start and latest end per employee and work date, in epoch minutes."""
    work_date = F.col("work_date")
    return stays.groupBy(*EMPLOYEE_DAY_KEY).agg(
        epoch_minute(work_date, F.min("came")).alias("started"),
        epoch_minute(work_date, F.max("went")).alias("ended"),
    )
