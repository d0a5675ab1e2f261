"""Daily absence status per employee, and spells of consecutive absent days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shiftbook.codes import ABSENT, DAY_OFF, PRESENT
from shiftbook.schemas import EMPLOYEE_DAY_KEY


def has_status(status: str) -> Column:
    """Return whether a row has the given status; false rather than null if its status is null."""
    return F.col("status").eqNullSafe(status)


def calendar_day_window(*partition_columns: str) -> WindowSpec:
    """Return a window ordered by `work_date` whose range frames count calendar days, not rows."""
    return Window.partitionBy(*partition_columns).orderBy(F.unix_date("work_date"))


def build_employee_days(attendance: DataFrame) -> DataFrame:
    """Aggregate by employee and date, flagging whether any row is `absent`, `present` or `off`.

    `code` is the lowest absence code of the absent rows. After this step, a window partitioned by
    employee has at most one row per calendar day.
    """
    return attendance.groupBy(*EMPLOYEE_DAY_KEY).agg(
        F.bool_or(has_status(ABSENT)).alias("absent"),
        F.bool_or(has_status(PRESENT)).alias("present"),
        F.bool_or(has_status(DAY_OFF)).alias("off"),
        F.min(F.when(has_status(ABSENT), F.col("absence_code"))).alias("code"),
    )


def find_absence_spells(attendance: DataFrame) -> DataFrame:
    """Return each run of consecutive absent days, with its first code and return-to-work date."""
    # Gaps and islands: a date plus the count of later absent dates is constant within a spell. In
    # descending order the next present date is a running minimum, so both share one sort.
    descending_window = Window.partitionBy("employee_id").orderBy(F.desc("work_date"))
    later_days = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    spell_columns = {
        "spell": F.unix_date("work_date") + F.count_if("absent").over(later_days),
        "next_present": F.min(F.when(F.col("present"), F.col("work_date"))).over(
            later_days
        ),
    }
    return (
        build_employee_days(attendance.filter(F.col("status").isin(ABSENT, PRESENT)))
        .withColumns(spell_columns)
        .filter("absent")
        .groupBy("employee_id", "spell")
        .agg(
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.min_by("code", "work_date").alias("first_code"),
            F.max_by("next_present", "work_date").alias("returned_on"),
        )
        .drop("spell")
    )
