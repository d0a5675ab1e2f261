"""Derive arrival times and stay intervals from the clock strings in attendance rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.clocks import (
    MINUTES_PER_DAY,
    parse_clock_digits,
    clock_to_minutes,
    is_parsable_clock,
)


def with_arrival(attendance: DataFrame) -> DataFrame:
    """Keep rows with a parsable `clock_in` and add it as `came`, in minutes after midnight."""
    return _with_minutes(attendance, "clock_in", "came")


def with_stay(attendance: DataFrame) -> DataFrame:
    """Keep rows where both clock times parse, and add `came`, `went` and the duration `minutes`.

    An exit earlier than the entry is treated as the next day, so `went` can exceed 1440.
    """
    parsed = _with_minutes(with_arrival(attendance), "clock_out", "went")
    duration = stay_minutes(F.col("came"), F.col("went"))
    return parsed.withColumns({"minutes": duration, "went": F.col("came") + duration})


def stay_minutes(entry_minute: Column, exit_minute: Column) -> Column:
    """Return the minutes between two times of day, wrapping around midnight."""
    return F.pmod(exit_minute - entry_minute, F.lit(MINUTES_PER_DAY))


def minutes_within(start_hour: int, end_hour: int) -> Column:
    """Return the minutes of a stay that overlap a daily time range, such as 22:00 to 06:00."""
    range_minutes = (end_hour - start_hour) % 24 * 60
    range_starts = [
        start_hour * 60 + day_offset * MINUTES_PER_DAY for day_offset in (-1, 0, 1)
    ]
    overlaps = (
        F.least("went", F.lit(range_start + range_minutes))
        - F.greatest("came", F.lit(range_start))
        for range_start in range_starts
    )
    return sum(F.greatest(overlap, F.lit(0)) for overlap in overlaps)


def compute_occupancy_steps(
    stays: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Compute the distinct employee count (`people`) per location as a step function of time.

    Each step starts at `minute` of `calendar_date`, and `lasts` is the time until the next step.
    Stays become +1 and -1 events that are pre-aggregated map-side, so the running total covers at
    most 1,441 rows per window partition regardless of the location's size.
    """
    partition_cols = [*location_cols, "calendar_date"]
    events = F.array(
        F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")),
    )
    window = Window.partitionBy(*partition_cols).orderBy("minute")
    return (
        _trim_overlaps(_split_at_midnight(stays), [*partition_cols, "employee_id"])
        .select(*partition_cols, F.inline(events))
        .groupBy(*partition_cols, "minute")
        .agg(F.sum("change").alias("change"))
        .select(
            *partition_cols,
            "minute",
            F.sum("change").over(window).alias("people"),
            (F.lead("minute").over(window) - F.col("minute")).alias("lasts"),
        )
    )


def _with_minutes(df: DataFrame, clock_col: str, output_col: str) -> DataFrame:
    clock_text = F.col(clock_col)
    return df.filter(is_parsable_clock(clock_text)).withColumn(
        output_col, clock_to_minutes(parse_clock_digits(clock_text))
    )


def _split_at_midnight(stays: DataFrame) -> DataFrame:
    day_offsets = F.when(F.col("went") > MINUTES_PER_DAY, F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    day_start = F.col("day") * MINUTES_PER_DAY
    return stays.withColumn("day", F.explode(day_offsets)).withColumns(
        {
            "calendar_date": F.date_add("work_date", "day"),
            "start": F.greatest(F.col("came") - day_start, F.lit(0)),
            "end": F.least(F.col("went") - day_start, F.lit(MINUTES_PER_DAY)),
        }
    )


def _trim_overlaps(intervals: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("start", F.greatest("start", F.max("end").over(preceding_window)))
        .filter(F.col("start") < F.col("end"))
    )
