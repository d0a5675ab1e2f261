"""Streaming punch jobs: clock times, on-site status, gate traffic, bursts and missing exits."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.codes import ENTRY, EXIT
from shiftbook.functions.clocks import MINUTES_PER_DAY, epoch_minute_to_timestamp
from shiftbook.operators.clocking import set_clocks
from shiftbook.operators.layout import EMPLOYEE_DAY_TASK_KEY, plan_day_layout
from shiftbook.operators.merging import insert_missing, overwrite_daily_totals
from shiftbook.operators.periods import filter_by_dates, with_adjacent_dates
from shiftbook.operators.punches import (
    aggregate_daily_clocks,
    is_entry,
    is_exit,
    is_usable,
)
from shiftbook.operators.runs import merge_runs
from shiftbook.operators.swipes import (
    MAX_VISIT_MINUTES,
    SWIPES,
    punches_to_swipes,
    find_unmatched_entries,
)
from shiftbook.schemas import DATE, EMPLOYEE_DAY_KEY, INT, LONG, columns
from shiftbook.sources.metadata import collect_distinct_dates
from shiftbook.sources.tables import FlatTable, KeyedTable, PartitionedTable
from shiftbook.streaming.jobs import StreamJob

_DAY_CLOCKS = columns(
    employee_id=LONG,
    work_date=DATE,
    entry=INT,
    entry_file_seq=LONG,
    exit=INT,
    exit_file_seq=LONG,
)
_LATEST_SWIPES = columns(employee_id=LONG, minute=LONG, direction=INT)
_QUARTER_HOURS = columns(work_date=DATE, minute=LONG, entries=LONG, exits=LONG)
_DAY_RUNS = columns(
    employee_id=LONG, direction=INT, work_date=DATE, first=LONG, last=LONG, size=LONG
)


class ClockTimes(StreamJob):
    """Daily clock-in and clock-out per employee. The lowest `file_seq` wins, even if it is late."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clocks = PartitionedTable(spark, root, "clocks", _DAY_CLOCKS)

    def prepare(self, punches: DataFrame) -> DataFrame:
        return punches.filter(is_usable())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only a day's two selected punches matter, so unpivot and re-aggregate them with the batch.
        punch_structs = F.array(
            *(
                F.struct(
                    F.col(name).alias("clock"),
                    F.lit(direction).alias("direction"),
                    F.col(f"{name}_file_seq").alias("file_seq"),
                )
                for name, direction in (("entry", ENTRY), ("exit", EXIT))
            )
        )
        stored_punches = self.clocks.read(collect_distinct_dates(batch_df)).select(
            *EMPLOYEE_DAY_KEY, F.inline(punch_structs)
        )
        self.clocks.replace(
            aggregate_daily_clocks(stored_punches.unionByName(batch_df))
        )

    def result(self) -> DataFrame:
        return set_clocks(self.clocks.read()).select(
            *EMPLOYEE_DAY_KEY,
            "clock_in",
            "clock_out",
            "entry_file_seq",
            "exit_file_seq",
        )


class OnSiteBoard(StreamJob):
    """On-site status from each employee's latest punch, as of the latest event time overall."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.latest = KeyedTable(
            spark, root, "latest_swipes", _LATEST_SWIPES, "employee_id"
        )

    def prepare(self, punches: DataFrame) -> DataFrame:
        entry_last_sort_key = F.col("minute") * 2 + is_entry().cast("int")
        return (
            punches_to_swipes(punches)
            .groupBy("employee_id")
            .agg(
                F.max("minute").alias("minute"),
                F.max_by("direction", entry_last_sort_key).alias("direction"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        latest_swipes = self.latest.read()
        age_minutes = latest_swipes.agg(F.max("minute")).scalar() - F.col("minute")
        return latest_swipes.select(
            "employee_id",
            epoch_minute_to_timestamp(F.col("minute")).alias("last_time"),
            F.col("direction").alias("last_direction"),
            (is_entry() & (age_minutes <= MAX_VISIT_MINUTES)).alias("on_site"),
        )


class SwipeJob(StreamJob):
    """Base class for jobs that store deduplicated swipes and recompute each batch's dates."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.swipes = PartitionedTable(spark, root, "swipes", SWIPES)

    def prepare(self, punches: DataFrame) -> DataFrame:
        return punches_to_swipes(punches)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if dates := insert_missing(self.swipes, batch_df):
            self.restate(dates)

    @abstractmethod
    def restate(self, dates: Sequence[date]) -> None:
        """Recompute the job's output table from the stored swipes for the given dates."""


class GateTraffic(SwipeJob):
    """Entry and exit counts over a one-hour window that slides every 15 minutes."""

    window_minutes = 60
    step_minutes = 15

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.steps = FlatTable(spark, root, "quarter_hours", _QUARTER_HOURS)

    def restate(self, dates: Sequence[date]) -> None:
        bucket_start = F.col("minute") - F.pmod("minute", F.lit(self.step_minutes))
        counts = (
            self.swipes.read(dates)
            .groupBy("work_date", bucket_start.alias("minute"))
            .agg(
                F.count_if(is_entry()).alias("entries"),
                F.count_if(is_exit()).alias("exits"),
            )
        )
        overwrite_daily_totals(self.steps, counts, dates)

    def result(self) -> DataFrame:
        durations = f"{self.window_minutes} minutes", f"{self.step_minutes} minutes"
        return (
            self.steps.read()
            .withColumn("moment", epoch_minute_to_timestamp(F.col("minute")))
            .groupBy(F.window("moment", *durations))
            .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
            .select("window.*", "entries", "exits")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )


class RepeatSwipes(SwipeJob):
    """Bursts of swipes by one badge in one direction, indicating a faulty reader or badge passback.

    Runs are stored per date. Only the few near midnight can span dates, and those are merged on
    read.
    """

    longest_gap = 5

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.runs = PartitionedTable(spark, root, "runs", _DAY_RUNS)
        minutes_per_day = F.lit(MINUTES_PER_DAY)
        self._near_midnight = (F.pmod("first", minutes_per_day) < self.longest_gap) | (
            F.pmod("last", minutes_per_day) >= MINUTES_PER_DAY - self.longest_gap
        )

    def restate(self, dates: Sequence[date]) -> None:
        swipes = self.swipes.read(dates)
        partitioned_swipes = plan_day_layout(swipes).place(swipes)
        single_swipe_runs = partitioned_swipes.withColumns(
            {"first": F.col("minute"), "last": F.col("minute"), "size": F.lit(1)}
        )
        runs = merge_runs(
            single_swipe_runs, [*EMPLOYEE_DAY_TASK_KEY, "direction"], self.longest_gap
        )
        self.runs.replace(
            runs.filter((F.col("size") > 1) | self._near_midnight), arranged=True
        )

    def result(self) -> DataFrame:
        runs = self.runs.read().drop("work_date")
        group_key = ["employee_id", "direction"]
        merged_runs = merge_runs(
            runs.filter(self._near_midnight), group_key, self.longest_gap
        )
        bursts = (
            runs.filter(~self._near_midnight)
            .unionByName(merged_runs)
            .filter("size > 1")
        )
        return bursts.select(
            *group_key,
            epoch_minute_to_timestamp(F.col("first")).alias("started_at"),
            epoch_minute_to_timestamp(F.col("last")).alias("ended_at"),
            F.col("size").alias("swipes"),
        )


class MissingExits(SwipeJob):
    """Alerts for entries with no matching exit within 16 hours, retracted if the exit arrives late.

    The current time is the latest event time overall, so a stalled feed raises no false alerts.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.alerts = PartitionedTable(spark, root, "alerts", SWIPES)

    def restate(self, dates: Sequence[date]) -> None:
        stored_dates = self.swipes.partitions()
        # Also recheck the previous latest date, since its entries may have become overdue.
        previous_latest = sorted(stored_dates.difference(dates))[-1:]
        affected_dates = with_adjacent_dates([*dates, *previous_latest], -1)
        latest_minute = (
            self.swipes.read([max(stored_dates)]).agg(F.max("minute")).scalar()
        )
        unmatched_entries = find_unmatched_entries(
            self.swipes.read(with_adjacent_dates(affected_dates, +1))
        )
        overdue_entries = unmatched_entries.filter(
            F.col("minute") + MAX_VISIT_MINUTES <= latest_minute
        )
        self.alerts.replace(
            filter_by_dates(overdue_entries, affected_dates), covering=affected_dates
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "employee_id",
            epoch_minute_to_timestamp(F.col("minute")).alias("entered_at"),
            epoch_minute_to_timestamp(F.col("minute") + MAX_VISIT_MINUTES).alias(
                "due_at"
            ),
        )
