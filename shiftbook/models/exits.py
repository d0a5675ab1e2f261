"""Imputation of time on site for days with no recorded exit.

Employees leave when their shift ends, so arrival time predicts the typical duration. A per-employee
offset is added to it. Both effects are medians, which minimise absolute error and are robust to
occasional half days. Durations are whole minutes, which keeps the median's aggregation state small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.clocks import MINUTES_PER_DAY, clock_to_minutes, read_clock
from shiftbook.models.holdout import Holdout
from shiftbook.operators.stays import stay_minutes, with_arrival
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.sources.inputs import read_input

SLOT_MINUTES = 5
MIN_STAYS_PER_SLOT = 10
DEFAULT_STAY_MINUTES = 480


def estimate_missing_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on site for days with an entry but no exit.

    The last 14 days are also estimated, from earlier days only, to evaluate accuracy.
    """
    attendance = read_input(spark, data_dir, "stored_attendance")
    is_training = Holdout.of(attendance).is_training()
    duration = stay_minutes(
        F.col("came"), clock_to_minutes(read_clock(F.col("clock_out")))
    )
    employee_days = (
        with_arrival(attendance)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.min("came").alias("came"), F.max(duration).alias("actual_minutes"))
    )
    return (
        estimate_stays(employee_days, is_training)
        .filter(~is_training | F.col("actual_minutes").isNull())
        .select(*EMPLOYEE_DAY_KEY, "actual_minutes", "estimated_minutes")
    )


def estimate_stays(employee_days: DataFrame, is_training: Column) -> DataFrame:
    """Add `estimated_minutes` to employee-days that have `came` and a nullable `actual_minutes`."""
    training_minutes = F.when(is_training, F.col("actual_minutes"))
    binned = employee_days.withColumn("slot", F.floor(F.col("came") / SLOT_MINUTES))
    # Slots with too few samples fall back to the weighted median over all 288 slots.
    global_median = F.percentile("median", 0.5, F.col("stays")).over(
        Window.partitionBy()
    )
    slot_median = F.when(F.col("stays") >= MIN_STAYS_PER_SLOT, F.col("median"))
    slot_baselines = (
        binned.groupBy("slot")
        .agg(
            F.median(training_minutes).alias("median"),
            F.count(training_minutes).alias("stays"),
        )
        .select(
            "slot",
            F.coalesce(slot_median, global_median, F.lit(DEFAULT_STAY_MINUTES)).alias(
                "usual"
            ),
        )
    )
    employee_offset = F.median(training_minutes - F.col("usual")).over(
        Window.partitionBy("employee_id")
    )
    estimate = F.col("usual") + F.coalesce(employee_offset, F.lit(0))
    clamped = F.least(F.greatest(estimate, F.lit(0)), F.lit(MINUTES_PER_DAY))
    return binned.join(F.broadcast(slot_baselines), "slot").withColumn(
        "estimated_minutes", clamped
    )
