"""Daily headcount forecasts by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import PRESENT
from shiftbook.models.holdout import Holdout
from shiftbook.sources.inputs import read_input

# Percentile weights must be integers, so the latest date gets a large weight and the minimum is 1.
_FULL_WEIGHT = 1_000_000


def forecast_present_headcount(
    spark: SparkSession, data_dir: str, half_life_days: float = 28
) -> DataFrame:
    """Forecast each area's headcount for the last 14 days from earlier dates, alongside actuals.

    The forecast is the area's weighted median for that weekday over all training dates, with
    weights halving every `half_life_days`. Weekly seasonality accounts for nearly all the signal,
    and the median is robust to public holidays.
    """
    attendance = read_input(spark, data_dir, "stored_attendance")
    holdout = Holdout.of(attendance)
    headcounts = (
        attendance.filter(F.col("status") == PRESENT)
        .groupBy("area", "work_date")
        .agg(F.count_distinct("employee_id").alias("present"))
    )
    age_days = F.datediff(F.lit(holdout.test_days[0]), "work_date")
    weight = F.greatest(
        F.ceil(_FULL_WEIGHT * 0.5 ** (age_days / half_life_days)), F.lit(1)
    )
    weighted_median = F.percentile(
        F.when(holdout.is_training(), F.col("present")), 0.5, weight
    )
    forecast = F.coalesce(
        weighted_median.over(Window.partitionBy("area", F.weekday("work_date"))),
        weighted_median.over(Window.partitionBy("area")),
    )
    return (
        attendance.filter(holdout.is_training() & F.col("area").isNotNull())
        .select("area")
        .distinct()
        .withColumn(
            "work_date", F.explode(F.lit([*holdout.training_days, *holdout.test_days]))
        )
        .join(headcounts, ["area", "work_date"], "left")
        .fillna({"present": 0})
        .withColumn("forecast", forecast)
        .filter(~holdout.is_training())
    )
