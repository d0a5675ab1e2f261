"""Predict the probability that an employee is absent the next day.

Absences occur in spells whose length depends on their cause, so the model uses the historical rate
for days with the same features (the `situation` column). Features form a hierarchy of increasingly
specific groups. Each group's rate is shrunk towards its parent's, so rare or unseen combinations
fall back to a coarser estimate. Training is a single deterministic aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.choices import case_when
from shiftbook.models.holdout import Holdout
from shiftbook.operators.absences import calendar_day_window, build_employee_days
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.sources.inputs import read_input

# Prior strength: the parent group's rate has the weight of this many observed days.
PRIOR_DAYS = 30

_FEATURES = (
    "last_day",
    "weekday",
    "cause",
    "off_a_week_ago",
    "days_away",
    "absent_before",
)


def predict_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's daily absence probability and actual outcome for the last 14 days.

    Rates are fitted on earlier dates, and each day's features use only prior history.
    """
    attendance = read_input(spark, data_dir, "stored_attendance")
    is_training = Holdout.of(attendance).is_training()
    features_df = build_absence_features(build_employee_days(attendance))
    predictions = features_df.filter(~is_training).join(
        estimate_absence_rates(features_df, is_training), "situation"
    )
    return predictions.select(*EMPLOYEE_DAY_KEY, "absent", "probability")


def build_absence_features(employee_days: DataFrame) -> DataFrame:
    """Build the `situation` features for each `build_employee_days` row, as of the previous day."""
    employee_window = calendar_day_window("employee_id")
    history_window = employee_window.rowsBetween(Window.unboundedPreceding, -1)
    is_absent = F.col("absent")
    day_status = case_when(
        (F.col(status), status) for status in ("absent", "present", "off")
    )
    # Days off neither end nor extend an absence spell, so forward-fill the cause across them.
    cause = F.when(is_absent, F.col("code").cast("string")).when(~F.col("off"), "none")
    last_worked_date = F.max(
        F.when(~is_absent & ~F.col("off"), F.col("work_date"))
    ).over(history_window)
    days_away = F.datediff("work_date", last_worked_date)
    prior_absences = F.count_if(is_absent).over(employee_window.rangeBetween(-35, -8))
    feature_exprs = {
        "last_day": F.lag(day_status).over(employee_window),
        "weekday": F.weekday("work_date"),
        "cause": F.last(cause, ignorenulls=True).over(history_window),
        "off_a_week_ago": F.bool_or("off").over(employee_window.rangeBetween(-7, -7)),
        "days_away": F.floor(F.log2(days_away)),
        "absent_before": F.least(F.ceil(prior_absences / 4), F.lit(2)),
    }
    feature_struct = F.struct(*(feature_exprs[name].alias(name) for name in _FEATURES))
    return employee_days.select(
        *EMPLOYEE_DAY_KEY, "absent", feature_struct.alias("situation")
    )


def estimate_absence_rates(features_df: DataFrame, is_training: Column) -> DataFrame:
    """Estimate the absence `probability` of each `situation` in the data from training rows only.

    The windows run over one row per feature combination, which is at most a few thousand rows per
    absence code.
    """
    group_counts = features_df.groupBy("situation").agg(
        F.count_if(is_training).alias("seen"),
        F.count_if(is_training & F.col("absent")).alias("absences"),
    )
    global_window = Window.partitionBy()
    rate = (F.sum("absences").over(global_window) + 1) / (
        F.sum("seen").over(global_window) + 2
    )
    for depth in range(1, len(_FEATURES) + 1):
        group_window = Window.partitionBy(
            *(f"situation.{name}" for name in _FEATURES[:depth])
        )
        n_absences = F.sum("absences").over(group_window)
        n_days = F.sum("seen").over(group_window)
        rate = (n_absences + rate * PRIOR_DAYS) / (n_days + PRIOR_DAYS)
    return group_counts.select("situation", rate.alias("probability"))
