"""The time-based train/test split used to evaluate every predictive model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.sources.metadata import collect_distinct_dates

TEST_DAYS = 14


@dataclass(frozen=True)
class Holdout:
    """A split that tests on a table's last calendar days and trains on its earlier stored dates."""

    training_days: Sequence[date]
    test_days: Sequence[date]

    @classmethod
    def of(cls, attendance: DataFrame, test_day_count: int = TEST_DAYS) -> Holdout:
        stored_days = collect_distinct_dates(attendance)
        last_day = max(stored_days, default=date.max)
        test_days = [
            last_day - timedelta(offset) for offset in reversed(range(test_day_count))
        ]
        return cls([day for day in stored_days if day < test_days[0]], test_days)

    def is_training(self) -> Column:
        return F.col("work_date") < self.test_days[0]
