"""Joins between large tables that both scale with headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.layout import EMPLOYEE_DAY_TASK_KEY, TASK_COLUMN, DayLayout
from shiftbook.schemas import EMPLOYEE_DAY_KEY


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join on one of two large inputs, so that neither is broadcast.

    Spark estimates sizes from compressed files and doesn't account for exploded rows, so it can
    badly underestimate large inputs. Most are already partitioned by the join key.
    """
    return rows.hint("merge")


def attach_by_day(
    rows: DataFrame,
    facts: DataFrame,
    *more_facts: DataFrame,
    layout: DayLayout | None = None,
) -> DataFrame:
    """Left-join fact tables on employee and date. Each must be unique on that key.

    Skewed keys are split across tasks. Spark applies skew join optimization only if both inputs
    come directly from a shuffle. The narrow fact tables are therefore joined first, and a no-op
    expression on the join key hides their partitioning from the optimizer, which forces a new
    shuffle.

    If `rows` is already partitioned by `layout`, only the fact tables are shuffled. All rows for
    one employee and date then stream through a single task.
    """
    if layout:
        for fact_df in (facts, *more_facts):
            rows = rows.join(
                hint_sort_merge(layout.place(fact_df.filter(layout.covers()))),
                EMPLOYEE_DAY_TASK_KEY,
                "left",
            )
        return rows.drop(TASK_COLUMN)
    for other_facts in more_facts:
        facts = facts.join(other_facts, EMPLOYEE_DAY_KEY, "full")
    rekeyed_facts = facts.withColumn("work_date", F.date_add("work_date", 0))
    return rows.join(hint_sort_merge(rekeyed_facts), EMPLOYEE_DAY_KEY, "left")
