"""Shift swaps and loans to other units, with manually entered validity periods."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.codes import DIRECT_WORKER, SWAP_KIND, UNIT_MOVE_KINDS
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.layout import EMPLOYEE_DAY_TASK_KEY
from shiftbook.schemas import EMPLOYEE_DAY_KEY


def has_kind(*kinds: str) -> Column:
    """Return whether `kind` is in `kinds`, ignoring case and trailing spaces; null if it's null."""
    return F.col("kind").rlike(rf"(?i)^(?:{'|'.join(kinds)}) *\z")


def is_swap() -> Column:
    return has_kind(SWAP_KIND)


def is_transfer() -> Column:
    """Return whether a delegation is not a swap and has both `unit` and `previous_unit` set."""
    return ~is_swap() & F.col("unit").isNotNull() & F.col("previous_unit").isNotNull()


def changes_unit() -> Column:
    return F.col("unit") != F.col("previous_unit")


def is_loan() -> Column:
    """Return whether a delegation moves an employee to another unit or another duty in theirs."""
    return is_transfer() & (changes_unit() | ~has_kind(*UNIT_MOVE_KINDS))


def filter_valid_periods(delegations: DataFrame) -> DataFrame:
    """Keep delegations that have an employee and non-null, correctly ordered period bounds."""
    is_valid_period = F.col("valid_from") <= F.col("valid_to")
    return delegations.filter(F.col("employee_id").isNotNull() & is_valid_period)


def explode_active_days(delegations: DataFrame, days: Iterable[date]) -> DataFrame:
    """Explode each delegation into one row per `work_date` in `days` on which it is active.

    This turns the range join into an equi-join on employee and date, so a skewed employee's
    delegations are spread across dates and pre-aggregated before any shuffle. Periods are first
    clipped to the ranges of consecutive `days`, so one that ends in 2099 generates no extra rows.
    """
    date_ranges = F.lit(_consecutive_date_ranges(days)).cast("array<array<date>>")
    date_range = F.col("run")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    overlapping = F.filter(
        date_ranges, lambda bounds: (bounds[0] <= valid_to) & (bounds[1] >= valid_from)
    )
    start = F.greatest(valid_from, date_range[0])
    end = F.least(valid_to, date_range[1])
    return (
        filter_valid_periods(delegations)
        .withColumn("run", F.explode(overlapping))
        .withColumn("work_date", F.explode(F.sequence(start, end)))
        .drop("run")
    )


def build_delegation_days(delegations: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the active `swap` and `on_loan` flag for each employee-day with a swap or loan.

    If swaps overlap, the one with the latest `valid_from` takes precedence.
    """
    swap_details = F.struct("valid_from", "valid_to", "swap_shift", "quantity")
    flagged = delegations.withColumns(
        {"swap": F.when(is_swap(), swap_details), "on_loan": is_loan()}
    )
    return (
        explode_active_days(flagged.filter(is_swap() | is_loan()), days)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.max("swap").alias("swap"), F.bool_or("on_loan").alias("on_loan"))
    )


def join_direct_issues(employee_days: DataFrame, roster: DataFrame) -> DataFrame:
    """Add `direct_in`: the roster issues that list the employee as a direct worker on that day."""
    file_seqs = F.collect_set("file_seq").alias("direct_in")
    direct_issues = (
        _filter_direct_workers(roster).groupBy(*EMPLOYEE_DAY_KEY).agg(file_seqs)
    )
    return employee_days.join(hint_sort_merge(direct_issues), EMPLOYEE_DAY_KEY, "left")


def mark_direct_issue(partitioned_roster: DataFrame) -> DataFrame:
    """Add `direct_in` to pre-partitioned roster rows, each for its own issue, without a shuffle."""
    issue_window = Window.partitionBy(*EMPLOYEE_DAY_TASK_KEY, "file_seq")
    is_direct = F.bool_or(F.col("worker_type") == DIRECT_WORKER).over(issue_window)
    return partitioned_roster.withColumn(
        "direct_in", F.when(is_direct, F.array("file_seq"))
    )


def keep_direct_loans(rows: DataFrame) -> DataFrame:
    """Restrict loans to direct production workers, listing the roster issues in `delegated_in`."""
    delegated_in = F.when(F.col("on_loan"), F.col("direct_in"))
    return rows.withColumn("delegated_in", delegated_in).drop("on_loan", "direct_in")


def delegated_employees(
    roster: DataFrame, delegations: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the direct production workers on loan each day, with their receiving unit count."""
    return (
        explode_active_days(delegations.filter(is_loan()), days)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.count_distinct("unit").alias("unit_count"))
        .join(
            hint_sort_merge(
                _filter_direct_workers(roster).select(*EMPLOYEE_DAY_KEY).distinct()
            ),
            EMPLOYEE_DAY_KEY,
        )
    )


def _filter_direct_workers(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("worker_type") == DIRECT_WORKER)


def _consecutive_date_ranges(days: Iterable[date]) -> list[list[date]]:
    indexed_days = enumerate(sorted(set(days)))
    groups = groupby(indexed_days, key=lambda item: item[1].toordinal() - item[0])
    spans = ([day for _, day in group] for _, group in groups)
    return [[span[0], span[-1]] for span in spans]
