"""Attendance clock-in and clock-out times, derived from the `aggregate_daily_clocks` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.clocks import format_clock
from shiftbook.operators.rules import Rule, apply_rules
from shiftbook.settings import DEFAULT_SITE, Site


def set_clocks(rows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Set `clock_in` and `clock_out`, falling back to `next_exit` if that column is present."""
    with_clocks = attach_clock_out(attach_clock_in(rows), site.require_out_after_in)
    return apply_rules(
        with_clocks, [overnight_out_live(site)] if "next_exit" in rows.columns else []
    )


def filter_relevant_clocks(clocks: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Drop days with no entry and null out late next-day exits, as `set_clocks` ignores both."""
    is_early_exit = F.col("next_exit") < site.overnight_exit_before
    next_exit_columns = [
        name for name in ("next_exit", "next_exit_file_seq") if name in clocks.columns
    ]
    with_entry = clocks.filter(F.col("entry").isNotNull())
    return with_entry.withColumns(
        {name: F.when(is_early_exit, F.col(name)) for name in next_exit_columns}
    )


def attach_clock_in(rows: DataFrame) -> DataFrame:
    return rows.withColumn("clock_in", format_clock(F.col("entry")))


def attach_clock_out(rows: DataFrame, require_out_after_in: bool = False) -> DataFrame:
    """Set `clock_out` from the exit, only on days with an entry.

    By default the exit may precede the entry, so an employee on consecutive night shifts gets the
    exit of the previous night's shift.
    """
    entry_time = F.col("entry")
    exit_time = F.col("exit")
    is_valid_exit = (
        exit_time > entry_time if require_out_after_in else entry_time.isNotNull()
    )
    return rows.withColumn("clock_out", F.when(is_valid_exit, format_clock(exit_time)))


def is_missing_clock_out() -> Column:
    return F.col("clock_in").isNotNull() & F.col("clock_out").isNull()


def overnight_out_live(site: Site) -> Rule:
    """Build a rule that fills a missing clock-out from an eligible `next_exit`, for any shift."""
    return overnight_exit("overnight_out_live", F.col("next_exit"), site)


def overnight_exit(name: str, next_exit: Column, site: Site) -> Rule:
    """Build a rule that fills a missing clock-out with `next_exit` if before the site's limit."""
    is_early_exit = next_exit < site.overnight_exit_before
    return Rule(
        name,
        is_missing_clock_out() & is_early_exit,
        {"clock_out": format_clock(next_exit)},
    )
