"""Build attendance from rosters, punches and lookups for any number of days in one query plan.

Punches and delegations are first aggregated to one row per employee and date, then joined to the
roster in a single large join that preserves its row count. All remaining steps are row-wise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.dates import date_parts
from shiftbook.operators.areas import assign_area, classify_worker
from shiftbook.operators.clocking import set_clocks, filter_relevant_clocks
from shiftbook.operators.delegations import (
    build_delegation_days,
    join_direct_issues,
    keep_direct_loans,
    mark_direct_issue,
)
from shiftbook.operators.editions import Edition, edition_days, edition_roster
from shiftbook.operators.joins import attach_by_day
from shiftbook.operators.layout import (
    DayLayout,
    repartition_for_write,
    plan_employee_layout,
)
from shiftbook.operators.lookups import Lookups
from shiftbook.operators.periods import filter_by_dates, with_adjacent_dates
from shiftbook.operators.presence import decide_presence, is_on_union_duty
from shiftbook.operators.punches import aggregate_daily_clocks, clocks_before_cutoff
from shiftbook.operators.roster import get_current_roster, init_daily_attendance
from shiftbook.operators.shifts import infer_shift, plan_shift
from shiftbook.schemas import ATTENDANCE
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.metadata import collect_distinct_dates

# A task holds each roster row in both a hash table and a sort buffer, plus its sorted facts.
_BUILD_WEIGHT = 2


def build_daily(
    roster: DataFrame, punches: DataFrame, lookups: Lookups, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build one attendance row per distinct current roster row, using all same-day punches."""
    days = collect_distinct_dates(roster)
    clocks = aggregate_daily_clocks(filter_by_dates(punches, days))
    joined = join_daily_facts(
        get_current_roster(roster), clocks, lookups.delegations, days, site
    )
    return _apply_site_rules(joined, lookups, site).select(*ATTENDANCE.names)


def build_editions(
    roster: DataFrame,
    punches: DataFrame,
    lookups: Lookups,
    editions: Sequence[Edition],
    site: Site = DEFAULT_SITE,
    overnight: bool = False,
) -> DataFrame:
    """Build the attendance rows of each edition, with its `cutoff`.

    All point-in-time snapshots are computed in a single pass, without replaying files.
    With `overnight`, an entry without an exit uses the next morning's exit. The result is
    partitioned for writing by date.
    """
    days = edition_days(editions)
    relevant_punches = filter_by_dates(
        punches, with_adjacent_dates(days, +1) if overnight else days
    )
    clocks = filter_relevant_clocks(
        aggregate_daily_clocks(relevant_punches, overnight), site
    )
    roster_rows = edition_roster(roster, editions)
    layout = plan_employee_layout(roster_rows, _BUILD_WEIGHT)
    joined = join_daily_facts(
        roster_rows, clocks, lookups.delegations, days, site, layout
    )
    as_of_cutoff = clocks_before_cutoff(joined, F.col("cutoff"))
    attendance = _apply_site_rules(as_of_cutoff, lookups, site).select(
        *ATTENDANCE.names, "cutoff"
    )
    return repartition_for_write(attendance, layout)


def join_daily_facts(
    roster: DataFrame,
    clocks: DataFrame,
    delegations: DataFrame,
    days: Sequence[date],
    site: Site,
    layout: DayLayout | None = None,
) -> DataFrame:
    """Initialise an attendance row per distinct roster row and join its clocks, swap and loans."""
    delegation_days = build_delegation_days(delegations, days)
    if layout:
        base_rows = mark_direct_issue(init_daily_attendance(layout.place(roster), site))
    else:
        base_rows = init_daily_attendance(roster, site)
        delegation_days = join_direct_issues(delegation_days, roster)
    return keep_direct_loans(
        attach_by_day(base_rows, clocks, delegation_days, layout=layout)
    )


def _apply_site_rules(rows: DataFrame, lookups: Lookups, site: Site) -> DataFrame:
    # Presence runs last because it overwrites the roster's absence code, which earlier steps read.
    return (
        rows.transform(set_clocks, site)
        .transform(plan_shift, lookups.shift_codes)
        .transform(infer_shift, site)
        .transform(assign_area, lookups.areas, is_on_union_duty(), site)
        .transform(classify_worker)
        .transform(decide_presence, lookups.absence_codes, site)
        .withColumns(date_parts())
    )
