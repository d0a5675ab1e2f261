"""Read-only store inspection: consistency checks and personal data export."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.batches import union_batches
from shiftbook.operators.editions import edition_days
from shiftbook.operators.lookups import Lookups
from shiftbook.operators.periods import filter_by_dates
from shiftbook.operators.roster import get_roster_issues
from shiftbook.plans.housekeeping import get_personal_data_tables, with_employee_id
from shiftbook.plans.loading import require_finished_loads
from shiftbook.plans.updating import History, archive_rows, attendance_in_force
from shiftbook.schemas import ATTENDANCE
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.store import Store


def verify_store(
    store: Store,
    days: Iterable[date] | None = None,
    lookups: Lookups | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Recompute attendance, roster issues and the archive from raw rows and diff against the store.

    Checks all dates, or only `days` if given. Returns one row per mismatched `table_name` and
    `work_date`, with `missing_rows` and `surplus_rows`; a changed row counts once in each. Months
    closed by another loader have no raw rows and are skipped. Lookups are not versioned, so dates
    built with older lookup values also show up as mismatches.
    """
    require_finished_loads(store)
    history = History.of_store(store, lookups, site)
    calendar = history.calendar
    rebuildable_days = set(edition_days(calendar.in_force()))
    if days is None:
        stored_partitions = (
            table.partitions() for table in (store.roster, store.punches, store.archive)
        )
        days = rebuildable_days.union(
            *stored_partitions, (day for day, _ in calendar.issues)
        )
    days = set(days)
    expected_attendance = attendance_in_force(store, history, days).select(
        *ATTENDANCE.names
    )
    expected_issues = get_roster_issues(store.roster.read(days))
    expected_archive = archive_rows(store, days, calendar.open_day())
    return union_batches(
        [
            _diff_table(
                store.attendance.name,
                expected_attendance,
                store.attendance.read(days & rebuildable_days),
            ),
            _diff_table(
                store.issues.name,
                expected_issues,
                filter_by_dates(store.issues.read(), days),
            ),
            _diff_table(store.archive.name, expected_archive, store.archive.read(days)),
        ]
    )


def export_employee_records(store: Store, employee_ids: Collection[int]) -> DataFrame:
    """Export every stored row for the given employees, for a data subject access request.

    Covers the same tables as erasure, including earlier editions and rejected lines. Each row is
    returned as a JSON `record` (binary values in Base64) with its `employee_id` and `table_name`.
    """
    return union_batches(
        with_employee_id(table.read())
        .filter(F.col("employee_id").isin(*employee_ids))
        .select(
            "employee_id",
            F.lit(table.name).alias("table_name"),
            F.to_json(
                F.struct(*table.schema.names), {"ignoreNullFields": "false"}
            ).alias("record"),
        )
        for table in get_personal_data_tables(store)
    )


def _diff_table(
    table_name: str, expected_df: DataFrame, actual_df: DataFrame
) -> DataFrame:
    """Count missing and surplus rows per date.

    Both sides are compared in one aggregation on all columns, avoiding skew by date or employee.
    """
    signed_df = expected_df.withColumn("sign", F.lit(1)).union(
        actual_df.select(*expected_df.columns, F.lit(-1))
    )
    return (
        signed_df.groupBy(*expected_df.columns)
        .agg(F.sum("sign").alias("lacking"))
        .filter("lacking != 0")
        .groupBy(F.lit(table_name).alias("table_name"), "work_date")
        .agg(
            F.expr("sum(greatest(lacking, 0)) AS missing_rows"),
            F.expr("sum(greatest(-lacking, 0)) AS surplus_rows"),
        )
    )
