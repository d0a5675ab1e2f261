"""Day-end and month-end close jobs and their pre-close validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.dates import calendar_context
from shiftbook.operators.attendance import build_daily
from shiftbook.operators.batches import union_batches
from shiftbook.operators.editions import (
    MIGRATED_CUTOFF,
    Edition,
    RosterCalendar,
    edition_days,
    edition_roster,
)
from shiftbook.operators.layout import group_by_day
from shiftbook.operators.lookups import Lookups
from shiftbook.operators.periods import (
    TIERS,
    OpenPeriod,
    filter_by_dates,
    require_equal_counts,
)
from shiftbook.operators.roster import get_roster_issues
from shiftbook.plans.updating import (
    Arrival,
    History,
    patch_migrated,
    rebuild_days,
    refresh_attendance,
    restate_archive,
)
from shiftbook.schemas import ATTENDANCE, EMPLOYEE_DAY_KEY
from shiftbook.session import run_concurrently
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.metadata import collect_distinct_dates, collect_bounded
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Written

log = logging.getLogger(__name__)

DEFAULT_AS_OF = date(2024, 3, 4)


def process_new_rows(store: Store, history: History, arrival: Arrival) -> None:
    """Process newly ingested rows: rebuild and close the affected days, and archive punches."""
    closings = [
        closing
        for closing in history.calendar.closings()
        if closing.cutoff >= arrival.load_seq
    ]
    open_day = history.calendar.open_day()
    unarchived_dates = (
        store.punches.partitions() - store.archive.partitions() - {open_day}
    )
    punch_dates = unarchived_dates.union(arrival.punches.partitions, arrival.cleared)
    # A previous attempt may have written snapshots from files that no longer exist.
    store.snapshots.truncate(
        seq for seq in store.snapshots.partitions() if seq >= arrival.load_seq
    )

    def rebuild_and_close() -> None:
        rebuild_result = refresh_attendance(store, history, arrival)
        close_result = close_days(store, history, closings)
        log.info(
            "rebuilt %d dates, closed %d",
            len(rebuild_result.partitions),
            len(close_result.partitions),
        )

    def archive_punches() -> None:
        restate_archive(store, punch_dates.union(edition_days(closings)), open_day)

    if store.migrated.partitions():
        # Run sequentially: migrated days are patched from the archive, so it can't change mid-read.
        rebuild_and_close()
        archive_punches()
    else:
        run_concurrently(store.spark, rebuild_and_close, archive_punches)


def close_days(store: Store, history: History, closings: Sequence[Edition]) -> Written:
    """Validate attendance row counts, then snapshot the days closed by the given roster files.

    Validation covers each day being closed and every day of any month that the files close: the
    table must hold exactly one row per distinct roster row, or per migrated row. Existing
    snapshots are never rewritten.
    """
    if not (pending_closings := _without_snapshot(store, closings)):
        return Written()
    rostered, migrated = _split_by_origin(
        _get_editions_to_close(pending_closings, history.calendar)
    )
    roster = edition_roster(history.roster(edition_days(rostered)), rostered)
    roster_hashes = _distinct_row_hashes(roster)
    expected = union_batches(
        df.select("work_date")
        for df in (roster_hashes, store.migrated.read(edition_days(migrated)))
    )
    actual = store.attendance.read(edition_days(rostered + migrated))
    require_equal_counts(expected, actual, "attendance at closing")
    rostered, migrated = _split_by_origin(pending_closings)
    snapshots = patch_migrated(store, migrated, history.site)
    if rostered:
        snapshots = snapshots.unionByName(history.build(rostered, overnight=False))
    snapshots = snapshots.withColumnRenamed("cutoff", "closed_by_file_seq")
    return store.snapshots.replace(snapshots, arranged=True)


def close_day(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    store: Store | None = None,
) -> DataFrame:
    """Run the day-end close for each roster file without a snapshot, and return all snapshots.

    Only the dates that those files close or issue are rebuilt and overwritten in the attendance
    table, so a rerun is a no-op and closed months are unchanged. Each snapshot captures its day as
    of the arrival of file `closed_by_file_seq`.
    """
    store = store or Store.in_scratch(spark)
    history = History.of_tables(spark, data_dir, site)
    pending_closings = _without_snapshot(store, history.calendar.closings())
    new_file_seqs = {closing.cutoff for closing in pending_closings}
    existing_dates = store.attendance.partitions()
    current_editions = history.calendar.standing()
    dates_to_build = [
        day
        for day, file_seq, _ in current_editions
        if file_seq in new_file_seqs or day not in existing_dates
    ]
    rebuild_days(
        store,
        history,
        dates_to_build
        + edition_days(_get_editions_to_close(pending_closings, history.calendar)),
    )
    close_days(store, history, pending_closings)
    return store.snapshots.read()


def roll_forward(
    store: Store, day: date, attendance: DataFrame, file_seq: int, control: DataFrame
) -> None:
    """Open `day` with its `attendance`, closing the previous open day and, if due, the month.

    `control` holds the source rows for the stored days. Nothing is written unless the stored row
    counts match `control` for the days that change tier.
    """
    if prior_dates := [
        stored_date
        for stored_date in store.attendance.partitions()
        if stored_date < day
    ]:
        old_period = OpenPeriod.of(prior_dates, max(prior_dates))
        new_period = OpenPeriod.of([*prior_dates, day], day)
        closing_month_dates = [
            stored_date
            for stored_date in prior_dates
            if old_period.month <= stored_date < new_period.month
        ]
        is_in_closing_month = (F.col("work_date") >= old_period.month) & (
            F.col("work_date") < new_period.month
        )
        expected = control.filter(
            is_in_closing_month | (F.col("work_date") == old_period.day)
        )
        actual = store.attendance.read([*closing_month_dates, old_period.day])
        require_equal_counts(expected, actual, "rollover")
        snapshot = store.attendance.read([old_period.day])
        store.snapshots.replace(
            snapshot.withColumn("closed_by_file_seq", F.lit(file_seq))
        )
    store.attendance.replace(filter_by_dates(attendance, [day]))


def read_tiers(store: Store, only: str | None = None) -> DataFrame:
    """Read attendance with its `tier` ('day', 'month' or 'history'); `only` filters to one tier."""
    attendance = store.attendance.read()
    period = OpenPeriod.of(store.attendance.filled(), as_of=date.max)
    if only:
        attendance = attendance.filter(period.holds(only))
    return attendance.withColumn("tier", period.tier())


def close_month(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Roll a scratch copy of stored attendance forward to the next rostered day; return all tiers.

    The previous open day is validated by row count and snapshotted, and the open month moves to
    history if that day falls after it. The result contains the stored rows unchanged, including
    duplicates, plus the rows for the new day.
    """
    store = Store.in_scratch(spark)
    stored_attendance = read_input(spark, data_dir, "stored_attendance")
    last_stored_date = max(
        store.attendance.replace(stored_attendance).partitions, default=None
    )
    roster = read_input(spark, data_dir, "roster")
    upcoming_roster = (
        roster.filter(F.col("work_date") > last_stored_date)
        if last_stored_date
        else roster
    )
    if roster_versions := collect_bounded(get_roster_issues(upcoming_roster)):
        day, file_seq = min(roster_versions)
        punches = read_input(spark, data_dir, "punches")
        lookups = Lookups.read(spark, data_dir)
        new_attendance = build_daily(
            filter_by_dates(roster, [day]), punches, lookups, site
        )
        roll_forward(store, day, new_attendance, file_seq, control=stored_attendance)
    return read_tiers(store)


def open_period_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a one-row summary of stored attendance and how many days it lags behind `as_of`.

    Includes the open day, the open month and the row count per tier. A row's tier depends only on
    `work_date`.
    """
    stored_attendance = read_input(spark, data_dir, "stored_attendance")
    period = OpenPeriod.of(collect_distinct_dates(stored_attendance), as_of)
    return stored_attendance.agg(
        *(
            date_expr.alias(name)
            for name, date_expr in calendar_context(F.lit(as_of)).items()
        ),
        F.lit(period.day).alias("open_day"),
        F.lit(period.month).alias("open_month"),
        *(F.count_if(period.holds(tier)).alias(f"{tier}_rows") for tier in TIERS),
        F.lit((as_of - period.day).days).alias("days_behind"),
    )


def reconcile_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts by `work_date` against the `year` and `month` columns.

    Downstream tools filter stored attendance on `year` and `month`, so a mislabelled row would be
    missed or paid in the wrong month.
    """
    work_date_period = F.struct(
        F.year("work_date").alias("year"), F.month("work_date").alias("month")
    )
    period_counts = (
        group_by_day(read_input(spark, data_dir, "stored_attendance"), ATTENDANCE.names)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            work_date_period.alias("dated"), F.struct("year", "month").alias("labelled")
        )
        .agg(F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeats"))
        .withColumn("misfiled", F.col("dated") != F.col("labelled"))
    )
    is_dated_side = F.col("side") == "dated"
    metrics = {
        "dated_rows": F.when(is_dated_side, F.col("rows")),
        "labelled_rows": F.when(~is_dated_side, F.col("rows")),
        "misfiled_rows": F.when(is_dated_side & F.col("misfiled"), F.col("rows")),
        "repeated_rows": F.when(is_dated_side, F.col("repeats")),
    }
    is_balanced = (F.col("dated_rows") == F.col("labelled_rows")) & (
        F.col("misfiled_rows") == 0
    )
    return (
        period_counts.unpivot(
            ["rows", "repeats", "misfiled"], ["dated", "labelled"], "side", "period"
        )
        .groupBy("period.year", "period.month")
        .agg(
            *(
                F.sum(metric.otherwise(0)).alias(name)
                for name, metric in metrics.items()
            )
        )
        .withColumn("balanced", is_balanced)
    )


def _distinct_row_hashes(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster by row hash, returning narrow rows for count validation.

    The 64-bit hash only needs to be unique within an employee and date. A collision would fail the
    row count check and abort the load. Spark's hash skips nulls, so null flags are hashed too.
    """
    row_hash = F.xxhash64(*roster.columns, *map(F.isnull, roster.columns)).alias(
        "digest"
    )
    hashed_rows = roster.select(*EMPLOYEE_DAY_KEY, row_hash)
    return group_by_day(hashed_rows, hashed_rows.columns).count()


def _without_snapshot(store: Store, closings: Sequence[Edition]) -> list[Edition]:
    snapshotted_cutoffs = store.snapshots.filled(closing.cutoff for closing in closings)
    return [
        closing for closing in closings if closing.cutoff not in snapshotted_cutoffs
    ]


def _get_editions_to_close(
    closings: Sequence[Edition], calendar: RosterCalendar
) -> list[Edition]:
    """Return the effective editions for the days being closed and months the same files close."""
    days = set(edition_days(closings))
    cutoffs = {closing.cutoff for closing in closings}
    return [
        edition
        for edition in calendar.in_force()
        if edition.work_date in days or edition.cutoff in cutoffs
    ]


def _split_by_origin(
    editions: Sequence[Edition],
) -> tuple[list[Edition], list[Edition]]:
    rostered = [edition for edition in editions if edition.file_seq != MIGRATED_CUTOFF]
    return rostered, [
        edition for edition in editions if edition.file_seq == MIGRATED_CUTOFF
    ]
