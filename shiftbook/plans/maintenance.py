"""Table maintenance tasks: repair, relabelling, archiving, partition overwrite and deletion.

Each task has two entry points. One modifies the given table in place. The other is a dry run: it
reads a folder of input tables, applies the task to a scratch copy and returns the result, so the
change can be reviewed before it is applied.
"""

from __future__ import annotations

import operator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.errors import RowCountMismatchError
from shiftbook.operators.layout import group_by_day
from shiftbook.operators.lookups import validate_code_tables
from shiftbook.operators.merging import insert_missing
from shiftbook.operators.periods import (
    OpenPeriod,
    count_period_rows,
    filter_by_dates,
    require_equal_counts,
    with_adjacent_dates,
)
from shiftbook.operators.punches import filter_open_day
from shiftbook.operators.repair import (
    LABELS,
    has_malformed_clock,
    normalize_attendance,
    refresh_labels,
    repair_month,
)
from shiftbook.operators.roster import (
    ISSUE_KEY,
    get_current_roster,
    get_first_issues,
    get_latest_issues,
)
from shiftbook.operators.rules import filter_after_rules
from shiftbook.schemas import (
    ATTENDANCE,
    EMPLOYEE_DAY_KEY,
    PUNCH_ARCHIVE,
    PUNCHES,
    ROSTER,
)
from shiftbook.session import run_concurrently
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import conform_to_schema, read_input
from shiftbook.sources.metadata import collect_distinct_dates, get_max_work_date
from shiftbook.sources.scratch import materialize, new_scratch_path
from shiftbook.sources.store import Store
from shiftbook.sources.tables import (
    FlatTable,
    PartitionedTable,
    Written,
    create_scratch_table,
)

COMPARISONS = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def create_scratch_copy(spark: SparkSession, data_dir: str) -> PartitionedTable:
    """Copy the stored attendance into a new scratch table."""
    table = create_scratch_table(spark, "attendance", ATTENDANCE)
    table.append(read_input(spark, data_dir, "stored_attendance"))
    return table


def repair_closed_days(
    attendance: PartitionedTable,
    live_df: DataFrame,
    archive_df: DataFrame,
    site: Site = DEFAULT_SITE,
) -> Written:
    """Repair the open month's closed days from punches, skipping past months and the open day."""
    stored_days = attendance.filled()
    period = OpenPeriod.of(stored_days, as_of=date.max)
    closed_days = [day for day in stored_days if period.month <= day < period.day]
    live_df, archive_df = (
        filter_by_dates(df, with_adjacent_dates(closed_days, +1))
        for df in (live_df, archive_df)
    )
    return attendance.replace(
        repair_month(attendance.read(closed_days), live_df, archive_df, site)
    )


def repair_open_month(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the open month's closed days, backfilled with late, archived and overnight punches.

    Returns one row per stored row, including duplicates. Blank clock times become null, and year
    and month are derived from the date. The attendance rules are not reapplied.
    """
    attendance = create_scratch_copy(spark, data_dir)
    live_df = read_input(spark, data_dir, "punches")
    archive_df = read_input(spark, data_dir, "punch_archive")
    return attendance.read(
        repair_closed_days(attendance, live_df, archive_df, site).partitions
    )


def relabel_table(
    attendance: PartitionedTable,
    areas: DataFrame,
    absence_codes: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Refresh stale labels, rewriting only the affected date partitions.

    Returns each distinct stored row that changed, with its new values.
    """
    lookups = validate_code_tables(areas=areas, absence_codes=absence_codes)
    labels = F.struct(*LABELS)
    refreshed_df = refresh_labels(
        attendance.read().withColumn("old_labels", labels), site=site, **lookups
    )
    changed_df = filter_after_rules(refreshed_df, labels != F.col("old_labels"))
    distinct_changes_df = materialize(
        changed_df.distinct().drop("old_labels"), "relabelled"
    )
    attendance.replace(
        refresh_labels(
            attendance.read(collect_distinct_dates(distinct_changes_df)),
            site=site,
            **lookups,
        )
    )
    return distinct_changes_df


def relabel_stored_attendance(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Refresh areas, statuses and reasons after a change to lookups or clock times.

    Returns each distinct stored row that changed, with its new labels. Rows with a clock-in are
    marked present; the rest take the current lookup values for their absence code.
    """
    areas = read_input(spark, data_dir, "areas")
    absence_codes = read_input(spark, data_dir, "absence_codes")
    changes_df = relabel_table(
        create_scratch_copy(spark, data_dir), areas, absence_codes, site
    )
    return changes_df.select(*EMPLOYEE_DAY_KEY, "cost_centre", *LABELS)


def migrate(source_df: DataFrame, store: Store) -> Written:
    """Migrate legacy attendance into a store, normalizing clock times and deduplicating rows.

    Rows whose malformed clock times are set to null are also saved unmodified in `store.garbled`.
    """
    source_df = conform_to_schema(source_df, ATTENDANCE, exact=True)
    duplicate_count = (F.count("*") - 1).alias("repeats")
    deduplicated_df = group_by_day(
        normalize_attendance(source_df), ATTENDANCE.names
    ).agg(duplicate_count)
    write_result, malformed_result, source_count = run_concurrently(
        store.spark,
        lambda: store.attendance.replace(
            deduplicated_df, tally=F.col("repeats"), arranged=True
        ),
        lambda: store.garbled.replace(source_df.filter(has_malformed_clock())),
        source_df.count,
    )
    store.garbled.truncate(write_result.partitions - malformed_result.partitions)
    expected = source_count - write_result.tally
    actual = store.attendance.read(write_result.partitions).count()
    if actual != expected:
        raise RowCountMismatchError(
            f"migration stored {actual} rows instead of {expected}"
        )
    return write_result


def migrate_stored_attendance(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Migrate the stored attendance into `store` (a scratch store by default) and read it back.

    Clock times are normalized to HH:MM, or null if unparseable. Year and month are derived from
    the date, and the resulting rows are deduplicated.
    """
    store = store or Store.in_scratch(spark)
    migrate(read_input(spark, data_dir, "stored_attendance", exact=True), store)
    return store.attendance.read()


def move_to_archive(
    live: FlatTable, archive: PartitionedTable, open_day: date | None
) -> None:
    """Move all punches except the open day's from the live table to the archive.

    The archive is written first and only missing rows are inserted, so an interrupted run is safe
    to retry.
    """
    punches = live.read()
    insert_missing(archive, punches.filter(~F.col("work_date").eqNullSafe(open_day)))
    open_day_groups = filter_open_day(punches, open_day).groupBy(*PUNCH_ARCHIVE.names)
    live.reload(open_day_groups.agg(F.min("file_seq").alias("file_seq")))


def archive_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all punches except those on the latest roster date, and return both tables' rows.

    Returns one row per distinct punch in each table, with the table name in `held_in`. No
    validation is applied, so invalid punches are kept too.
    """
    root = new_scratch_path(spark, "punches")
    live = FlatTable(spark, root, "live", PUNCHES)
    archive = PartitionedTable(spark, root, "archive", PUNCH_ARCHIVE)
    open_day, *_ = run_concurrently(
        spark,
        lambda: get_max_work_date(read_input(spark, data_dir, "roster")),
        lambda: live.append(read_input(spark, data_dir, "punches")),
        lambda: insert_missing(archive, read_input(spark, data_dir, "punch_archive")),
    )
    move_to_archive(live, archive, open_day)
    archive_df = archive.read().select(
        F.lit("archive").alias("held_in"), *PUNCH_ARCHIVE.names
    )
    return archive_df.union(live.read().select(F.lit("live"), *PUNCH_ARCHIVE.names))


def replace_days(
    roster: PartitionedTable, staging: FlatTable, incoming_df: DataFrame
) -> Written:
    """Overwrite date partitions with incoming roster issues (versions), keeping one per date.

    Issues older than the stored one are skipped, so redelivery is safe.
    """
    staging.reload(get_current_roster(incoming_df).distinct())
    staged_df = staging.read()
    latest_issues = get_latest_issues(
        staged_df.unionByName(roster.read(collect_distinct_dates(staged_df)))
    )
    write_result = roster.replace(
        staged_df.join(F.broadcast(latest_issues), ISSUE_KEY, "left_semi")
    )
    days = write_result.partitions
    require_equal_counts(
        filter_by_dates(staged_df, days), roster.read(days), "replaced roster"
    )
    return write_result


def replace_roster_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each date's first roster issue, apply all reissues, and return the resulting roster.

    The result is each date's latest issue, deduplicated. Employees missing from that issue are
    removed from that date.
    """
    roster = read_input(spark, data_dir, "roster")
    root = new_scratch_path(spark, "roster")
    table = PartitionedTable(spark, root, "current", ROSTER)
    first_issues = F.broadcast(get_first_issues(roster))
    table.append(roster.join(first_issues, ISSUE_KEY, "left_semi").distinct())
    reissues = roster.join(first_issues, ISSUE_KEY, "left_anti")
    replace_days(table, FlatTable(spark, root, "staging", ROSTER), reissues)
    return table.read()


def delete_by_date(table: PartitionedTable, comparison: str, day: date) -> None:
    """Truncate the partitions whose date satisfies `comparison` against `day`.

    `comparison` must be a key of `COMPARISONS`. Other partitions are not read.
    """
    if comparison not in COMPARISONS:
        raise ValueError(
            f"comparison must be one of {', '.join(COMPARISONS)}, not {comparison!r}"
        )
    compare = COMPARISONS[comparison]
    table.truncate(
        partition for partition in table.partitions() if compare(partition, day)
    )


def delete_stored_day(
    spark: SparkSession, data_dir: str, comparison: str = "=", day: date | None = None
) -> DataFrame:
    """Delete matching dates (default: the latest); return per-date row counts before and after."""
    attendance = create_scratch_copy(spark, data_dir)
    delete_by_date(
        attendance, comparison, day or max(attendance.partitions(), default=date.max)
    )
    counts_before = count_period_rows(
        read_input(spark, data_dir, "stored_attendance"), name="rows_before"
    )
    counts_after = count_period_rows(attendance.read(), name="rows_after")
    return counts_before.join(counts_after, "work_date", "left").fillna(
        {"rows_after": 0}
    )
