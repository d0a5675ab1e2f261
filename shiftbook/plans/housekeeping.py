"""Store housekeeping: small-file compaction for closed months and personal data erasure."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.errors import RowCountMismatchError
from shiftbook.operators.batches import file_ranges, union_batches
from shiftbook.operators.editions import OPEN_CUTOFF
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.layout import batch_partitions
from shiftbook.operators.parsing import line_employee
from shiftbook.operators.periods import is_in_dates, require_equal_counts
from shiftbook.plans.loading import require_finished_loads
from shiftbook.plans.updating import receive_rows, store_calendar
from shiftbook.schemas import DATE, EMPLOYEE_DAY_KEY, INT, LONG, ROSTER, STRING, columns
from shiftbook.session import run_concurrently
from shiftbook.sources.inputs import read_input
from shiftbook.sources.metadata import (
    collect_bounded,
    get_max_work_date,
    create_local_df,
)
from shiftbook.sources.scratch import materialize
from shiftbook.sources.store import Store
from shiftbook.sources.tables import FlatTable, PartitionedTable

log = logging.getLogger(__name__)

TARGET_ROWS_PER_FILE = 10_000_000

# Above this many employees to erase, use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_PEOPLE = 1_000_000

_COMPACTION_REPORT = columns(
    table_name=STRING, month_start=DATE, files_before=LONG, files_after=LONG
)
_COMPACTION_TASKS = columns(work_date=DATE, files=INT, first_task=INT)


def compact_store(store: Store, file_rows: int = TARGET_ROWS_PER_FILE) -> DataFrame:
    """Compact closed months' roster and punch partitions to about `file_rows` rows per file.

    Skips open months and partitions already at or below their target file count. Returns
    `files_before` and `files_after` for each table and closed month.
    """
    require_finished_loads(store)
    tables = (store.roster, store.punches)
    days = get_closed_month_dates(store)
    reports = run_concurrently(
        store.spark, *(partial(_compact_table, t, days, file_rows) for t in tables)
    )
    return create_local_df(
        store.spark, [row for report in reports for row in report], _COMPACTION_REPORT
    )


def get_closed_month_dates(store: Store) -> set[date]:
    """Return the roster and punch partition dates that fall in closed months."""
    calendar = store_calendar(store)
    days = store.roster.partitions() | store.punches.partitions()
    months = {day.replace(day=1) for day in days}
    closed_months = {
        month for month in months if calendar.month_cutoff(month) != OPEN_CUTOFF
    }
    return {day for day in days if day.replace(day=1) in closed_months}


def compact_closed_months(
    spark: SparkSession,
    data_dir: str,
    file_rows: int = TARGET_ROWS_PER_FILE,
    batches: int = 3,
) -> DataFrame:
    """Load rosters and punches in batches, compact the closed months, and read both tables back.

    Returns every input row unchanged, with its `table_name` and whether its month was `compacted`.
    """
    store = Store.in_scratch(spark)
    roster = read_input(spark, data_dir, "roster")
    punches = read_input(spark, data_dir, "punches")
    for file_range in file_ranges([roster, punches], batches):
        receive_rows(
            store, file_range.of(roster), file_range.of(punches), file_range.first
        )
    for report in collect_bounded(compact_store(store, file_rows)):
        log.info("%s of %s: %d files before, %d after", *report)
    leading_columns = ["table_name", *EMPLOYEE_DAY_KEY, "file_seq"]
    roster, punches = (
        _read_with_table_name(table) for table in (store.roster, store.punches)
    )
    return roster.unionByName(punches, allowMissingColumns=True).select(
        *dict.fromkeys([*leading_columns, *ROSTER.names, "clock", "direction"]),
        is_in_dates(get_closed_month_dates(store)).alias("compacted"),
    )


def erase_departed(store: Store, retention_days: int) -> DataFrame:
    """Erase employees last seen more than `retention_days` before the latest roster date.

    `last_seen` is an employee's latest date in rosters, punches, the archive or attendance;
    employees with no such date are kept. Rows are deleted from every table, including rejected
    lines with a parseable badge number. The erasure list is persisted until all tables are done,
    so an interrupted run can be resumed. Returns `last_seen`, `rows_before` and `rows_after` for
    each table and employee.
    """
    if retention_days < 0:
        raise ValueError("retention_days can't be negative")
    require_finished_loads(store)
    activity_dfs = [
        table.read().selectExpr("employee_id", "work_date AS last_seen")
        for table in (store.roster, store.punches, store.archive, store.attendance)
    ]
    by_employee = union_batches([*activity_dfs, store.departed.read()]).groupBy(
        "employee_id"
    )
    last_seen_df = materialize(
        by_employee.agg(F.max("last_seen").alias("last_seen")), "last-seen"
    )
    days_inactive = F.datediff(
        F.lit(get_max_work_date(store.roster.read())), "last_seen"
    )
    departed_count = store.departed.reload(
        last_seen_df.filter(days_inactive > retention_days).dropna()
    )

    pii_tables = get_personal_data_tables(store)
    counts_before = materialize(
        _count_rows_per_employee(pii_tables, "rows_before"), "before-erasure"
    )
    departed = store.departed.read()
    broadcast = departed_count <= MAX_BROADCAST_PEOPLE
    run_concurrently(
        store.spark,
        *(
            partial(_erase_employees, table, departed, broadcast)
            for table in pii_tables
        ),
    )
    counts_after = materialize(
        _count_rows_per_employee(pii_tables, "rows_after"), "after-erasure"
    )
    store.departed.truncate()
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .fillna(0, ["rows_after"])
        .groupBy("table_name", "employee_id")
        .agg(*(F.sum(name).alias(name) for name in ("rows_before", "rows_after")))
        .join(hint_sort_merge(last_seen_df), "employee_id", "left")
        .select("table_name", "employee_id", "last_seen", "rows_before", "rows_after")
    )


def erase_departed_employees(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Erase departed employees from a scratch copy of the tables and report the row counts.

    Returns one row per table and employee, with null employee IDs forming one group. Employees
    last seen exactly `retention_days` before the latest roster date are kept.
    """
    store = Store.in_scratch(spark)
    metadata_columns = {"load_seq": F.lit(0), "inherited": F.lit(True)}

    def load_input(table: PartitionedTable | FlatTable) -> None:
        table.append(
            read_input(spark, data_dir, table.name).withColumns(metadata_columns)
        )

    delegations = store.lookups["delegations"]
    tables = store.roster, store.punches, store.archive, store.attendance, delegations
    run_concurrently(spark, *(partial(load_input, table) for table in tables))
    return erase_departed(store, retention_days)


def get_personal_data_tables(store: Store) -> list[PartitionedTable | FlatTable]:
    """Return the tables with an `employee_id` or `raw` column, excluding the erasure list."""
    pii_tables = (t for t in store.tables if {"employee_id", "raw"} & {*t.schema.names})
    return [table for table in pii_tables if table is not store.departed]


def with_employee_id(df: DataFrame) -> DataFrame:
    """Add `employee_id`, parsed from the raw line bytes, if the column is missing."""
    if "employee_id" in df.columns:
        return df
    return df.withColumn("employee_id", line_employee())


def _compact_table(
    table: PartitionedTable, days: set[date], file_rows: int
) -> list[tuple]:
    stats_before = _count_files_and_rows(table, days)
    target_file_counts = {
        day: -(-row_count // file_rows) for day, (_, row_count) in stats_before.items()
    }
    to_compact = {
        day: target
        for day, target in target_file_counts.items()
        if target < stats_before[day][0]
    }
    if to_compact:
        task_offsets = accumulate(to_compact.values(), initial=0)
        tasks_df = create_local_df(
            table.spark,
            zip(to_compact, to_compact.values(), task_offsets),
            _COMPACTION_TASKS,
        )
        partition_id = F.col("first_task") + F.pmod(
            F.hash(*table.schema.names), "files"
        )
        # Stage a copy and validate its row count before overwriting the original files.
        staged_df = materialize(table.read(to_compact), "compacted")
        require_equal_counts(table.read(to_compact), staged_df, f"copy of {table.name}")
        compacted_df = staged_df.join(
            F.broadcast(tasks_df), "work_date"
        ).repartitionById(sum(to_compact.values()), partition_id)
        table.replace(compacted_df, arranged=True)
        require_equal_counts(
            staged_df, table.read(to_compact), f"compacted {table.name}"
        )
    stats_after = stats_before | _count_files_and_rows(table, to_compact)
    files_before = Counter()
    files_after = Counter()
    for day in stats_before:
        files_before[day.replace(day=1)] += stats_before[day][0]
        files_after[day.replace(day=1)] += stats_after[day][0]
    return [
        (table.name, month, n, files_after[month])
        for month, n in sorted(files_before.items())
    ]


def _count_files_and_rows(
    table: PartitionedTable, days: Iterable[date]
) -> dict[date, tuple[int, int]]:
    input_files_df = table.read(days).select(
        "work_date", F.input_file_name().alias("file")
    )
    counts = input_files_df.groupBy("work_date").agg(
        F.count_distinct("file"), F.count("*")
    )
    return {
        day: (file_count, row_count)
        for day, file_count, row_count in collect_bounded(counts)
    }


def _erase_employees(
    table: PartitionedTable | FlatTable, departed: DataFrame, broadcast: bool
) -> None:
    """Delete departed employees' rows, reconciling row counts before and after the rewrite.

    With `broadcast`, the retained rows are rewritten without a shuffle.
    """
    hinted_departed = F.broadcast(departed) if broadcast else hint_sort_merge(departed)

    def join_departed(df: DataFrame, how: str) -> DataFrame:
        return with_employee_id(df).join(hinted_departed, "employee_id", how)

    def rewrite() -> None:
        if isinstance(table, FlatTable):
            table.reload(join_departed(read_affected(), "left_anti"))
            return
        for batch in batch_partitions(read_affected(), table.partition_by[0]):
            table.replace(
                join_departed(table.read(batch), "left_anti"),
                covering=batch,
                arranged=broadcast,
            )

    if isinstance(table, FlatTable):
        read_affected = table.read
    elif affected_partitions := table.partitions() and table.partitions_of(
        join_departed(table.read(), "left_semi")
    ):
        read_affected = partial(table.read, affected_partitions)
    else:
        return
    n_read = read_affected().count()
    n_removed, n_kept = (
        join_departed(read_affected(), how).count()
        for how in ("left_semi", "left_anti")
    )
    if n_kept + n_removed == n_read and n_removed:
        rewrite()
        n_kept = read_affected().count()
    if n_kept + n_removed != n_read:
        raise RowCountMismatchError(
            f"{table.name}: kept {n_kept} and removed {n_removed} of {n_read} rows"
        )


def _count_rows_per_employee(
    tables: Iterable[PartitionedTable | FlatTable], name: str
) -> DataFrame:
    group_key = ["table_name", "employee_id"]
    combined_df = union_batches(
        with_employee_id(_read_with_table_name(table)).select(group_key)
        for table in tables
    )
    return combined_df.groupBy(group_key).agg(F.count("*").alias(name))


def _read_with_table_name(table: PartitionedTable | FlatTable) -> DataFrame:
    return table.read().withColumn("table_name", F.lit(table.name))
