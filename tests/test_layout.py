"""Tests that jobs minimize shuffles and keep task sizes bounded as tables grow."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.models.anomalies import build_badge_days, score_days
from shiftbook.operators import layout
from shiftbook.plans import closing, housekeeping
from shiftbook.plans.closing import close_day, reconcile_period_counts
from shiftbook.plans.maintenance import migrate_stored_attendance
from shiftbook.plans.publishing import compute_changes
from shiftbook.plans.revising import reload_corrected_lines, reopen_closed_month
from shiftbook.plans.takeover import continue_migrated_store
from shiftbook.sources.inputs import read_input
from shiftbook.sources.tables import PartitionedTable
from shiftbook.streaming.punches import RepeatSwipes
from tests.made_up import (
    day,
    make_punch_in,
    make_input_df,
    make_roster_row,
    make_attendance_row,
    write_tables,
)

EMPLOYEE_IDS = range(1, 21)
# The last two dates fall in the next month, which closes the first date's month.
ROSTERED_DAYS = [day(0), day(5), day(6)]
STORED_DAYS = [day(-3), day(-2), day(-1)]
ROW_COUNT = 3 * len(EMPLOYEE_IDS)


@pytest.fixture
def plant_dir(tmp_path) -> str:
    roster_keys = [
        (emp_id, work_date, 10 * n)
        for emp_id in EMPLOYEE_IDS
        for n, work_date in enumerate(ROSTERED_DAYS, 1)
    ]
    return write_tables(
        tmp_path / "plant",
        roster=[make_roster_row(*key) for key in roster_keys],
        punches=[
            make_punch_in(clock, emp_id, work_date, seq + 1)
            for emp_id, work_date, seq in roster_keys
            for clock in (600, 603)
        ],
        stored_attendance=[
            make_attendance_row(emp_id, work_date)
            for emp_id in EMPLOYEE_IDS
            for work_date in STORED_DAYS
        ]
        * 2,
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 15)


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[str]]:
    """Capture the query plan of every partitioned table write, keyed by table name."""
    plans = defaultdict(list)
    original_write = PartitionedTable._write

    def write_spy(table, df, *args):
        plans[table.name].append(get_formatted_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(PartitionedTable, "_write", write_spy)
    return plans


def get_formatted_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_shuffle_columns(plan: str, column: str = "full_name") -> list[list[str]]:
    """Return the input columns of each shuffle that includes `column`."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [
        names for line in inputs if column in (names := re.findall(r"(\w+)#", line))
    ]


def get_max_shuffle_count(plans: list[str], column: str = "full_name") -> int:
    return max(len(get_shuffle_columns(plan, column)) for plan in plans)


def open_parquet_files(table: PartitionedTable) -> list[pq.ParquetFile]:
    return [pq.ParquetFile(file) for file in Path(table.path).glob("*/part-*")]


def test_cutover_shuffles_once_to_patch_or_build_and_never_to_copy(
    spark, plant_dir, writes
):
    assert continue_migrated_store(spark, plant_dir, batches=1).count() == 2 * ROW_COUNT
    assert get_max_shuffle_count(writes["migrated"]) == 0
    assert get_max_shuffle_count(writes["stored_attendance"][1:]) == 1


def test_layout_splits_large_dates_and_packs_small_dates_into_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "TASK_ROWS", 1000)
    small_date_rows = [
        make_punch_in(600, emp_id, day(n))
        for n in range(1, 101)
        for emp_id in range(10)
    ]
    df = make_input_df(
        spark,
        "punches",
        [make_punch_in(600, emp_id) for emp_id in range(5000)] + small_date_rows,
    )
    partitioned_df = (
        layout.plan_employee_layout(df)
        .place(df)
        .withColumn("at", F.spark_partition_id())
    )
    sizes = Counter(row.at for row in partitioned_df.collect())
    assert len(sizes) == 6 and sizes.total() == 6000 and max(sizes.values()) < 1100
    assert partitioned_df.select("at", "work_date").distinct().count() == 105


@pytest.mark.parametrize("crowded", [False, True])
def test_compute_changes_shuffles_once_unless_skewed(spark, small_tasks, crowded):
    unchanged = [make_attendance_row(1)] * (40 if crowded else 2)
    old = [
        *unchanged,
        make_attendance_row(2),
        make_attendance_row(3),
        make_attendance_row(4, status="N"),
    ]
    new = [
        *unchanged,
        make_attendance_row(3),
        make_attendance_row(3),
        make_attendance_row(4, reason="N"),
        make_attendance_row(5),
    ]
    changes_df = compute_changes(
        *(make_input_df(spark, "stored_attendance", rows) for rows in (old, new))
    )
    assert (len(get_shuffle_columns(get_formatted_plan(changes_df))) == 1) != crowded
    assert sorted((row.employee_id, row.change) for row in changes_df.collect()) == [
        *[(2, "delete"), (3, "after"), (3, "after"), (3, "before")],
        *[(4, "after"), (4, "before"), (5, "insert")],
    ]


def repartitions_before_aggregation(plan: str, row_count: int) -> bool:
    """Return whether the plan repartitions into tasks sized for `row_count` before aggregating."""
    operators = re.findall(r"^\(\d+\) (Exchange|\w+Aggregate)", plan, re.MULTILINE)
    num_partitions = -(-row_count // layout.TASK_ROWS)
    return (
        operators[0] == "Exchange"
        and f", {num_partitions}), REPARTITION_BY_NUM" in plan
    )


def test_migration_deduplicates_in_small_tasks(spark, plant_dir, writes, small_tasks):
    assert migrate_stored_attendance(spark, plant_dir).count() == ROW_COUNT
    [plan] = writes["stored_attendance"]
    assert (
        repartitions_before_aggregation(plan, 2 * ROW_COUNT)
        and len(get_shuffle_columns(plan)) == 1
    )


def test_corrected_dates_are_rebuilt_with_one_shuffle(spark, awkward_dir, writes):
    reload_corrected_lines(spark, awkward_dir)
    assert [len(get_shuffle_columns(plan)) for plan in writes["stored_attendance"]] == [
        1,
        1,
    ]


@pytest.mark.parametrize("few", [True, False])
def test_erase_departed_avoids_shuffle_within_broadcast_limit(
    spark, store, writes, monkeypatch, few
):
    monkeypatch.setattr(housekeeping, "MAX_BROADCAST_PEOPLE", int(few))
    monkeypatch.setattr(layout, "TASK_ROWS", 3)
    rows = [
        make_roster_row(emp_id, day(n)) for emp_id in EMPLOYEE_IDS for n in (0, 1, 50)
    ]
    rows += [make_roster_row(99, day(n)) for n in (-1, 0, 1)]
    store.roster.append(
        make_input_df(spark, "roster", rows).withColumn("load_seq", F.lit(0))
    )
    housekeeping.erase_departed(store, 30)
    retained_counts = Counter(row.employee_id for row in store.roster.read().collect())
    assert retained_counts == dict.fromkeys(EMPLOYEE_IDS, 3)
    assert [len(get_shuffle_columns(plan)) for plan in writes["roster"][1:]] == [
        0 if few else 2
    ] * 2


def test_repeat_swipes_are_detected_in_small_tasks(
    spark, plant_dir, tmp_path, writes, small_tasks
):
    job = RepeatSwipes(spark, str(tmp_path / "job"))
    job.apply_batch(job.prepare(read_input(spark, plant_dir, "punches")), 0)
    assert [row.swipes for row in job.result().collect()] == [2] * ROW_COUNT
    for [plan] in (writes["swipes"], writes["runs"]):
        assert (
            repartitions_before_aggregation(plan, 2 * ROW_COUNT)
            and len(get_shuffle_columns(plan, "direction")) == 1
        )


def test_snapshots_are_built_with_one_shuffle(spark, plant_dir, writes, small_tasks):
    snapshot_counts = Counter(
        row.closed_by_file_seq for row in close_day(spark, plant_dir).collect()
    )
    assert snapshot_counts == {20: len(EMPLOYEE_IDS), 30: len(EMPLOYEE_IDS)}
    assert get_max_shuffle_count(writes["snapshots"]) == 1


def test_duplicates_are_counted_in_small_tasks(spark, tmp_path, small_tasks):
    rows = [make_attendance_row(emp_id) for emp_id in EMPLOYEE_IDS] * 2 + [
        make_attendance_row() | {"work_date": None}
    ] * 2
    counts_df = reconcile_period_counts(
        spark, write_tables(tmp_path, stored_attendance=rows)
    )
    assert repartitions_before_aggregation(get_formatted_plan(counts_df), len(rows))
    assert {row.month: row.repeated_rows for row in counts_df.collect()} == {
        9: len(EMPLOYEE_IDS),
        None: 1,
    }


def test_superseded_edition_is_written_without_shuffle(spark, plant_dir, writes):
    edition_counts = Counter(
        row.superseded for row in reopen_closed_month(spark, plant_dir).collect()
    )
    assert edition_counts == {False: ROW_COUNT, True: len(EMPLOYEE_IDS)}
    assert get_max_shuffle_count(writes["superseded"]) == 0


def test_score_days_scales_partitions_by_feature_count(spark, plant_dir, small_tasks):
    badge_days_df = build_badge_days(
        *(read_input(spark, plant_dir, name) for name in ("punches", "roster"))
    )
    assert re.search(
        r"\(employee_id#\w+, 20\), REPARTITION_BY_NUM",
        get_formatted_plan(score_days(badge_days_df, ROW_COUNT)),
    )


def test_close_day_counts_roster_rows_without_shuffling_names(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_check = closing.require_equal_counts

    def check_spy(source_df, *args):
        plans.append(get_formatted_plan(source_df))
        original_check(source_df, *args)

    monkeypatch.setattr(closing, "require_equal_counts", check_spy)
    near_duplicates = [
        make_roster_row(work_code=None, plant="101"),
        make_roster_row(work_code="101", plant=None),
    ]
    data_dir = write_tables(
        tmp_path,
        roster=[*near_duplicates, *near_duplicates, make_roster_row(1, day(1), 2)],
    )
    assert close_day(spark, data_dir).count() == 2
    assert get_max_shuffle_count(plans) == 0


@pytest.mark.parametrize("task_rows, file_rows", [(19, 10), (20, 21)])
def test_oversized_tasks_or_small_files_require_shuffle(
    spark, plant_dir, monkeypatch, task_rows, file_rows
):
    monkeypatch.setattr(layout, "TASK_ROWS", task_rows)
    monkeypatch.setattr(layout, "_ROWS_WORTH_A_FILE", file_rows)
    assert layout.batch_without_shuffle(read_input(spark, plant_dir, "roster"), 1) == []
