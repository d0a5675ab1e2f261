"""Tests for partition rewrites, idempotency and validation failures in table maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shiftbook.errors import (
    RowCountMismatchError,
    DuplicateKeyError,
    SchemaMismatchError,
)
from shiftbook.plans import maintenance
from shiftbook.plans.closing import close_day, read_tiers, roll_forward
from shiftbook.reports.working_time import monthly_timesheet
from shiftbook.schemas import PUNCH_ARCHIVE, PUNCHES, ROSTER
from shiftbook.settings import Site
from shiftbook.sources.tables import FlatTable, PartitionedTable
from tests.comparing import (
    assert_rows,
    to_row_multiset,
    list_data_files,
    get_rewritten_partitions,
)
from tests.made_up import (
    DAY,
    day,
    make_punch_in,
    make_input_df,
    make_punch_out,
    lookups,
    make_roster_row,
    make_attendance_row,
    write_tables,
)

SEP_28, SEP_29, SEP_30, OCT_1, OCT_2 = (day(offset) for offset in range(2, 7))


@pytest.fixture
def reissued_day(tmp_path) -> str:
    roster = [
        make_roster_row(1, DAY, 1),
        make_roster_row(2, DAY, 3),
        make_roster_row(2, day(1), 5),
    ]
    return write_tables(
        tmp_path / "data", roster=roster, punches=[make_punch_in(600, 2, file_seq=6)]
    )


def test_close_day_snapshots_once_per_roster_file(spark, store, reissued_day):
    snapshots_df = close_day(spark, reissued_day, store=store)
    assert_rows(
        snapshots_df.select("employee_id", "clock_in", "closed_by_file_seq"),
        [(1, None, 3), (2, None, 5)],
    )
    files_before = list_data_files(store.root)
    close_day(spark, reissued_day, store=store)
    assert list_data_files(store.root) == files_before
    current_df = store.attendance.read().select("employee_id", "clock_in")
    assert_rows(current_df, [(2, "06:00"), (2, None)])


def test_close_day_preserves_closed_month_labels(spark, store, tmp_path):
    roster = [make_roster_row(1, day(offset), offset) for offset in range(4, 8)]
    close_day(spark, write_tables(tmp_path / "first", roster=roster[:-1]), store=store)
    renamed_areas = [{"cost_centre": "100001", "area": "RENAMED"}]
    close_day(
        spark,
        write_tables(tmp_path / "second", roster=roster, areas=renamed_areas),
        store=store,
    )
    assert_rows(
        store.attendance.read().select("work_date", "area"),
        [
            (SEP_30, "ASSEMBLY"),
            (OCT_1, "ASSEMBLY"),
            (OCT_2, "RENAMED"),
            (day(7), "RENAMED"),
        ],
    )


@pytest.fixture
def month_end(spark, store):
    attendance_df = make_input_df(
        spark,
        "stored_attendance",
        [make_attendance_row(1, work_date) for work_date in (SEP_29, SEP_30, OCT_1)],
    )
    store.attendance.append(attendance_df)
    return attendance_df


def open_second_of_october(store, control):
    attendance_df = make_input_df(
        store.spark, "stored_attendance", [make_attendance_row(1, OCT_2)]
    )
    roll_forward(store, OCT_2, attendance_df, file_seq=9, control=control)


def test_month_moves_to_history_on_second_day_of_next_month(spark, store, month_end):
    assert_rows(
        read_tiers(store, only="month").select("work_date"), [(SEP_29,), (SEP_30,)]
    )
    for _ in range(2):
        open_second_of_october(store, control=month_end)
        assert_rows(
            read_tiers(store).select("work_date", "tier"),
            [
                (SEP_29, "history"),
                (SEP_30, "history"),
                (OCT_1, "month"),
                (OCT_2, "day"),
            ],
        )
        assert_rows(
            store.snapshots.read().select("work_date", "closed_by_file_seq"),
            [(OCT_1, 9)],
        )


@pytest.mark.parametrize("lost", [SEP_29, OCT_1])
def test_rollover_aborts_on_row_count_mismatch(spark, store, month_end, lost):
    store.attendance.truncate([lost])
    files_before = list_data_files(store.root)
    with pytest.raises(RowCountMismatchError, match=f"{lost} has 0 rows"):
        open_second_of_october(store, control=month_end)
    assert list_data_files(store.root) == files_before


@pytest.mark.parametrize(
    ("comparison", "deleted"),
    [
        ("=", [SEP_30]),
        ("<>", [SEP_29, OCT_1]),
        ("<", [SEP_29]),
        (">=", [SEP_30, OCT_1]),
    ],
)
def test_delete_by_date_rewrites_only_matching_partitions(
    store, month_end, comparison, deleted
):
    files_before = list_data_files(store.attendance.path)
    for _ in range(2):
        maintenance.delete_by_date(store.attendance, comparison, SEP_30)
    assert get_rewritten_partitions(files_before, store.attendance.path) == {
        str(work_date) for work_date in deleted
    }
    assert to_row_multiset(store.attendance.read()) == to_row_multiset(
        month_end.filter(~F.col("work_date").isin(deleted))
    )


def test_delete_by_date_rejects_unknown_comparison(store):
    with pytest.raises(ValueError, match="comparison"):
        maintenance.delete_by_date(store.attendance, "like", DAY)


@pytest.mark.parametrize(("strict", "night_exit"), [(False, "05:00"), (True, "06:00")])
def test_repair_updates_only_closed_days_in_open_month(
    spark, store, strict, night_exit
):
    work_dates = [date(2023, 8, 31), SEP_29, SEP_30]
    absence_fields = {
        "absence_code": 510,
        "status": "N",
        "reason": "Urlop",
        "clock_in": "     ",
    }
    rows = [
        make_attendance_row(1, work_date, **absence_fields) for work_date in work_dates
    ] + [make_attendance_row(2, SEP_29, **absence_fields)]
    store.attendance.append(make_input_df(spark, "stored_attendance", rows))
    late_punches = [
        *(make_punch_in(2200, 1, work_date) for work_date in work_dates),
        make_punch_out(500, 1, SEP_29),
        make_punch_out(600, 1, SEP_30),
    ]
    live_df = make_input_df(spark, "punches", late_punches)
    archive_df = make_input_df(
        spark,
        "punch_archive",
        [make_punch_in(2200, 2, SEP_29), make_punch_out(605, 2, SEP_30)],
    )
    site_config = Site(require_out_after_in=strict)
    files_before = list_data_files(store.attendance.path)
    for _ in range(2):
        maintenance.repair_closed_days(
            store.attendance, live_df, archive_df, site_config
        )
        assert_rows(
            store.attendance.read([SEP_29]).select(
                "clock_in", "clock_out", "status", "reason"
            ),
            [("22:00", night_exit, "O", "Urlop"), ("22:00", "06:05", "N", "Urlop")],
        )
    assert get_rewritten_partitions(files_before, store.attendance.path) == {
        str(SEP_29)
    }


def test_relabel_rewrites_stale_partitions_once(spark, store):
    current_row = make_attendance_row(1, DAY, area="ASSEMBLY", area_code="K01")
    stale_row = make_attendance_row(1, day(1), area="OLD")
    store.attendance.append(
        make_input_df(spark, "stored_attendance", [current_row, stale_row, stale_row])
    )
    areas_df = lookups(spark).areas
    absence_codes_df = lookups(spark).absence_codes
    files_before = list_data_files(store.attendance.path)
    assert (
        maintenance.relabel_table(store.attendance, areas_df, absence_codes_df).count()
        == 1
    )
    assert get_rewritten_partitions(files_before, store.attendance.path) == {
        str(day(1))
    }
    assert_rows(store.attendance.read().select("area"), [("ASSEMBLY",)] * 3)
    assert maintenance.relabel_table(
        store.attendance, areas_df, absence_codes_df
    ).isEmpty()
    with pytest.raises(DuplicateKeyError):
        maintenance.relabel_table(
            store.attendance, areas_df.union(areas_df), absence_codes_df
        )


def test_migration_quarantines_malformed_rows_and_is_idempotent(spark, store):
    # The malformed clock value is synthetic test data.
    rows = [
        make_attendance_row(clock_in=raw_clock)
        for raw_clock in ("605", "06:05", "03:0 ", "     ")
    ]
    source_df = make_input_df(spark, "stored_attendance", rows)
    for _ in range(2):
        maintenance.migrate(source_df, store)
        assert_rows(store.attendance.read().select("clock_in"), [("06:05",), (None,)])
        assert_rows(store.garbled.read().select("clock_in"), [("03:0 ",)])
    with pytest.raises(SchemaMismatchError):
        maintenance.migrate(
            source_df.withColumn("remark", F.lit("would be lost")), store
        )


def test_archiving_recovers_from_failure_before_purge(spark, tmp_path, monkeypatch):
    def fail_reload(_):
        raise InterruptedError

    live_table = FlatTable(spark, str(tmp_path), "live", PUNCHES)
    archive_table = PartitionedTable(spark, str(tmp_path), "archive", PUNCH_ARCHIVE)
    live_table.append(
        make_input_df(
            spark,
            "punches",
            [make_punch_in(600, 1, day(offset)) for offset in (-1, -1, 0, 1)],
        )
    )
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(live_table, "reload", fail_reload)
        maintenance.move_to_archive(live_table, archive_table, DAY)
    assert live_table.read().count() == 4
    maintenance.move_to_archive(live_table, archive_table, DAY)
    assert_rows(archive_table.read().select("work_date"), [(day(-1),), (day(1),)])
    assert_rows(live_table.read().select("work_date"), [(DAY,)])


def test_replace_days_ignores_duplicate_and_stale_roster_files(spark, tmp_path):
    roster_table = PartitionedTable(spark, str(tmp_path), "roster", ROSTER)
    staging_table = FlatTable(spark, str(tmp_path), "staging", ROSTER)
    original_rows = [make_roster_row(1), make_roster_row(2), make_roster_row(1, day(1))]
    revised_rows = [make_roster_row(3, file_seq=2)]
    for rows in (original_rows, revised_rows, revised_rows, original_rows):
        maintenance.replace_days(
            roster_table, staging_table, make_input_df(spark, "roster", rows)
        )
    assert_rows(
        roster_table.read().select("employee_id", "work_date"), [(3, DAY), (1, day(1))]
    )


def test_timesheet_export_overwrites_only_months_in_input(spark, tmp_path):
    night_shift_row = make_attendance_row(
        1, SEP_30, status="O", clock_in="21:30", clock_out="630"
    )
    first_input_dir = write_tables(
        tmp_path / "first",
        stored_attendance=[night_shift_row, make_attendance_row(1, OCT_1)],
    )
    second_input_dir = write_tables(
        tmp_path / "second",
        stored_attendance=[make_attendance_row(2, OCT_1, status="O")],
    )
    monthly_timesheet(spark, first_input_dir, str(tmp_path))
    assert_rows(
        monthly_timesheet(spark, second_input_dir, str(tmp_path)),
        [
            (1, date(2023, 9, 1), 1, 0, 1, 540, 480, 60, 0),
            (2, OCT_1, 1, 0, 0, 0, 0, 0, 1),
        ],
    )
