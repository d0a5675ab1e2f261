"""End-to-end CLI tests, from loading an empty store to running reports."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shiftbook.catalog import BATCH_JOBS, STREAM_JOBS
from shiftbook.cli import main
from tests.comparing import assert_rows, spark_settings
from tests.made_up import (
    DAY,
    NOON,
    make_arrow_table,
    day,
    write_landing_file,
    make_punch_in,
    format_punch_line,
    format_roster_line,
    make_roster_row,
    make_attendance_row,
    write_tables,
)


@pytest.fixture
def shiftbook(spark):
    """Provide a runner that executes a CLI command in the test session and returns its exit code."""

    def run_command(*args, **options) -> int:
        flags = [f"--{name}={value}" for name, value in options.items()]
        with spark_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            return main([*map(str, args), *flags])

    return run_command


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(BATCH_JOBS) + len(STREAM_JOBS)
    )


def test_load_withdraw_rebuild_and_report(spark, shiftbook, store, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "staff.txt",
        [
            format_roster_line(make_roster_row(1)),
            format_roster_line(make_roster_row(2)),
        ],
        NOON,
    )
    write_landing_file(
        landing_dir,
        "gate.txt",
        [format_punch_line(make_punch_in(558))],
        NOON + timedelta(hours=1),
    )
    (tmp_path / "site.toml").write_text('[plant_areas]\n100 = "NORTH"\n')

    assert shiftbook("lookups", data=data_dir, store=store.root) == 0
    assert shiftbook("load", landing=landing_dir, store=store.root) == 0
    assert shiftbook("withdraw", DAY, store=store.root) == 0
    assert store.attendance.read().isEmpty()
    assert shiftbook("verify", store=store.root) == 1
    assert shiftbook("rebuild", DAY, store=store.root, site=tmp_path / "site.toml") == 0
    assert shiftbook("verify", DAY, store=store.root, site=tmp_path / "site.toml") == 0
    assert shiftbook("export", 2, store=store.root, out=tmp_path / "record") == 0
    export_df = spark.read.parquet(str(tmp_path / "record"))
    assert_rows(export_df.select("table_name"), [("roster",), ("stored_attendance",)])
    assert (
        shiftbook("run", "daily_area_headcount", data=store.root, out=tmp_path / "out")
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(report_df.select("area", "rostered", "present"), [("NORTH", 2, 1)])


def test_migrate_from_legacy_loader(shiftbook, store, tmp_path):
    rows = [
        make_attendance_row(1, DAY, clock_in="605"),
        make_attendance_row(2, DAY),
        make_attendance_row(1, day(1)),
    ]
    data_dir = write_tables(
        tmp_path / "data", stored_attendance=rows, punches=[make_punch_in(600, 2)]
    )
    for command in ("lookups", "adopt", "migrate", "repair"):
        assert shiftbook(command, data=data_dir, store=store.root) == 0
    assert shiftbook("relabel", store=store.root) == 0
    assert_rows(
        store.attendance.read([DAY]).select("clock_in", "reason", "area"),
        [("06:05", "Obecny", "ASSEMBLY"), ("06:00", "Obecny", "ASSEMBLY")],
    )


def test_store_correction_and_maintenance_commands(shiftbook, store, tmp_path):
    # The malformed line is synthetic test data.
    correction = {
        "correction_id": 1,
        "path": "b.txt",
        "raw": b"torn",
        "corrected": format_punch_line(make_punch_in(5)),
    }
    data_dir = write_tables(tmp_path / "data", line_corrections=[correction])
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "a.txt", [format_roster_line(make_roster_row(1))], NOON
    )
    write_landing_file(
        landing_dir,
        "b.txt",
        [b"torn", format_punch_line(make_punch_in(600, 9, day(-40)))],
        NOON,
    )
    write_landing_file(
        landing_dir, "c.txt", [format_roster_line(make_roster_row(2))], NOON
    )
    assert shiftbook("lookups", data=data_dir, store=store.root) == 0
    assert shiftbook("load", landing=landing_dir, store=store.root) == 0
    assert shiftbook("correct", data=data_dir, store=store.root) == 0
    for command in (
        ["publish"],
        ["rollback", 3],
        ["reopen", DAY],
        ["compact"],
        ["erase", 30],
    ):
        assert shiftbook(*command, store=store.root) == 0
    changes_df = store.changes.read().select(
        "employee_id", "clock_in", "change", "load_seq"
    )
    assert_rows(changes_df, [(1, "00:05", "insert", 4), (2, None, "delete", 4)])
    assert_rows(store.punches.read().select("employee_id"), [(1,)])


def test_stream_processes_available_data_and_prints_result(shiftbook, tmp_path, capsys):
    for name, rows in {
        "roster": [make_roster_row(1), make_roster_row(2)],
        "punches": [make_punch_in(600)],
    }.items():
        (tmp_path / name).mkdir()
        pq.write_table(make_arrow_table(name, rows), tmp_path / name / "0.parquet")
    stream_dirs = {"feeds": tmp_path, "state": tmp_path / "state"}
    assert shiftbook("stream", "shift_turnout", **stream_dirs) == 1
    data_dir = write_tables(tmp_path / "data")
    assert shiftbook("stream", "shift_turnout", data=data_dir, **stream_dirs) == 0
    assert "|2023-09-26|100|1|2|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_run_passes_settings_to_job_and_rejects_unknown_keys(
    shiftbook, empty_dir, capsys
):
    assert (
        shiftbook("run", "open_period_status", data=empty_dir, set="as_of=2020-01-01")
        == 0
    )
    assert "2019-12-31" in capsys.readouterr().out
    assert shiftbook("run", "open_period_status", data=empty_dir, set="colour=red") == 1
    assert "no setting colour" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(shiftbook, tmp_path, capsys):
    assert shiftbook("run", "absence_spells", data=tmp_path) == 1
    assert "has no table stored_attendance" in capsys.readouterr().err
