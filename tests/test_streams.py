"""Test streaming jobs against brute-force results with out-of-order rows and per-batch restarts."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftbook.streaming.jobs import StreamJob, read_feed
from shiftbook.streaming.punches import (
    ClockTimes,
    GateTraffic,
    MissingExits,
    OnSiteBoard,
    RepeatSwipes,
)
from shiftbook.streaming.rosters import EmployeeMaster, ShiftTurnout
from tests.comparing import assert_rows, list_data_files
from tests.made_up import (
    CODE_TABLES,
    DAY,
    make_arrow_table,
    day,
    make_punch_in,
    make_punch_out,
    lookups,
    make_roster_row,
)

SIXTEEN_HOURS = timedelta(hours=16)


def at(work_date, clock: int) -> datetime:
    return datetime.combine(work_date, time(*divmod(clock, 100)))


def get_valid_punches(tables: dict) -> list[dict]:
    return [
        row
        for row in tables["punches"]
        if row["direction"] in (0, 1)
        and row["clock"] < 2400
        and row["clock"] % 100 < 60
    ]


def swipes(tables: dict) -> set[tuple[int, int, datetime]]:
    return {
        (row["employee_id"], row["direction"], at(row["work_date"], row["clock"]))
        for row in get_valid_punches(tables)
    }


def group_rows_by(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def clock_times(tables: dict):
    for key, rows in group_rows_by(
        get_valid_punches(tables), "employee_id", "work_date"
    ).items():
        first_file_seqs, formatted_times = [], []
        for direction, agg_func in enumerate((min, max)):
            direction_rows = [row for row in rows if row["direction"] == direction]
            first_file_seqs.append(
                min((row["file_seq"] for row in direction_rows), default=None)
            )
            candidate_times = [
                f"{at(DAY, row['clock']):%H:%M}"
                for row in direction_rows
                if row["file_seq"] == first_file_seqs[-1]
            ]
            formatted_times.append(agg_func(candidate_times, default=None))
        yield *key, formatted_times[0], formatted_times[0] and formatted_times[
            1
        ], *first_file_seqs


def on_site_board(tables: dict):
    sorted_swipes = sorted(swipes(tables), key=lambda swipe: (swipe[2], -swipe[1]))
    max_event_time = sorted_swipes[-1][2]
    for employee_id, direction, event_time in {
        swipe[0]: swipe for swipe in sorted_swipes
    }.values():
        yield employee_id, event_time, direction, direction == 0 and max_event_time - event_time <= SIXTEEN_HOURS


def gate_traffic(tables: dict):
    counts_by_window = defaultdict(Counter)
    for _, direction, event_time in swipes(tables):
        for offset_minutes in (0, 15, 30, 45):
            counts_by_window[
                event_time - timedelta(minutes=event_time.minute % 15 + offset_minutes)
            ][direction] += 1
    for window_start, counts in counts_by_window.items():
        yield window_start, window_start + timedelta(hours=1), counts[0], counts[1]


def repeat_swipes(tables: dict):
    sessions = []
    for *key, event_time in sorted(swipes(tables)):
        if (
            not sessions
            or sessions[-1][0] != key
            or event_time - sessions[-1][1][-1] > timedelta(minutes=5)
        ):
            sessions.append((key, []))
        sessions[-1][1].append(event_time)
    return [
        (*key, times[0], times[-1], len(times))
        for key, times in sessions
        if len(times) > 1
    ]


def missing_exits(tables: dict):
    all_swipes = swipes(tables)
    max_event_time = max(event_time for _, _, event_time in all_swipes)
    for employee_id, direction, entry_time in all_swipes:
        exit_deadline = entry_time + SIXTEEN_HOURS
        has_exit = any(
            swipe[:2] == (employee_id, 1) and entry_time < swipe[2] <= exit_deadline
            for swipe in all_swipes
        )
        if direction == 0 and exit_deadline <= max_event_time and not has_exit:
            yield employee_id, entry_time, exit_deadline


def employee_master(tables: dict):
    sort_columns = (
        "work_date",
        "file_seq",
        "cost_centre",
        "plant",
        "worker_type",
        "full_name",
    )
    for key, rows in group_rows_by(tables["roster"], "employee_id").items():
        latest_row = max(
            rows,
            key=lambda row: [
                (row[column] is not None, row[column]) for column in sort_columns
            ],
        )
        attributes = [
            latest_row[column]
            for column in ("full_name", "cost_centre", "worker_type", "plant")
        ]
        yield *key, *attributes, min(row["work_date"] for row in rows), latest_row[
            "work_date"
        ]


def shift_turnout(tables: dict):
    shift_by_work_code = {
        row["work_code"]: row["shift"] for row in CODE_TABLES["shift_codes"]
    }
    clocked_in = {
        (employee_id, event_time.date())
        for employee_id, direction, event_time in swipes(tables)
        if direction == 0
    }
    scheduled_by_shift = defaultdict(set)
    for (work_date,), rows in group_rows_by(tables["roster"], "work_date").items():
        for row in max(group_rows_by(rows, "file_seq").items())[1]:
            shift = shift_by_work_code.get(row["work_code"])
            if (
                shift
                and not row["absence_code"]
                and row["work_code"] not in ("900", "901", "902")
            ):
                scheduled_by_shift[work_date, row["plant"], shift].add(
                    (row["employee_id"], work_date)
                )
    for key, scheduled in scheduled_by_shift.items():
        yield *key, len(scheduled), len(scheduled & clocked_in), len(
            scheduled - clocked_in
        )


BRUTE_FORCE = {
    ClockTimes: clock_times,
    OnSiteBoard: on_site_board,
    GateTraffic: gate_traffic,
    RepeatSwipes: repeat_swipes,
    MissingExits: missing_exits,
    EmployeeMaster: employee_master,
    ShiftTurnout: shift_turnout,
}


def write_feeds_and_process(job: StreamJob, **tables: list[dict]) -> StreamJob:
    """Write one Parquet file per feed and run the job on all available input."""
    feed_dirs = {name: Path(f"{job.root}-{name}") for name in job.feeds}
    for name, feed_dir in feed_dirs.items():
        feed_dir.mkdir(exist_ok=True)
        file_index = len(list(feed_dir.iterdir()))
        pq.write_table(
            make_arrow_table(name, tables[name]), feed_dir / f"{file_index}.parquet"
        )
    job.catch_up(
        *(
            read_feed(job.spark, str(feed_dir), name)
            for name, feed_dir in feed_dirs.items()
        )
    )
    return job


@pytest.mark.parametrize("job_class", BRUTE_FORCE)
def test_result_is_correct_after_out_of_order_input_restarts_and_replay(
    spark, tmp_path, awkward, job_class
):
    job_kwargs = (
        {"shift_codes": lookups(spark).shift_codes} if job_class is ShiftTurnout else {}
    )
    create_job = partial(job_class, spark, str(tmp_path / "job"), **job_kwargs)
    first_batch, second_batch, third_batch = (
        {name: awkward[name][start::3] for name in job_class.feeds}
        for start in range(3)
    )

    def apply_batch_then_fail(*batch_args):
        create_job().apply_batch(*batch_args)
        raise InterruptedError("stopped before the batch was recorded")

    write_feeds_and_process(create_job(), **first_batch)
    failing_job = create_job()
    failing_job.apply_batch = apply_batch_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        write_feeds_and_process(failing_job, **second_batch)
    expected = list(BRUTE_FORCE[job_class](awkward))
    assert expected
    assert_rows(write_feeds_and_process(create_job(), **third_batch).result(), expected)


def test_alert_is_raised_when_due_and_retracted_by_late_arriving_exit(spark, tmp_path):
    job = MissingExits(spark, str(tmp_path / "job"))
    assert_rows(
        write_feeds_and_process(
            job, punches=[make_punch_in(2200), make_punch_out(1359, 2, day(1))]
        ).result(),
        [],
    )
    alert = (1, at(DAY, 2200), at(day(1), 1400))
    assert_rows(
        write_feeds_and_process(job, punches=[make_punch_out(0, 2, day(9))]).result(),
        [alert],
    )
    assert_rows(
        write_feeds_and_process(
            job, punches=[make_punch_out(2200), make_punch_out(1401, 1, day(1))]
        ).result(),
        [alert],
    )
    assert_rows(
        write_feeds_and_process(
            job, punches=[make_punch_out(1400, 1, day(1))]
        ).result(),
        [],
    )


def test_late_arriving_swipe_merges_sessions_across_midnight(spark, tmp_path):
    job = RepeatSwipes(spark, str(tmp_path / "job"))
    initial_punches = [
        make_punch_in(2350),
        make_punch_in(2354),
        *(make_punch_in(clock, 1, day(1)) for clock in (4, 9, 15)),
    ]
    assert write_feeds_and_process(job, punches=initial_punches).result().count() == 2
    merged_session = (1, 0, at(DAY, 2350), at(day(1), 9), 5)
    assert_rows(
        write_feeds_and_process(job, punches=[make_punch_in(2359)]).result(),
        [merged_session],
    )


def test_batch_without_valid_punches_produces_empty_result(spark, tmp_path):
    for job_class in (ClockTimes, OnSiteBoard, MissingExits):
        job = job_class(spark, str(tmp_path / job_class.__name__))
        assert (
            write_feeds_and_process(job, punches=[make_punch_in(2460)])
            .result()
            .isEmpty()
        )


@pytest.mark.parametrize("job_class", [OnSiteBoard, EmployeeMaster])
def test_single_row_batch_writes_only_one_row(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path / "job"))
    employee_ids = range(500)
    write_feeds_and_process(
        job,
        punches=[make_punch_in(600, n) for n in employee_ids],
        roster=[make_roster_row(n) for n in employee_ids],
    )
    files_before = list_data_files(job.root)
    write_feeds_and_process(
        job, punches=[make_punch_out(1400, 7)], roster=[make_roster_row(7, day(1))]
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(job.root) - files_before
        )
        == 1
    )
    assert job.result().count() == 500
