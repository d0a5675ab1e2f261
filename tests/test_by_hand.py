"""Test reports on synthetic rows against hand-computed results: ties, nulls and boundary values."""

from datetime import UTC, date, datetime, time
from hashlib import sha256

import pytest

from shiftbook.plans import closing, daily
from shiftbook.reports import (
    absence,
    file_audits,
    lending,
    misuse,
    punch_audits,
    roster_audits,
    staffing,
    working_time,
)
from tests.comparing import assert_rows
from tests.made_up import (
    DAY,
    day,
    make_delegation_row,
    make_punch_in,
    make_punch_out,
    make_roster_row,
    make_attendance_row,
    write_tables,
)

SEPTEMBER = date(2023, 9, 1)
SEP_30 = day(4)
OCTOBER = day(5)
SHIFT_SWAP_KIND = "zamiana zmian "


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def at(offset: int, clock: int) -> datetime:
    return datetime.combine(day(offset), time(*divmod(clock, 100)))


def make_rows_from_statuses(employee_id: int, statuses: str, **overrides) -> list[dict]:
    """Build daily attendance rows from `DAY`, one per status ('?' is null, '-' skips the day)."""
    return [
        make_attendance_row(
            employee_id,
            day(offset),
            status=None if status == "?" else status,
            **overrides,
        )
        for offset, status in enumerate(statuses)
        if status != "-"
    ]


def make_clocked_row(
    employee_id: int, offset: int, clock_in: str, clock_out: str | None, **overrides
) -> dict:
    return make_attendance_row(
        employee_id, day(offset), clock_in=clock_in, clock_out=clock_out, **overrides
    )


def between(start_offset: int, end_offset: int) -> dict:
    return {"valid_from": day(start_offset), "valid_to": day(end_offset)}


def make_ledger_row(
    file_seq: int, offset: int = 0, loaded: int = 1, path: str = "f.txt"
) -> dict:
    modified_at = at(offset, 2359).replace(tzinfo=UTC)
    counts = {"line_count": 9, "loaded_count": loaded}
    return {"path": path, "modified_at": modified_at, "file_seq": file_seq} | counts


def test_unexplained_absences_use_rolling_30_calendar_day_window(run):
    roster = [make_roster_row(1, day(n)) for n in (0, 1, 29, 30)]
    roster += [make_roster_row(2), make_roster_row(2, absence_code=510)]
    punches = [
        make_punch_in(600, 1, day(1)),
        make_punch_out(1400, 1, day(29)),
        make_punch_out(2460, 1, day(30)),
    ]
    assert_rows(
        run(absence.unexplained_absence_worklist, roster=roster, punches=punches),
        [
            (1, DAY, False, 1, None),
            (1, day(29), True, 2, day(1)),
            (1, day(30), False, 2, day(1)),
        ],
    )


def test_rollup_distinguishes_null_keys_from_subtotals(run):
    rows = make_rows_from_statuses(1, "NO?OWW", area=None) + make_rows_from_statuses(
        1, "N", area=None
    )
    levels = [("cost_centre", "100", None, "100001"), ("area", "100", None, None)]
    levels += [("plant", "100", None, None), ("total", None, None, None)]
    assert_rows(
        run(absence.monthly_absence_rollup, stored_attendance=rows),
        [(SEPTEMBER, *level, 4, 1, 1, 0.25) for level in levels]
        + [(OCTOBER, *level, 0, 0, 0, None) for level in levels],
    )


def test_tied_reasons_share_a_rank(run):
    rows = make_rows_from_statuses(
        1, "NN", reason="Urlop"
    ) * 2 + make_rows_from_statuses(1, "NO", reason="L4")
    rows += make_rows_from_statuses(2, "N") + make_rows_from_statuses(3, "N")
    assert_rows(
        run(absence.absence_reason_shares, stored_attendance=rows).drop(
            "month_start", "plant"
        ),
        [("Urlop", 2, 1, 0.4, 1), (None, 2, 2, 0.4, 1), ("L4", 1, 1, 0.2, 3)],
    )


def test_absence_spell_ends_at_day_off_or_gap_but_not_month_end(run):
    rows = make_rows_from_statuses(
        1, "N-NWNNON", absence_code=520
    ) + make_rows_from_statuses(1, "N", absence_code=510)
    assert_rows(
        run(absence.absence_spells, stored_attendance=rows).drop("employee_id"),
        [
            (DAY, DAY, 1, 510, day(6)),
            (day(2), day(2), 1, 520, day(6)),
            (SEP_30, OCTOBER, 2, 520, day(6)),
            (day(7), day(7), 1, 520, None),
        ],
    )


def test_top_20_scores_per_plant_break_ties_by_employee_id(run):
    rows = [
        row
        for employee_id in range(1, 22)
        for row in make_rows_from_statuses(employee_id, "NNN")
    ]
    rows += (
        make_rows_from_statuses(30, "N")
        + make_rows_from_statuses(30, "--N", plant=None)
        + make_rows_from_statuses(31, "N", plant=None)
    )
    assert_rows(
        run(
            absence.top_absence_scores,
            stored_attendance=rows + make_rows_from_statuses(32, "O"),
        ),
        [("100", 1, 30, 2, 2, 8), (None, 1, 31, 1, 1, 1)]
        + [
            ("100", employee_id + 1, employee_id, 1, 3, 3)
            for employee_id in range(1, 20)
        ],
    )


def test_flags_spike_at_five_absences_and_exactly_twice_baseline(run):
    rows = [
        make_attendance_row(n, DAY, status="N" if n == 0 else "O") for n in range(4)
    ]
    rows += [
        make_attendance_row(n, day(34), status="N" if n < 5 else "O") for n in range(10)
    ]
    rows += [
        make_attendance_row(0, day(35), status="N"),
        *(make_attendance_row(n, day(35)) for n in (0, 1)),
    ]
    assert_rows(
        run(absence.absence_spikes, stored_attendance=rows).drop("cost_centre"),
        [
            (DAY, 4, 1, 0.25, None, False),
            (day(34), 10, 5, 0.5, 0.25, True),
            (day(35), 12, 6, 0.5, None, False),
        ],
    )


def test_punches_in_or_after_closing_file_are_corrections(run):
    roster = [
        make_roster_row(1),
        make_roster_row(2),
        make_roster_row(3),
        make_roster_row(1, day(1), 5),
    ]
    punches = [
        make_punch_in(600, 1, DAY, 4),
        make_punch_out(1400, 1, DAY, 5),
        make_punch_in(600, 1, day(1), 9),
    ]
    punches += [
        make_punch_out(1400, 2, DAY, 4),
        make_punch_in(5, 2, DAY, 6),
        make_punch_in(600, 3),
        make_punch_in(500, 3, DAY, 6),
    ]
    assert_rows(
        run(punch_audits.corrections_after_close, roster=roster, punches=punches),
        [
            (1, DAY, 5, "06:00", None, "06:00", "14:00"),
            (2, DAY, 5, None, None, "00:05", "14:00"),
        ],
    )


def test_closed_month_corrections_start_after_second_subsequent_roster(run):
    roster = [make_roster_row(1, SEP_30), make_roster_row(2, SEP_30)]
    roster += [make_roster_row(1, OCTOBER, 3), make_roster_row(1, day(6), 5)]
    punches = [
        make_punch_in(2200, 1, SEP_30),
        make_punch_out(600, 1, OCTOBER, 6),
        make_punch_in(600, 2, SEP_30, 4),
    ]
    assert_rows(
        run(punch_audits.corrections_to_closed_months, roster=roster, punches=punches),
        [(1, SEP_30, 5, "22:00", None, "22:00", "06:00")],
    )


def test_punch_exceptions_use_10am_cutoff(run):
    roster = [make_roster_row(n) for n in range(1, 5)] + [
        make_roster_row(5, absence_code=510, work_code="902")
    ]
    punches = [
        make_punch_in(2200, 1),
        make_punch_out(959, 1, day(1)),
        make_punch_in(2200, 2),
        make_punch_out(1000, 2, day(1)),
    ]
    punches += [
        make_punch_out(959, 3),
        make_punch_out(1000, 4),
        make_punch_in(600, 5),
        make_punch_out(600, 5),
    ]
    findings = ("missing_exit", "entry_during_absence", "entry_on_day_off")
    assert_rows(
        run(punch_audits.punch_exceptions, roster=roster, punches=punches).drop(
            "work_date"
        ),
        [
            (2, "missing_exit", 2200),
            (4, "missing_entry", 1000),
            *((5, f, 600) for f in findings),
        ],
    )


def test_unrostered_badges_use_latest_version_of_each_rostered_date(run):
    roster = [
        make_roster_row(1),
        make_roster_row(2, DAY, 3),
        make_roster_row(1, day(1), 4),
    ]
    punches = [
        make_punch_in(600),
        make_punch_in(600, file_seq=7),
        make_punch_out(1400),
        make_punch_in(600, 1, day(2)),
    ]
    punches += [
        make_punch_in(600, 2),
        make_punch_in(2400, 8),
        make_punch_in(600, 9),
        make_punch_in(600, 9, day(1)),
    ]
    assert_rows(
        run(punch_audits.unrostered_badges, roster=roster, punches=punches),
        [(1, 2, 1, DAY, DAY, day(1)), (9, 2, 2, DAY, day(1), None)],
    )


def test_revisions_compare_sets_of_rows(run):
    def make_row(employee_id, file_seq, name, plant):
        return make_roster_row(employee_id, DAY, file_seq, full_name=name, plant=plant)

    roster = [
        make_roster_row(1),
        make_roster_row(2, DAY, 4),
        *(make_row(3, seq, None, "1") for seq in (1, 4, 4)),
    ]
    roster += [make_row(4, 1, "A", "1"), make_row(4, 4, "a", None)]
    roster += [make_row(5, 1, "A", "1"), make_row(5, 1, "B", "2")]
    roster += [make_row(5, 4, "A", "2"), make_row(5, 4, "B", "1")]
    changes = [
        ("removed", None),
        ("added", None),
        ("changed", "full_name,plant"),
        ("changed", ""),
    ]
    assert_rows(
        run(roster_audits.roster_revisions, roster=roster),
        [
            (DAY, 4, employee_id, 1, *change)
            for employee_id, change in zip((1, 2, 4, 5), changes)
        ],
    )


def test_code_audit_reports_missing_unlisted_and_incomplete_codes(run):
    roster = [
        make_roster_row(1, DAY, 0, work_code="old"),
        make_roster_row(1, cost_centre=None, work_code="140"),
    ]
    roster += [
        make_roster_row(2, day(n), cost_centre="", absence_code=999) for n in (0, 0, 3)
    ]
    assert_rows(
        run(roster_audits.unknown_code_audit, roster=roster),
        [
            ("cost_centre", None, "missing", 1, 1, DAY, DAY),
            ("work_code", "140", "incomplete", 1, 1, DAY, DAY),
            ("cost_centre", "", "missing", 2, 1, DAY, day(3)),
            ("absence_code", "999", "unlisted", 2, 1, DAY, day(3)),
        ],
    )


def test_name_variants_normalize_case_spacing_and_only_polish_diacritics(run):
    names = [(1, 0, "Żółć  jan "), (1, 1, "Żółć  jan "), *[(1, 2, "ZOLC JAN")] * 3]
    names += [(2, 0, "é"), (2, 1, "É"), (3, 0, "A"), (3, 1, None)]
    roster = [
        make_roster_row(employee_id, day(n), full_name=name)
        for employee_id, n, name in names
    ]
    assert_rows(
        run(roster_audits.employee_name_variants, roster=roster),
        [(1, 2, "Żółć  jan ", 1), (2, 2, "É", 2)],
    )


def test_punch_file_audit_classifies_every_row(run):
    punches = [
        make_punch_in(600),
        make_punch_in(600),
        make_punch_in(660),
        make_punch_in(600, file_seq=3),
        make_punch_in(550, file_seq=3),
    ]
    punches += [make_punch_out(1400, file_seq=4)]
    ledger = [
        make_ledger_row(2, 1, path="b"),
        make_ledger_row(2, 5, path="a"),
        make_ledger_row(3, 2, path="c"),
    ]
    assert_rows(
        run(file_audits.punch_file_audit, punches=punches, file_ledger=ledger),
        [
            (2, "a", day(1), 3, 1, 1, 1, 0, 0),
            (3, "c", day(2), 2, 0, 1, 0, 1, 1),
            (4, None, None, 1, 0, 0, 1, 0, None),
        ],
    )


def test_delivery_lag_uses_first_file_containing_each_punch(run):
    punches = [make_punch_in(clock) for clock in (600, 601, 602)] + [
        make_punch_in(700, file_seq=9)
    ]
    punches += [make_punch_in(600, file_seq=3), make_punch_out(1400, file_seq=3)]
    ledger = [make_ledger_row(2), make_ledger_row(3, 4)]
    assert_rows(
        run(file_audits.punch_delivery_lag, punches=punches, file_ledger=ledger),
        [(0, 3, 0.75), (4, 1, 1.0), (None, 1, None)],
    )


def test_ledger_audit_reports_all_findings_per_file(run):
    ledger = [
        make_ledger_row(1),
        make_ledger_row(1),
        make_ledger_row(2, loaded=-1),
        make_ledger_row(3),
        make_ledger_row(5),
    ]
    ledger += [make_ledger_row(4, loaded=7)] * 2
    punches = [make_punch_in(600, file_seq=file_seq) for file_seq in (3, 4, 6)]
    audit_rows = run(
        file_audits.ledger_load_audit, punches=punches, file_ledger=ledger
    ).collect()
    assert {
        row.file_seq: {k for k, v in row.asDict().items() if v is True}
        for row in audit_rows
    } == {
        1: {"entered_twice", "no_longer_held"},
        2: {"failed_load"},
        3: set(),
        4: {"entered_twice", "counts_differ"},
        5: {"counts_differ"},
        6: {"not_in_ledger"},
    }


def test_attendance_card_has_one_symbol_per_day_in_leap_february(run):
    daily_statuses = [
        (1, "O", 3),
        (1, "O", 2),
        (2, "O", 4),
        (2, "N", 1),
        (3, "N", 1),
        (3, "W", 1),
    ]
    daily_statuses += [(4, "W", 1), (4, None, 1), (29, "x", None)]
    rows = [
        make_attendance_row(1, date(2024, 2, n), status=status, shift=shift)
        for n, status, shift in daily_statuses
    ]
    assert_rows(
        run(working_time.monthly_attendance_card, stored_attendance=rows),
        [(1, date(2024, 2, 1), "2ONW" + "-" * 24 + "?", 5)],
    )


def test_lateness_wraps_around_midnight(run):
    clock_ins = [(0, "30"), (0, "00:30"), (1, "22:00"), (2, "2201"), (3, "1000")]
    rows = [
        make_clocked_row(employee_id, 0, clock_in, None, shift=3)
        for employee_id, clock_in in clock_ins
    ]
    rows += [make_clocked_row(9, 0, "23:00", None, shift=3, worker_type="3")]
    assert_rows(
        run(working_time.punctuality_by_cost_centre, stored_attendance=rows),
        [(SEPTEMBER, "100001", 3, 4, 2, 151, 0.5)],
    )


def test_pairs_entries_with_exits_within_16_hours(run):
    punches = [
        make_punch_in(2200),
        make_punch_out(1400, 1, day(1)),
        make_punch_in(2200, 2),
        make_punch_out(1401, 2, day(1)),
    ]
    punches += [
        make_punch_in(550, 3),
        make_punch_in(600, 3),
        make_punch_in(600, 3),
        make_punch_in(900, 3),
        make_punch_out(900, 3),
    ]
    assert_rows(
        run(working_time.pair_entries_with_exits, punches=punches),
        [
            (1, at(0, 2200), "paired", at(1, 1400), 960),
            (2, at(0, 2200), "open", None, None),
            (3, at(0, 550), "entered_again", None, None),
            (3, at(0, 600), "paired", at(0, 900), 180),
            (3, at(0, 900), "open", None, None),
        ],
    )


def test_rest_of_exactly_11_hours_is_not_flagged(run):
    rows = [
        make_clocked_row(1, 0, "22:00", "600"),
        make_clocked_row(1, 1, "17:00", "23:00"),
        make_clocked_row(1, 2, "959", "09:00"),
    ]
    rows += [
        make_clocked_row(1, 3, "05:00", None),
        make_clocked_row(1, 3, "08:00", "09:00"),
    ]
    assert_rows(
        run(working_time.short_rest_periods, stored_attendance=rows),
        [
            (1, day(2), at(2, 959), at(1, 2300), 659),
            (1, day(3), at(3, 800), at(3, 900), -60),
        ],
    )


def test_exactly_48_hours_in_7_days_is_not_flagged(run):
    rows = [make_clocked_row(1, n, "18:00", "06:00") for n in (0, 1, 2, 6)] + [
        make_clocked_row(1, 6, "06:00", "07:00")
    ]
    rows += [make_clocked_row(1, 7, "18:00", "06:01")]
    breaches_df = run(working_time.weekly_hours_breaches, stored_attendance=rows)
    assert_rows(breaches_df, [(1, day(7), 2881, 4)])


def test_35_hour_gap_counts_as_weekly_rest_but_missing_clock_out_does_not(run):
    rows = [
        make_clocked_row(1, n, "06:00", None if n == 5 else "14:00") for n in range(12)
    ]
    for employee_id, clock_out in [(2, "19:00"), (3, "19:01")]:
        rows += [
            make_clocked_row(employee_id, n, "06:00", clock_out)
            for n in range(12)
            if n != 5
        ]
    assert_rows(
        run(working_time.weekly_rest_breaches, stored_attendance=rows),
        [(1, at(0, 600), at(11, 1400), 12), (3, at(0, 600), at(11, 1901), 11)],
    )


def test_occupancy_counts_distinct_employees_across_midnight(run):
    rows = [
        make_clocked_row(1, 0, "22:00", "01:00"),
        make_clocked_row(1, 0, "23:00", "23:30"),
    ]
    rows += [
        make_clocked_row(2, 0, "21:00", "22:00"),
        make_clocked_row(3, 0, "22:30", "22:30"),
    ]
    rows += [make_clocked_row(4, 1, "00:59", "02:00")]
    assert_rows(
        run(staffing.plant_peak_occupancy, stored_attendance=rows),
        [("100", DAY, 1, "21:00", 180), ("100", day(1), 2, "00:59", 121)],
    )


def test_returning_to_an_assignment_starts_a_new_version(run):
    plants = [(0, None), (2, None), (3, None), (3, "175"), (6, None)]
    roster = [make_roster_row(1, day(n), plant=plant) for n, plant in plants]
    history_df = run(staffing.employee_assignment_history, roster=roster)
    assert_rows(
        history_df.drop("employee_id", "cost_centre", "worker_type"),
        [
            (1, None, DAY, day(2), 2),
            (2, "175", day(3), day(5), 1),
            (3, None, day(6), None, 1),
        ],
    )


def test_headcount_movements_span_gaps_in_roster_dates(run):
    roster = [
        make_roster_row(1, plant=None),
        make_roster_row(2, plant=None),
        make_roster_row(3),
    ]
    roster += [
        make_roster_row(1, day(3), plant=None),
        *(make_roster_row(n, day(3)) for n in (1, 3, 4)),
    ]
    assert_rows(
        run(staffing.headcount_movements, roster=roster),
        [(day(3), "100", 3, 1, 1, 0, 0), (day(3), None, 0, 0, 0, 1, 1)],
    )


def test_swap_date_range_is_inclusive(run):
    periods = [(1, 3), (1, 3), (3, 3), (6, 9), (3, 1)]
    swaps = [
        make_delegation_row(1, SHIFT_SWAP_KIND, swap_shift=2, **between(*period))
        for period in periods
    ]
    punches = [
        make_punch_in(clock, 1, day(n))
        for n, clock in enumerate([1400, 1459, 1500, 2100, 1400])
    ]
    punches += [make_punch_in(1300, 1, day(3), file_seq=3)]
    assert_rows(
        run(lending.swap_compliance, delegations=swaps, punches=punches),
        [(1, day(1), day(3), 2, 3, 1, 1, 1), (1, day(3), day(3), 2, 1, 0, 1, 0)],
    )


def test_overlapping_loans_count_a_worked_day_once(run):
    loans = [
        make_delegation_row(**between(1, 4)),
        make_delegation_row(**between(3, 5)),
        make_delegation_row(kind=SHIFT_SWAP_KIND),
    ]
    loans += [
        make_delegation_row(unit="A"),
        make_delegation_row(unit="C", **between(4, 4)),
    ]
    rows = make_rows_from_statuses(1, "OONOOOO")
    assert_rows(
        run(
            lending.loaned_days_between_units, delegations=loans, stored_attendance=rows
        ),
        [
            (SEPTEMBER, "A", "B", 3, 1),
            (OCTOBER, "A", "B", 1, 1),
            (SEPTEMBER, "A", "C", 1, 1),
        ],
    )


def test_delegations_conflict_on_single_day_overlap(run):
    rows = [
        make_delegation_row(1, SHIFT_SWAP_KIND, swap_shift=2, **between(0, 2)),
        make_delegation_row(unit=None),
    ]
    rows += [
        make_delegation_row(1, SHIFT_SWAP_KIND, swap_shift=10, **between(2, 5)),
        make_delegation_row(**between(0, 3)),
    ]
    rows += [make_delegation_row(unit="b", **between(1, 2))] * 2 + [
        make_delegation_row(unit="C", **between(4, 9))
    ]
    assert_rows(
        run(lending.conflicting_delegations, delegations=rows),
        [
            (1, "shift", "10", "2", day(2), day(2)),
            (1, "unit", "B", "b", day(1), day(2)),
        ],
    )


def test_buddy_punching_requires_four_days_in_small_groups(run):
    rows = [make_clocked_row(1, n, "605", "14:00") for n in range(4)] + [
        make_clocked_row(2, 0, "06:05", "14:00")
    ]
    rows += [
        make_clocked_row(n, offset, "06:05", "1400")
        for n in (2, 3, 4)
        for offset in (1, 2, 3)
    ]
    rows += [
        make_clocked_row(n, offset, "06:00", "14:00")
        for n in range(5, 10)
        for offset in range(4)
    ]
    assert_rows(
        run(misuse.buddy_punching_pairs, stored_attendance=rows),
        [(1, 2, 4, DAY, day(3))],
    )


def test_presumed_presence_sample_size_is_five_percent_rounded_up(run):
    rows = [
        make_attendance_row(n, status="O", clock_in=[None, "", "  "][n % 3])
        for n in range(21)
    ] * 2
    rows += [
        make_attendance_row(50, status="O", clock_in="600"),
        make_attendance_row(51),
        make_attendance_row(52, status="O", plant=None),
    ]
    hashes = {n: sha256(f"{n}|2023-09-26".encode()).hexdigest() for n in range(53)}
    sampled_ids = sorted(range(21), key=hashes.get)[:2]
    assert_rows(
        run(misuse.presumed_presence_sample, stored_attendance=rows),
        [
            (None, 52, DAY, hashes[52], 1),
            *(("100", n, DAY, hashes[n], 21) for n in sampled_ids),
        ],
    )


def test_rule_usage_counts_overridden_absences(run):
    roster = [make_roster_row(n, absence_code=510) for n in (1, 2)] + [
        make_roster_row(3),
        make_roster_row(4),
    ]
    roster += [make_roster_row(5, absence_code=530, work_code="888")]
    usage_df = run(
        daily.presence_rule_usage,
        roster=roster,
        punches=[make_punch_in(600, 1), make_punch_in(600, 3)],
    )
    assert_rows(
        usage_df.drop("month_start", "plant"),
        [
            ("punch_overrides_absence", 2, 1),
            ("lookup_absence", 1, 0),
            ("presume_by_work_code", 1, 0),
            (None, 1, 0),
        ],
    )


def test_swapped_period_labels_fail_reconciliation(run):
    rows = [
        make_attendance_row(1, SEP_30, month=10),
        make_attendance_row(1, OCTOBER, month=9),
        make_attendance_row(2, DAY, year=None),
    ]
    rows += [make_attendance_row(1, date(2024, 1, 1))] * 2
    assert_rows(
        run(closing.reconcile_period_counts, stored_attendance=rows),
        [
            (2023, 9, 2, 1, 2, 0, False),
            (2023, 10, 1, 1, 1, 0, False),
            (None, 9, 0, 1, 0, 0, False),
            (2024, 1, 2, 2, 0, 1, True),
        ],
    )


def test_same_unit_delegation_requires_non_transfer_kind(run):
    roster = [make_roster_row(n) for n in range(1, 6)] + [
        make_roster_row(6, worker_type="1")
    ]
    rows = [
        make_delegation_row(1),
        make_delegation_row(1, **between(-3, 0)),
        make_delegation_row(1, unit="a", **between(0, 9)),
    ]
    rows += [
        make_delegation_row(2, "do kzt ", unit="A"),
        make_delegation_row(3, "INNE", unit="A"),
        make_delegation_row(6),
    ]
    rows += [
        make_delegation_row(4, SHIFT_SWAP_KIND),
        make_delegation_row(4, None),
        make_delegation_row(4, unit=None),
    ]
    rows += [
        make_delegation_row(5, valid_to=None),
        make_delegation_row(5, **between(1, 2)),
    ]
    workers_df = run(daily.delegated_workers, roster=roster, delegations=rows)
    assert_rows(workers_df, [(1, DAY, 2), (3, DAY, 1)])


def test_overnight_clock_out_uses_10am_cutoff_across_year_end(run):
    shift_date = date(2023, 12, 31)
    next_date = date(2024, 1, 1)
    roster = [make_roster_row(n, shift_date) for n in range(1, 6)]
    punches = [make_punch_in(2200, n, shift_date) for n in range(1, 5)] + [
        make_punch_out(600, 5, shift_date)
    ]
    punches += [
        make_punch_out(2200, 1, shift_date),
        make_punch_out(959, 1, next_date),
        make_punch_out(600, 1, next_date, file_seq=3),
    ]
    punches += [
        make_punch_out(600, 2, shift_date),
        make_punch_out(1000, 2, next_date),
        make_punch_out(0, 3, next_date),
    ]
    punches += [make_punch_out(2201, 4, shift_date), make_punch_out(600, 4, next_date)]
    clocks_df = run(daily.night_aware_clock_times, roster=roster, punches=punches)
    assert_rows(
        clocks_df.filter("clock_in = '22:00'").drop("work_date", "clock_in"),
        [(1, "09:59", True, 719), (3, "00:00", True, 120)]
        + [(2, None, False, None), (4, "22:01", False, 1)],
    )
    assert clocks_df.count() == 4
