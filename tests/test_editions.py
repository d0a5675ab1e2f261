"""Tests for day and month closing, checked against a sequential replay of the roster files."""

from datetime import date, timedelta
from random import Random

import pytest

from shiftbook.operators.editions import OPEN_CUTOFF, Edition, RosterCalendar
from shiftbook.operators.periods import OpenPeriod


def replay_editions(
    roster_versions: set[tuple[date, int]],
) -> tuple[list[Edition], list[Edition]]:
    months = {day.replace(day=1) for day, _ in roster_versions}
    seen_days, effective_seqs, closed_by, closings = set(), {}, {}, []
    for file_seq in sorted({file_seq for _, file_seq in roster_versions}):
        if seen_days:
            closings.append(
                Edition(max(seen_days), effective_seqs[max(seen_days)], file_seq)
            )
        days = {day for day, seq in roster_versions if seq == file_seq}
        seen_days |= days
        for month in months:
            if sum(day.replace(day=1) > month for day in seen_days) >= 2:
                closed_by.setdefault(month, file_seq)
        effective_seqs |= {
            day: file_seq for day in days if day.replace(day=1) not in closed_by
        }
    current_editions = [
        Edition(day, file_seq, closed_by.get(day.replace(day=1), OPEN_CUTOFF))
        for day, file_seq in sorted(effective_seqs.items())
    ]
    return current_editions, closings


def test_calendar_matches_sequential_replay():
    rng = Random(0)
    for _ in range(500):
        roster_versions = {
            (date(2023, 11, 20) + timedelta(10 * rng.randrange(9)), rng.randrange(12))
            for _ in range(rng.randrange(14))
        }
        calendar = RosterCalendar(roster_versions)
        assert (calendar.standing(), calendar.closings()) == replay_editions(
            roster_versions
        )


@pytest.mark.parametrize(
    ("days", "open_day", "open_month"),
    [
        ([], "2024-03-04", "2024-03-01"),
        (["2023-09-30"], "2023-09-30", "2024-03-01"),
        (["2023-09-29", "2023-09-30", "2023-10-01"], "2023-10-01", "2023-09-01"),
        (["2023-09-30", "2023-10-01", "2023-10-02"], "2023-10-02", "2023-10-01"),
        (["2022-10-05", "2023-10-05"], "2023-10-05", "2022-10-01"),
    ],
)
def test_open_month_lags_open_day(days, open_day, open_month):
    period = OpenPeriod.of(
        [date.fromisoformat(day) for day in days], as_of=date(2024, 3, 4)
    )
    assert (str(period.day), str(period.month)) == (open_day, open_month)
