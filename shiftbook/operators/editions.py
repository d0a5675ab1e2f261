"""Day and month cutoffs, which determine the files a day's attendance may be built from.

Closing is driven by data, never by wall-clock time. A roster file closes the day that was open when
it arrived. A month closes once rosters for two later dates have arrived, which allows a full day
for the exits of its last night shift to arrive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.periods import filter_by_dates
from shiftbook.operators.roster import ISSUE_KEY, get_roster_issues
from shiftbook.schemas import LONG, ROSTER, ROSTER_ISSUES, columns
from shiftbook.sources.metadata import collect_bounded, create_local_df

# Sentinel `file_seq` values that sort before and after all files, respectively.
MIGRATED_CUTOFF = -(2**63)
OPEN_CUTOFF = 2**63 - 1

_EDITIONS_SCHEMA = columns(ROSTER_ISSUES, cutoff=LONG)


class Edition(NamedTuple):
    """A snapshot of a date, built from one roster issue and punch files numbered below `cutoff`."""

    work_date: date
    file_seq: int
    cutoff: int


class RosterCalendar:
    """An index of rostered dates and the files that issued their rosters.

    A store may also have `migrated` dates, whose attendance came from another loader, and months
    that were `reopened`, each mapped to the cutoff at which it was closed again.
    """

    def __init__(
        self,
        issues: Iterable[tuple[date, int]],
        migrated: Iterable[date] = (),
        reopened: Mapping[date, int] | None = None,
    ):
        self.issues = {(day, file_seq) for day, file_seq in issues}
        self._migrated = sorted(migrated)
        self._reopened = dict(reopened or {})
        self._files: dict[date, list[int]] = defaultdict(list)
        for day, file_seq in sorted(self.issues):
            self._files[day].append(file_seq)

    @classmethod
    def of(cls, roster: DataFrame) -> RosterCalendar:
        """Build a calendar from any table with `work_date` and `file_seq`."""
        return cls(collect_bounded(get_roster_issues(roster)))

    def with_issues(self, issues: Iterable[tuple[date, int]]) -> RosterCalendar:
        """Return a copy of this calendar with its roster issues replaced."""
        return RosterCalendar(issues, self._migrated, self._reopened)

    def open_day(self) -> date | None:
        return max([*self._files, *self._migrated], default=None)

    def standing(self) -> list[Edition]:
        """Return each date's current edition, in date order. Editions in closed months are final.

        Dates whose rosters all arrived after their month closed are omitted.
        """
        cutoffs = {month: self.month_cutoff(month) for month in _months(self._files)}
        editions = (
            self._edition(day, cutoffs[day.replace(day=1)]) for day in self._files
        )
        return [edition for edition in editions if edition]

    def inherited(self) -> list[Edition]:
        """Return an edition for each migrated date that no roster supersedes.

        Migrated dates count towards closing these months. A month closed by migrated dates alone
        has cutoff `MIGRATED_CUTOFF`.
        """
        first_seq_by_day = self._first_files() | dict.fromkeys(
            self._migrated, MIGRATED_CUTOFF
        )
        cutoffs = {
            month: self._cutoff(month, first_seq_by_day)
            for month in _months(self._migrated)
        }
        days = sorted(set(self._migrated).difference(edition_days(self.standing())))
        return [
            Edition(day, MIGRATED_CUTOFF, cutoffs[day.replace(day=1)]) for day in days
        ]

    def in_force(self) -> set[Edition]:
        """Return all effective editions: the union of `standing` and `inherited`."""
        return {*self.standing(), *self.inherited()}

    def closings(self) -> list[Edition]:
        """Return the edition of the open day as of each roster file's arrival."""
        latest_day_by_seq = {
            seq: day for day, file_seqs in self._files.items() for seq in file_seqs
        }
        closed_editions = []
        open_day = max(self._migrated, default=None)
        for file_seq, day in sorted(latest_day_by_seq.items()):
            if open_day:
                roster_edition = self._edition(open_day, file_seq)
                closed_editions.append(
                    roster_edition or Edition(open_day, MIGRATED_CUTOFF, file_seq)
                )
            open_day = max(day, open_day or day)
        return closed_editions

    def month_cutoff(self, month: date) -> int:
        """Return the exclusive upper bound on `file_seq` for a month's rostered dates."""
        return self._cutoff(month, self._first_files())

    def _first_files(self) -> dict[date, int]:
        return {day: file_seqs[0] for day, file_seqs in self._files.items()}

    def _cutoff(self, month: date, first_seq_by_day: Mapping[date, int]) -> int:
        later_seqs = sorted(
            file_seq
            for day, file_seq in first_seq_by_day.items()
            if day.replace(day=1) > month
        )
        return (
            max(later_seqs[1], self._reopened.get(month, MIGRATED_CUTOFF))
            if later_seqs[1:]
            else OPEN_CUTOFF
        )

    def _edition(self, day: date, cutoff: int) -> Edition | None:
        eligible_seqs = [
            file_seq for file_seq in self._files.get(day, ()) if file_seq < cutoff
        ]
        return Edition(day, eligible_seqs[-1], cutoff) if eligible_seqs else None


def edition_days(editions: Iterable[Edition]) -> list[date]:
    """Return the sorted, distinct dates of the given editions."""
    return sorted({edition.work_date for edition in editions})


def edition_roster(roster: DataFrame, editions: Sequence[Edition]) -> DataFrame:
    """Return each edition's roster rows, with its `cutoff`. Other dates are pruned at the scan."""
    editions_df = F.broadcast(
        create_local_df(roster.sparkSession, editions, _EDITIONS_SCHEMA)
    )
    return (
        filter_by_dates(roster, edition_days(editions))
        .select(*ROSTER.names)
        .join(editions_df, ISSUE_KEY)
    )


def _months(days: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in days}
