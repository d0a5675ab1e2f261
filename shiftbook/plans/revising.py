"""On-demand revisions to stored history: reload corrected lines, reopen months and roll back files.

Unlike a regular load, these operations may modify closed months. They never modify the daily
snapshots, which record what was reported at the time. Each operation records its intent in the
store first, so an interrupted run can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.codes import PUNCH_FILE, ROSTER_FILE
from shiftbook.operators.editions import OPEN_CUTOFF, RosterCalendar, edition_days
from shiftbook.operators.files import last_file_seq
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.layout import batch_partitions
from shiftbook.operators.lookups import Lookups
from shiftbook.operators.parsing import (
    check_lines,
    ingest_punches,
    ingest_roster,
    valid_rows,
)
from shiftbook.operators.periods import require_equal_counts, with_adjacent_dates
from shiftbook.operators.roster import ISSUE_KEY, get_first_issues, get_roster_issues
from shiftbook.plans.loading import (
    DEFAULT_LOADED_AT,
    adopt_history,
    load_landing_folder,
    require_finished_loads,
    working_store,
)
from shiftbook.plans.updating import (
    History,
    apply_punch_batches,
    rebuild_days,
    receive_rows,
    restate_archive,
    store_calendar,
)
from shiftbook.session import run_concurrently
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.landing import LandingTables
from shiftbook.sources.metadata import collect_bounded, create_local_df
from shiftbook.sources.store import Store
from shiftbook.sources.tables import FlatTable, PartitionedTable, Written

log = logging.getLogger(__name__)

FIRST_EDITION = 1

_LINE_KEY = ["path", "raw"]


def reload_rejects(
    store: Store,
    corrections: DataFrame,
    lookups: Lookups | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Reload each rejected line whose latest correction is valid, as if it had arrived corrected.

    A line keeps its file's kind and `file_seq`, and is removed from the rejects once its row is
    stored and its dates are rebuilt. Rejects from rolled-back files are skipped. Returns the
    cumulative `reloaded` count and the `still_rejected` count for each file that had rejects.
    """
    require_finished_loads(store)
    last_batch = max(store.corrected_lines.partitions(), default=0)
    if (
        not store.rejects.read()
        .join(store.corrected_lines.read([last_batch]), _LINE_KEY, "semi")
        .isEmpty()
    ):
        _load_corrected(store, last_batch, lookups, site)

    latest_corrections = corrections.groupBy(_LINE_KEY).agg(
        F.max_by("corrected", "correction_id").alias("typed")
    )
    corrected_rejects = (
        store.rejects.read()
        .join(store.rollbacks.read(), "file_seq", "left_anti")
        # The no-op concat on the join key forces a separate shuffle, so a skewed key can be split.
        .join(
            hint_sort_merge(
                latest_corrections.withColumn("path", F.concat("path", F.lit("")))
            ),
            _LINE_KEY,
        )
        .withColumns(
            {"arrived": F.col("raw"), "was": F.col("error"), "raw": F.col("typed")}
        )
    )
    valid_lines = check_lines(corrected_rejects).filter("error IS NULL")
    audit_columns = {
        "corrected": F.col("raw"),
        "raw": F.col("arrived"),
        "error": F.col("was"),
    }
    if store.corrected_lines.replace(
        valid_lines.withColumns(audit_columns | {"batch": F.lit(last_batch + 1)})
    ).rows:
        _load_corrected(store, last_batch + 1, lookups, site)

    lines = store.corrected_lines.read().unionByName(
        store.rejects.read(), allowMissingColumns=True
    )
    return lines.groupBy("path", "file_seq").agg(
        F.count("batch").alias("reloaded"),
        F.count_if(F.isnull("batch")).alias("still_rejected"),
    )


def reload_corrected_lines(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Load new files, apply corrections to their rejected lines, and return the attendance.

    Only the latest correction for a line is applied, and only if it is valid. It applies to every
    duplicate of the line, even in a month that closed after the line's file arrived.
    """
    store = Store.in_scratch(spark)
    lookups = Lookups.read(spark, data_dir)
    adopt_history(store, data_dir)
    landing = LandingTables.read(spark, data_dir)
    load_landing_folder(landing, store, DEFAULT_LOADED_AT, lookups, site)
    report = reload_rejects(
        store, read_input(spark, data_dir, "line_corrections"), lookups, site
    )
    for path, _, reloaded, rejected in report.toLocalIterator():
        log.info("%s: %d lines reloaded, %d still rejected", path, reloaded, rejected)
    return store.attendance.read()


def reopen_month(
    store: Store, month: date, lookups: Lookups | None = None, site: Site = DEFAULT_SITE
) -> Written:
    """Rebuild a closed month from all files as a new edition, then close it again.

    `month` can be any date in the month. The previous edition is kept in full in
    `store.superseded`. This is a no-op for an open month, or for one that has received no rows
    since it was last reopened.
    """
    require_finished_loads(store)
    month, calendar = month.replace(day=1), store_calendar(store)
    known_days = {day for day, _ in calendar.issues} | store.attendance.partitions()
    days = [day for day in known_days if day.replace(day=1) == month]
    if calendar.month_cutoff(month) == OPEN_CUTOFF or not days:
        return Written()
    entries = collect_bounded(
        store.reopenings.read().filter(F.col("month") == month).drop("month")
    )
    edition, cutoff, finished = max(entries, default=(FIRST_EDITION, None, True))
    if finished:
        tables = store.roster.read(days), store.punches.read(
            with_adjacent_dates(days, +1)
        )
        new_cutoff = max(map(last_file_seq, tables)) + 1
        if edition > FIRST_EDITION and new_cutoff <= cutoff:
            return Written()
        current = store.attendance.read(days)
        for partition_batch in batch_partitions(current):
            edition_rows = store.attendance.read(partition_batch).withColumn(
                "edition", F.lit(edition)
            )
            store.superseded.replace(edition_rows, arranged=True)
        superseded = store.superseded.read(days).filter(F.col("edition") == edition)
        require_equal_counts(current, superseded, "superseded edition")
        edition, cutoff = edition + 1, new_cutoff
        _append_to_journal(store.reopenings, [(month, edition, cutoff, False)])
    result = rebuild_days(store, History.of_store(store, lookups, site), days)
    _append_to_journal(store.reopenings, [(month, edition, cutoff, True)])
    return result


def read_editions(store: Store) -> DataFrame:
    """Return all current and `superseded` attendance rows with their `edition` numbers."""
    latest_editions = (
        store.reopenings.read().groupBy(F.col("month").alias("reopened")).max("edition")
    )
    edition = F.coalesce("max(edition)", F.lit(FIRST_EDITION)).alias("edition")
    current = (
        store.attendance.read()
        .join(
            F.broadcast(latest_editions),
            F.trunc("work_date", "month") == F.col("reopened"),
            "left",
        )
        .select(
            *store.attendance.schema.names, edition, F.lit(False).alias("superseded")
        )
    )
    return current.unionByName(
        store.superseded.read().withColumn("superseded", F.lit(True))
    )


def reopen_closed_month(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    month: date | None = None,
) -> DataFrame:
    """Reopen a month (default: earliest rostered) and return all attendance in both editions."""
    store = Store.in_scratch(spark)
    apply_punch_batches(spark, data_dir, site, store, batches=1)
    month = month or min(store.roster.partitions(), default=date.min)
    reopen_month(store, month, Lookups.read(spark, data_dir), site)
    return read_editions(store)


def roll_back(
    store: Store,
    files: Iterable[int],
    lookups: Lookups | None = None,
    site: Site = DEFAULT_SITE,
) -> Written:
    """Roll back files by `file_seq` as if they had never been loaded, including in closed months.

    Their rows move to the store's rollback tables, and any roster issues and punches they
    superseded take effect again. Their ledger entries are kept so that the same paths are not
    reloaded. Any interrupted rollback is completed along with this one.
    """
    require_finished_loads(store)
    finished_by_file = dict(sorted(collect_bounded(store.rollbacks.read())))
    pending = {*files, *finished_by_file} - {
        file_seq for file_seq, finished in finished_by_file.items() if finished
    }
    if not pending:
        return Written()
    _append_to_journal(store.rollbacks, [(file_seq, False) for file_seq in pending])
    rollback_filter = F.col("file_seq").isin(pending)

    def move_rows(source: PartitionedTable, target: PartitionedTable) -> DataFrame:
        target.replace(source.read().filter(rollback_filter))
        source.delete(
            rollback_filter, within=source.partitions_of(target.read(pending))
        )
        return target.read(pending)

    roster, punches, _ = run_concurrently(
        store.spark,
        lambda: move_rows(store.roster, store.undone_roster),
        lambda: move_rows(store.punches, store.undone_punches),
        lambda: store.issues.delete(rollback_filter),
    )
    history = History.of_store(store, lookups, site)
    old_calendar = history.calendar.with_issues(
        [*history.calendar.issues, *collect_bounded(get_roster_issues(roster))]
    )
    result = _rebuild_affected(store, history, old_calendar, roster, punches)
    _append_to_journal(store.rollbacks, [(file_seq, True) for file_seq in pending])
    return result


def roll_back_loaded_files(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    files: Collection[int] | None = None,
) -> DataFrame:
    """Roll back `files`, given as `file_seq` values, and return the resulting attendance.

    Defaults to the latest roster file, the latest file that reissued a date, and the punch file
    with the most rows.
    """
    store, lookups = working_store(spark, data_dir, site)
    roll_back(
        store,
        _select_default_rollback_files(store) if files is None else files,
        lookups,
        site,
    )
    return store.attendance.read()


def _load_corrected(
    store: Store, batch: int, lookups: Lookups | None, site: Site
) -> None:
    accepted = store.corrected_lines.read([batch])
    lines = accepted.withColumn("raw", F.col("corrected"))
    roster = valid_rows(ingest_roster(lines.filter(F.col("kind") == ROSTER_FILE)))
    punches = valid_rows(ingest_punches(lines.filter(F.col("kind") == PUNCH_FILE)))
    # `load_seq` counts up from 0 for file loads and is negative for correction loads.
    receive_rows(store, roster, punches, load_seq=-batch)
    history = History.of_store(store, lookups, site)
    previous_issues = (
        store.issues.read().filter(F.col("load_seq") != -batch).select(*ISSUE_KEY)
    )
    old_calendar = history.calendar.with_issues(collect_bounded(previous_issues))
    _rebuild_affected(store, history, old_calendar, roster, punches)
    affected_loads = store.rejects.partitions_of(accepted)
    remaining = store.rejects.read(affected_loads).join(
        hint_sort_merge(accepted), _LINE_KEY, "left_anti"
    )
    store.rejects.replace(remaining, covering=affected_loads)


def _rebuild_affected(
    store: Store,
    history: History,
    old_calendar: RosterCalendar,
    roster: DataFrame,
    punches: DataFrame,
) -> Written:
    """Rebuild the dates that the added or removed rows apply to, or whose edition they change."""
    new_calendar = history.calendar
    first_seq_by_day = dict(collect_bounded(get_first_issues(roster)))
    first_punch_seq_by_day = dict(collect_bounded(get_first_issues(punches)))
    for punch_day, file_seq in first_punch_seq_by_day.items():
        for day in with_adjacent_dates([punch_day], -1):
            first_seq_by_day[day] = min(file_seq, first_seq_by_day.get(day, file_seq))
    affected_days = [
        day
        for day, _, cutoff in new_calendar.in_force()
        if first_seq_by_day.get(day, OPEN_CUTOFF) < cutoff
    ]
    changed_edition_days = edition_days(
        old_calendar.in_force() ^ new_calendar.in_force()
    )
    changed_open_days = ({old_calendar.open_day()} ^ {new_calendar.open_day()}) - {None}
    restate_archive(
        store, changed_open_days.union(first_punch_seq_by_day), new_calendar.open_day()
    )
    return rebuild_days(
        store,
        history,
        affected_days + changed_edition_days,
        unrostered=changed_edition_days,
    )


def _select_default_rollback_files(store: Store) -> set[int]:
    issues = sorted(store_calendar(store).issues)
    reissues = [
        file_seq
        for (day, _), (next_issue_day, file_seq) in zip(issues, issues[1:])
        if day == next_issue_day
    ]
    by_size = (
        store.punches.read()
        .groupBy("file_seq")
        .count()
        .orderBy(F.desc("count"), "file_seq")
    )
    largest = [row.file_seq for row in collect_bounded(by_size.limit(1))]
    return {
        max(files) for files in ([seq for _, seq in issues], reissues, largest) if files
    }


def _append_to_journal(journal: FlatTable, entries: Iterable[tuple]) -> None:
    journal.append(create_local_df(journal.spark, entries, journal.schema).coalesce(1))
