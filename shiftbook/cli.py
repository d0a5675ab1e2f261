"""The command line. This is the only place that reads the wall clock."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiftbook.catalog import BATCH_JOBS, STREAM_JOBS
from shiftbook.errors import ShiftbookError
from shiftbook.operators.lookups import Lookups, read_code_table
from shiftbook.plans import (
    housekeeping,
    loading,
    maintenance,
    publishing,
    revising,
    takeover,
)
from shiftbook.plans.inspecting import export_employee_records, verify_store
from shiftbook.plans.updating import History, rebuild_days
from shiftbook.schemas import LOOKUP_TABLES
from shiftbook.session import build_session
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.landing import LandingFolder
from shiftbook.sources.metadata import collect_bounded
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Written
from shiftbook.streaming.jobs import read_feed
from shiftbook.streaming.landing import watch_landing_folder

_FOLDER_HELP = {
    "data": "a folder of input tables, or a store",
    "store": "the root folder of the attendance store",
    "landing": "the folder in which roster and punch files arrive",
    "feeds": "a folder with roster/ and punches/, in which Parquet files arrive",
    "state": "the stream job's own folder",
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in {**BATCH_JOBS, **STREAM_JOBS}.items():
            verb = "run" if name in BATCH_JOBS else "stream"
            print(f"{verb} {name}\n    {_get_job_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shiftbook").setLevel(logging.INFO)
    try:
        arguments.action(build_session(arguments.cores), arguments)
    except ShiftbookError as error:
        print(f"shiftbook: {error}", file=sys.stderr)
        return 1
    return 0


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report, audit, model or rehearsal over a folder of tables."""
    job = BATCH_JOBS[arguments.job]
    given = dict(arguments.set)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(given.keys() - accepted):
        raise ShiftbookError(
            f"{arguments.job} has no setting {unknown[0]}; it has {accepted}"
        )
    usual = {"site": arguments.site, "as_of": _now().date(), "loaded_at": _now()}
    settings = {
        name: value for name, value in usual.items() if name in accepted
    } | given
    _write_or_show(job(spark, arguments.data, **settings), arguments.out)


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Bring a stream job up to date with its feeds, or keep it so."""
    job_class = STREAM_JOBS[arguments.job]
    settings = {}
    if "shift_codes" in inspect.signature(job_class).parameters:
        if not arguments.data:
            raise ShiftbookError(f"{arguments.job} needs --data for its shift codes")
        shift_codes = read_code_table(spark, arguments.data, "shift_codes")
        settings = {"shift_codes": shift_codes, "site": arguments.site}
    job = job_class(spark, arguments.state, **settings)
    feeds = [
        read_feed(spark, f"{arguments.feeds}/{table}", table) for table in job.feeds
    ]
    job.start(*feeds, every=arguments.every).awaitTermination()
    _write_or_show(job.result(), arguments.out)


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Load the landing folder's new files into a store, once or for as long as they come."""
    landing = LandingFolder(spark, arguments.landing)
    store = Store(spark, arguments.store)
    if every := arguments.every:
        watch = watch_landing_folder(
            landing, store, _now, site=arguments.site, every=every
        )
        watch.awaitTermination()
    else:
        for arrival in loading.load_landing_folder(
            landing, store, _now(), site=arguments.site
        ):
            print(
                f"loaded {arrival.roster.rows} roster rows and {arrival.punches.rows} punches"
            )


def lookups(spark: SparkSession, arguments: Namespace) -> None:
    """Give a store the code tables and delegations that its next loads are to use."""
    tables = {name: read_input(spark, arguments.data, name) for name in LOOKUP_TABLES}
    loading.refresh_lookups(Store(spark, arguments.store), **tables)


def adopt(spark: SparkSession, arguments: Namespace) -> None:
    """Start a new store from the rosters, punches and ledger of another loader."""
    arrival = loading.adopt_history(Store(spark, arguments.store), arguments.data)
    print(
        f"adopted {arrival.roster.rows} roster rows and {arrival.punches.rows} punches"
    )


def migrate(spark: SparkSession, arguments: Namespace) -> None:
    """Take another loader's attendance and punch archive into a store, for loads to carry on."""
    stored = read_input(spark, arguments.data, "stored_attendance", exact=True)
    archive = read_input(spark, arguments.data, "punch_archive")
    _print_write_summary(
        takeover.migrate_legacy_store(
            Store(spark, arguments.store), stored, archive, site=arguments.site
        )
    )


def repair(spark: SparkSession, arguments: Namespace) -> None:
    """Patch the open month's closed days from a store's punches and another loader's archive."""
    store = Store(spark, arguments.store)
    live = store.punches.read()
    archive = read_input(spark, arguments.data, "punch_archive")
    _print_write_summary(
        maintenance.repair_closed_days(store.attendance, live, archive, arguments.site)
    )


def relabel(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh a store's areas, statuses and reasons from its current lookups."""
    store = Store(spark, arguments.store)
    codes = Lookups.read(spark, arguments.store)
    changes = maintenance.relabel_table(
        store.attendance, codes.areas, codes.absence_codes, arguments.site
    )
    maintenance.relabel_table(
        store.migrated, codes.areas, codes.absence_codes, arguments.site
    )
    print(f"relabelled {changes.count()} rows")


def rebuild(spark: SparkSession, arguments: Namespace) -> None:
    """Build some days of a store again from its rosters and punches."""
    store = Store(spark, arguments.store)
    _print_write_summary(
        rebuild_days(
            store, History.of_store(store, site=arguments.site), arguments.days
        )
    )


def withdraw(spark: SparkSession, arguments: Namespace) -> None:
    """Delete the attendance of a day, or of all days that meet a comparison with it."""
    attendance = Store(spark, arguments.store).attendance
    maintenance.delete_by_date(attendance, arguments.comparison, arguments.day)


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """From now on, note in a store's changes table what each load changes in attendance."""
    publishing.enable_change_feed(Store(spark, arguments.store))


def correct(spark: SparkSession, arguments: Namespace) -> None:
    """Load those of a store's rejected lines that a table of line corrections has mended."""
    store = Store(spark, arguments.store)
    corrections = read_input(spark, arguments.data, "line_corrections")
    _write_or_show(
        revising.reload_rejects(store, corrections, site=arguments.site), arguments.out
    )


def reopen(spark: SparkSession, arguments: Namespace) -> None:
    """Take what came late into the closed month of a date, and keep its earlier edition."""
    store = Store(spark, arguments.store)
    _print_write_summary(
        revising.reopen_month(store, arguments.day, site=arguments.site)
    )


def rollback(spark: SparkSession, arguments: Namespace) -> None:
    """Undo files that were loaded by mistake, given by their numbers in the ledger."""
    _print_write_summary(
        revising.roll_back(
            Store(spark, arguments.store), arguments.files, site=arguments.site
        )
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the small roster and punch files of a store's closed months."""
    store = Store(spark, arguments.store)
    _write_or_show(
        housekeeping.compact_store(store, arguments.file_rows), arguments.out
    )


def erase(spark: SparkSession, arguments: Namespace) -> None:
    """Remove for good, from all of a store's tables, those not seen for over so many days."""
    store = Store(spark, arguments.store)
    _write_or_show(
        housekeeping.erase_departed(store, arguments.retention_days), arguments.out
    )


def verify(spark: SparkSession, arguments: Namespace) -> None:
    """Check a store's attendance, issues and archive against its raw rows, on all or some days."""
    store = Store(spark, arguments.store)
    findings = sorted(
        collect_bounded(
            verify_store(store, arguments.days or None, site=arguments.site)
        )
    )
    for table, day, missing, surplus in findings:
        print(f"{table} of {day}: {missing} rows missing, {surplus} too many")
    if findings:
        raise ShiftbookError(f"{store.root} differs from its raw rows")


def export(spark: SparkSession, arguments: Namespace) -> None:
    """Gather every row that a store holds about some employees."""
    store = Store(spark, arguments.store)
    _write_or_show(export_employee_records(store, arguments.employees), arguments.out)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shiftbook", description="Time and attendance on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that run and stream accept.")

    def command(action: Callable, *folders: str) -> ArgumentParser:
        summary = _get_job_summary(action)
        added = commands.add_parser(action.__name__, help=summary, description=summary)
        added.set_defaults(action=action)
        for name in folders:
            added.add_argument(
                f"--{name}", required=True, metavar="DIR", help=_FOLDER_HELP[name]
            )
        added.add_argument(
            "--site", type=_site, default=DEFAULT_SITE, help="a TOML settings file"
        )
        added.add_argument(
            "--cores", type=int, help="run on this machine, with so many threads"
        )
        return added

    out = {"metavar": "DIR", "help": "write the result as Parquet to this new folder"}
    every = {"metavar": "INTERVAL", "help": "keep looking for files, as in '1 minute'"}

    running = command(run, "data")
    running.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    running.add_argument("--out", **out)
    running.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    streaming = command(stream, "feeds", "state")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument("--data", metavar="DIR", help=_FOLDER_HELP["data"])
    streaming.add_argument("--out", **out)
    streaming.add_argument("--every", **every)

    command(load, "landing", "store").add_argument("--every", **every)
    for action in (lookups, adopt, migrate, repair):
        command(action, "data", "store")
    for action in (relabel, publish):
        command(action, "store")
    command(correct, "data", "store").add_argument("--out", **out)
    command(reopen, "store").add_argument("day", type=date.fromisoformat)
    command(rollback, "store").add_argument(
        "files", type=int, nargs="+", metavar="FILE_SEQ"
    )
    compacting = command(compact, "store")
    compacting.add_argument(
        "--file-rows", type=int, default=housekeeping.TARGET_ROWS_PER_FILE
    )
    compacting.add_argument("--out", **out)
    erasing = command(erase, "store")
    erasing.add_argument("retention_days", type=int)
    erasing.add_argument("--out", **out)
    exporting = command(export, "store")
    exporting.add_argument("employees", type=int, nargs="+", metavar="EMPLOYEE_ID")
    exporting.add_argument("--out", required=True, **out)
    command(verify, "store").add_argument("days", type=date.fromisoformat, nargs="*")
    command(rebuild, "store").add_argument("days", type=date.fromisoformat, nargs="+")
    withdrawing = command(withdraw, "store")
    withdrawing.add_argument("day", type=date.fromisoformat)
    withdrawing.add_argument(
        "--comparison", choices=maintenance.COMPARISONS, default="="
    )
    return parser


def _site(path: str) -> Site:
    try:
        return Site.from_toml(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out, mode="errorifexists")
    else:
        result.show(truncate=False)


def _print_write_summary(written: Written) -> None:
    print(f"wrote {written.rows} rows for {len(written.partitions)} dates")


def _now() -> datetime:
    return datetime.now(UTC)
