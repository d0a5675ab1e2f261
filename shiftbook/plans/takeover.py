"""Migration from a legacy loader. Migrated dates have no roster, so they can only be patched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.batches import file_ranges
from shiftbook.operators.editions import MIGRATED_CUTOFF, RosterCalendar
from shiftbook.operators.layout import batch_partitions
from shiftbook.operators.lookups import Lookups
from shiftbook.plans.closing import process_new_rows
from shiftbook.plans.maintenance import migrate
from shiftbook.plans.updating import (
    History,
    rebuild_days,
    receive_rows,
    restate_archive,
)
from shiftbook.schemas import PUNCH_ARCHIVE
from shiftbook.session import run_concurrently
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Written


def migrate_legacy_store(
    store: Store,
    attendance: DataFrame,
    archive: DataFrame,
    lookups: Lookups | None = None,
    site: Site = DEFAULT_SITE,
) -> Written:
    """Migrate a legacy loader's attendance and punch archive so that regular loads can continue.

    Months that are still open are patched immediately from the archive and any adopted punches.
    An unpatched copy of their rows is kept, and each later load patches from that copy until the
    month closes.
    """
    legacy_archive = (
        archive.select(*PUNCH_ARCHIVE.names)
        .distinct()
        .withColumn("inherited", F.lit(True))
    )
    migration_result, archive_result = run_concurrently(
        store.spark,
        lambda: migrate(attendance, store),
        lambda: store.archive.replace(legacy_archive),
    )
    editions = RosterCalendar([], migration_result.partitions).inherited()
    open_month_days = [day for day, _, cutoff in editions if cutoff != MIGRATED_CUTOFF]
    store.migrated.truncate(store.migrated.partitions().difference(open_month_days))
    for partition_batch in batch_partitions(store.attendance.read(open_month_days)):
        store.migrated.replace(store.attendance.read(partition_batch), arranged=True)
    history = History.of_store(store, lookups, site)
    overlapping_days = archive_result.partitions & store.punches.partitions()
    restate_archive(store, overlapping_days, history.calendar.open_day())
    rebuild_days(store, history, migration_result.partitions)
    return migration_result


def continue_migrated_store(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    store: Store | None = None,
    batches: int = 2,
) -> DataFrame:
    """Migrate legacy attendance and archive, load all rosters and punches, and return attendance.

    Rostered dates are built as usual. Migrated rows are patched with late, archived and overnight
    punches until their month closes, and the first roster triggers a snapshot of the migrated open
    day. `store` must be new or populated by an earlier run of this same call; it defaults to a
    scratch store.
    """
    store = store or Store.in_scratch(spark)
    lookups = Lookups.read(spark, data_dir)
    legacy_attendance = read_input(spark, data_dir, "stored_attendance", exact=True)
    migrate_legacy_store(
        store,
        legacy_attendance,
        read_input(spark, data_dir, "punch_archive"),
        lookups,
        site,
    )
    roster = read_input(spark, data_dir, "roster")
    punches = read_input(spark, data_dir, "punches")
    for file_range in file_ranges([roster, punches], batches):
        new_rows = receive_rows(
            store, file_range.of(roster), file_range.of(punches), file_range.first
        )
        process_new_rows(store, History.of_store(store, lookups, site), new_rows)
    return store.attendance.read()
