"""The tables that the loader manages under one root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType

from shiftbook import schemas
from shiftbook.schemas import (
    ATTENDANCE,
    BINARY,
    BOOLEAN,
    DATE,
    INT,
    LONG,
    STRING,
    columns,
)
from shiftbook.sources.scratch import new_scratch_path
from shiftbook.sources.tables import FlatTable, PartitionedTable

# Rosters and punches are written once but shuffled on every rebuild, and shuffles compress best
# when consecutive rows are similar. Sorting by name length also keeps their field offsets similar.
_ROSTER_SORT_ORDER = (
    *("file_seq", "plant", "worker_type", "work_code", "absence_code"),
    *("octet_length(full_name)", "cost_centre", "employee_id"),
)
_PUNCH_SORT_ORDER = ("direction", "clock", "file_seq", "employee_id")
# The archive's workload is mostly rewrites, so its sort order minimizes file size.
_ARCHIVE_SORT_ORDER = ("employee_id", "direction", "clock")


class Store:
    """The attendance store. A table that was never written reads as empty.

    Table names match the input table names, so `root` can be used as a report's data directory.

    Files are ingested in loads. Each load tags its rows with a `load_seq` equal to its first
    `file_seq`. The ledger is written last, so a retried load can identify and overwrite the partial
    output of its previous attempt.

    Attributes:
        roster: all loaded roster rows, including superseded issues.
        punches: all loaded punches, including late and unrostered ones.
        archive: deduplicated punches for all days except the open day, plus those `inherited` from
            another loader's archive.
        issues: the dates for which each file issued a roster.
        rejects: the raw bytes of lines that could not be loaded.
        claims: the `file_seq` and `load_seq` reserved for each file before its rows are written.
        ledger: the files whose load is complete.
        attendance: one row per roster row, updated until its month closes.
        snapshots: each day's attendance at the time a roster file closed it.
        changes: the attendance change log for each load, recorded once publishing is enabled.
        migrated: another loader's unpatched attendance for the months it left open.
        garbled: the original migrated attendance rows that had an unparseable clock time.
        corrected_lines: previously rejected lines that were loaded after correction.
        reopenings, superseded: the editions of reopened months, and the rows they replaced.
        rollbacks, undone_roster, undone_punches: the rolled-back files and their rows.
        departed: employees whose data erasure is in progress.
        lookups: the code tables and delegations, keyed by name.
        tables: all of the above.
    """

    def __init__(self, spark: SparkSession, root: str):
        def add_partitioned(
            name: str,
            base: StructType,
            *keys: str,
            order: Sequence[str] = (),
            **extra: DataType,
        ) -> PartitionedTable:
            schema = columns(base, **extra)
            table = PartitionedTable(
                spark, root, name, schema, keys or ["work_date"], order
            )
            self.tables.append(table)
            return table

        def add_flat(
            name: str, base: StructType | None = None, **extra: DataType
        ) -> FlatTable:
            table = FlatTable(spark, root, name, columns(base, **extra))
            self.tables.append(table)
            return table

        self.spark = spark
        self.root = root
        self.tables: list[PartitionedTable | FlatTable] = []
        self.roster = add_partitioned(
            "roster", schemas.ROSTER, order=_ROSTER_SORT_ORDER, load_seq=LONG
        )
        self.punches = add_partitioned(
            "punches", schemas.PUNCHES, order=_PUNCH_SORT_ORDER, load_seq=LONG
        )
        self.archive = add_partitioned(
            "punch_archive",
            schemas.PUNCH_ARCHIVE,
            order=_ARCHIVE_SORT_ORDER,
            inherited=BOOLEAN,
        )
        self.issues = add_partitioned(
            "issues", schemas.ROSTER_ISSUES, "load_seq", load_seq=LONG
        )
        self.rejects = add_partitioned(
            "rejects", schemas.REJECTS, "load_seq", load_seq=LONG
        )
        self.claims = add_flat("claims", schemas.NUMBERED_FILES, load_seq=LONG)
        self.ledger = add_flat("file_ledger", schemas.FILE_LEDGER)
        self.attendance = add_partitioned("stored_attendance", ATTENDANCE)
        self.snapshots = add_partitioned(
            "snapshots", schemas.SNAPSHOTS, "closed_by_file_seq"
        )
        self.changes = add_partitioned(
            "changes", ATTENDANCE, "load_seq", change=STRING, load_seq=LONG
        )
        self.migrated = add_partitioned("migrated", ATTENDANCE)
        self.garbled = add_partitioned("garbled", ATTENDANCE)
        self.corrected_lines = add_partitioned(
            "corrected_lines",
            self.rejects.schema,
            "batch",
            corrected=BINARY,
            batch=LONG,
        )
        self.reopenings = add_flat(
            "reopenings", month=DATE, edition=INT, cutoff=LONG, finished=BOOLEAN
        )
        self.superseded = add_partitioned(
            "superseded", ATTENDANCE, "work_date", "edition", edition=INT
        )
        self.rollbacks = add_flat("rollbacks", file_seq=LONG, finished=BOOLEAN)
        self.undone_roster = add_partitioned(
            "undone_roster", schemas.ROSTER, "file_seq", "work_date"
        )
        self.undone_punches = add_partitioned(
            "undone_punches", schemas.PUNCHES, "file_seq", "work_date"
        )
        self.departed = add_flat("departed", employee_id=LONG, last_seen=DATE)
        self.lookups = {
            name: add_flat(name, schemas.INPUT_TABLES[name])
            for name in schemas.LOOKUP_TABLES
        }

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch storage."""
        return cls(spark, new_scratch_path(spark, "store"))
