"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(
    base_schema: StructType | None = None, /, **column_types: DataType
) -> StructType:
    """Build a schema from column names and types, appended to `base_schema` if given."""
    new_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([*(base_schema or []), *new_fields])


def order_columns_for_shuffle(names: Iterable[str]) -> list[str]:
    """Order column names to minimize the compressed shuffle size.

    A shuffled row stores the offset of each string, so a variable-length string changes the offsets
    of all later ones. Placing those columns last leaves long identical byte sequences across
    consecutive rows, which compress well.
    """
    return sorted(
        names,
        key=lambda name: (
            _VARYING_COLUMNS.index(name) if name in _VARYING_COLUMNS else -1
        ),
    )


_VARYING_COLUMNS = (
    *(
        "plant",
        "worker_type",
        "worker_class",
        "status",
        "work_code",
        "shift",
        "absence_code",
    ),
    *(
        "reason",
        "shift_note",
        "area",
        "area_code",
        "cost_centre",
        "clock_in",
        "clock_out",
    ),
    *("full_name", "employee_id", "clock"),
)

# The grain of the attendance table, and the join key for almost every large join.
EMPLOYEE_DAY_KEY = ["employee_id", "work_date"]

LANDING_FILES = columns(path=STRING, modified_at=TIMESTAMP)

LANDING_LINES = columns(line_id=LONG, path=STRING, raw=BINARY)

NUMBERED_FILES = columns(LANDING_FILES, file_seq=LONG)

FILE_LEDGER = columns(
    LANDING_FILES,
    line_count=LONG,
    loaded_count=LONG,
    loaded_at=TIMESTAMP,
    file_seq=LONG,
)

REJECTS = columns(path=STRING, kind=STRING, raw=BINARY, error=STRING, file_seq=LONG)

LINE_CORRECTIONS = columns(
    correction_id=LONG, path=STRING, raw=BINARY, corrected=BINARY
)

PUNCH_ARCHIVE = columns(employee_id=LONG, work_date=DATE, clock=INT, direction=INT)

PUNCHES = columns(PUNCH_ARCHIVE, file_seq=LONG)

ROSTER = columns(
    employee_id=LONG,
    full_name=STRING,
    cost_centre=STRING,
    worker_type=STRING,
    absence_code=LONG,
    work_date=DATE,
    work_code=STRING,
    plant=STRING,
    file_seq=LONG,
)

ROSTER_ISSUES = columns(work_date=DATE, file_seq=LONG)

DELEGATIONS = columns(
    employee_id=LONG,
    valid_from=DATE,
    valid_to=DATE,
    kind=STRING,
    swap_shift=INT,
    quantity=INT,
    unit=STRING,
    previous_unit=STRING,
)

ATTENDANCE = columns(
    employee_id=LONG,
    full_name=STRING,
    cost_centre=STRING,
    worker_type=STRING,
    work_code=STRING,
    absence_code=LONG,
    clock_in=STRING,
    clock_out=STRING,
    month=INT,
    year=INT,
    shift=INT,
    area=STRING,
    status=STRING,
    reason=STRING,
    worker_class=STRING,
    plant=STRING,
    work_date=DATE,
    shift_note=STRING,
    swap_quantity=INT,
    area_code=STRING,
)

SNAPSHOTS = columns(ATTENDANCE, closed_by_file_seq=LONG)

AREAS = columns(cost_centre=STRING, area=STRING, area_code=STRING)

ABSENCE_CODES = columns(absence_code=LONG, reason=STRING, status=STRING)

SHIFT_CODES = columns(work_code=STRING, shift=INT)

INPUT_TABLES = {
    "landing_files": LANDING_FILES,
    "landing_lines": LANDING_LINES,
    "file_ledger": FILE_LEDGER,
    "line_corrections": LINE_CORRECTIONS,
    "punches": PUNCHES,
    "punch_archive": PUNCH_ARCHIVE,
    "roster": ROSTER,
    "delegations": DELEGATIONS,
    "stored_attendance": ATTENDANCE,
    "areas": AREAS,
    "absence_codes": ABSENCE_CODES,
    "shift_codes": SHIFT_CODES,
}

LOOKUP_TABLES = ("areas", "absence_codes", "shift_codes", "delegations")
