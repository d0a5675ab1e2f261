"""Factories for test rows, lines and tables. All people, names and corrupt lines are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shiftbook.operators.lookups import Lookups
from shiftbook.schemas import INPUT_TABLES

DAY = date(2023, 9, 26)
NOON = datetime(2023, 9, 26, 12, tzinfo=UTC)

CODE_TABLES = {
    "areas": [
        {"cost_centre": "100001", "area": "ASSEMBLY", "area_code": "K01"},
        {"cost_centre": "300001", "area": "PAINT", "area_code": "K03"},
        {"cost_centre": "990001", "area": "OFFICE", "area_code": "K99"},
        {"cost_centre": "200001", "area": None, "area_code": None},
    ],
    "absence_codes": [
        {"absence_code": 0, "reason": "Brak", "status": "N"},
        {"absence_code": 510, "reason": "Urlop", "status": "N"},
        {"absence_code": 520, "reason": None, "status": "N"},
        {"absence_code": 530, "reason": "Delegacja", "status": "O"},
        {"absence_code": 540, "reason": "Do ustalenia", "status": None},
        {"absence_code": 701, "reason": "Kod zajęty", "status": "W"},
    ],
    "shift_codes": [
        {"work_code": "101", "shift": 1},
        {"work_code": "102", "shift": 2},
        {"work_code": "103", "shift": 3},
        {"work_code": "140", "shift": None},
        {"work_code": "901", "shift": 2},
        {"work_code": "902", "shift": None},
    ],
}


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def make_roster_row(
    employee_id: int = 1, work_date: date = DAY, file_seq: int = 1, **overrides
) -> dict:
    """Build a roster row, defaulting to a direct worker on the morning shift."""
    return {
        "employee_id": employee_id,
        "full_name": "TESTOWY JAN",
        "cost_centre": "100001",
        "worker_type": "2",
        "absence_code": 0,
        "work_date": work_date,
        "work_code": "101",
        "plant": "100",
        "file_seq": file_seq,
    } | overrides


def make_punch_in(
    clock: int, employee_id: int = 1, work_date: date = DAY, file_seq: int = 2
) -> dict:
    return {
        "employee_id": employee_id,
        "work_date": work_date,
        "clock": clock,
        "direction": 0,
        "file_seq": file_seq,
    }


def make_punch_out(
    clock: int, employee_id: int = 1, work_date: date = DAY, file_seq: int = 2
) -> dict:
    return make_punch_in(clock, employee_id, work_date, file_seq) | {"direction": 1}


def make_delegation_row(
    employee_id: int = 1, kind: str = "DO KZO", **overrides
) -> dict:
    """Build a delegation row, defaulting to a one-day transfer from unit A to unit B."""
    period = {"employee_id": employee_id, "valid_from": DAY, "valid_to": DAY}
    return period | {"kind": kind, "previous_unit": "A", "unit": "B"} | overrides


def make_attendance_row(
    employee_id: int = 1, work_date: date = DAY, **overrides
) -> dict:
    """Build a stored attendance row, defaulting to an unexplained absence."""
    date_parts = {"year": work_date.year, "month": work_date.month}
    return make_roster_row(employee_id, work_date) | date_parts | overrides


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def lookups(spark: SparkSession, delegations: Iterable[Mapping] = ()) -> Lookups:
    tables = {
        name: make_input_df(spark, name, rows) for name, rows in CODE_TABLES.items()
    }
    return Lookups(
        delegations=make_input_df(spark, "delegations", delegations), **tables
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet. Omitted tables use `CODE_TABLES` or are left empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        rows = tables.get(name, CODE_TABLES.get(name, ()))
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def format_punch_line(punch: Mapping) -> bytes:
    fields = (
        punch["employee_id"],
        punch["work_date"],
        punch["clock"],
        punch["direction"],
    )
    return "{:012d};{:%y%m%d}{:04d}{:02d}".format(*fields).encode()


def format_roster_line(row: Mapping) -> bytes:
    series, number = divmod(row["employee_id"], 100_000)
    fields = {name: value or "" for name, value in row.items()}
    return (
        f"{number:05d} {fields['full_name']:30} {fields['cost_centre']:6} {fields['worker_type']:1} "
        f"{fields['absence_code']:>3} {row['work_date']:%d.%m.%Y} {fields['work_code']:3} "
        f"{fields['plant']:3} {series:07d}"
    ).encode("cp1250")


def write_landing_file(
    landing_dir: Path,
    file_name: str,
    lines: Iterable[bytes],
    modified_at: datetime,
    line_ending: bytes = b"\r\n",
) -> None:
    """Write a file to the landing directory and set its modification time."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / file_name).write_bytes(
        b"".join(line + line_ending for line in lines)
    )
    os.utime(landing_dir / file_name, (modified_at.timestamp(),) * 2)
