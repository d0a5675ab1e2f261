"""The single interface for collecting rows to the driver and creating DataFrames from local rows.

Jobs need a few lists to select partitions and files: dates, roster issues and file names. These
grow over time but not with headcount, and a row limit is enforced when collecting them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftbook.errors import TooManyRowsError

MAX_COLLECT_ROWS = 1_000_000


def collect_bounded(df: DataFrame, at_most: int = MAX_COLLECT_ROWS) -> list[Row]:
    """Collect rows with timezone-aware timestamps, raising if there are more than `at_most`."""
    arrow_table = df.limit(at_most + 1).toArrow()
    if arrow_table.num_rows > at_most:
        raise TooManyRowsError(
            f"expected at most {at_most} rows of {', '.join(df.columns)}"
        )
    return [Row(**record) for record in arrow_table.to_pylist()]


def collect_distinct_dates(df: DataFrame, column: str = "work_date") -> list[date]:
    """Return the sorted distinct dates in a column, which must not contain nulls."""
    return sorted(day for (day,) in collect_bounded(df.select(column).distinct()))


def get_max_work_date(df: DataFrame) -> date | None:
    """Return the latest `work_date`, or None if there are no rows."""
    [(max_date,)] = collect_bounded(df.agg(F.max("work_date").alias("day")))
    return max_date


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to scan."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
