"""Test helpers for comparing DataFrames with DuckDB query results and with each other."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shiftbook.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the input tables found in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC so that Spark and DuckDB results can be compared."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    table = normalize_timestamps(
        table.toArrow() if isinstance(table, DataFrame) else table
    )
    columns = [
        (
            [
                None if value is None else float(f"{value:.12g}")
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns))


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra rows, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order."""
    assert_same_rows(to_row_multiset(df), Counter(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the DuckDB query result."""
    actual = normalize_timestamps(df.toArrow())
    expected = normalize_timestamps(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(to_row_multiset(actual), to_row_multiset(expected))


def list_data_files(folder: str) -> set[Path]:
    """List the Parquet files under `folder`. Names are unique per write, so rewrites are detectable."""
    return {path for path in Path(folder).rglob("part-*.parquet") if path.is_file()}


def get_rewritten_partitions(files_before: set[Path], folder: str) -> set[str]:
    """Return the values of partitions whose files changed since a `list_data_files` snapshot."""
    changed_files = files_before ^ list_data_files(folder)
    return {
        path.relative_to(folder).parts[0].partition("=")[2] for path in changed_files
    }


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings within a `with` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
