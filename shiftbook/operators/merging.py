"""Idempotent merges into stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.layout import group_by_day
from shiftbook.operators.periods import is_in_dates
from shiftbook.sources.metadata import collect_distinct_dates
from shiftbook.sources.tables import FlatTable, PartitionedTable


def insert_missing(table: PartitionedTable, source_df: DataFrame) -> list[date]:
    """Append the distinct rows not already in the table, and return the dates in `source_df`.

    Only those date partitions are read and nothing is rewritten. A single aggregation both
    deduplicates the input and excludes existing rows.
    """
    days = collect_distinct_dates(source_df)
    columns = table.schema.names
    if days:
        existing = table.read(days).withColumn("held", F.lit(True))
        combined = source_df.select(*columns, F.lit(False).alias("held")).unionByName(
            existing
        )
        deduplicated = group_by_day(combined, columns).agg(
            F.bool_or("held").alias("held")
        )
        table.append(deduplicated.filter("NOT held"), arranged=True)
    return days


def upsert(table: FlatTable, source_df: DataFrame, key_columns: Sequence[str]) -> None:
    """Update matching rows and insert new ones. `source_df` must be unique on `key_columns`."""
    value_columns = [name for name in table.schema.names if name not in key_columns]
    existing = table.read().select(
        *key_columns, F.struct(*value_columns).alias("stored")
    )
    incoming = source_df.select(
        *key_columns, F.struct(*value_columns).alias("incoming")
    )
    merged = existing.join(incoming, list(key_columns), "full")
    table.reload(
        merged.withColumn("row", F.coalesce("incoming", "stored")).select(
            *key_columns, "row.*"
        )
    )


def overwrite_daily_totals(
    table: FlatTable, daily_totals: DataFrame, days: Iterable[date]
) -> None:
    """Replace all of the table's rows for `days` with `daily_totals`."""
    table.reload(table.read().filter(~is_in_dates(days)).unionByName(daily_totals))
