"""Helpers to split a backlog of loaded files into batches and to union batches."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.sources.metadata import collect_bounded


class FileRange(NamedTuple):
    """An inclusive range of file sequence numbers, from `first` to `last`."""

    first: int
    last: int

    def of(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `file_seq` is in this range."""
        return rows.filter(F.col("file_seq").between(self.first, self.last))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def file_ranges(tables: Iterable[DataFrame], max_batches: int) -> list[FileRange]:
    """Split the tables' source files, in load order, into at most `max_batches` even ranges."""
    file_seqs = union_batches(table.select("file_seq") for table in tables).distinct()
    # The unpartitioned window has just one row per file, and only the range bounds are collected.
    batched = file_seqs.withColumn(
        "batch", F.ntile(max_batches).over(Window.orderBy("file_seq"))
    )
    bounds = batched.groupBy("batch").agg(F.min("file_seq"), F.max("file_seq"))
    return [
        FileRange(first, last) for _, first, last in sorted(collect_bounded(bounds))
    ]
