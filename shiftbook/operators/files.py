"""Discover, sequence and classify new landing files, and build their ledger rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.codes import PUNCH_FILE, ROSTER_FILE
from shiftbook.functions.dates import audit_time
from shiftbook.schemas import FILE_LEDGER
from shiftbook.sources.metadata import collect_bounded

FILE_SUFFIX = ".txt"
FAILED_LOAD = -1


def find_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return text files whose path isn't in the ledger. New content at a known path is ignored."""
    return files.filter(F.col("path").endswith(FILE_SUFFIX)).join(
        ledger, "path", "left_anti"
    )


def last_file_seq(ledger: DataFrame) -> int:
    """Return the highest `file_seq` assigned so far, or 0 if there is none."""
    [(last_seq,)] = collect_bounded(
        ledger.agg(F.coalesce(F.max("file_seq"), F.lit(0)).alias("last"))
    )
    return last_seq


def assign_file_sequence(files: DataFrame, last_seq: int) -> DataFrame:
    """Assign `file_seq` after `last_seq`, oldest first. The global window has one row per file."""
    row_number = F.row_number().over(Window.orderBy("modified_at", "path"))
    return files.withColumn("file_seq", row_number.cast("long") + last_seq)


def classify_files(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `kind`, `line_count` and any `extra_aggs` for each non-empty file.

    Roster fields are space-delimited and punch fields are not, so a first line with at least two
    spaces identifies a roster. File names are not a reliable indicator.
    """
    without_spaces = F.replace(F.col("raw").cast("string"), F.lit(" "), F.lit(""))
    is_space_delimited = F.length("raw") - F.octet_length(without_spaces) >= 2
    kind = F.when(F.min_by(is_space_delimited, "line_id"), ROSTER_FILE).otherwise(
        PUNCH_FILE
    )
    line_count = F.count("*").alias("line_count")
    return lines.groupBy("path").agg(kind.alias("kind"), line_count, *extra_aggs)


def describe_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `kind` and `line_count` to files. Empty files default to punch files with zero lines."""
    classified = files.join(classify_files(lines), "path", "left")
    return classified.fillna({"kind": PUNCH_FILE, "line_count": 0})


def record_file_load(
    files: DataFrame, loaded_rows: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Build ledger rows for classified files, counting the `loaded_rows` from each.

    A null `kind` means the file disappeared before it was read; it is recorded as `FAILED_LOAD`.
    """
    counts = loaded_rows.groupBy("file_seq").agg(F.count("*").alias("loaded_count"))
    default_count = F.when(F.col("kind").isNull(), FAILED_LOAD).otherwise(0)
    audit_columns = {
        "loaded_count": F.coalesce("loaded_count", default_count),
        "modified_at": audit_time(F.col("modified_at")),
        "loaded_at": audit_time(F.lit(loaded_at)),
    }
    return (
        files.join(counts, "file_seq", "left")
        .withColumns(audit_columns)
        .select(*FILE_LEDGER.names)
    )
