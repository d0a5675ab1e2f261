"""Audits of loaded files: row counts, delivery lag and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.dates import utc_date
from shiftbook.operators.batches import union_batches
from shiftbook.operators.punches import deduplicate_punches, is_usable, mark_admitted
from shiftbook.sources.inputs import read_input


def punch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each punch file's rows by outcome: unusable, repeated, admitted or outranked.

    Also counts late-arriving punches: those first seen in the file more than a day after their
    work date.
    """
    punches = read_input(spark, data_dir, "punches")
    file_day_key = ["file_seq", "work_date"]
    received_counts = punches.groupBy(*file_day_key).agg(
        F.count("*").alias("total"), F.count_if(is_usable()).alias("usable")
    )
    deduplicated_counts = (
        mark_admitted(punches)
        .groupBy(*file_day_key)
        .agg(F.count("*").alias("originals"), F.count_if("admitted").alias("admitted"))
    )
    is_late = (F.datediff("file_date", "work_date") > 1).cast("int")
    return (
        received_counts.join(deduplicated_counts, file_day_key, "left")
        .fillna(0, ["originals", "admitted"])
        .join(
            deduplicate_ledger(read_input(spark, data_dir, "file_ledger")),
            "file_seq",
            "left",
        )
        .groupBy("file_seq", "path", "file_date")
        .agg(
            F.sum("total").alias("total_rows"),
            (F.sum("total") - F.sum("usable")).alias("unusable_rows"),
            (F.sum("usable") - F.sum("originals")).alias("repeated_rows"),
            F.sum("admitted").alias("admitted_rows"),
            (F.sum("originals") - F.sum("admitted")).alias("outranked_rows"),
            F.sum(F.col("originals") * is_late).alias("late_rows"),
        )
    )


def punch_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between a punch's work date and its first arrival.

    This helps decide when a period can be closed. `share_arrived` is the cumulative share received
    within that many days. Punches from files missing from the ledger are counted in a separate row
    with a null lag and share.
    """
    known_lag_count = F.when(F.col("days_late").isNotNull(), F.col("punches"))
    # The window is unpartitioned, but its input has only one row per `days_late` value.
    running_total = F.sum(known_lag_count).over(Window.orderBy("days_late"))
    return (
        deduplicate_punches(read_input(spark, data_dir, "punches"))
        .groupBy("file_seq", "work_date")
        .agg(F.count("*").alias("punches"))
        .join(
            deduplicate_ledger(read_input(spark, data_dir, "file_ledger")),
            "file_seq",
            "left",
        )
        .groupBy(F.datediff("file_date", "work_date").alias("days_late"))
        .agg(F.sum("punches").alias("punches"))
        .withColumn(
            "share_arrived",
            running_total / F.sum(known_lag_count).over(Window.partitionBy()),
        )
    )


def ledger_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's ledger entries against the stored roster and punch row counts.

    A path in the ledger is never reloaded, so an undetected failed load means permanent data loss.
    Returns one row per `file_seq`, with a flag for each check. Files older than the oldest stored
    row are flagged `no_longer_held`; their counts can't be verified, so `counts_differ` is false.
    """
    stored_rows = union_batches(
        read_input(spark, data_dir, name).select("file_seq")
        for name in ("roster", "punches")
    )
    stored_counts = stored_rows.groupBy("file_seq").agg(
        F.count("*").alias("stored_rows")
    )
    entry_count = F.col("ledger_rows")
    reported_count = F.col("reported_rows")
    is_retained = (
        F.col("file_seq") >= stored_counts.agg(F.min("file_seq")).scalar()
    ).eqNullSafe(True)
    checks = {
        "not_in_ledger": entry_count == 0,
        "entered_twice": entry_count > 1,
        "failed_load": reported_count < 0,
        "no_longer_held": ~is_retained & (reported_count > 0),
        "counts_differ": is_retained
        & (reported_count >= 0)
        & (reported_count != F.col("stored_rows")),
    }
    return (
        read_input(spark, data_dir, "file_ledger")
        .groupBy("file_seq")
        .agg(
            F.min("path").alias("path"),
            F.count("*").alias("ledger_rows"),
            F.max("line_count").alias("reported_lines"),
            F.max("loaded_count").alias("reported_rows"),
        )
        .join(stored_counts, "file_seq", "full")
        .fillna(0, ["ledger_rows", "stored_rows"])
        .withColumns(
            {name: condition.eqNullSafe(True) for name, condition in checks.items()}
        )
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Return one `path` and `file_date` per `file_seq`; overlapping runs left duplicate entries."""
    return ledger.groupBy("file_seq").agg(
        F.min("path").alias("path"), utc_date(F.min("modified_at")).alias("file_date")
    )
