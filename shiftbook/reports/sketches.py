"""Approximate reports built on bounded-size sketches, for when exact results aren't required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.dates import month_start
from shiftbook.operators.batches import union_batches
from shiftbook.operators.merging import upsert
from shiftbook.operators.punches import is_usable
from shiftbook.operators.stays import with_stay
from shiftbook.schemas import (
    BINARY,
    DATE,
    EMPLOYEE_DAY_KEY,
    LONG,
    PUNCH_ARCHIVE,
    columns,
)
from shiftbook.sources.inputs import read_input
from shiftbook.sources.scratch import new_scratch_path
from shiftbook.sources.tables import FlatTable

BADGE_SUMMARIES = columns(work_date=DATE, punch_rows=LONG, badge_sketch=BINARY)

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = (10, 50, 90, 99)


def summarize_badges(punches: DataFrame) -> DataFrame:
    """Aggregate usable punches into a row count and a mergeable HLL sketch of badges per date."""
    return (
        punches.filter(is_usable())
        .groupBy("work_date")
        .agg(
            F.count("*").alias("punch_rows"),
            F.hll_sketch_agg("employee_id", _SKETCH_BITS).alias("badge_sketch"),
        )
    )


def badges_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to punch counts and distinct badge estimates by day, week and month."""
    period_starts = {
        "day": F.col("work_date"),
        "week": F.trunc("work_date", "week"),
        "month": F.trunc("work_date", "month"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(
            ["punch_rows", "badge_sketch"],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("punch_rows").alias("punch_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("badge_sketch")).alias("badges"),
        )
    )


def approx_active_badges(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate distinct badges per day, week and month across live and archived punches.

    Daily summaries are upserted into a table under `summary_dir`, alongside those of earlier runs.
    """
    punches = union_batches(
        read_input(spark, data_dir, name).select(*PUNCH_ARCHIVE.names)
        for name in ("punches", "punch_archive")
    )
    root = summary_dir or new_scratch_path(spark, "summaries")
    summary_table = FlatTable(spark, root, "badge_summaries", BADGE_SUMMARIES)
    upsert(summary_table, summarize_badges(punches), ["work_date"])
    return badges_by_period(summary_table.read())


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of time on site for each plant, shift and month.

    Each percentile is a duration in minutes observed in its group. The `stays` count is exact.
    """
    quantiles = [percent / 100 for percent in _PERCENTILES]
    return (
        with_stay(read_input(spark, data_dir, "stored_attendance"))
        .select(*EMPLOYEE_DAY_KEY, "plant", "shift", "came", "minutes")
        .distinct()
        .groupBy(month_start(), "plant", "shift")
        .agg(
            F.count("*").alias("stays"),
            F.percentile_approx("minutes", quantiles, _PERCENTILE_ACCURACY).alias(
                "lengths"
            ),
        )
        .withColumns(
            {
                f"p{percent}": F.col("lengths")[i]
                for i, percent in enumerate(_PERCENTILES)
            }
        )
        .drop("lengths")
    )


def approx_overused_badges(
    spark: SparkSession, data_dir: str, share: float = 0.003
) -> DataFrame:
    """Find badges that account for more than `share` of all punches, without counting every badge.

    A frequent-items sketch returns at most 1 / `share` candidates, with no false negatives. A
    second scan counts each candidate exactly and puts all other badges in a single group.
    """
    punches = read_input(spark, data_dir, "punches").select("employee_id")
    candidates = (
        punches.freqItems(["employee_id"], share)
        .select(F.explode("employee_id_freqItems").alias("employee_id"))
        .withColumn("candidate", F.col("employee_id"))
    )
    return (
        punches.join(F.broadcast(candidates), "employee_id", "left")
        .groupBy(F.col("candidate").alias("employee_id"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(F.col("employee_id").isNotNull())
        .filter(F.col("estimated_rows") > F.col("total_rows") * share)
    )
