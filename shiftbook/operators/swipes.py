"""Process punches in event-time order, regardless of their source file.

A *swipe* is a distinct valid punch with its epoch `minute`. Windows over swipes are partitioned by
time block as well as by badge to limit skew: a shared badge is spread over many tasks, and each
window partition holds at most two swipes per minute for about a week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.codes import EXIT
from shiftbook.functions.clocks import MINUTES_PER_DAY, clock_to_minutes, epoch_minute
from shiftbook.operators.punches import is_entry, is_exit, is_usable
from shiftbook.schemas import DATE, INT, LONG, columns

SWIPES = columns(employee_id=LONG, work_date=DATE, direction=INT, minute=LONG)

MAX_VISIT_MINUTES = 16 * 60

_BLOCK_MINUTES = 7 * MINUTES_PER_DAY


def punches_to_swipes(punches: DataFrame) -> DataFrame:
    """Convert valid punches to the `SWIPES` schema, without deduplicating."""
    minute = epoch_minute(F.col("work_date"), clock_to_minutes(F.col("clock")))
    return (
        punches.filter(is_usable()).withColumn("minute", minute).select(*SWIPES.names)
    )


def pair_visits(swipes: DataFrame, max_minutes: int = MAX_VISIT_MINUTES) -> DataFrame:
    """Return each entry with an `outcome` and `exit_minute` based on the badge's next swipe.

    Exits sort before entries within the same minute, so visits are never empty and never overlap.
    """
    window = Window.partitionBy("employee_id", "block").orderBy("minute", is_entry())
    next_swipe_minute = F.lead("minute").over(window)
    is_within_limit = next_swipe_minute - F.col("minute") <= max_minutes
    is_paired = is_within_limit & (F.lead("direction").over(window) == EXIT)
    outcome = (
        F.when(is_paired, "paired")
        .when(is_within_limit, "entered_again")
        .otherwise("open")
    )
    annotated = _assign_time_blocks(swipes, max_minutes).withColumns(
        {"outcome": outcome, "exit_minute": F.when(is_paired, next_swipe_minute)}
    )
    return annotated.filter(is_entry() & ~F.col("lent")).drop("block", "lent")


def find_unmatched_entries(
    swipes: DataFrame, max_minutes: int = MAX_VISIT_MINUTES
) -> DataFrame:
    """Return entries with no later exit for the same badge within `max_minutes`."""
    descending_window = Window.partitionBy("employee_id", "block").orderBy(
        F.desc("minute")
    )
    lookahead_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    minutes_to_exit = F.min(F.when(is_exit(), F.col("minute"))).over(
        lookahead_window
    ) - F.col("minute")
    annotated = _assign_time_blocks(swipes, max_minutes).withColumn(
        "answered", (minutes_to_exit <= max_minutes).eqNullSafe(True)
    )
    return annotated.filter(is_entry() & ~F.col("lent") & ~F.col("answered")).select(
        *swipes.columns
    )


def _assign_time_blocks(swipes: DataFrame, lookahead_minutes: int) -> DataFrame:
    # Replicate the first `lookahead_minutes` of each block into the previous block (flagged as
    # `lent`), so every swipe's full lookahead range is available within its own block.
    block_size = max(_BLOCK_MINUTES, lookahead_minutes)
    is_in_overlap = F.pmod("minute", F.lit(block_size)) < lookahead_minutes
    replica_flags = F.when(is_in_overlap, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    block_id = F.floor(F.col("minute") / block_size) - F.col("lent").cast("int")
    return swipes.withColumn("lent", F.explode(replica_flags)).withColumn(
        "block", block_id
    )
