"""Anomaly detection for days that deviate from a badge's usual punch pattern.

Each day is described by categorical features: entry and exit time slots, a bucketed punch count,
whether any punches are unusable, and the roster status. A badge's baseline is the frequency of each
feature value on its other days. This assumes no single typical time, so rotating shifts, nights and
breaks are normal for those who have them, and a shared badge is compared with its own history.
Baselines are smoothed with global frequencies, which are the only information for a new badge.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import NO_ABSENCE
from shiftbook.functions.clocks import format_clock
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.layout import (
    EMPLOYEE_DAY_TASK_KEY,
    TASK_COLUMN,
    plan_day_layout,
    estimate_task_count,
)
from shiftbook.operators.punches import is_entry, is_exit, is_usable
from shiftbook.operators.roster import (
    get_current_roster,
    get_latest_issues,
    is_scheduled_off,
)
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.scratch import materialize, materialize_with_count

KINDS = ("entry_time", "exit_time", "punch_count", "unusable_punches", "roster")

# Weight of the global prior, as an equivalent number of days of a badge's own history.
PRIOR_DAYS = 3
# A feature value with a probability of at least 1 / 2**3 adds nothing to the score.
BASELINE_SURPRISAL_BITS = 3
MIN_SCORE = 10.0

_SLOTS_PER_DAY = 12


def score_unusual_punch_days(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Rank all badge-days with an anomaly score of at least `min_score`.

    The score sums the highest excess surprisal, in bits, of each feature kind, and `main_reason`
    names the largest contributor. Unusual times, or punches when the roster expects none, suggest
    misuse; unusual counts or unusable punches suggest a faulty terminal. Tied scores share a rank.
    """
    punches = read_input(spark, data_dir, "punches")
    roster = read_input(spark, data_dir, "roster")
    badge_days, day_count = materialize_with_count(
        build_badge_days(punches, roster, site), "days", F.lit(True)
    )
    anomalies = score_days(badge_days, day_count).filter(F.col("score") >= min_score)
    enriched = badge_days.drop("entry_slots", "exit_slots").join(
        anomalies, EMPLOYEE_DAY_KEY
    )
    return rank_by_score(materialize(enriched, "unusual-days"))


def build_badge_days(
    punches: DataFrame, roster: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Aggregate punches by badge and date. `expected` is null on dates without a roster."""
    # Two-hour slots start on odd hours so that every shift start falls in the middle of a slot.
    slot = ((F.col("clock") + 100) / 200).cast("int") % _SLOTS_PER_DAY
    slot_bit = F.call_function("shiftleft", F.lit(1), slot)
    is_usable_entry = is_usable() & is_entry()
    is_usable_exit = is_usable() & is_exit()
    current_roster = get_current_roster(roster)
    layout = plan_day_layout(
        punches.select("work_date").union(current_roster.select("work_date"))
    )
    by_day = layout.place(punches).groupBy(*EMPLOYEE_DAY_KEY, TASK_COLUMN)
    daily_punches = by_day.agg(
        format_clock(F.min(F.when(is_usable_entry, F.col("clock")))).alias(
            "first_entry"
        ),
        format_clock(F.max(F.when(is_usable_exit, F.col("clock")))).alias("last_exit"),
        F.count("*").alias("punches"),
        F.count_if(~is_usable()).alias("unusable_punches"),
        F.bit_or(F.when(is_usable_entry, slot_bit)).alias("entry_slots"),
        F.bit_or(F.when(is_usable_exit, slot_bit)).alias("exit_slots"),
    )
    has_absence = F.bool_or(F.col("absence_code") != NO_ABSENCE)
    is_day_off = F.bool_or(is_scheduled_off(site))
    roster_status = (
        F.when(has_absence, "absence").when(is_day_off, "day_off").otherwise("work")
    )
    daily_roster = (
        layout.place(current_roster)
        .groupBy(*EMPLOYEE_DAY_TASK_KEY)
        .agg(roster_status.alias("expected"))
    )
    fallback_status = F.when(F.col("file_seq").isNotNull(), "not_listed")
    return (
        daily_punches.join(hint_sort_merge(daily_roster), EMPLOYEE_DAY_TASK_KEY, "left")
        .join(F.broadcast(get_latest_issues(roster)), "work_date", "left")
        .select(
            *daily_punches.columns,
            F.coalesce("expected", fallback_status).alias("expected"),
        )
        .drop(TASK_COLUMN)
    )


def score_days(badge_days: DataFrame, day_count: int) -> DataFrame:
    """Compute `score` and `main_reason` for badge-days with a feature above baseline surprisal.

    There are about 100 distinct feature values, and a badge has at most one row per date and value.
    """
    feature_key = ["kind", "value"]
    priors = (
        _unpivot_features(badge_days)
        .groupBy(*feature_key)
        .agg((F.count("*") / day_count).alias("common"))
    )
    # Each day expands to about one row per kind after the shuffle, which Spark can't anticipate.
    partitioned = badge_days.repartition(
        estimate_task_count(badge_days.sparkSession, day_count * len(KINDS)),
        "employee_id",
    )
    features = _unpivot_features(
        partitioned.withColumn(
            "days", F.count("*").over(Window.partitionBy("employee_id"))
        )
    )
    occurrences = F.count("*").over(Window.partitionBy("employee_id", *feature_key))
    probability = (occurrences - 1 + F.col("common") * PRIOR_DAYS) / (
        F.col("days") - 1 + PRIOR_DAYS
    )
    top_kind = F.max_by("kind", F.struct("bits", -F.col("kind")))
    return (
        features.join(F.broadcast(priors), feature_key)
        .withColumn("bits", -F.log2(probability) - BASELINE_SURPRISAL_BITS)
        .filter(F.col("bits") > 0)
        .groupBy(*EMPLOYEE_DAY_KEY, "kind")
        .agg(F.max("bits").cast("decimal(9, 2)").alias("bits"))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            F.sum("bits").cast("double").alias("score"),
            F.get(F.lit(list(KINDS)), top_kind).alias("main_reason"),
        )
    )


def rank_by_score(scored_days: DataFrame) -> DataFrame:
    """Add a global `rank`, computed from a histogram of the few thousand possible scores."""
    cumulative_count = F.sum("days").over(Window.orderBy(F.desc("score")))
    histogram = scored_days.groupBy("score").agg(F.count("*").alias("days"))
    ranks = histogram.select(
        "score", (cumulative_count - F.col("days") + 1).alias("rank")
    )
    return scored_days.join(F.broadcast(ranks), "score").select(
        "rank", *scored_days.columns
    )


def _unpivot_features(badge_days: DataFrame) -> DataFrame:
    def decode_slots(mask_column: str) -> list[Column]:
        return [
            F.when(F.getbit(mask_column, F.lit(slot)) == 1, slot)
            for slot in range(_SLOTS_PER_DAY)
        ]

    # A lone exit ends the previous night's shift, so only an entry can conflict with the roster.
    values_by_kind = {
        "entry_time": decode_slots("entry_slots"),
        "exit_time": decode_slots("exit_slots"),
        "punch_count": [F.log2(F.greatest("punches", F.lit(2))).cast("int")],
        "unusable_punches": [F.when(F.col("unusable_punches") > 0, 1)],
        "roster": [
            F.when(
                F.expr("entry_slots > 0 AND expected IS NOT NULL"), F.hash("expected")
            )
        ],
    }
    pairs = [
        (F.lit(index), value)
        for index, kind in enumerate(KINDS)
        for value in values_by_kind[kind]
    ]
    stacked = F.stack(F.lit(len(pairs)), *chain(*pairs)).alias("kind", "value")
    return badge_days.select("*", stacked).filter(F.col("value").isNotNull())
