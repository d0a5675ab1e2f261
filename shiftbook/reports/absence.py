"""Absence reports: unexplained days, rates, reasons, spells, scores and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import ABSENT, DAY_OFF, PRESENT
from shiftbook.functions.choices import case_when
from shiftbook.functions.dates import day_bitmask, month_start
from shiftbook.operators.absences import (
    calendar_day_window,
    has_status,
    find_absence_spells,
)
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.lookups import read_code_table
from shiftbook.operators.presence import decide_presence
from shiftbook.operators.punches import aggregate_daily_clocks
from shiftbook.operators.roster import add_attendance_columns, get_current_roster
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input

_ROLLUP_LEVELS = ("plant", "area", "cost_centre")


def unexplained_absence_worklist(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List rostered days that match no presence rule, with each employee's recent history.

    An exit punch on such a day suggests a missed entry punch rather than an absence.
    `unexplained_30d` counts such days in the 30 calendar days ending on the row's date, and
    `last_present` is the most recent earlier date on which the employee was present.
    """
    # An entry punch implies presence regardless of the roster, so the rules can run without punches
    # and the roster can be pre-aggregated to two flags per employee and date before the join.
    roster = add_attendance_columns(
        get_current_roster(read_input(spark, data_dir, "roster")), site
    )
    roster_flags = (
        decide_presence(roster, read_code_table(spark, data_dir, "absence_codes"), site)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            F.bool_or(F.col("status").isNotNull()).alias("explained"),
            F.bool_or(has_status(PRESENT)).alias("presumed"),
        )
    )
    clocks = aggregate_daily_clocks(read_input(spark, data_dir, "punches"))
    has_entry = F.col("entry").isNotNull()
    is_unexplained = ~has_entry & ~F.col("explained")
    present_date = F.when(has_entry | F.col("presumed"), F.col("work_date"))
    employee_window = calendar_day_window("employee_id")
    return (
        roster_flags.join(hint_sort_merge(clocks), EMPLOYEE_DAY_KEY, "left")
        .select(
            *EMPLOYEE_DAY_KEY,
            is_unexplained.alias("unexplained"),
            F.col("exit").isNotNull().alias("has_exit"),
            F.count_if(is_unexplained)
            .over(employee_window.rangeBetween(-29, 0))
            .alias("unexplained_30d"),
            F.max(present_date).over(employee_window).alias("last_present"),
        )
        .filter("unexplained")
        .drop("unexplained")
    )


def monthly_absence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly absence rates by cost centre, with subtotals by area and plant, and a total.

    `level` distinguishes subtotal nulls from nulls in the data. Days off are excluded from
    `due_days`, the rate's denominator; unexplained days count as due but not as absent.
    """
    count_conditions = {
        "due_days": ~has_status(DAY_OFF),
        "absent_days": has_status(ABSENT),
        "unexplained_days": F.col("status").isNull(),
    }
    cost_centre_counts = (
        read_input(spark, data_dir, "stored_attendance")
        .select(*EMPLOYEE_DAY_KEY, *_ROLLUP_LEVELS, "status")
        .distinct()
        .groupBy(month_start(), *_ROLLUP_LEVELS)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    grouping_sets = [["month_start", *_ROLLUP_LEVELS[:depth]] for depth in range(4)]
    deepest_level = case_when(
        (F.grouping(name) == 0, name) for name in reversed(_ROLLUP_LEVELS)
    )
    level = deepest_level.otherwise("total")
    return (
        cost_centre_counts.groupingSets(grouping_sets, "month_start", *_ROLLUP_LEVELS)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .select("month_start", "level", *_ROLLUP_LEVELS, *count_conditions)
        .withColumn("absence_rate", F.try_divide("absent_days", "due_days"))
    )


def absence_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank absence reasons by lost days within each plant and month.

    A lost day is a distinct (employee, date) pair. Shares sum to 1 within each plant and month, and
    ties get the same rank.
    """
    plant_month_window = Window.partitionBy("month_start", "plant")
    return (
        read_input(spark, data_dir, "stored_attendance")
        .filter(F.col("status") == ABSENT)
        .groupBy(month_start(), "plant", "reason", "employee_id")
        .agg(F.bit_count(day_bitmask(F.lit(True))).alias("days"))
        .groupBy("month_start", "plant", "reason")
        .agg(F.sum("days").alias("lost_days"), F.count("*").alias("employees"))
        .withColumn(
            "share", F.col("lost_days") / F.sum("lost_days").over(plant_month_window)
        )
        .withColumn(
            "reason_rank",
            F.rank().over(plant_month_window.orderBy(F.desc("lost_days"))),
        )
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each employee's consecutive absent days into spells, with the return-to-work date.

    Any non-absent date ends a spell, including a day off or a date with no row; a change of reason
    does not. `returned_on` is the next date the employee was present, or null if there is none yet.
    """
    return find_absence_spells(read_input(spark, data_dir, "stored_attendance"))


def top_absence_scores(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return the employees with the highest Bradford factor in each plant.

    The score is spells squared times days, so many short spells outweigh one long one. Spark keeps
    only the top `places` rows per plant in each task before shuffling by plant.
    """
    attendance = read_input(spark, data_dir, "stored_attendance")
    scores = (
        find_absence_spells(attendance.filter(F.col("status") == ABSENT))
        .groupBy("employee_id")
        .agg(F.count("*").alias("spells"), F.sum("days").alias("absent_days"))
        .withColumn("score", F.col("spells") * F.col("spells") * F.col("absent_days"))
    )
    latest_plants = (
        attendance.filter(F.col("plant").isNotNull())
        .groupBy("employee_id", "plant")
        .agg(F.max("work_date").alias("last_there"))
        .groupBy("employee_id")
        .agg(
            F.min_by("plant", F.struct(-F.unix_date("last_there"), "plant")).alias(
                "plant"
            )
        )
    )
    rank_window = Window.partitionBy("plant").orderBy(F.desc("score"), "employee_id")
    return (
        scores.join(hint_sort_merge(latest_plants), "employee_id", "left")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("plant", "place", "employee_id", "spells", "absent_days", "score")
    )


def absence_spikes(
    spark: SparkSession, data_dir: str, min_absent_days: int = 5, rise: int = 2
) -> DataFrame:
    """Compare each cost centre's rolling 7-day absence rate with the preceding four weeks.

    A spike requires at least `min_absent_days` and a rate of at least `rise` times the baseline.
    """
    daily_counts = (
        read_input(spark, data_dir, "stored_attendance")
        .groupBy("cost_centre", *EMPLOYEE_DAY_KEY)
        .agg(F.bool_or(has_status(ABSENT)).alias("absent"))
        .groupBy("cost_centre", "work_date")
        .agg(F.count("*").alias("listed"), F.count_if("absent").alias("absent"))
    )
    week_window = calendar_day_window("cost_centre").rangeBetween(-6, 0)
    baseline_window = calendar_day_window("cost_centre").rangeBetween(-34, -7)
    listed_7d = F.sum("listed").over(week_window)
    absent_7d = F.sum("absent").over(week_window)
    listed_baseline = F.sum("listed").over(baseline_window)
    absent_baseline = F.sum("absent").over(baseline_window)
    # Compare the rates by cross-multiplying as decimals to avoid rounding errors and overflow.
    decimal_type = "decimal(18, 0)"
    meets_rate_threshold = (
        absent_7d.cast(decimal_type) * listed_baseline
        >= (absent_baseline * rise).cast(decimal_type) * listed_7d
    )
    return daily_counts.select(
        "cost_centre",
        "work_date",
        listed_7d.alias("listed_7d"),
        absent_7d.alias("absent_7d"),
        (absent_7d / listed_7d).alias("rate_7d"),
        (absent_baseline / listed_baseline).alias("baseline_rate"),
        ((absent_7d >= min_absent_days) & meets_rate_threshold)
        .eqNullSafe(True)
        .alias("spike"),
    )
