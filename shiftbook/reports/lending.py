"""Shift swap and transfer reports: compliance, loaned days, conflicts and links between units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import ENTRY, PRESENT, SHIFT_BY_ENTRY_HOUR, SHIFTS
from shiftbook.functions.choices import recode
from shiftbook.functions.dates import day_bitmask, month_start
from shiftbook.operators.delegations import (
    changes_unit,
    is_swap,
    is_transfer,
    explode_active_days,
    filter_valid_periods,
)
from shiftbook.operators.graphs import describe_components, follow_to_root
from shiftbook.operators.joins import attach_by_day, hint_sort_merge
from shiftbook.operators.punches import aggregate_daily_clocks, filter_by_direction
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.sources.inputs import read_input
from shiftbook.sources.metadata import collect_distinct_dates
from shiftbook.sources.scratch import materialize

_PERIOD_KEY = ["employee_id", "valid_from", "valid_to"]
_UNIT_COLUMNS = ["previous_unit", "unit"]
_UNCLEAR = 0


def swap_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each shift swap on which the employee arrived for the agreed shift.

    Swaps with no arrivals in their period are excluded. An arrival outside the two-hour window
    around a shift start counts as unclear.

    To avoid a range join, each swap looks up the employee's cumulative arrival counts at its start
    and end dates. The lookup table has at most one row per employee and date, and Spark can split
    skewed partitions in both joins.
    """
    swaps = (
        filter_valid_periods(read_input(spark, data_dir, "delegations"))
        .filter(is_swap() & F.col("swap_shift").isin(*SHIFTS))
        .select(*_PERIOD_KEY, "swap_shift")
    )
    boundary_dates = swaps.select(
        "employee_id", F.explode(F.array(*_PERIOD_KEY[1:])).alias("work_date")
    )
    entries = filter_by_direction(read_input(spark, data_dir, "punches"), ENTRY)
    cumulative_counts = materialize(
        _cumulative_arrivals(entries, boundary_dates), "arrivals"
    )
    start_counts = cumulative_counts.selectExpr(
        "employee_id", "work_date AS valid_from", "before"
    )
    end_counts = cumulative_counts.selectExpr(
        "employee_id", "work_date AS valid_to", "through"
    )
    days_by_shift = F.zip_with("through", "before", lambda end, start: end - start)
    total_days = sum(days_by_shift[shift] for shift in (_UNCLEAR, *SHIFTS))
    compliant_days = days_by_shift[F.col("swap_shift")]
    unclear_days = days_by_shift[_UNCLEAR]
    return (
        swaps.distinct()
        .join(hint_sort_merge(start_counts), ["employee_id", "valid_from"])
        .join(hint_sort_merge(end_counts), ["employee_id", "valid_to"])
        .select(
            *_PERIOD_KEY,
            "swap_shift",
            total_days.alias("days_came"),
            compliant_days.alias("days_kept"),
            (total_days - compliant_days - unclear_days).alias("days_other_shift"),
            unclear_days.alias("days_unclear"),
        )
        .filter("days_came > 0")
    )


def loaned_days_between_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each unit's employees worked on loan to another unit, for monthly chargeback.

    A day counts if the employee was present and a transfer between two different units was active.
    Days covered by overlapping loans between the same units are counted once.
    """
    attendance = read_input(spark, data_dir, "stored_attendance")
    present_days = (
        attendance.filter(F.col("status") == PRESENT)
        .select(*EMPLOYEE_DAY_KEY)
        .distinct()
    )
    loans = read_input(spark, data_dir, "delegations").filter(
        is_transfer() & changes_unit()
    )
    loan_days = explode_active_days(
        loans.select(*_PERIOD_KEY, *_UNIT_COLUMNS).distinct(),
        collect_distinct_dates(attendance),
    )
    return (
        attach_by_day(loan_days, present_days.withColumn("worked", F.lit(True)))
        .filter("worked")
        .groupBy(month_start(), *_UNIT_COLUMNS, "employee_id")
        .agg(F.bit_count(day_bitmask(F.lit(True))).alias("days"))
        .groupBy("month_start", *_UNIT_COLUMNS)
        .agg(F.sum("days").alias("loaned_days"), F.count("*").alias("employees"))
    )


def conflicting_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an employee has swaps to two shifts or transfers to two units.

    Two periods overlap if and only if one is active on the other's start date. Using that date as
    a join key produces only overlapping pairs, rather than every pair of an employee's delegations.
    """
    target = F.when(is_swap(), F.col("swap_shift").cast("string")).when(
        ~is_swap(), F.col("unit")
    )
    conflict_type = F.when(is_swap(), "shift").otherwise("unit")
    delegations = filter_valid_periods(read_input(spark, data_dir, "delegations"))
    assignments = delegations.select(
        *_PERIOD_KEY, conflict_type.alias("conflict"), target.alias("value")
    )
    assignments = assignments.filter(F.col("value").isNotNull()).distinct()
    join_keys = ["employee_id", "conflict", "overlap_from"]
    active_assignments = (
        explode_active_days(
            assignments, collect_distinct_dates(delegations, "valid_from")
        )
        .withColumnRenamed("work_date", "overlap_from")
        .select(
            *join_keys,
            F.col("value").alias("other"),
            F.col("valid_to").alias("other_to"),
        )
        .distinct()
    )
    return (
        assignments.withColumnRenamed("valid_from", "overlap_from")
        .join(hint_sort_merge(active_assignments), join_keys)
        .filter(F.col("value") != F.col("other"))
        .select(
            "employee_id",
            "conflict",
            F.least("value", "other").alias("value_a"),
            F.greatest("value", "other").alias("value_b"),
            # The no-op date_add forces a separate shuffle for `distinct`, allowing a skew join.
            F.date_add("overlap_from", 0).alias("overlap_from"),
            F.least("valid_to", "other_to").alias("overlap_to"),
        )
        .distinct()
    )


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace consecutive transfers back to the employee's home unit and the date they left it.

    A transfer's predecessor is the transfer into its source unit that ended the day before. If
    several match, the one with the earliest start is used. `hops` is the number of earlier
    transfers in the chain.
    """

    def build_link_key(day: Column, unit_column: str) -> Column:
        return F.struct(
            "employee_id", day.alias("day"), F.col(unit_column).alias("unit")
        )

    link_window = Window.partitionBy("employee_id", "valid_to", "unit")
    is_earliest = (
        F.row_number().over(link_window.orderBy("valid_from", "previous_unit")) == 1
    )
    transfers = (
        filter_valid_periods(read_input(spark, data_dir, "delegations"))
        .filter(is_transfer())
        .select(*_PERIOD_KEY, *_UNIT_COLUMNS)
        .distinct()
        .select(
            "*",
            F.when(is_earliest, build_link_key(F.col("valid_to"), "unit")).alias("key"),
            build_link_key(F.date_sub("valid_from", 1), "previous_unit").alias(
                "parent"
            ),
            F.col("previous_unit").alias("home_unit"),
            F.col("valid_from").alias("away_since"),
        )
    )
    root_columns = ["home_unit", "away_since"]
    return follow_to_root(transfers, root_columns).select(
        *_PERIOD_KEY, *_UNIT_COLUMNS, *root_columns, "hops"
    )


def unit_labour_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units into labour pools: the connected components of the transfer graph.

    Returns one row per unit, ignoring transfer dates. `pool` is the component's first unit in byte
    order, and `partners` is the number of other units directly connected to this one.
    """
    edges = (
        read_input(spark, data_dir, "delegations")
        .filter(is_transfer())
        .select(
            F.least(*_UNIT_COLUMNS).alias("a"), F.greatest(*_UNIT_COLUMNS).alias("b")
        )
        .distinct()
    )
    return describe_components(edges).selectExpr(
        "node AS unit", "component AS pool", "nodes AS pool_size", "degree AS partners"
    )


def _cumulative_arrivals(entries: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Count arrivals by shift `before` and `through` each employee-day in `lookup_keys`."""
    inferred_shift = recode((F.col("entry") / 100).cast("int"), SHIFT_BY_ENTRY_HOUR)
    arrivals = aggregate_daily_clocks(entries).withColumn(
        "came_for", F.coalesce(inferred_shift, F.lit(_UNCLEAR))
    )
    employee_window = Window.partitionBy("employee_id").orderBy("work_date")

    def count_by_shift(frame_end: int) -> Column:
        cumulative_window = employee_window.rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        conditions = (F.col("came_for") == shift for shift in (_UNCLEAR, *SHIFTS))
        return F.array(
            *(F.count_if(condition).over(cumulative_window) for condition in conditions)
        )

    return (
        arrivals.unionByName(
            lookup_keys.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.max("came_for").alias("came_for"), F.bool_or("wanted").alias("wanted"))
        .withColumns({"before": count_by_shift(-1), "through": count_by_shift(0)})
        .filter("wanted")
    )
