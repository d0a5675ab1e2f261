"""Change data capture (CDC) feed for attendance, so replicas can sync without a full table scan.

Changes are recorded under the `load_seq` of the load that makes them, or of the next load if made
between loads. They are final once the ledger contains the file with that sequence number. To apply
a load to a replica, remove its 'delete' and 'before' rows and add its 'insert' and 'after' rows.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.operators.files import last_file_seq
from shiftbook.operators.joins import attach_by_day
from shiftbook.operators.layout import EMPLOYEE_DAY_TASK_KEY, plan_employee_layout
from shiftbook.operators.periods import is_in_dates
from shiftbook.schemas import ATTENDANCE, EMPLOYEE_DAY_KEY
from shiftbook.sources.filesystem import create_marker, exists
from shiftbook.sources.scratch import materialize
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Written


def enable_change_feed(store: Store) -> None:
    """Start recording row-level changes in `store.changes` whenever a date is rebuilt."""
    create_marker(store.spark, _change_feed_marker_path(store))


def is_change_feed_enabled(store: Store) -> bool:
    return exists(store.spark, _change_feed_marker_path(store))


def replace_attendance(store: Store, df: DataFrame, days: Collection[date]) -> Written:
    """Overwrite the attendance for `days`, publishing changes first if the feed is enabled.

    `df` is written without a shuffle, so it should already be partitioned by date.
    """
    if is_change_feed_enabled(store):
        df = materialize(df.select(*ATTENDANCE.names), "rebuilt")
        _publish_changes(store, df, days)
    return store.attendance.replace(df, covering=days, arranged=True)


def compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return all old and new rows for each changed employee-day, with their `change` type.

    The type is 'insert' or 'delete' if the key exists on one side only, otherwise 'before' or
    'after'. The comparison is null-safe and takes duplicate counts into account.
    """
    is_new = F.col("is_new")
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    layout = plan_employee_layout(combined_df)
    compared_df = (
        _compare_with_windows(layout.place(combined_df))
        if layout
        else _compare_with_join(combined_df)
    )
    update_type = F.when(is_new, "after").otherwise("before")
    change_type = (
        F.when(F.col("stays"), update_type).when(is_new, "insert").otherwise("delete")
    )
    return compared_df.filter("differs").select(
        *ATTENDANCE.names, change_type.alias("change")
    )


def _compare_with_windows(combined_df: DataFrame) -> DataFrame:
    """Flag whether each row's employee-day changed (`differs`) and exists on both sides (`stays`).

    The input must already be partitioned by the employee layout. Both windows share one sort.
    """
    is_new = F.col("is_new")
    value_columns = [c for c in ATTENDANCE.names if c not in EMPLOYEE_DAY_KEY]
    row_window = Window.partitionBy(*EMPLOYEE_DAY_TASK_KEY, *value_columns)
    day_window = Window.partitionBy(*EMPLOYEE_DAY_TASK_KEY)
    count_delta = F.sum(F.when(is_new, 1).otherwise(-1)).over(row_window)
    flag_columns = {
        "differs": F.bool_or(F.col("gained") != 0).over(day_window),
        "stays": F.bool_or(is_new).over(day_window)
        & F.bool_or(~is_new).over(day_window),
    }
    return combined_df.withColumn("gained", count_delta).withColumns(flag_columns)


def _compare_with_join(combined_df: DataFrame) -> DataFrame:
    """Add the `differs` and `stays` flags using a join.

    This needs more shuffles than the window version but can split a skewed employee-day across
    tasks.
    """
    is_new = F.col("is_new")
    changed_keys_df = (
        combined_df.groupBy(*ATTENDANCE.names)
        .agg(F.count_if(~is_new).alias("was"), F.count_if(is_new).alias("now"))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            F.expr("any(was != now) AS differs"),
            F.expr("any(was > 0) AND any(now > 0) AS stays"),
        )
        .filter("differs")
    )
    return attach_by_day(combined_df, changed_keys_df)


def _publish_changes(store: Store, new_df: DataFrame, days: Collection[date]) -> None:
    """Write this load's net changes for `days` to the change feed.

    Changes already recorded under this load are used to reconstruct the pre-load rows.
    """
    load_seq = last_file_seq(store.ledger.read()) + 1
    recorded_changes = store.changes.read([load_seq]).drop("load_seq")
    prior_changes = recorded_changes.filter(is_in_dates(days))
    other_day_changes = recorded_changes.filter(~is_in_dates(days))
    unchanged_df = store.attendance.read(days).join(
        prior_changes, EMPLOYEE_DAY_KEY, "left_anti"
    )
    old_df = unchanged_df.unionByName(
        prior_changes.filter("change IN ('before', 'delete')").drop("change")
    )
    changes_df = compute_changes(old_df, new_df).unionByName(other_day_changes)
    feed_df = changes_df.withColumn("load_seq", F.lit(load_seq))
    store.changes.replace(feed_df, covering=[load_seq], arranged=True)


def _change_feed_marker_path(store: Store) -> str:
    return f"{store.root}/publishing"
