"""Date-based partitioning that lets aggregations, joins and writes share one shuffle.

Spark sizes tasks by compressed bytes, but these rows are many times larger in memory. A layout
sizes tasks by row count instead. It also clusters rows by date, so its tasks can write a
date-partitioned table in few files without another shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.periods import filter_by_dates
from shiftbook.schemas import order_columns_for_shuffle
from shiftbook.sources.metadata import collect_bounded

# This many attendance rows take about 200 MB in a sort or a hash table.
TASK_ROWS = 500_000

TASK_COLUMN = "layout_task"

# After `DayLayout.place`, grouping or joining on this key needs no shuffle and sorts rows by date.
EMPLOYEE_DAY_TASK_KEY = ["work_date", "employee_id", TASK_COLUMN]

_MIN_ROWS_PER_TASK = 20_000
_ROWS_WORTH_A_FILE = 10_000
_MAX_FILES = 100_000
_NULL_DATE_SENTINEL = 2**31 - 1
_SLICES = 256


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that respects `TASK_ROWS` and uses all cores if there are enough rows."""
    cores = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, cores, -(-rows // TASK_ROWS))


class DayLayout:
    """Range partitioning by date into evenly sized tasks, based on per-date row counts.

    A hash sets each row's offset within its date. Only the per-date counts reach the driver.
    A row counts `weight` times towards task size, for operations that need extra memory per row.
    """

    def __init__(self, spark: SparkSession, sizes: Mapping[int, int], weight: int = 1):
        self._sizes = dict(sorted(sizes.items()))
        self._rows = sum(sizes.values())
        self.tasks = estimate_task_count(spark, self._rows * weight)

    def place(self, rows: DataFrame, by: Sequence[str] = ("employee_id",)) -> DataFrame:
        """Add `TASK_COLUMN` and repartition on it, co-locating rows with the same date and `by`.

        Grouping or joining on a key that includes `TASK_COLUMN` then needs no further shuffle.
        """
        rows = rows.withColumn(TASK_COLUMN, self._task(by))
        return rows.select(order_columns_for_shuffle(rows.columns)).repartitionById(
            self.tasks, TASK_COLUMN
        )

    def covers(self) -> Column:
        """Return whether the layout includes a row's date."""
        return _lookup_by_day(self._sizes).isNotNull()

    def _task(self, by: Sequence[str]) -> Column:
        offsets = dict(zip(self._sizes, accumulate(self._sizes.values(), initial=0)))
        position = _lookup_by_day(offsets) + F.pmod(
            F.xxhash64(*by), _lookup_by_day(self._sizes)
        )
        return F.coalesce(
            (position * self.tasks / max(self._rows, 1)).cast("int"), F.lit(0)
        )


def plan_employee_layout(rows: DataFrame, weight: int = 1) -> DayLayout | None:
    """Return a layout keyed by employee, or None if a skewed employee-day would overload a task."""
    bucket = F.pmod(F.xxhash64("employee_id"), F.lit(_SLICES))
    bucket_counts = rows.groupBy(_day_number().alias("day"), bucket).count()
    day_stats = collect_bounded(
        bucket_counts.groupBy("day").agg(F.sum("count"), F.max("count"))
    )
    if any(
        max_bucket_size > TASK_ROWS + size / _SLICES
        for _, size, max_bucket_size in day_stats
    ):
        return None
    return DayLayout(
        rows.sparkSession, {day: size for day, size, _ in day_stats}, weight
    )


def repartition_for_write(rows: DataFrame, layout: DayLayout | None) -> DataFrame:
    """Rebalance rows by date for writing, unless a layout has already partitioned them."""
    return rows if layout else rows.hint("rebalance", "work_date")


def batch_partitions(
    stored_df: DataFrame, key: str = "work_date", depth: int = 1
) -> list[list[date | int]]:
    """Group a table's partition values into batches of at most `depth * TASK_ROWS` rows per core.

    Spark spreads a scan across all cores, so reading one batch at a time keeps tasks small without
    a shuffle. A partition that exceeds the limit gets its own batch.
    """
    batches, remaining_capacity = [], 0
    for partition, row_count in sorted(collect_bounded(stored_df.groupBy(key).count())):
        if row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = (
                depth
                * TASK_ROWS
                * stored_df.sparkSession.sparkContext.defaultParallelism
            )
        batches[-1].append(partition)
        remaining_capacity -= row_count
    return batches


def batch_days(
    days: Iterable[date], stored_df: DataFrame, depth: int
) -> list[set[date]]:
    """Batch dates using `batch_partitions`. Dates with no stored rows go in the first batch."""
    later_batches = [
        set(batch) for batch in batch_partitions(stored_df, depth=depth)[1:]
    ]
    return [set(days).difference(*later_batches), *later_batches]


def batch_without_shuffle(
    rows: DataFrame, depth: int, max_buckets: int = 1
) -> list[DataFrame]:
    """Split a scan into batches that the reading tasks can write directly, without a shuffle.

    Each task handles up to about `depth * TASK_ROWS` rows per batch. A date that exceeds this in one
    task is split into hash buckets, each of which rescans it. Return an empty list if a shuffle is
    needed: a date requires over `max_buckets`, or one file per task and bucket would be too many.
    """
    counts = rows.groupBy("work_date", F.spark_partition_id()).count()
    file_stats = collect_bounded(counts.limit(_MAX_FILES + 1))
    capacity = depth * TASK_ROWS
    if any(day is None or size > max_buckets * capacity for day, _, size in file_stats):
        return []
    sizes_by_day = defaultdict(dict)
    batches = defaultdict(list)
    batch_loads = defaultdict(Counter)
    for day, task, size in sorted(file_stats):
        sizes_by_day[day][task] = size
    num_buckets = {
        day: -(-max(task_sizes.values()) // capacity)
        for day, task_sizes in sizes_by_day.items()
    }
    file_limit = min(
        _MAX_FILES, sum(size for _, _, size in file_stats) // _ROWS_WORTH_A_FILE
    )
    if sum(num_buckets[day] for day, _, _ in file_stats) > file_limit:
        return []
    for day, task_sizes in sizes_by_day.items():
        batch, bucket_load = 0, {
            task: size / num_buckets[day] for task, size in task_sizes.items()
        }
        for bucket in range(num_buckets[day]):
            while any(
                batch_loads[batch][task] + size > capacity
                for task, size in bucket_load.items()
            ):
                batch += 1
            batches[batch].append((day, bucket))
            batch_loads[batch].update(bucket_load)
    return [_filter_batch_rows(rows, batch, num_buckets) for batch in batches.values()]


def plan_day_layout(rows: DataFrame) -> DayLayout:
    """Return a layout for partitioning by a high-cardinality key that few distinct rows share."""
    sizes = collect_bounded(rows.groupBy(_day_number().alias("day")).count())
    return DayLayout(rows.sparkSession, dict(sizes))


def group_by_day(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by a nearly unique key that includes the date, in tasks of bounded size.

    Map-side aggregation would hold a whole input split in memory and barely reduce the shuffle.
    The groups include `TASK_COLUMN` and are already partitioned for writing by date.
    """
    return plan_day_layout(rows).place(rows, by=key).groupBy(*key, TASK_COLUMN)


def _filter_batch_rows(
    rows: DataFrame, wave: Sequence[tuple[date, int]], parts: Mapping[date, int]
) -> DataFrame:
    """Filter to one batch, which has one bucket per date because two would overload a task."""
    batch_df = filter_by_dates(rows, [day for day, _ in wave])
    for day, bucket in wave:
        if parts[day] > 1:
            in_bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(parts[day])) == bucket
            batch_df = batch_df.filter((F.col("work_date") != day) | in_bucket)
    return batch_df


def _day_number() -> Column:
    return F.coalesce(F.unix_date("work_date"), F.lit(_NULL_DATE_SENTINEL))


def _lookup_by_day(values_by_day: Mapping[int, int]) -> Column:
    entries = ", ".join(f"{day}, {value}L" for day, value in values_by_day.items())
    if not entries:
        return F.lit(None).cast("long")
    return F.try_element_at(F.expr(f"map({entries})"), _day_number())
